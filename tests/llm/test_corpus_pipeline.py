"""Test that each stage's output feeds the next and that every stage handles edge-case input in isolation."""

from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_documents,
    make_text,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support import make_arrow_table, assert_rows_equal

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, make_text(1)),
    (3, make_text(1)),
    (None, make_text(2)),
    (4, make_text(3, 30_000)),
]
EXPECTED_RETAINED_IDS = {
    "quality_rules": [3, 3, None, 4],
    "exact_dedup": [1, 3, None, 4],
    "near_dedup": [1, 2, 3, None, 4],
    "packing": [1, 2, 3, 3, None, 4],
}


def test_packs_only_quality_filtered_and_deduplicated_documents(spark, tmp_path):
    texts = {
        1: "too short",
        2: "spam and eggs " * 40,
        3: make_text(1, 200),
        4: make_text(1, 200).replace(" ", "\n", 3),
        5: make_text(1, 210),
        6: make_text(2, 900),
        7: make_text(3, 49),
        8: make_text(3, 52),
    }
    rows = [
        (doc_id, text, "en", f"site{doc_id % 2}", len(text))
        for doc_id, text in texts.items()
    ]
    pq.write_table(
        make_arrow_table(rows, DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert_rows_equal(packed_df.select("doc_id").distinct(), [(3,), (6,), (8,)])


def test_resume_skips_completed_stages_and_ignores_partial_output(
    spark, tmp_path, monkeypatch
):
    make_documents(
        ["too short", make_text(1), make_text(1), make_text(2)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    quality_stage = Mock(wraps=corpus_pipeline.quality_rules)
    failing_stage = Mock(side_effect=InterruptedError)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("quality", quality_stage), ("dedup", failing_stage)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_with_checkpoints(spark, str(tmp_path), f"{tmp_path}/out")
    make_documents([make_text(3)]).write.parquet(f"{tmp_path}/out/dedup/attempt-0")

    corpus_pipeline.STAGES[1] = ("dedup", corpus_pipeline.exact_dedup)
    results = corpus_pipeline.run_with_checkpoints(
        spark, str(tmp_path), f"{tmp_path}/out"
    )
    assert quality_stage.call_count == 1
    assert_rows_equal(results["quality"].select("doc_id"), [(1,), (2,), (3,)])
    assert_rows_equal(results["dedup"].select("doc_id"), [(1,), (3,)])


def test_cli_reports_every_stage_when_all_rows_are_filtered_out(tmp_path, capsys):
    make_documents(["too short"]).write.parquet(f"{tmp_path}/documents.parquet")
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/out"])
    assert capsys.readouterr().out.splitlines() == [
        f"{name}: 0 rows" for name in EXPECTED_RETAINED_IDS
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, name, stage):
    docs = with_conflicting_columns(make_documents_with_ids(EDGE_CASE_ROWS))
    result_df = stage(spark, docs, "unused")
    if name == "packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.dtypes == docs.dtypes
    assert_rows_equal(
        result_df.select("doc_id"),
        [(doc_id,) for doc_id in EXPECTED_RETAINED_IDS[name]],
    )
    assert stage(spark, make_documents([]), "unused").collect() == []
