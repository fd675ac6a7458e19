"""Test that shards are balanced, adding a shard reassigns few slots, and every row is stored exactly once."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from seamline.llm import queries
from seamline.llm.sharding import (
    ShardTable,
    assign_shards,
    generate_shard_names,
    slot_permutation,
    build_shard_manifest,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    count_shuffles,
    read_table_rows,
    make_text,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support import assert_rows_equal

SHARD_TABLE = ShardTable.fill(generate_shard_names(5), 503)


def test_slots_are_assigned_round_robin_in_preference_order():
    permutations = {
        shard: list(slot_permutation(shard, 503)) for shard in generate_shard_names(5)
    }
    assert all(
        sorted(permutation) == list(range(503)) for permutation in permutations.values()
    )
    expected_owners = {}
    for shard in (generate_shard_names(5) * 101)[:503]:
        expected_owners[
            next(slot for slot in permutations[shard] if slot not in expected_owners)
        ] = shard
    assert dict(enumerate(SHARD_TABLE.owners)) == expected_owners
    assert ShardTable.fill(reversed(generate_shard_names(5)), 503) == SHARD_TABLE


def test_adding_shard_rebalances_with_minimal_reassignment():
    before, after = (
        ShardTable.fill(generate_shard_names(num_shards)) for num_shards in (20, 21)
    )
    slot_counts = Counter(after.owners).values()
    assert max(slot_counts) - min(slot_counts) <= 1
    assert 1 / 22 < before.share_moved(after) < 1 / 21 + 0.01


@pytest.mark.parametrize(("shards", "slots"), [(0, 7), (8, 7), (2, 9), (1, 1)])
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        ShardTable.fill(generate_shard_names(shards), slots)


def test_write_shards_round_trips_edge_case_and_duplicate_rows(tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, make_text(1, 100_000)]),
        (None, "nameless"),
        (3, "one"),
    ]
    docs = with_conflicting_columns(make_documents_with_ids(rows))
    output_dir = str(tmp_path / "shards")
    sharded_df = assign_shards(docs, SHARD_TABLE)
    assert count_shuffles(sharded_df) == 0 and all(
        row.shard == SHARD_TABLE.owners[row.slot] for row in sharded_df.collect()
    )
    assert sharded_df.filter("doc_id = 3").select("shard").distinct().count() == 1

    written_df = write_shards(docs.repartition(3), SHARD_TABLE, output_dir)
    assert_rows_equal(written_df, sharded_df)
    assert_rows_equal(written_df.select("doc_id", "text"), rows)
    assert_rows_equal(
        build_shard_manifest(written_df), build_shard_manifest(sharded_df)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs, SHARD_TABLE, output_dir)


def test_handles_empty_input(tmp_path):
    assert (
        write_shards(
            make_documents([]), SHARD_TABLE, str(tmp_path / "shards")
        ).collect()
        == []
    )


def test_query_distributes_sample_data_across_all_shards(spark, sample_data):
    sharded_df = queries.sharded_documents(spark, sample_data)
    assert_rows_equal(
        sharded_df.select("doc_id"),
        [(row["doc_id"],) for row in read_table_rows(sample_data, "documents")],
    )
    assert sharded_df.select("shard").distinct().count() == queries.NUM_SHARDS
