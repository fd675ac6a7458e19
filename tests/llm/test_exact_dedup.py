"""Test that exact deduplication gives the same result whether or not a digest is a heavy hitter."""

import pytest
from pyspark.sql import functions as F

from seamline.llm import queries
from seamline.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_duplicates,
)
from seamline.llm.queries_sql import EXACT_DUPLICATES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    uses_python_execution,
    run_sql_on_tables,
    make_text,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support import assert_rows_equal, collect_sorted_rows

LONG_TEXT = make_text(1, 100_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a b",
    "a \t\n b",
    " a b",
    "\na b",
    "A b",
    "a b",
    LONG_TEXT,
    LONG_TEXT,
    LONG_TEXT + "x",
    *["hot"] * 30,
]
ROWS = [
    *enumerate(TEXTS),
    (-5, "hot"),
    (-5, "hot"),
    (None, "hot"),
    (None, "nameless"),
    (None, "nameless"),
    (3, "one"),
]


@pytest.mark.parametrize(
    "heavy_share", [1e-4, 0.2, 1.0], ids=["all heavy", "one heavy", "none heavy"]
)
def test_deduplicates_edge_case_long_and_repeated_rows(heavy_share):
    docs = with_conflicting_columns(make_documents_with_ids(ROWS).repartition(3))
    expected = run_sql_on_tables(
        EXACT_DUPLICATES, documents=make_documents_with_ids(ROWS).toArrow()
    )
    assert_rows_equal(mark_duplicates(docs, heavy_share), expected)

    deduplicated_df = drop_exact_duplicates(docs, heavy_share)
    assert deduplicated_df.columns == docs.columns and not uses_python_execution(
        deduplicated_df
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [
            (doc_id,)
            for doc_id, _, _, is_retained, _ in collect_sorted_rows(expected)
            if is_retained
        ],
    )


def test_find_heavy_hitters_returns_only_frequent_digests(spark):
    digest_col = F.expr(
        "CASE WHEN id % 3 = 1 THEN -1 WHEN id % 30 = 2 THEN -2 ELSE id % 9000 END"
    )
    digests_df = spark.range(30_000, numPartitions=7).select(
        F.col("id").alias("doc_id"), digest_col.alias("digest")
    )
    numbered_df = digests_df.withColumn("row", 30_000 - F.col("doc_id"))
    assert_rows_equal(
        find_heavy_hitters(numbered_df, 0.01),
        [(-1, 1, 10_000, 29_999), (-2, 2, 1000, 29_998)],
    )


@pytest.mark.parametrize("hot_id", [-1, None])
def test_heavily_duplicated_row_does_not_skew_partitions(spark, settings, hot_id):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "1m",
        }
    )
    doc_id = F.when(F.col("id") % 2 == 0, F.lit(hot_id)).otherwise(F.col("id"))
    docs = spark.range(40_000, numPartitions=8).select(
        doc_id.alias("doc_id"), doc_id.cast("string").alias("text")
    )
    marked_df = mark_duplicates(docs)
    expected = [(1, True, 20_000), (20_000, True, 1), (20_000, False, 19_999)]
    assert_rows_equal(marked_df.groupBy("group_size", "kept").count(), expected)
    partition_counts_df = marked_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.count_if("kept")
    )
    assert max(partition.rows for partition in partition_counts_df.collect()) < 10_000


def test_handles_empty_input():
    assert mark_duplicates(make_documents([])).collect() == []
    assert drop_exact_duplicates(make_documents([])).collect() == []


def test_query_matches_reference_sql_on_sample_data(spark, sample_data):
    expected = run_sql_on_tables(
        EXACT_DUPLICATES,
        documents=queries.read_table(spark, sample_data, "documents").toArrow(),
    )
    assert_rows_equal(queries.exact_duplicates(spark, sample_data), expected)
