"""Test that near-duplicate groups match a brute-force all-pairs comparison."""

import random
import re
import string
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from seamline.llm import jaccard_join, queries
from seamline.llm.components import _propagate_roots, connected_components
from seamline.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from seamline.llm.parity_sketch import SimilarityConfig, sketch_documents
from seamline.llm.queries_sql import NEAR_DUPLICATES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_words,
    run_sql_on_tables,
    make_text,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support import assert_rows_equal, frame

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def build_sets_and_edges(rows, similarity):
    shingle_sets = {}
    shingle_size = similarity.shingle_words
    for doc_id, text in rows:
        words = re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWERCASE_TABLE))
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    pairs = combinations([doc_id for doc_id in shingle_sets if shingle_sets[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= similarity.percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    return shingle_sets, edges


def compute_brute_force_groups(rows, similarity):
    shingle_sets, edges = build_sets_and_edges(rows, similarity)
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in find_connected_components(
            shingle_sets, edges
        ).items()
    ]


def make_near_threshold_texts():
    """Generate texts near the similarity threshold: lengths that cross bands, cumulative edits and a shared template."""
    rng = random.Random(3)
    texts = [
        make_text(1, num_words)
        for num_words in (
            1,
            2,
            3,
            4,
            5,
            8,
            9,
            11,
            12,
            20,
            22,
            24,
            29,
            32,
            35,
            60,
            66,
            73,
            82,
        )
    ]
    texts += [
        make_text(10 + n, num_words)
        for n in range(12)
        for num_words in (120 + n, 133 + 2 * n, 165 + 4 * n)
    ]
    for group_index in range(6):
        words = make_words(30 + group_index, rng.randint(40, 300))
        for step in range(15):
            for position in rng.sample(
                range(len(words)), rng.randint(0, 1 + len(words) // 40)
            ):
                words[position] = f"new{step}"
            texts.append(" ".join(words))
    texts += [
        f"{make_text(2, 100)} {make_text(100 + n, rng.randint(0, 22))}"
        for n in range(150)
    ]
    return [*texts, *[make_text(2, 100).upper()] * 20]


@pytest.mark.parametrize(
    ("similarity", "tile"),
    [
        (SimilarityConfig(3, 90), 512),
        (SimilarityConfig(3, 90), 4),
        (SimilarityConfig(), 16),
    ],
)
def test_groups_match_brute_force_for_any_tile_size(monkeypatch, similarity, tile):
    monkeypatch.setattr(jaccard_join, "LARGEST_SIDE", tile)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *make_near_threshold_texts()]
    rows = list(
        zip(random.Random(tile).sample(range(-(10**12), 10**12), len(texts)), texts)
    )
    assert_rows_equal(
        find_near_duplicate_groups(
            make_documents_with_ids(rows).repartition(4), similarity
        ),
        compute_brute_force_groups(rows, similarity),
    )


def test_join_returns_all_similar_pairs_of_distinct_shingle_sets(monkeypatch):
    rows = list(enumerate([None, *make_near_threshold_texts()]))
    shingle_sets, edges = build_sets_and_edges(rows, SimilarityConfig())
    representative_ids = {
        doc_id: list(shingle_sets.values()).index(shingle_sets[doc_id])
        for doc_id in shingle_sets
        if shingle_sets[doc_id]
    }
    representative_edges = [
        (a, b)
        for a, b in edges
        if representative_ids[a] == a and representative_ids[b] == b
    ]
    pairs_df, members_df = find_similar_pairs(make_documents_with_ids(rows))
    assert_rows_equal(
        pairs_df,
        [
            (
                a,
                b,
                len(shingle_sets[a] & shingle_sets[b])
                / len(shingle_sets[a] | shingle_sets[b]),
            )
            for a, b in representative_edges
        ],
    )
    assert_rows_equal(members_df, representative_ids.items())


def test_retains_one_document_per_group():
    long_text = make_text(1, 60_000)
    half_overlap_text = f"{make_text(1, 30_000)} {make_text(2, 30_000)}"
    retained_rows = [
        (1, long_text),
        (3, half_overlap_text),
        (4, None),
        (5, ""),
        (6, " "),
        (7, make_text(3)),
        (None, make_text(4)),
    ]
    duplicate_rows = [
        (2, f"{make_text(5)} {long_text}"),
        (7, make_text(3)),
        (8, make_text(3)),
        (8, make_text(3)),
    ]
    docs = with_conflicting_columns(
        make_documents_with_ids(retained_rows + duplicate_rows)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), retained_rows)


def test_large_near_duplicate_group_is_connected_at_linear_cost_without_skew(
    settings, monkeypatch
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    partition_counts_per_call = []
    original_links = jaccard_join._links

    def record_partition_counts(df, *args):
        partition_counts_per_call.append(
            [
                row["count"]
                for row in df.groupBy(F.spark_partition_id()).count().collect()
            ]
        )
        return original_links(df, *args)

    monkeypatch.setattr(jaccard_join, "_links", record_partition_counts)
    near_duplicates = [f"{make_text(1, 200)} word{n}" for n in range(2000)]
    groups_df = find_near_duplicate_groups(
        make_documents([*near_duplicates, make_text(1, 158)])
    )
    assert_rows_equal(groups_df.groupBy("component_id").count(), [(0, 2000), (2000, 1)])
    assert all(
        sum(counts) <= 2 * 2001 and max(counts) < sum(counts) / 2
        for counts in partition_counts_per_call
    )


def test_shared_footer_is_excluded_from_join_keys():
    docs = make_documents(
        f"{make_text(n, 60)} {make_text(-9999, 60)}" for n in range(1, 600)
    )
    sketches_df = sketch_documents(docs.select("doc_id", "text"), SimilarityConfig())
    join_keys_df = sketches_df.select(
        F.explode(F.concat("rare_keys", "common_keys")).alias("key")
    )
    assert join_keys_df.groupBy("key").count().agg(F.max("count")).first()[0] == 1


def test_connected_components_of_path_and_star_graphs_across_partitions(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    edges = (
        [(n, n + 1) for n in range(400) if n != 250]
        + [(9000, leaf) for leaf in range(1000, 1300)]
        + [(5, 5)]
    )
    components_df = connected_components(frame(edges, "a long, b long").repartition(8))
    assert_rows_equal(
        components_df,
        find_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items(),
    )


def test_hot_root_does_not_skew_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    node_roots_df = spark.range(40_000).select(
        F.col("id").alias("node"), (F.col("id") % 2 * F.col("id")).alias("root")
    )
    propagated_df = _propagate_roots(
        node_roots_df, frame([(0, -7), (1, -7)], "node long, root long")
    )
    assert_rows_equal(
        propagated_df,
        [(node, node if node % 2 and node > 1 else -7) for node in range(40_000)],
    )
    assert (
        propagated_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 10_000
    )


def test_handles_empty_input_and_rejects_low_threshold():
    assert find_near_duplicate_groups(make_documents([])).collect() == []
    with pytest.raises(ValueError, match="percent"):
        SimilarityConfig(percent=40)


def test_query_matches_reference_sql_on_sample_data(spark, sample_data):
    expected = run_sql_on_tables(
        NEAR_DUPLICATES,
        documents=queries.read_table(spark, sample_data, "documents").toArrow(),
    )
    assert_rows_equal(queries.near_duplicates(spark, sample_data), expected)
