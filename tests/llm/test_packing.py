"""Test that packing includes every token exactly once, needs little padding and is independent of partitioning."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seamline.llm import queries
from seamline.llm.merging import TOKEN_ID
from seamline.llm.packing import (
    PackingPattern,
    assemble_sequences,
    best_two_fit,
    tokenize_and_split,
    pack_pieces,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_table_rows,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support import assert_rows_equal, frame, collect_sorted_rows


def expected_pieces(tokenizer, doc_id, text, capacity):
    token_ids = np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], TOKEN_ID
    )
    end_offsets = sorted(range(len(token_ids), 0, -capacity))
    spans = enumerate(zip([0, *end_offsets], end_offsets))
    return [
        (doc_id, piece_index, start, end - start, token_ids[start:end].tobytes())
        for piece_index, (start, end) in spans
    ]


def check_and_get_sequence_lengths(packed_df, capacity):
    """Assert that pieces fit within capacity without overlaps or gaps, and return each sequence's token count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths))) and all(
        num_tokens <= capacity for num_tokens in sequence_lengths.values()
    )
    return list(sequence_lengths.values())


def test_best_two_fit_replaces_shortest_piece_with_better_fitting_pair():
    assert best_two_fit({50: 4, 40: 8, 25: 8, 20: 4}, 100) == [
        PackingPattern((50, 50), 2),
        PackingPattern((40, 40, 20), 4),
        PackingPattern((25, 25, 25, 25), 2),
    ]
    assert best_two_fit({51: 6, 27: 6, 26: 6, 23: 12}, 100) == [
        PackingPattern((51, 26, 23), 6),
        PackingPattern((27, 27, 23, 23), 3),
    ]


@hypothesis_settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_patterns_use_every_piece_once(histogram):
    packed_counts = Counter()
    for lengths, num_sequences in best_two_fit(histogram, 40):
        assert sum(lengths) <= 40
        for length in lengths:
            packed_counts[length] += num_sequences
    assert packed_counts == histogram


def test_splits_and_packs_edge_case_and_duplicate_rows(vocabulary, tokenizer):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, " a" * 15),
        (20, " a" * 16),
        (21, " a" * 31),
        (3, "one"),
        (3, "one"),
    ]
    pieces_df = tokenize_and_split(
        with_conflicting_columns(make_documents_with_ids(rows)),
        vocabulary,
        2,
        capacity=16,
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 16)
    expected = [piece for row in rows for piece in expected_pieces(tokenizer, *row, 16)]
    assert_rows_equal(
        packed_df.select("doc_id", "piece", "start", "length", "ids"), expected
    )
    check_and_get_sequence_lengths(packed_df, 16)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
    assert all(len(row.ids) == 4 * sum(row.lengths) for row in sequences.values())


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, settings):
    pieces_df = spark.range(6000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, 7, id * 37 % 64 + 1) AS length"
    )
    packed_df = pack_pieces(pieces_df, 64)
    baseline_rows = collect_sorted_rows(packed_df)
    check_and_get_sequence_lengths(packed_df, 64)
    settings({"spark.sql.shuffle.partitions": "37"})
    assert (
        collect_sorted_rows(pack_pieces(pieces_df.repartition(5), 64)) == baseline_rows
    )


def test_heavily_duplicated_row_does_not_skew_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    pieces_df = spark.range(60_000).selectExpr(
        "if(id % 2 = 0, NULL, id) AS doc_id", "0 AS piece", "16 AS length"
    )
    packed_df = pack_pieces(pieces_df, 64)
    assert check_and_get_sequence_lengths(packed_df, 64) == [64] * 15_000
    assert (
        packed_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 20_000
    )


def test_handles_empty_input_and_rejects_invalid_lengths(vocabulary):
    assert (
        pack_pieces(tokenize_and_split(make_documents([]), vocabulary, 2)).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            frame(
                [(1, 0, 0), (2, 0, 9), (3, 0, None), (4, 0, 8)],
                "doc_id long, piece int, length int",
            ),
            8,
        )


def test_query_packs_sample_data_near_optimally(spark, sample_data, tokenizer):
    packed_df = queries.packed_documents(spark, sample_data)
    docs = read_table_rows(sample_data, "documents")
    pieces = [
        piece
        for row in docs
        for piece in expected_pieces(tokenizer, row["doc_id"], row["text"], 1024)
    ]
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*piece, zlib.crc32(token_bytes)) for *piece, token_bytes in pieces],
    )
    sequence_lengths = check_and_get_sequence_lengths(packed_df, 1024)
    assert len(sequence_lengths) <= 1.01 * math.ceil(sum(sequence_lengths) / 1024)
