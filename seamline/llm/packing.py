"""Best-two-fit bin packing of documents into training sequences, splitting only those longer than a sequence.

Packing depends only on lengths, and the number of distinct lengths is bounded by the sequence capacity. The
whole corpus is therefore planned at once from its length histogram, and each piece is assigned a slot by its
rank among pieces of the same length. No space is wasted at partition boundaries, and if ids are unique the
result does not depend on how the input is partitioned.
"""

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seamline.cluster.lookups import SALTS_PER_TASK
from seamline.cluster.session import get_num_shuffle_partitions
from seamline.llm.bpe import encode
from seamline.llm.frames import INPUT_ROW_COLUMN, nest_columns, stored, unnest_columns
from seamline.llm.merging import TOKEN_ID
from seamline.llm.vocabulary import Vocabulary

# A ranking slice exceeds twice its target size by this many pieces only with a heavily duplicated id, never by chance.
SLICE_MARGIN = 1000

_SLICE_KEYS = ["length", "slice"]
_PART_KEYS = [*_SLICE_KEYS, "part"]


class PackingPattern(NamedTuple):
    """The lengths of the pieces in a sequence, and the number of sequences that use this pattern."""

    lengths: tuple[int, ...]
    sequences: int


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split the result if it has more than ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit). Only a document's first piece can be shorter than ``capacity``. A null
    or empty text produces one piece containing ``end_id``. Each row is treated as a document, even if it is a
    duplicate or its ``doc_id`` is null; other columns are ignored.
    """
    token_bytes = TOKEN_ID.itemsize
    encoded = encode(docs.select("doc_id", "text"), vocabulary, packed=True)
    terminated = encoded.select(
        "doc_id",
        F.concat("ids", F.lit(end_id.to_bytes(token_bytes, "little"))).alias("ids"),
    )
    num_tokens = (F.octet_length("ids") / token_bytes).cast("long")
    end_offsets = F.sequence(
        (num_tokens - 1) % capacity + 1, num_tokens, F.lit(capacity).cast("long")
    )
    start = F.greatest(F.col("end") - capacity, F.lit(0))
    length = F.least("end", F.lit(capacity))
    ids = F.substring(
        "ids", (start * token_bytes + 1).cast("int"), (length * token_bytes).cast("int")
    )
    return terminated.select(
        "doc_id", "ids", F.posexplode(end_offsets).alias("piece", "end")
    ).select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
    )


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0, and their pieces are contiguous. Pieces of equal length are assigned in
    the order of a hash of their ids, so adjacent pieces in a sequence are unrelated. Every row, including
    duplicates, gets its own slot. Other columns are preserved; existing ``sequence_id`` and ``offset`` columns
    are overwritten. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    piece_hash = F.xxhash64("doc_id", "piece")
    row_id = F.monotonically_increasing_id()
    pieces = stored(
        nest_columns(
            pieces, length=F.col("length").cast("long"), draw=piece_hash, row=row_id
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    slots = F.broadcast(
        pieces.sparkSession.createDataFrame(
            _build_slot_table(best_two_fit(histogram, capacity))
        )
    )
    slot_index = F.col("rank") - F.col("first_rank")
    assigned = (
        _rank_within_length(pieces, histogram)
        .join(slots, "length")
        .filter((slot_index >= 0) & (slot_index < F.col("places")))
    )
    position_columns = {
        "sequence_id": F.col("first_sequence")
        + F.floor(slot_index / F.col("per_sequence")),
        "offset": F.col("first_offset")
        + slot_index % F.col("per_sequence") * F.col("length"),
    }
    return unnest_columns(assigned.withColumns(position_columns), *position_columns)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, so a packing plan can identify and verify tokens without shuffling them."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id`` with its ``ids``, plus ``doc_ids`` and ``lengths`` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )


def best_two_fit(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Compute packing patterns from a length histogram using best-two-fit (Friesen and Langston, 1991).

    A sequence is filled greedily with the longest piece that fits. While it has a gap and more than one
    piece, its shortest piece is swapped for the two unpacked pieces that best fill the resulting gap, if they
    improve the fit. The pattern is then repeated while enough pieces remain. This nearly exhausts one of its
    lengths, so the number of patterns is bounded by the capacity and does not grow with the corpus.
    """
    unpacked_counts = np.zeros(capacity + 1, np.int64)
    unpacked_counts[list(histogram)] = list(histogram.values())
    patterns = []
    while unpacked_counts.any():
        lengths = _fill_greedily(unpacked_counts, capacity)
        while len(lengths) > 1 and (gap := capacity - sum(lengths)):
            pair = _find_best_fit_pair(unpacked_counts, gap + lengths[-1])
            if sum(pair) <= lengths[-1]:
                break
            unpacked_counts[lengths.pop()] += 1
            np.subtract.at(unpacked_counts, pair, 1)
            lengths = sorted(lengths + pair, reverse=True)
        repeats = min(
            int(unpacked_counts[length]) // count
            for length, count in Counter(lengths).items()
        )
        np.subtract.at(unpacked_counts, lengths, repeats)
        patterns.append(PackingPattern(tuple(lengths), 1 + repeats))
    return patterns


def _fill_greedily(unpacked_counts: np.ndarray, free_space: int) -> list[int]:
    """Select pieces, longest first, until none fits. Decrements ``unpacked_counts`` in place."""
    lengths: list[int] = []
    while len(candidate_lengths := np.flatnonzero(unpacked_counts[: free_space + 1])):
        length = int(candidate_lengths[-1])
        count = min(int(unpacked_counts[length]), free_space // length)
        lengths += [length] * count
        unpacked_counts[length] -= count
        free_space -= length * count
    return lengths


def _find_best_fit_pair(unpacked_counts: np.ndarray, free_space: int) -> list[int]:
    """Return the two piece lengths with the largest sum that fits in ``free_space``, or an empty list.

    Ties go to the most balanced pair, which saves short pieces for the gaps that only they can fill.
    """
    lengths = np.repeat(
        np.arange(free_space + 1), np.minimum(unpacked_counts[: free_space + 1], 2)
    )
    complement_indices = (
        np.searchsorted(lengths, free_space - lengths, side="right") - 1
    )
    shorter_indices = np.flatnonzero(complement_indices > np.arange(len(lengths)))[::-1]
    if not len(shorter_indices):
        return []
    best_index = shorter_indices[
        np.argmax(
            lengths[shorter_indices] + lengths[complement_indices[shorter_indices]]
        )
    ]
    return [int(lengths[complement_indices[best_index]]), int(lengths[best_index])]


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build a lookup table with the range of ranks assigned to each length in each pattern."""
    columns = (
        "length",
        "first_rank",
        "places",
        "first_sequence",
        "per_sequence",
        "first_offset",
    )
    rows, next_rank, first_sequence = [], Counter(), 0
    for lengths, num_sequences in patterns:
        offset = 0
        for length, count in Counter(lengths).items():
            rows.append(
                (
                    length,
                    next_rank[length],
                    count * num_sequences,
                    first_sequence,
                    count,
                    offset,
                )
            )
            next_rank[length] += count * num_sequences
            offset += count * length
        first_sequence += num_sequences
    return pa.table(
        dict(zip(columns, np.array(rows, np.int64).reshape(-1, len(columns)).T))
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add each piece's ``rank`` by ``draw`` within its length, avoiding a single window partition per length.

    Each length is range-partitioned on the ``draw`` hash into slices, in proportion to its piece count. A slice
    skewed by a duplicated hash is salted into parts using the materialized ``row`` ids. The broadcast DataFrames
    have one row per length, slice or part, so at most the capacity plus a few rows per task.
    """
    spark = pieces.sparkSession
    rows_per_slice = 1 + sum(histogram.values()) // (
        SALTS_PER_TASK * get_num_shuffle_partitions(spark)
    )
    lengths, counts = np.array(list(histogram.items()), np.int64).reshape(-1, 2).T
    slice_counts = spark.createDataFrame(
        pa.table({"length": lengths, "slices": 1 + counts // rows_per_slice})
    )
    slice_id = F.shiftright((F.shiftright("draw", 32) + 2**31) * F.col("slices"), 32)
    sliced = pieces.join(F.broadcast(slice_counts), "length").withColumn(
        "slice", slice_id
    )

    part_counts = sliced.groupBy(*_SLICE_KEYS).agg(
        F.ceil(F.count("*") / (2 * rows_per_slice + SLICE_MARGIN)).alias("parts")
    )
    salted = sliced.join(F.broadcast(stored(part_counts)), _SLICE_KEYS).withColumn(
        "part", F.pmod(F.xxhash64("row"), "parts")
    )

    running_total = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice", "part")
    )
    part_offsets = (
        salted.groupBy(*_PART_KEYS)
        .count()
        .withColumn("before", running_total - F.col("count"))
    )
    part_window = Window.partitionBy(*_PART_KEYS).orderBy(
        "draw", F.col(INPUT_ROW_COLUMN)["doc_id"], F.col(INPUT_ROW_COLUMN)["piece"]
    )
    numbered = salted.withColumn("number", F.row_number().over(part_window))
    return numbered.join(F.broadcast(part_offsets), _PART_KEYS).select(
        INPUT_ROW_COLUMN,
        "length",
        (F.col("before") + F.col("number") - 1).alias("rank"),
    )
