"""Skew-aware exact deduplication that resolves heavy hitters before the shuffle, using only DataFrame functions.

Texts are compared after collapsing each run of whitespace to one space; null text is treated as empty. A
Misra-Gries summary of all digests finds candidate heavy hitters. These are counted exactly and their canonical
IDs are broadcast, so their duplicates are identified map-side. Only the remaining rows are shuffled by
digest, and none of their groups exceeds ``heavy_share`` of the corpus.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seamline.llm.frames import (
    WHITESPACE_PATTERN,
    INPUT_ROW_COLUMN,
    nest_columns,
    stored,
    unnest_columns,
    sanitize_text,
)

# Digests above this fraction of all rows are heavy hitters. Its inverse bounds the summary and broadcast sizes.
HEAVY_HITTER_FRACTION = 1e-4

# Per-task summaries are merged on a single node, so their number is capped as well.
MAX_SUMMARIES = 2048


def mark_duplicates(
    docs: DataFrame, heavy_share: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Exactly one row per duplicate group is marked as kept: the one with the smallest ``doc_id``, with nulls last
    and ties broken arbitrarily. Texts are compared in full regardless of length, and null and empty texts
    form one group. Other columns are ignored.
    """
    digests_df = _digest_table(docs)
    joined_df = digests_df.join(
        F.broadcast(find_heavy_hitters(digests_df, heavy_share)), "digest", "left"
    )
    heavy_hitter_rows_df = joined_df.filter(_is_heavy_hitter()).withColumns(
        {
            "keep_id": F.col("winner"),
            "group_size": F.col("copies"),
            "kept": F.col("row") == F.col("winning_row"),
        }
    )
    group_window = _digest_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_df = joined_df.filter(~_is_heavy_hitter()).withColumns(
        {
            "keep_id": F.min("doc_id").over(group_window),
            "group_size": F.count("*").over(group_window),
            "kept": F.row_number().over(_digest_window()) == 1,
        }
    )
    return heavy_hitter_rows_df.unionByName(remaining_df).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, heavy_share: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Return the rows that ``mark_duplicates`` keeps, preserving all input columns regardless of name.

    Each task emits at most one row per heavy hitter, even if the canonical ``doc_id`` is itself duplicated.
    """
    heavy_hitters_df = F.broadcast(find_heavy_hitters(_digest_table(docs), heavy_share))
    joined_df = nest_columns(docs, doc_id=F.col("doc_id"), digest=_digest()).join(
        heavy_hitters_df, "digest", "left"
    )
    is_known_duplicate = _is_heavy_hitter() & ~F.col("doc_id").eqNullSafe(
        F.col("winner")
    )
    ranked_df = joined_df.filter(~is_known_duplicate).select(
        INPUT_ROW_COLUMN, F.row_number().over(_digest_window()).alias("place")
    )
    return unnest_columns(ranked_df.filter(F.col("place") == 1))


def find_heavy_hitters(
    digests_df: DataFrame, heavy_share: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Find duplicated digests above ``heavy_share`` of rows, with canonical ID (``winner``) and count (``copies``).

    ``digests_df`` must have ``doc_id``, ``digest`` and a unique ``row`` ID. ``winning_row`` identifies a single row
    to keep, so even a canonical ID that occurs millions of times need not be shuffled to one task.

    ``freqItems`` is Spark's Misra-Gries summary. It has no false negatives but may return false positives,
    which the exact count then removes.
    """
    keyed_df = digests_df.withColumn("key", F.xxhash64("digest"))
    summary_df = (
        keyed_df.select("key").coalesce(MAX_SUMMARIES).freqItems(["key"], heavy_share)
    )
    candidates_df = keyed_df.join(
        F.broadcast(summary_df.select(F.explode("key_freqItems").alias("key"))),
        "key",
        "left_semi",
    )
    canonical_row = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    counts_df = candidates_df.groupBy("digest").agg(
        canonical_row["doc_id"].alias("winner"),
        F.count("*").alias("copies"),
        canonical_row["row"].alias("winning_row"),
    )
    return stored(
        counts_df.filter(F.col("copies") > max(1.0, heavy_share * digests_df.count()))
    )


def _digest() -> Column:
    return F.unhex(
        F.sha2(F.regexp_replace(sanitize_text(), WHITESPACE_PATTERN, " "), 256)
    )


def _digest_table(docs: DataFrame) -> DataFrame:
    """Materialize document digests and row IDs so the IDs stay stable across task retries."""
    return stored(
        docs.select(
            "doc_id",
            _digest().alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        )
    )


def _is_heavy_hitter() -> Column:
    return F.col("copies").isNotNull()


def _digest_window() -> WindowSpec:
    return Window.partitionBy("digest").orderBy(F.asc_nulls_last("doc_id"))
