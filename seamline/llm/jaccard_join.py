"""Exact near-duplicate grouping: a pigeonhole similarity join on parity sketches, verified against the texts.

Documents that share a block key (see ``parity_sketch``) go into the candidate bucket of the one with the smallest
id, so every similar pair shares a bucket. Buckets are searched in tiles of bounded size. Each tile is first
prefiltered by Hamming distance, and only the remaining documents are joined to their texts. Rather than all
pairs, a tile returns just enough verified edges to connect its similar documents.

There are two passes. The first assigns each document to at most two tiles, which connects a group of near
duplicates at linear cost regardless of its size. The second compares all documents in a bucket that are still
in different components, so no match is missed.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from seamline.cluster.lookups import lookup_join
from seamline.cluster.session import get_num_shuffle_partitions
from seamline.llm.components import connected_components
from seamline.llm.frames import (
    INPUT_ROW_COLUMN,
    nest_columns,
    stored,
    unnest_columns,
    sanitize_text,
    with_group_representative,
)
from seamline.llm.parity_sketch import BAND_BITS, SimilarityConfig, sketch_documents
from seamline.llm.ragged import Ragged

# Bounds on the number of documents per tile side. A side is smaller if it would otherwise hold too many shingles.
SMALLEST_SIDE, LARGEST_SIDE = 32, 2048
TILE_SHINGLES = 2**18

_BUCKET_KEYS = ["leader", "band"]
_TILE_KEYS = [*_BUCKET_KEYS, "line", "column"]
_EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64(), "jaccard": pa.float64()})


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    Texts are compared in full, regardless of length. Shingle sets are sized and identified by 64-bit shingle
    hashes, and every edge between distinct sets is verified on the actual words. A null, empty or blank text has
    0 shingles and matches nothing. Duplicate rows are preserved; rows that share a ``doc_id`` share their edges.
    A row with a null ``doc_id`` matches nothing and has a null component. Other columns are ignored.
    """
    sketches, members, texts = _generate_candidates(docs, similarity)
    duplicate_edges = _group_identical_sets(sketches, fewest_members=2).toDF("a", "b")
    edges = _links(_assign_random_tiles(members), texts, similarity)
    first_pass = connected_components(
        duplicate_edges.unionByName(edges.select("a", "b"))
    )
    groups = _relabel_components(
        sketches.where("is_own_band").select("doc_id", "n_shingles"), first_pass
    )

    members = _filter_unresolved_buckets(
        stored(_relabel_components(members, first_pass))
    )
    edges = _links(_assign_covering_tiles(members), texts, similarity)
    if edges.isEmpty():
        return groups
    merged = lookup_join(
        stored(groups),
        connected_components(edges).toDF("component_id", "merged_id"),
        ["component_id"],
    )
    return merged.select(
        "doc_id",
        "n_shingles",
        F.coalesce("merged_id", "component_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, preserving all columns.

    Unmatched rows are kept, including those with no words or a null ``doc_id``. Rows with the same
    ``doc_id`` and text are deduplicated.
    """
    is_dropped = F.col("doc_id") != F.col("component_id")
    is_repeated = F.col("count") > 1
    id_counts = (
        find_near_duplicate_groups(docs, similarity)
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicate_ids = stored(id_counts.where(is_dropped | is_repeated))
    nested_docs = nest_columns(docs, doc_id=F.col("doc_id").cast("long"))
    retained = lookup_join(
        nested_docs,
        duplicate_ids.where(is_dropped).select("doc_id"),
        ["doc_id"],
        "left_anti",
        key_counts=duplicate_ids,
    )
    if duplicate_ids.where(is_repeated).isEmpty():
        return unnest_columns(retained)
    row_number = F.row_number().over(
        Window.partitionBy(
            "doc_id", F.sha2(F.col(INPUT_ROW_COLUMN)["text"], 256)
        ).orderBy("doc_id")
    )
    return unnest_columns(
        retained.withColumn("repeat", row_number).where(F.col("repeat") == 1)
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets (``a``, ``b``, ``jaccard``) and the members of each set.

    A set is identified by its smallest id, and ``a`` is the smaller id in a pair. The members are rows of ``doc_id``
    and ``class_id`` for the documents that ``find_near_duplicate_groups`` could match. Prefer that function if you
    only need the groups: its cost is linear in the size of a near-duplicate group, while the number of pairs is not.
    """
    sketches, members, texts = _generate_candidates(docs, similarity)
    edges = _links(_assign_covering_tiles(members), texts, similarity, spanning=False)
    pairs = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "jaccard"
    )
    return pairs.distinct(), _group_identical_sets(sketches)


def _generate_candidates(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all sketches, the members of buckets with multiple distinct sets, and those members' texts."""
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    sketches = stored(sketch_documents(texts, similarity))
    members = _filter_unresolved_buckets(
        stored(
            _build_candidate_buckets(_filter_valid_sketches(sketches)).withColumn(
                "component_id", F.col("doc_id")
            )
        )
    )
    candidate_texts = texts.join(
        members.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    return sketches, members, stored(candidate_texts.distinct())


def _filter_valid_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))


def _group_identical_sets(sketches: DataFrame, fewest_members: int = 1) -> DataFrame:
    """Map each document to ``class_id``, the smallest id with the same shingle set, which represents it in buckets."""
    digests = (
        _filter_valid_sketches(sketches).where("is_own_band").select("doc_id", "digest")
    )
    return with_group_representative(digests, "digest", fewest_members).select(
        "doc_id", F.col("leader").alias("class_id")
    )


def _build_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return one row per bucket and distinct shingle set. Only common keys can cause skew, so only they are salted."""
    key_window = Window.partitionBy("key")
    rare = sketches.select("doc_id", F.explode("rare_keys").alias("key")).withColumns(
        {
            "leader": F.min("doc_id").over(key_window),
            "members": F.count("*").over(key_window),
        }
    )
    common = with_group_representative(
        sketches.select("doc_id", F.explode("common_keys").alias("key")), "key", 2
    )
    band = F.col("key").bitwiseAND(2**BAND_BITS - 1).cast("int").alias("band")
    shared_keys = rare.where(F.col("members") > 1).drop("members").unionByName(common)
    memberships = shared_keys.select("leader", band, "doc_id").distinct()
    return (
        memberships.join(sketches, ["doc_id", "band"])
        .groupBy(*_BUCKET_KEYS, "digest", "n_shingles", "bits")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("digest")
    )


def _relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.drop("component_id").join(components, "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that contain more than one component.

    Adds the bucket's ``size``, its largest component (``main``) and the number of members outside it (``outsiders``).
    """
    largest_component = F.max(F.struct("count", "component_id"))
    bucket_stats = (
        members.groupBy(*_BUCKET_KEYS, "component_id")
        .count()
        .groupBy(*_BUCKET_KEYS)
        .agg(
            F.sum("count").alias("size"),
            largest_component["component_id"].alias("main"),
            (F.sum("count") - largest_component["count"]).alias("outsiders"),
        )
    )
    bucket_stats = stored(bucket_stats.where(F.col("outsiders") > 0))
    bucket_sizes = bucket_stats.withColumnRenamed("size", "count")
    return lookup_join(
        members.drop("size", "main", "outsiders"),
        bucket_stats,
        _BUCKET_KEYS,
        "inner",
        key_counts=bucket_sizes,
    )


def _num_slices(documents: str, side: Column) -> Column:
    """Compute how many slices of about ``side`` rows cover ``documents``, within the band's shingle budget."""
    side_limit = F.greatest(TILE_SHINGLES / F.pow(F.lit(2), "band"), F.lit(2))
    return F.ceil(
        F.col(documents)
        / F.least(
            F.greatest(side, F.lit(SMALLEST_SIDE)), F.lit(LARGEST_SIDE), side_limit
        )
    )


def _slice_id(slices: Column, draw: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(draw)), slices)


def _tile_assignment(
    tile_row: Column, tile_col: Column, is_probe: bool, is_target: bool
) -> Column:
    """Build a struct of tile coordinates and roles. Within a tile, probes are compared with targets."""
    roles = (F.lit(is_probe).alias("is_probe"), F.lit(is_target).alias("is_target"))
    return F.struct(tile_row.alias("line"), tile_col.alias("column"), *roles)


def _assign_random_tiles(members: DataFrame) -> DataFrame:
    """Assign each document to two random slices of its largest bucket, so that the slices overlap."""
    size_window = Window.partitionBy("doc_id").orderBy(F.desc("size"), *_BUCKET_KEYS)
    largest_buckets = members.withColumn("choice", F.rank().over(size_window)).where(
        F.col("choice") == 1
    )
    slices = (
        _slice_id(_num_slices("size", F.lit(SMALLEST_SIDE)), draw) for draw in range(2)
    )
    assignments = F.array_distinct(
        F.array(
            *(_tile_assignment(slice_id, slice_id, True, True) for slice_id in slices)
        )
    )
    return _explode_tile_assignments(largest_buckets, assignments, in_main=F.lit(False))


def _assign_covering_tiles(members: DataFrame) -> DataFrame:
    """Assign documents to tiles that cover every pair in a bucket, except pairs within the main component.

    Larger tiles replicate fewer sketches, so tiles are as large as possible while still giving every task some work.
    """
    side = F.sqrt(
        F.col("outsiders")
        / get_num_shuffle_partitions(members.sparkSession)
        * F.col("size")
    )
    num_rows = _num_slices("outsiders", side)
    num_cols = _num_slices("size", side)
    in_main = F.col("component_id") == F.col("main")
    probe_row = _slice_id(num_rows, 2)
    target_col = _slice_id(num_cols, 3)
    zero = F.lit(0).cast("long")
    as_target = F.transform(
        F.sequence(zero, num_rows - 1),
        lambda tile_row: _tile_assignment(tile_row, target_col, False, True),
    )
    as_probe = F.transform(
        F.sequence(zero, num_cols - 1),
        lambda tile_col: _tile_assignment(probe_row, tile_col, True, False),
    )
    return _explode_tile_assignments(
        members,
        F.when(in_main, as_target).otherwise(F.concat(as_target, as_probe)),
        in_main,
    )


def _explode_tile_assignments(
    members: DataFrame, assignments: Column, in_main: Column
) -> DataFrame:
    member_columns = ("doc_id", "component_id", "n_shingles", "bits")
    return members.select(
        *_BUCKET_KEYS, *member_columns, in_main.alias("in_main"), F.inline(assignments)
    )


def _links(
    tiled_members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    spanning: bool = True,
) -> DataFrame:
    """Prefilter tiles by sketch, verify the remaining candidates, and return edges (``a``, ``b``) between components."""

    def prefilter_tile(tile: pa.Table) -> pa.Table:
        has_candidate = np.zeros(len(tile), bool)
        for probe, candidates in _iter_candidate_matches(
            tile, tile["component_id"].to_numpy(), similarity
        ):
            has_candidate[probe] = has_candidate[candidates] = True
        return tile.filter(has_candidate)

    def verify_tile(tile: pa.Table) -> pa.Table:
        edges = [
            dict(zip(_EDGE_SCHEMA.names, edge))
            for edge in _iter_verified_edges(tile, similarity, spanning)
        ]
        return pa.Table.from_pylist(edges, _EDGE_SCHEMA)

    prefiltered = tiled_members.groupBy(*_TILE_KEYS).applyInArrow(
        prefilter_tile, tiled_members.schema.toNullable()
    )
    return stored(
        prefiltered.join(texts, "doc_id")
        .groupBy(*_TILE_KEYS)
        .applyInArrow(verify_tile, from_arrow_schema(_EDGE_SCHEMA))
    )


def _iter_candidate_matches(
    tile: pa.Table, components: np.ndarray, similarity: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe with the targets in other components that pass the sketch filter, nearest first.

    In each pair the larger id is the probe, unless one document is in the main component, which never probes.
    """
    ids, sizes, in_main = (
        tile[name].to_numpy() for name in ("doc_id", "n_shingles", "in_main")
    )
    probes, targets = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("is_probe", "is_target")
    )
    bits = Ragged.from_arrow(tile["bits"].combine_chunks(), np.uint64).values.reshape(
        len(tile), -1
    )
    for probe in probes:
        candidates = targets[
            ((components != components[probe]) & (in_main | (ids < ids[probe])))[
                targets
            ]
        ]
        if not len(candidates):
            continue
        hamming = np.bitwise_count(bits[candidates] ^ bits[probe]).sum(
            axis=1, dtype=np.int64
        )
        min_differences = np.maximum(hamming, np.abs(sizes[candidates] - sizes[probe]))
        is_close = similarity.allows(min_differences, sizes[candidates] + sizes[probe])
        if is_close.any():
            yield probe, candidates[is_close][np.argsort(min_differences[is_close])]


def _iter_verified_edges(
    tile: pa.Table, similarity: SimilarityConfig, spanning: bool
) -> Iterator[tuple[int, int, float]]:
    """Verify candidate pairs on their shingles. If ``spanning``, skip pairs connected by the tile's earlier edges."""
    components = tile["component_id"].to_numpy().copy()
    get_shingles = cache(
        lambda row: similarity.shingles(tile["text"][row].as_py().encode())
    )
    for probe, candidates in _iter_candidate_matches(tile, components, similarity):
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            overlap = len(get_shingles(probe) & get_shingles(candidate))
            total_size = len(get_shingles(probe)) + len(get_shingles(candidate))
            if not similarity.allows(total_size - 2 * overlap, total_size):
                continue
            yield components[probe], components[candidate], overlap / (
                total_size - overlap
            )
            if spanning:
                components[components == components[probe]] = components[candidate]
                candidates = candidates[components[candidates] != components[probe]]
