"""Stable, balanced sharding with Maglev consistent hashing (Eisenbud et al., 2016).

A row's key hashes to a slot, which a lookup table maps to a shard. The table depends only on the shard names, so
a row keeps its shard as the corpus grows, and adding or removing a shard moves few rows between the others.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from seamline.llm.frames import INPUT_ROW_COLUMN, nest_columns, unnest_columns

# Maximum table size, which bounds the broadcast. 100 slots per shard keep the shards balanced to within 1%.
MAX_SLOTS = 2**21


@dataclass(frozen=True)
class ShardTable:
    """Lookup table that maps each slot to a shard."""

    owners: tuple[str, ...]

    @classmethod
    def fill(cls, shards: Iterable[str], num_slots: int = 65_537) -> "ShardTable":
        """Populate the table round-robin, assigning each shard the next free slot in its permutation.

        Slot counts per shard differ by at most one. ``num_slots`` must be prime, so that any step size visits
        every slot, and must stay the same when shards are added or removed.
        """
        names = sorted(set(shards))
        if not 0 < len(names) <= num_slots <= MAX_SLOTS:
            raise ValueError(
                f"There must be a shard, a slot for each shard and at most {MAX_SLOTS} slots"
            )
        if num_slots < 2 or any(
            num_slots % divisor == 0 for divisor in range(2, math.isqrt(num_slots) + 1)
        ):
            raise ValueError(
                f"The number of slots must be prime, which {num_slots} is not"
            )
        permutations = [slot_permutation(name, num_slots) for name in names]
        owners: list[str | None] = [None] * num_slots
        for i in range(num_slots):
            shard_index = i % len(names)
            owners[
                next(slot for slot in permutations[shard_index] if owners[slot] is None)
            ] = names[shard_index]
        return cls(tuple(owners))

    def share_moved(self, other: "ShardTable") -> float:
        """Return the expected fraction of rows reassigned when switching to another table of the same size."""
        return sum(
            old != new for old, new in zip(self.owners, other.owners, strict=True)
        ) / len(self.owners)


def generate_shard_names(num_shards: int) -> list[str]:
    """Generate shard names that stay the same when the number of shards changes."""
    return [f"shard-{i:05d}" for i in range(num_shards)]


def slot_permutation(shard: str, size: int) -> Iterator[int]:
    """Return a shard's permutation of ``size`` slots, using a start and step hashed from its name."""
    start = xxh64_intdigest(shard.encode(), 1) % size
    step = xxh64_intdigest(shard.encode(), 2) % (size - 1) + 1
    return ((start + i * step) % size for i in range(size))


def assign_shards(
    docs: DataFrame, table: ShardTable, key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``slot`` and ``shard`` with a single broadcast join, avoiding a shuffle.

    All rows are preserved regardless of their text. Rows with equal keys, including duplicates, share a shard.
    Null is a valid key, and integer width does not affect the result. Existing ``slot`` and ``shard`` columns
    are replaced.
    """
    slots = pa.table(
        {
            "slot": pa.array(range(len(table.owners)), pa.int32()),
            "shard": list(table.owners),
        }
    )
    hashed = nest_columns(
        docs, slot=F.pmod(_key_hash(key), F.lit(len(table.owners))).cast("int")
    )
    lookup = F.broadcast(docs.sparkSession.createDataFrame(slots))
    return unnest_columns(
        hashed.join(lookup, "slot").select(INPUT_ROW_COLUMN, "slot", "shard"),
        "slot",
        "shard",
    )


def write_shards(
    docs: DataFrame,
    table: ShardTable,
    output_dir: str,
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Write the output of ``assign_shards`` as Parquet under ``output_dir/shard=NAME``, and read it back.

    Rows are sorted by key hash, giving a pseudorandom order within each file. A large shard is split across
    several tasks and files. An empty shard has no partition directory. ``output_dir`` must not already exist.
    """
    sharded = assign_shards(docs, table, key)
    sorted_docs = sharded.hint("rebalance", "shard").sortWithinPartitions(
        "shard", _key_hash(key)
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)
    return docs.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def build_shard_manifest(sharded: DataFrame) -> DataFrame:
    """Return the ``documents`` count, total ``text_bytes`` and an order-independent ``checksum`` per ``shard``."""
    return sharded.groupBy("shard").agg(
        F.count("*").alias("documents"),
        F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("text_bytes"),
        F.sum(F.xxhash64("doc_id", "text").cast("decimal(38, 0)")).alias("checksum"),
    )


def _key_hash(key: Sequence[str]) -> Column:
    return F.xxhash64(*(F.col(name).cast("string") for name in key))
