"""Connected components of an edge list, computed by iterative graph contraction."""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.cluster.lookups import lookup_join
from seamline.llm.frames import stored, with_group_representative
from seamline.llm.words import mix_hashes

# Number of Arrow batches a task contracts at once: one million edges at Spark's default batch size.
BATCHES_PER_CONTRACTION = 100


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``component_id`` (smallest reachable ID) of each node in the edges (``a``, ``b``).

    Each task contracts its local components to their roots. Nodes assigned multiple roots produce edges between
    those roots for the next level, until none remain. A high-degree node thus emits one row per task, not per edge.
    Roots are chosen in a new random order at each level, so chains shrink by a constant factor regardless of
    node numbering. Each level is materialized to storage so that it survives executor loss.
    """
    levels = []
    while not levels or not edges_df.isEmpty():
        local_roots_df = edges_df.select("a", "b").mapInArrow(
            partial(_contract_local_components, level=len(levels)),
            "node long, root long",
        )
        level_df = stored(
            local_roots_df.groupBy("node").agg(
                F.sort_array(F.collect_set("root")).alias("roots")
            )
        )
        first_root = F.col("roots")[0]
        levels.append(level_df.select("node", first_root.alias("root")))
        edges_df = level_df.filter(F.size("roots") > 1).select(
            first_root.alias("a"), F.explode("roots").alias("b")
        )

    roots_df = levels.pop()
    for level_df in reversed(levels):
        roots_df = stored(_propagate_roots(level_df, roots_df))
    components_df = with_group_representative(
        roots_df.withColumnRenamed("node", "doc_id"), "root"
    )
    return stored(components_df.select("doc_id", F.col("leader").alias("component_id")))


def _propagate_roots(level: DataFrame, next_level: DataFrame) -> DataFrame:
    """Remap each node's ``root`` to its root in ``next_level``, if any. Skewed roots are salted in the join."""
    joined_df = lookup_join(level, next_level.toDF("root", "last_root"), ["root"])
    return joined_df.select("node", F.coalesce("last_root", "root").alias("root"))


def _contract_local_components(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    while batch_group := list(islice(batches, BATCHES_PER_CONTRACTION)):
        endpoints = np.concatenate(
            [batch[side].to_numpy() for side in "ab" for batch in batch_group]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        order = np.argsort(
            mix_hashes(mix_hashes(nodes.view(np.uint64)) + np.uint64(level))
        )
        left, right = np.argsort(order)[node_indices].reshape(2, -1)
        nodes = nodes[order]
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[_find_component_roots(left, right, len(nodes))],
            }
        )


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Run vectorized union-find: attach each root to its smallest neighbor and compress paths until convergence."""
    roots = np.arange(num_nodes)
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots
