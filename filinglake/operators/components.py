"""Connected components by alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the path length, and the number of edges never increases.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.operators.joins import lookup
from filinglake.session import materialize

# Maximum number of nodes a task holds for path compression at a time, which bounds its memory use.
MAX_LOCAL_NODES = 500_000


def connected_components(
    edges_df: DataFrame, local_nodes: int = MAX_LOCAL_NODES
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own.

    ``edges_df`` must have two columns of the same type.
    """
    endpoint_cols = edges_df.columns
    parents_df = edges_df.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    ).filter("node != root")
    while True:
        parents_df = parents_df.distinct()
        parents_df = materialize(
            parents_df.mapInArrow(
                lambda batches: _compress_local_paths(batches, local_nodes),
                parents_df.schema,
            )
        )
        if _is_star_forest(parents_df):
            return parents_df
        parents_df = _small_star(_large_star(parents_df))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reattach each node to its parent's smallest parent, if there is one."""
    grandparents_df = edges_df.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return lookup(edges_df, grandparents_df, ["root"]).select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """For each node with multiple parents, attach the node and its other parents to the smallest one."""
    min_parent_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
    child = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return lookup(edges_df, min_parent_df, ["node"]).select(
        child.alias("node"), F.col("least").alias("root")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("hangs", "end")
    )
    return (
        endpoints_df.groupBy("end")
        .agg(F.expr("max(hangs) = 1 AND count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )


def _compress_local_paths(
    batches: Iterator[pa.RecordBatch], local_nodes: int
) -> Iterator[pa.RecordBatch]:
    """Use union-find to replace a partition's edges with direct edges to each local component's smallest node."""
    parent = {}

    def find(node):
        while node in parent:
            parent[node] = parent.get(parent[node], parent[node])
            node = parent[node]
        return node

    def flush(schema):
        nodes = list(parent)
        star_edges = pa.record_batch(
            [nodes, [find(node) for node in nodes]], schema=schema
        )
        parent.clear()
        return star_edges

    for batch in batches:
        for edge in zip(*batch.to_pydict().values()):
            low, high = sorted(map(find, edge))
            if low != high:
                parent[high] = low
            if len(parent) >= local_nodes:
                yield flush(batch.schema)
    if parent:
        yield flush(batch.schema)
