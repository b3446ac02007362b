"""Near-duplicate detection: MinHash LSH candidates are pruned by a sequential Bayesian test, then verified exactly.

A single cluster or bucket may hold a third of the corpus, so candidate pairs are never materialized:

- Texts with identical shingle sets are first deduplicated into one node.
- In large buckets, caused by a common passage, a node is pruned if it has so many exclusive shingles that no other node
  can reach the similarity threshold.
- Buckets with the same minimum node are merged into one pool, so a text is shuffled once rather than once per band.
  Pools are split into tiles of bounded size. Candidates are pruned and verified within a tile, and only edges that
  merge two components are emitted.
- A pool that fits in one tile needs a single pass. A larger pool replicates its minimum node to every tile, which
  connects a true cluster in linear time, and a second pass compares the nodes that are still in different components.

Every candidate pair is therefore pruned, verified or already connected. Runtime is quadratic only in the number of
texts in a pool that are highly similar but not connected.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.llm.arrays import sizes_to_offsets, buffers, list_offsets, concat_ranges
from filinglake.llm.frames import make_text_udf, sanitize_text
from filinglake.llm.minhash import SKETCH_TYPE, MinHash
from filinglake.operators.components import connected_components
from filinglake.operators.joins import (
    broadcast_if_fits,
    lookup,
    prefilter,
    prevent_broadcast,
)
from filinglake.operators.ranking import first_per_key
from filinglake.session import materialize

# A tile holds at most two blocks of about BLOCK_NODES nodes. A node counts once per NODE_SHINGLES shingles.
BLOCK_NODES, NODE_SHINGLES = 1024, 512

# Buckets with at least this many nodes are flagged as is_crowded.
LARGE_BUCKET_NODES = 64

_POOL_KEY = ["first", "is_crowded"]


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Cluster near duplicates and return one row per doc_id with n_shingles, component_id, kept and n_rows.

    component_id is the minimum doc_id in the connected component, and kept is true for that document.

    Texts that are null or have no words match nothing. Rows that share an id count as one document, using the text with
    the highest hash. Rows with a null id are excluded, empty input gives empty output, and other columns are ignored.
    """
    return _cluster_documents(docs, minhash, block_nodes).drop("version")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one unchanged row per cluster, with its minimum doc_id. Null-id rows cannot be compared and are all kept."""
    clusters = _cluster_documents(docs, minhash, BLOCK_NODES)
    duplicates = materialize(
        clusters.filter("NOT kept OR n_rows > 1").select("doc_id", "version", "kept")
    )
    unique_docs = docs.join(
        broadcast_if_fits(duplicates.select("doc_id")), "doc_id", "anti"
    ).select(*_quoted_column_names(docs))
    repeated_ids = duplicates.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    rows = _with_text_version(docs, F.struct(*_quoted_column_names(docs)).alias("row"))
    rows = rows.join(broadcast_if_fits(repeated_ids), ["doc_id", "version"], "semi")
    return unique_docs.union(
        rows.groupBy("doc_id")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def _cluster_documents(
    docs: DataFrame, minhash: MinHash, block_nodes: int
) -> DataFrame:
    versioned_docs = _with_text_version(docs)
    sketch = make_text_udf(docs.sparkSession, minhash.sketch, SKETCH_TYPE)("text")
    sketches = versioned_docs.select(
        "doc_id", F.struct("version", sketch.alias("sketch")).alias("row")
    )
    deduplicated = sketches.groupBy("doc_id").agg(
        F.max("row").alias("row"), F.count("*").alias("n_rows")
    )
    documents = materialize(
        deduplicated.select("doc_id", "n_rows", "row.version", "row.sketch.*")
    )
    nodes = first_per_key(
        documents.filter("n_shingles > 0").drop("n_rows"), ["digest"], ["doc_id"]
    )
    nodes = materialize(nodes.withColumnRenamed("doc_id", "node"))

    roots = _find_connected_components(
        nodes, versioned_docs.withColumnRenamed("doc_id", "node"), minhash, block_nodes
    )
    digest_roots = nodes.join(roots, "node", "left").select(
        "digest", F.coalesce("root", "node").alias("root")
    )
    component = F.coalesce("root", "doc_id")
    return lookup(documents, digest_roots, ["digest"]).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
        "n_rows",
        "version",
    )


def _find_connected_components(
    nodes: DataFrame, docs: DataFrame, minhash: MinHash, block_nodes: int
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that is connected to a node with a smaller id."""
    pooled = materialize(
        _build_candidate_pools(nodes, minhash).join(nodes.drop("digest"), "node")
    )
    texts = prevent_broadcast(
        prefilter(
            docs.withColumnRenamed("version", "own_version"), pooled.select("node")
        )
    )
    candidates = (
        texts.join(pooled, "node")
        .filter("own_version >= version")
        .dropDuplicates(["node"])
    )
    candidates = materialize(candidates.select("node", "signature", "text", "pools"))

    exclusive_counts = _count_exclusive_shingles(
        candidates.filter(F.array_contains("pools.is_crowded", True)), minhash
    )
    is_prunable = F.col("is_crowded") & (
        100 * F.col("private") > (100 - minhash.percent) * F.col("n_shingles")
    )
    # Cap the load so that even the longest texts share a block and a handful of them cannot create many tiles.
    load = F.least(
        F.ceil(F.col("n_shingles") / NODE_SHINGLES) / block_nodes, F.lit(1 / 8)
    )
    members = (
        pooled.join(exclusive_counts, "node", "left")
        .fillna(0, "private")
        .select("*", F.inline("pools"))
    )
    members = members.filter(~is_prunable).select(
        *_POOL_KEY, "node", load.cast("decimal(20, 10)").alias("load")
    )
    members = materialize(members)
    pools = members.groupBy(*_POOL_KEY).agg(
        F.expr("bigint(ceil(sum(load))) AS blocks"), F.min("node").alias("leader")
    )

    roots = connected_components(
        _find_verified_links(_build_initial_tiles(members, pools), candidates, minhash)
    )
    split_pools = materialize(pools.filter("blocks > 1").select(*_POOL_KEY))
    if split_pools.isEmpty():
        return roots
    unresolved = members.join(broadcast_if_fits(split_pools), _POOL_KEY, "semi")
    return connected_components(
        roots.union(
            _find_verified_links(
                _build_unresolved_tiles(unresolved, roots), candidates, minhash
            )
        )
    )


def _build_candidate_pools(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the ``pools`` of each node that shares an LSH bucket with another, at most one per band."""
    band_keys = nodes.select(
        "node", F.explode(minhash.band_keys(F.col("signature"))).alias("key")
    )
    buckets = (
        band_keys.groupBy("key")
        .agg(F.count("*").alias("size"), F.min("node").alias("first"))
        .filter("size > 1")
    )
    pool = F.struct("first", (F.col("size") >= LARGE_BUCKET_NODES).alias("is_crowded"))
    return (
        lookup(band_keys, buckets, ["key"], "inner")
        .groupBy("node")
        .agg(F.collect_set(pool).alias("pools"))
    )


def _count_exclusive_shingles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Count each node's shingles that occur in no other node. Hash collisions can only lower the count."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = minhash.shingle_hashes(batch["text"])
            shingles, first_idx, counts = np.unique(
                np.concatenate(shingle_sets), return_index=True, return_counts=True
            )
            nodes = np.repeat(
                batch["node"].to_numpy(),
                [len(shingle_set) for shingle_set in shingle_sets],
            )
            yield pa.record_batch(
                {
                    "shingle": shingles.view(np.int64),
                    "node": nodes[first_idx],
                    "users": counts,
                }
            )

    doc_freqs = texts.select("node", "text").mapInArrow(
        count_shingles, "shingle bigint, node bigint, users bigint"
    )
    doc_freqs = doc_freqs.groupBy("shingle").agg(
        F.min("node").alias("node"), F.sum("users").alias("users")
    )
    return (
        doc_freqs.filter("users = 1").groupBy("node").agg(F.count("*").alias("private"))
    )


def _build_initial_tiles(members: DataFrame, pools: DataFrame) -> DataFrame:
    """Create one tile per block of each pool, replicating the pool's leader to every tile."""
    blocks = F.col("blocks")
    tiles = F.when(
        F.col("node") == F.col("leader"), F.sequence(F.lit(0), blocks - 1)
    ).otherwise(F.array(_block_id(blocks)))
    joined = lookup(members, pools, _POOL_KEY, "inner")
    return joined.select(
        *_POOL_KEY,
        F.explode(tiles).alias("tile"),
        "node",
        F.col("node").alias("component")
    )


def _build_unresolved_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Create tiles that cover every pair of nodes in a pool, except pairs within its largest component."""
    members = materialize(
        members.join(roots, "node", "left").withColumn(
            "component", F.coalesce("root", "node")
        )
    )
    component_loads = (
        members.groupBy(*_POOL_KEY, "component")
        .agg(F.sum("load").alias("load"))
        .groupBy(*_POOL_KEY)
    )
    pools = component_loads.agg(
        F.max(F.struct("load", "component"))["component"].alias("largest"),
        F.ceil(F.max("load")).cast("bigint").alias("settled_blocks"),
        F.ceil(F.sum("load") - F.max("load")).cast("bigint").alias("open_blocks"),
    )
    joined = lookup(members, pools.filter("open_blocks > 0"), _POOL_KEY, "inner")

    # Open blocks (outside the largest component) are numbered first. Each block pair with an open block forms a tile.
    is_open = F.col("component") != F.col("largest")
    open_blocks = F.col("open_blocks")
    blocks = open_blocks + F.col("settled_blocks")
    block_id = F.when(is_open, _block_id(open_blocks)).otherwise(
        open_blocks + _block_id(F.col("settled_blocks"))
    )
    other_blocks = F.array_remove(
        F.sequence(F.lit(0), F.when(is_open, blocks).otherwise(open_blocks) - 1),
        block_id,
    )
    tiles = F.transform(
        other_blocks,
        lambda other: F.least(block_id, other) * blocks + F.greatest(block_id, other),
    )
    return joined.select(
        *_POOL_KEY, F.explode(tiles).alias("tile"), "node", "component"
    )


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node", "first"), num_blocks)


def _find_verified_links(
    tiles: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Map each component to the minimum component id reachable through verified edges in its tile."""

    def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _link_tiles(batch["nodes"], minhash)

    nodes = lookup(tiles, prevent_broadcast(candidates), ["node"], "inner")
    tile_nodes = nodes.groupBy(*_POOL_KEY, "tile").agg(
        F.collect_list(F.struct("component", "signature", "text"))
    )
    tile_nodes = tile_nodes.select(tile_nodes[-1].alias("nodes")).filter(
        F.size("nodes") > 1
    )
    return materialize(tile_nodes.mapInArrow(link_batches, "node bigint, root bigint"))


def _link_tiles(tiles: pa.Array, minhash: MinHash) -> pa.RecordBatch:
    """Compare each node with the earlier, not yet connected nodes in its tile and merge the components that match."""
    initial_components, signatures, texts = tiles.flatten().flatten()
    components = initial_components.to_numpy().copy()
    signatures = buffers(signatures)[0].view("<u2").reshape(len(initial_components), -1)
    bands = minhash.band_hashes(signatures)
    shingle_sets = _ShingleSets(minhash.shingle_ids(texts))

    for start, end in pairwise(list_offsets(tiles).tolist()):
        labels = components[start:end]
        for i in range(start + 1, end):
            unlinked = start + np.flatnonzero(components[start:i] != components[i])
            pending = minhash.survivors(
                signatures, i, unlinked[(bands[unlinked] == bands[i]).any(axis=1)]
            )
            limit = 1
            # The top candidate usually matches, in which case the rest of its component needs no verification.
            while len(pending):
                for matched in set(
                    components[
                        shingle_sets.alike(i, pending[:limit], minhash.percent)
                    ].tolist()
                ):
                    min_label, max_label = sorted((matched, components[i]))
                    labels[labels == max_label] = min_label
                pending = pending[limit:][components[pending[limit:]] != components[i]]
                limit = 8 * limit
    return pa.record_batch({"node": initial_components, "root": components}).filter(
        initial_components.to_numpy() != components
    )


class _ShingleSets:
    """Shingle sets of a batch of texts, stored for one-to-many Jaccard comparisons."""

    def __init__(self, sets: list[np.ndarray]):
        self._sets = sets
        self._shingles = np.concatenate(sets)
        self._sizes = np.array([len(shingle_set) for shingle_set in sets])
        self._starts = sizes_to_offsets(self._sizes)
        self._marks = np.zeros(self._shingles.max() + 1, np.int32)

    def alike(
        self, index: int, candidates: np.ndarray, threshold_percent: int
    ) -> np.ndarray:
        sizes = self._sizes[candidates]
        self._marks[self._sets[index]] = 1
        candidate_shingles = self._shingles[
            concat_ranges(self._starts[candidates], sizes)
        ]
        overlap = np.add.reduceat(
            self._marks[candidate_shingles], sizes_to_offsets(sizes)[:-1]
        )
        self._marks[self._sets[index]] = 0
        return candidates[
            100 * overlap >= threshold_percent * (self._sizes[index] + sizes - overlap)
        ]


def _with_text_version(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return rows with a non-null id, with a ``version`` hash that distinguishes texts sharing an id."""
    text = sanitize_text("text")
    df = docs.select(
        F.col("doc_id").cast("bigint"),
        text.alias("text"),
        F.xxhash64(text).alias("version"),
        *extra_cols
    )
    return df.filter(F.col("doc_id").isNotNull())


def _quoted_column_names(df: DataFrame) -> list[str]:
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]
