"""Near-duplicate embeddings: link the vectors whose cosine reaches a threshold, and group what the links connect.

Candidates come from counting collisions on sorted projections, and each is verified by its exact cosine. One window
holds a fixed share of all rows, so counting over a whole table would be quadratic. Random planes therefore cut space
into cells of bounded size, several times over, and a pair is counted in the first cell that it shares. A task passes on
one row per linked vector and never a pair.

Copies are reduced before that. Equal vectors become one with a weight. The members of a crowd, a large group within
half the threshold's angle of one centre, are all linked by the triangle inequality, and so meet only outsiders. A cell
that is still too full is split into blocks, of which a task holds two.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.llm.collisions import CollisionLSH
from filinglake.llm.vectors import as_matrix, compute_pair_dot_products, pad_or_truncate
from filinglake.operators.components import connected_components
from filinglake.operators.counts import Counts
from filinglake.operators.joins import join_dimension, lookup
from filinglake.session import materialize, apply_default_settings

# A cell is meant to hold at most about this many vectors and numbers. A fuller one is split into blocks of that size.
BLOCK_ROWS, BLOCK_NUMBERS = 4096, 2**22

# The number of planes and the centres of crowds are chosen on at most this many vectors. They only affect the cost.
SAMPLE_ROWS = 2048

# A group is treated as a crowd if the sample suggests that it would fill this share of a block.
DENSE_CLUSTER_FRACTION = 0.125

_MAX_HYPERPLANES = 40


def find_embedding_duplicates(
    vectors: DataFrame,
    collisions: CollisionLSH = CollisionLSH(),
    key: str = "vec_id",
    vector: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """One row per id: its ``n_links``, the least id that links lead to as ``component_id``, and whether it is ``kept``.

    Cosines are taken in double precision, and no pair below the threshold is linked. Equal vectors are linked. One that
    is null, empty, zero or holds a null or non-finite number links with nothing, and a shorter one ends in zeros. Rows
    without an id are left out; rows with the same id are one vector, their greatest usable one. No rows give no rows,
    and other columns are ignored.
    """
    apply_default_settings(vectors.sparkSession)
    rows = materialize(_prepare_vectors(vectors, key, vector))
    merged = map(
        F.expr, ["min(id) AS id", "count(*) AS weight", "any_value(vector) AS vector"]
    )
    counts = Counts("rows", width=F.max(F.size("vector")))
    distinct = materialize(
        rows.dropna(subset="vector").groupBy("digest").agg(*merged), counts
    )
    block_rows = min(block_rows, BLOCK_NUMBERS // (counts["width"] or 1) + 1)
    layout = _Layout.fit(distinct, counts["rows"], collisions, block_rows)
    shape = distinct.selectExpr(
        "*", "int(NULL) AS crowd", "CAST(NULL AS array<bigint>) AS cells"
    ).schema
    placed = materialize(distinct.mapInArrow(layout.place, shape))

    def link(tile: pa.Table) -> pa.Table:
        return _link_tile(collisions, tile)

    tiles = _assign_tiles(placed.drop("digest"), block_rows).groupBy(
        "cell", "low", "high"
    )
    linked = tiles.applyInArrow(link, "id bigint, links bigint, root bigint")
    crowds = (
        placed.filter("crowd >= 0")
        .groupBy("crowd")
        .agg(F.sum("weight").alias("size"), F.min("id").alias("root"))
    )
    crowded = placed.join(F.broadcast(crowds), "crowd").selectExpr(
        "id", "size - weight AS links", "root"
    )
    linked = materialize(linked.unionByName(crowded))

    roots = connected_components(linked.select("id", "root")).toDF("id", "root")
    degrees = linked.groupBy("id").agg(F.sum("links").alias("links"))
    groups = placed.join(degrees, "id", "left").join(roots, "id", "left")
    groups = groups.selectExpr(
        "digest",
        "weight - 1 + coalesce(links, 0) AS links",
        "coalesce(root, id) AS root",
    )
    return lookup(rows.drop("vector"), groups, ["digest"]).select(
        F.col("id").alias(key),
        F.expr("coalesce(links, 0) AS n_links"),
        F.expr("coalesce(root, id) AS component_id"),
        F.expr("coalesce(root, id) = id AS kept"),
    )


def drop_embedding_duplicates(
    vectors: DataFrame,
    collisions: CollisionLSH = CollisionLSH(),
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """The rows, unchanged, whose id ``embedding_duplicates`` keeps, and those without an id."""
    dropped = (
        find_embedding_duplicates(vectors, collisions, key, vector)
        .filter("NOT kept")
        .select(key)
    )
    return vectors.join(dropped, vectors[key] == dropped[key], "left_anti")


@dataclass(frozen=True)
class _Layout:
    """Where vectors go: into the cells of so many ``planes``, and into the crowd of a near one of the ``centres``."""

    collisions: CollisionLSH
    planes: int
    centres: np.ndarray

    @classmethod
    def fit(
        cls, distinct: DataFrame, count: int, collisions: CollisionLSH, block_rows: int
    ) -> "_Layout":
        drawn = distinct.filter(
            F.pmod(F.xxhash64("id"), F.lit(count // SAMPLE_ROWS + 1)) == 0
        )
        sample = _l2_normalize(
            as_matrix(
                drawn.orderBy("id")
                .limit(SAMPLE_ROWS)
                .select("vector")
                .toArrow()["vector"]
            )
        )
        cosines = sample @ sample.T
        near = cosines >= collisions.threshold

        # The angles between strangers tell how many will share a cell, also where all vectors lean the same way.
        pairs, edges = np.histogram(cosines[~near], 100, (-1, 1))
        together = 1 - np.arccos(edges[1:]) / math.pi
        strangers = count * pairs / max(near.size, 1)
        fewest = (max(count - 1, 0) // block_rows).bit_length()
        planes = min(
            range(fewest, max(fewest, _MAX_HYPERPLANES) + 1),
            key=lambda planes: collisions.cuttings(planes)
            * max(block_rows, strangers @ together**planes),
        )

        centres = [np.zeros(sample.shape[1])]
        least = max(
            3, DENSE_CLUSTER_FRACTION * block_rows * len(sample) / max(count, 1)
        )
        free = np.ones(len(sample), bool)
        for leader in np.argsort(-near.sum(axis=1), kind="stable"):
            if (
                free[leader]
                and np.count_nonzero(members := near[leader] & free) >= least
            ):
                centres.append(sample[members].sum(axis=0))
                free &= ~members
        return cls(collisions, planes, _l2_normalize(np.array(centres)))

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The margin keeps rounding from letting in a pair that lies a hair below the threshold.
        rim = math.cos(math.acos(self.collisions.threshold) / 2) + 1e-9
        for batch in batches:
            units = _l2_normalize(as_matrix(batch["vector"]))
            nearness = units @ pad_or_truncate(self.centres, units.shape[1]).T
            crowds = np.where(nearness.max(axis=1) > rim, nearness.argmax(axis=1), -1)
            cells = self.collisions.cells(units, self.planes)
            cells = pa.FixedSizeListArray.from_arrays(
                cells.ravel(), cells.shape[1]
            ).cast(pa.list_(pa.int64()))
            yield batch.append_column(
                "crowd", pa.array(crowds, pa.int32())
            ).append_column("cells", cells)


def _prepare_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Each ``id`` with its ``vector``, null unless it is usable, and a 128-bit ``digest`` that equal vectors share."""
    kind = (
        "array<float>"
        if vectors.select(vector).dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    rows = vectors.select(
        F.col(key).cast("bigint").alias("id"), F.col(vector).cast(kind).alias("vector")
    )
    # NaN is greater than all numbers, so it shows as the maximum.
    peak = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    is_usable = (peak > 0) & (peak < math.inf) & ~F.exists("vector", F.isnull)
    greatest = (
        rows.dropna(subset="id")
        .groupBy("id")
        .agg(F.max(F.when(is_usable, F.col("vector"))).alias("vector"))
    )
    alone = F.when(F.isnull("vector"), F.col("id"))
    return greatest.withColumn(
        "digest",
        F.array(*(F.xxhash64(F.lit(half), alone, "vector") for half in range(2))),
    )


def _assign_tiles(placed: DataFrame, block_rows: int) -> DataFrame:
    """Each vector in its ``block`` of each of its cells, once for every pair of blocks, ``low`` and ``high``, it is in.

    The largest crowd of a full cell gets blocks of its own, after the others, which are not paired among themselves.
    """
    members = placed.withColumn("cell", F.explode("cells"))
    full = members.groupBy("cell", "crowd").count().groupBy("cell")
    full = full.agg(
        F.sum("count").alias("size"),
        F.expr("max(struct(if(crowd < 0, 0, count) AS size, crowd)) main"),
    )
    full = full.filter(F.col("size") > block_rows).selectExpr(
        "cell",
        "nullif(main.crowd, -1) AS main_crowd",
        f"ceil((size - main.size) / {block_rows}) AS open_blocks",
        f"ceil(main.size / {block_rows}) AS crowd_blocks",
    )
    sized = join_dimension(members, full, ["cell"], "left", "id").fillna(
        {"open_blocks": 1, "crowd_blocks": 0}
    )
    block = "if(crowd <=> main_crowd, open_blocks + pmod(hash(id), crowd_blocks), pmod(hash(id), open_blocks))"
    partners = "explode(sequence(0, open_blocks - 1 + if(crowd <=> main_crowd, 0, crowd_blocks)))"
    paired = sized.filter("open_blocks > 0").selectExpr(
        *members.columns, f"{block} AS block", f"{partners} AS partner"
    )
    return paired.selectExpr(
        *members.columns,
        "block",
        "least(block, partner) low",
        "greatest(block, partner) high",
    )


def _link_tile(collisions: CollisionLSH, tile: pa.Table) -> pa.Table:
    """For each vector with a link in this tile: the weight of its partners, and the least id that links lead to."""
    tile = tile.sort_by("id")
    ids, weights, crowds, blocks = (
        tile[name].to_numpy() for name in ("id", "weight", "crowd", "block")
    )
    cell, low, high = (tile[name][0].as_py() for name in ("cell", "low", "high"))
    cells = tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    earlier_cuttings = cells[:, cells[0] < cell].T.copy()
    vectors = _rescale_vectors(as_matrix(tile["vector"]))
    norms = np.linalg.norm(vectors, axis=1)
    units = _l2_normalize(vectors)

    queries = np.flatnonzero(blocks == low)
    rows = np.flatnonzero(blocks == high)
    links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for asker, row in collisions.passing(units[queries], units[rows]):
        pairs = np.array([queries[asker], rows[row]])[:, (asker < row) | (low != high)]
        pairs = pairs[
            :, (crowds[pairs[0]] < 0) | (crowds[pairs[0]] != crowds[pairs[1]])
        ]
        for cutting in earlier_cuttings:
            pairs = pairs[:, cutting[pairs[0]] != cutting[pairs[1]]]
        pairs = pairs[
            :,
            compute_pair_dot_products(vectors, vectors, *pairs)
            / norms[pairs].prod(axis=0)
            >= collisions.threshold,
        ]
        np.add.at(links, pairs.ravel(), weights[pairs[::-1]].ravel())
        roots = _merge_components(roots, pairs)
    return pa.table({"id": ids, "links": links, "root": ids[roots]}).filter(links > 0)


def _merge_components(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Each place's least connected place, once these pairs are connected too."""
    while (pairs := roots[pairs][:, roots[pairs[0]] != roots[pairs[1]]]).size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(roots, above := roots[roots]):
            roots = above
    return roots


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Each row times a power of two, which changes no cosine and keeps its squares from overflowing or vanishing."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1. A zero row stays as it is; a scaled other one is at least a half long."""
    vectors = _rescale_vectors(vectors)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 0.5)
