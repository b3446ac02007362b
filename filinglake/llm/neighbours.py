"""Maximum inner product search (MIPS), with one vantage-point tree per norm band in each shard.

The inner product is not a metric, so a tree's vectors are scaled into the unit ball and mapped onto the unit sphere
with one extra coordinate. Euclidean distance to a normalised query then decreases monotonically with the inner product
(Neyshabur and Srebro, 2015). A subtree is pruned if its triangle-inequality bound, multiplied by ``relaxation``,
exceeds the k-th best distance.

Relaxed pruning loses recall when rows are tightly clustered far from the query. Scaling by one large norm would cluster
all other vectors this way, so trees are built per norm band. Rows with similar directions have the same effect, so the
relaxation is first tuned on probe queries.

Each shard is a contiguous range of cones around pivots. A search shuffles each tree once and routes each query only to
the shards that may contain its neighbours.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.llm.arrays import sizes_to_offsets, concat_ranges
from filinglake.llm.cones import ConeIndex, fit_pivots, nearest_pivots
from filinglake.llm.frames import BroadcastModel
from filinglake.llm.vectors import as_matrix, pad_or_truncate
from filinglake.operators.ranking import top_k
from filinglake.session import materialize

# A task holds one shard of up to roughly SHARD_NUMBERS vector elements, and one block of queries.
SHARD_NUMBERS = 2**22
MIN_SHARD_ROWS = 8192
BLOCK_ROWS = 8192
LEAF_ROWS = 256

# Sampling for pivot fitting: one row in SAMPLE_EVERY, capped by row and element count, SAMPLE_PER_PIVOT rows per pivot.
SAMPLE_EVERY = 8
SAMPLE_ROWS = 32_768
SAMPLE_NUMBERS = 2**21
SAMPLE_PER_PIVOT = 32

# Maximum ratio of the largest to the smallest norm in a tree with multiple leaves.
NORM_SPREAD = 1.1

# The default relaxation is the first of RELAXATIONS to reach PROBE_RECALL on PROBES queries, falling back to 1.
RELAXATIONS = (1.5, 1.25, 1.1)
PROBE_RECALL = 0.97
PROBES = 64

_QUERY_BATCH_SIZE = 512
# Exceeds the rounding error of a cosine. Rows within this margin of the k-th best are kept for exact rescoring.
_TOLERANCE = 1e-9
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VectorIndex:
    """A reusable index with one row per tree, tagged with its shard and materialized in the shared directory."""

    trees: DataFrame
    shards: int
    cones: ConeIndex


def build_index(
    vectors: DataFrame,
    key: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int | None = None,
    leaf_rows: int = LEAF_ROWS,
) -> VectorIndex:
    """Index all valid rows. Defaults to one shard per core, subject to the shard size limits.

    Cones are concatenated and split into equal-sized shards. Small cones therefore share a shard, while a large one,
    such as a cone with many duplicates, is distributed across several by id hash.

    Rows with a null id are excluded, as are vectors that are null, empty, zero or contain a null or non-finite value.
    Duplicate ids resolve to the maximum vector. Shorter vectors are zero-padded, and other columns are ignored.
    """
    spark = vectors.sparkSession
    valid_df = _filter_valid_vectors(vectors, key, vector_col)
    count, dim = valid_df.select(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    rows_per_core = max(
        math.ceil(count / spark.sparkContext.defaultParallelism), MIN_SHARD_ROWS
    )
    shard_rows = shard_rows or min(rows_per_core, math.ceil(SHARD_NUMBERS / dim))

    sample_ids, sample = _sample_vectors(valid_df, count, dim)
    pivots = fit_pivots(sample, math.ceil(len(sample) / SAMPLE_PER_PIVOT))
    broadcast_pivots = BroadcastModel(spark, pivots)

    @F.arrow_udf("struct<cone: bigint, angle: double, norm: double>")
    def assign_cone(embeddings: pa.Array) -> pa.Array:
        matrix = as_matrix(embeddings)
        columns = [
            *nearest_pivots(matrix, broadcast_pivots.value),
            np.linalg.norm(matrix, axis=1),
        ]
        return pa.StructArray.from_arrays(columns, ["cone", "angle", "norm"])

    cone_sizes = dict(
        valid_df.select(assign_cone("vector")["cone"].alias("cone"))
        .groupBy("cone")
        .count()
        .collect()
    )
    offsets = sizes_to_offsets([cone_sizes.get(cone, 1) for cone in range(len(pivots))])
    start, end = (
        F.get(F.lit(offsets), (F.col("place.cone") + step).cast("int"))
        for step in (0, 1)
    )
    shard = F.floor((start + F.pmod(F.xxhash64("id"), end - start)) / shard_rows)
    num_shards = math.ceil(offsets[-1] / shard_rows)
    sharded_df = (
        _deduplicate_by_id(valid_df)
        .withColumn("place", assign_cone("vector"))
        .withColumn("shard", shard)
    )
    trees = materialize(
        _build_trees(_repartition_by_shard(sharded_df, num_shards), leaf_rows)
    )
    return VectorIndex(
        trees.drop("places"),
        num_shards,
        ConeIndex(sample_ids, sample, *_compute_cone_bounds(trees, pivots)),
    )


def route_queries(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    key: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each valid query's id and vector once per ``shard`` that may contain one of its k nearest neighbours."""
    cones = BroadcastModel(queries.sparkSession, index.cones)

    @F.arrow_udf("array<bigint>")
    def find_candidate_shards(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        chunks = (
            np.array_split(values, len(ids) // PROBES + 1)
            for values in (ids.to_numpy(), as_matrix(vectors))
        )
        shard_lists = [
            shards
            for chunk in zip(*chunks)
            for shards in cones.value.shards_in_reach(*chunk, k)
        ]
        return pa.array(shard_lists, pa.list_(pa.int64()))

    # Mark the UDF nondeterministic so that Spark does not evaluate it a second time to filter out empty arrays.
    shards = find_candidate_shards.asNondeterministic()("id", "vector")
    return _deduplicate_by_id(
        _filter_valid_vectors(queries, key, vector_col)
    ).withColumn("shard", F.explode(shards))


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    relaxation: float | None = None,
    key: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's k nearest neighbours, excluding its own id, as query_id, rank (1-based), vec_id and score.

    A ``relaxation`` of 1 is exact; higher values prune more of each tree. The score is always the exact inner product
    in double precision, and ties go to the smaller id. Queries are cleaned as in ``build_index``, and their other
    columns are ignored. They are streamed through each shard in blocks and never broadcast, so their number is not
    limited. The result is empty if there are no queries or indexed rows.

    By default the relaxation is tuned per shard and block: it starts at 1.5 and is lowered towards 1 until a sample of
    the block's queries reaches ``PROBE_RECALL`` against an exact search of the shard. An explicit value is used as is.
    """
    if k < 1 or (relaxation is not None and relaxation < 1):
        raise ValueError("k and relaxation must be at least 1")

    def search_block(
        shard: Sequence[_Tree], block: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        factor = relaxation or _tune_relaxation(shard, block, k)
        for batch in _slice_batch(block, _QUERY_BATCH_SIZE):
            yield pa.record_batch(
                _search_shard(shard, batch, k, factor), schema=_RESULT_SCHEMA
            )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in groupby(
            _split_batches_by_shard(batches), itemgetter(0)
        ):
            shard = []
            for _, batch in shard_batches:
                # Tree rows have a null id, so they sort before the queries.
                num_trees = batch["id"].null_count
                shard += [_Tree.from_row(batch, row) for row in range(num_trees)]
                for block in (
                    _slice_batch(
                        batch.select(["id", "vector"]).slice(num_trees), block_rows
                    )
                    if shard
                    else ()
                ):
                    yield from search_block(shard, block)

    combined_df = index.trees.unionByName(
        route_queries(index, queries, k, key, vector_col), allowMissingColumns=True
    )
    sorted_df = _repartition_by_shard(combined_df, index.shards).sortWithinPartitions(
        "shard", F.asc_nulls_first("id")
    )
    matches = sorted_df.mapInArrow(
        search_shards, "query_id bigint, vec_id bigint, score double"
    )
    return top_k(matches, ["query_id"], [F.desc("score"), "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


def recall(approx: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours retrieved, or 1 if there are none. Useful for tuning the relaxation."""
    join_keys = ["query_id", "vec_id"]
    hits = (
        exact.select(*join_keys)
        .join(approx.select(*join_keys, F.lit(1.0).alias("hit")), join_keys, "left")
        .fillna({"hit": 0.0})
    )
    return hits.select(F.coalesce(F.avg("hit"), F.lit(1.0))).first()[0]


def _filter_valid_vectors(df: DataFrame, key: str, vector_col: str) -> DataFrame:
    df = df.select(
        F.col(key).cast("bigint").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    return df.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return df.groupBy("id").agg(F.max("vector").alias("vector"))


def _sample_vectors(
    df: DataFrame, count: int, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and vectors of a bounded sample of the rows to be indexed, selected by id hash."""
    size = math.ceil(min(count / SAMPLE_EVERY, SAMPLE_ROWS, SAMPLE_NUMBERS / dim))
    unit_hash = F.shiftrightunsigned(F.xxhash64("id"), 1) / 2.0**63
    sample = (
        _deduplicate_by_id(df.filter(unit_hash * count < 1.2 * size))
        .orderBy(unit_hash, "id")
        .limit(size)
        .toArrow()
    )
    return sample["id"].to_numpy(), as_matrix(sample["vector"])


def _repartition_by_shard(df: DataFrame, num_shards: int) -> DataFrame:
    # Shards are far more expensive to process than their byte size suggests, so each gets its own task.
    return df.repartitionById(max(num_shards, 2), F.col("shard").cast("int"))


def _build_trees(df: DataFrame, leaf_rows: int) -> DataFrame:
    """Return one row per tree, with the cone assignments of its vectors in ``places``."""

    def build_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_batches in groupby(
            _split_batches_by_shard(batches), itemgetter(0)
        ):
            shard = pa.concat_batches([batch for _, batch in shard_batches])
            ids = shard["id"].to_numpy()
            matrix = as_matrix(shard["vector"])
            for band in _norm_bands(ids, matrix, leaf_rows):
                tree = vars(_Tree.build(ids[band], matrix[band], leaf_rows))
                assignments = pa.ListArray.from_arrays(
                    [0, len(band)], shard["place"].take(band)
                )
                arrays = {name: [values.ravel()] for name, values in tree.items()}
                yield pa.record_batch(
                    {"shard": [shard_id], **arrays, "places": assignments}
                )

    schema = """shard bigint, ids array<bigint>, vectors array<double>, vantages array<bigint>, radii array<double>,
        copy_numbers array<bigint>, places array<struct<cone: bigint, angle: double, norm: double>>"""
    return df.sortWithinPartitions("shard").mapInArrow(build_partition, schema)


def _compute_cone_bounds(trees: DataFrame, pivots: np.ndarray) -> list[np.ndarray]:
    """Return each cone's pivot, maximum angle, norm range and shard range, based on the rows actually indexed."""
    aggregates = (
        F.max("angle"),
        F.min("norm"),
        F.max("norm"),
        F.min("shard"),
        F.max("shard"),
    )
    cones = (
        trees.select("shard", F.inline("places"))
        .groupBy("cone")
        .agg(*aggregates)
        .toArrow()
    )
    cone_ids, *bounds = (column.to_numpy() for column in cones.columns)
    return [pivots[cone_ids], *bounds]


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches at shard boundaries. The input must be sorted by shard."""
    for batch in batches:
        shards, starts = np.unique(batch["shard"].to_numpy(), return_index=True)
        yield from zip(
            shards.tolist(),
            (batch[start:end] for start, end in pairwise([*starts, batch.num_rows])),
        )


def _slice_batch(batch: pa.RecordBatch, max_rows: int) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, max_rows) for start in range(0, batch.num_rows, max_rows)
    )


def _norm_bands(
    ids: np.ndarray, vectors: np.ndarray, leaf_rows: int
) -> Iterator[np.ndarray]:
    """Yield each tree's row indices. Leaves are scanned in full, so small bands are filled with lower-norm vectors."""
    norms = np.linalg.norm(vectors, axis=1)
    remaining = np.lexsort((ids, -norms))
    while len(remaining):
        size = max(
            np.count_nonzero(norms[remaining] * NORM_SPREAD >= norms[remaining[0]]),
            leaf_rows,
        )
        yield remaining[:size]
        remaining = remaining[size:]


def _tune_relaxation(shard: Sequence["_Tree"], block: pa.RecordBatch, k: int) -> float:
    """Return the largest relaxation that reaches ``PROBE_RECALL`` on queries sampled evenly from the block."""
    probes = block.take(
        np.argsort(block["id"].to_numpy())[:: max(1, block.num_rows // PROBES)]
    )

    def find_pairs(relaxation: float) -> set[tuple[int, int]]:
        return set(
            zip(
                *(
                    ids.tolist()
                    for ids in _search_shard(shard, probes, k, relaxation)[:2]
                )
            )
        )

    exact = find_pairs(1)
    return next(
        (
            factor
            for factor in RELAXATIONS
            if len(find_pairs(factor) & exact) >= PROBE_RECALL * len(exact)
        ),
        1,
    )


def _search_shard(
    shard: Sequence["_Tree"], queries: pa.RecordBatch, k: int, relaxation: float
) -> list[np.ndarray]:
    """Return the query id, row id and exact score of each query's top k rows across all trees in a shard."""
    ids = queries["id"].to_numpy()
    matrix = as_matrix(queries["vector"])
    results = (tree.search(ids, matrix, k, relaxation) for tree in shard)
    return _top_k(*map(np.concatenate, zip(*results)), k)


def _top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> list[np.ndarray]:
    top_idx = np.lexsort((ids, -scores, query_ids))[
        concat_ranges(0, np.unique(query_ids, return_counts=True)[1]) < k
    ]
    return [query_ids[top_idx], ids[top_idx], scores[top_idx]]


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


@dataclass(frozen=True)
class _Tree:
    """An array-backed complete binary tree. Node n splits its row range evenly between children 2n + 1 and 2n + 2.

    Rows in the first half are within ``radii[n]`` of row ``vantages[n]``; rows in the second are at least that far.
    ``copy_numbers`` holds, for each row, the number of duplicate vectors with a smaller id, which all rank ahead of it.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray
    copy_numbers: np.ndarray

    @classmethod
    def from_row(cls, batch: pa.RecordBatch, row: int) -> "_Tree":
        return cls(*(batch[field.name][row].values.to_numpy() for field in fields(cls)))

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int) -> "_Tree":
        norms = np.linalg.norm(vectors, axis=1)
        points = np.column_stack(
            [vectors / norms.max(), np.sqrt(1 - (norms / norms.max()) ** 2)]
        )
        num_internal_nodes = (
            2 ** max(0, math.ceil(math.log2(len(ids) / max(leaf_rows, 2)))) - 1
        )
        vantages = np.zeros(num_internal_nodes, np.int64)
        radii = np.zeros(num_internal_nodes)
        order, spans = np.argsort(ids), [(0, len(ids))]
        for node in range(num_internal_nodes):
            start, end = spans[node]
            middle = (start + end) // 2
            # Use the row furthest from the parent's vantage point: boundary points give the widest distance spread.
            vantages[node] = order[end - 1]
            distances = _cosine_to_distance(
                points[order[start:end]] @ points[vantages[node]]
            )
            by_distance = np.argsort(distances, kind="stable")
            order[start:end], radii[node] = (
                order[start:end][by_distance],
                distances[by_distance[middle - start]],
            )
            spans += [(start, middle), (middle, end)]
        row_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
        _, group_ids, group_sizes = np.unique(
            row_bytes, return_inverse=True, return_counts=True
        )
        duplicate_ranks = concat_ranges(0, group_sizes)[
            np.argsort(np.lexsort((ids, group_ids)))
        ]
        return cls(
            ids[order],
            vectors[order],
            np.argsort(order)[vantages],
            radii,
            duplicate_ranks[order],
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float
    ) -> list[np.ndarray]:
        """Return the query id, row id and exact score of each query's top k rows."""
        vectors = self.vectors.reshape(len(self.ids), -1)
        dim = vectors.shape[1]
        scale = (
            np.linalg.norm(queries, axis=1, keepdims=True)
            * np.linalg.norm(vectors, axis=1).max()
        )
        queries = pad_or_truncate(queries, dim)
        query_idx, row_idx = self._candidates(
            query_ids, queries / scale, vectors, k, relaxation
        )

        # Sum in a fixed order so that equal vectors get equal scores, which matrix multiplication does not guarantee.
        scores = np.zeros(len(row_idx))
        for axis in range(dim):
            scores += queries[query_idx, axis] * vectors[row_idx, axis]
        return _top_k(query_ids[query_idx], self.ids[row_idx], scores, k)

    def _candidates(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        vectors: np.ndarray,
        k: int,
        relaxation: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the tree for all queries at once, scanning each query's own leaf and then all unpruned leaves."""
        top_cosines = np.full((len(queries), k), -np.inf)
        first_leaf = np.full(len(queries), -1)
        candidates = []

        def scan_leaf(node: int, start: int, end: int, query_idx: np.ndarray) -> None:
            query_idx = query_idx[first_leaf[query_idx] != node]
            first_leaf[query_idx[first_leaf[query_idx] < 0]] = node
            cosines = queries[query_idx] @ vectors[start:end].T
            cosines[
                (query_ids[query_idx, None] == self.ids[start:end])
                | (self.copy_numbers[start:end] > k)
            ] = -np.inf
            top_cosines[query_idx] = np.partition(
                np.hstack([top_cosines[query_idx], cosines]), -k
            )[:, -k:]
            hits = np.nonzero(cosines > top_cosines[query_idx, :1] - _TOLERANCE)
            candidates.append((query_idx[hits[0]], start + hits[1], cosines[hits]))

        def traverse(
            node: int, start: int, end: int, query_idx: np.ndarray, backtrack: bool
        ) -> None:
            if node >= len(self.radii):
                return scan_leaf(node, start, end, query_idx)
            margin = (
                _cosine_to_distance(queries[query_idx] @ vectors[self.vantages[node]])
                - self.radii[node]
            )
            middle = (start + end) // 2
            for child, span, contains_query in (
                (1, (start, middle), margin <= 0),
                (2, (middle, end), margin > 0),
            ):
                in_range = np.abs(margin) * relaxation <= _cosine_to_distance(
                    top_cosines[query_idx, 0] - _TOLERANCE
                ) + math.sqrt(_TOLERANCE)
                if len(
                    active_idx := query_idx[contains_query | (backtrack & in_range)]
                ):
                    traverse(2 * node + child, *span, active_idx, backtrack)

        for backtrack in (False, True):
            traverse(0, 0, len(vectors), np.arange(len(queries)), backtrack)
        query_idx, row_idx, cosines = map(np.concatenate, zip(*candidates))
        keep_mask = cosines > top_cosines[query_idx, 0] - _TOLERANCE
        return query_idx[keep_mask], row_idx[keep_mask]
