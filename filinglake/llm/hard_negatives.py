"""Mine hard negatives for contrastive training: rows with another label that score just below an anchor's positives.

Finding positives and finding negatives are both top-k queries over a score window, implemented as threshold joins. The
threshold starts near the top of each window, where the index is small and prunes well, and is lowered for windows with
fewer than k results. The final threshold is the window's lower bound, so the result is exact.

Rows are partitioned by label into bounded-size shards, with hot labels spanning many shards. Each anchor is routed only
to shards whose labels and norms could produce a match, and each task emits at most k rows per window.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.llm.arrays import list_offsets
from filinglake.llm.threshold_join import ThresholdJoin
from filinglake.llm.vectors import as_matrix
from filinglake.operators.counts import Counts
from filinglake.operators.joins import join_dimension
from filinglake.operators.ranking import top_k
from filinglake.operators.rows import create_empty_df, union_all
from filinglake.session import materialize

# Each task holds one shard of rows and one block of anchors, each limited to roughly this many vector elements.
SHARD_ELEMENTS = 2**21

# Fraction of each score window searched per pass, from the top. The last pass must cover the whole window.
DEPTHS = (0.125, 0.375, 1)

# Scores of vectors with a larger norm would overflow 64 bits.
MAX_NORM = 2**31 - 1

_MIN_SHARD_ROWS = 1024
_WINDOW_KEY = ["anchor_id", "slot"]
_HITS_SCHEMA = pa.schema(dict.fromkeys([*_WINDOW_KEY, "id", "score"], pa.int64()))
_HITS_DDL = ", ".join(f"{name} bigint" for name in _HITS_SCHEMA.names)


@dataclass(frozen=True)
class Mining:
    """Mining settings: ``positives`` per anchor, and ``negatives`` per positive within a percentage range of its score.

    Each element x is quantized to floor(scale * x), so scores are integers and independent of summation order.
    """

    positives: int = 5
    negatives: int = 3
    lowest_percent: int = 50
    highest_percent: int = 95
    scale: float = 256

    def __post_init__(self):
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.lowest_percent <= self.highest_percent <= 100
        ):
            raise ValueError(
                "at least one positive and negative are needed, and percentages in order from 0 to 100"
            )


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    mining: Mining = Mining(),
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    shard_numbers: int = SHARD_ELEMENTS,
) -> DataFrame:
    """Return (anchor_id, positive_id, negative_id) triplets with the negative's 1-based ``rank`` and both scores.

    An anchor's positives are the top-scoring other rows with its label. Rows rank by descending score, then by
    ascending id. A window with too few matches returns them all; the window for a score below zero is empty unless the
    percentages are equal. Rows are excluded if their id, label or vector is null, an element is null or non-finite, or
    the scaled norm exceeds ``MAX_NORM``. Zero and empty vectors score 0, and shorter vectors are zero-padded. Duplicate
    ids resolve to the greatest row by label and vector. Empty input yields empty output, and other columns are ignored.
    """
    quantized_df = materialize(
        _quantize_vectors(df, is_anchor, key, vector, label, mining.scale)
    )
    shards = _Shards.of(quantized_df, shard_numbers)
    anchors = quantized_df.filter("is_anchor").selectExpr(
        "id AS anchor_id", "label", "codes", "norm"
    )

    score_bound = F.ceil(F.col("norm") * shards.longest * (1 + 1e-9))
    full_window = F.struct(
        F.lit(0).cast("bigint").alias("slot"),
        (-score_bound).alias("floor"),
        score_bound.alias("ceiling"),
    )
    positives_df = shards.fill(
        anchors.withColumn("windows", F.array(full_window)),
        mining.positives,
        same_label=True,
    )
    positives_df = positives_df.selectExpr(
        "anchor_id", "id AS slot", "score AS positive_score"
    )

    one_percent = F.col("positive_score").cast("decimal(20,0)") / 100
    min_score = F.ceil(one_percent * mining.lowest_percent)
    max_score = F.floor(one_percent * mining.highest_percent)
    score_window = F.struct(
        "slot",
        min_score.cast("bigint").alias("floor"),
        max_score.cast("bigint").alias("ceiling"),
    )
    windows_df = (
        positives_df.filter(min_score <= max_score)
        .groupBy("anchor_id")
        .agg(F.collect_list(score_window).alias("windows"))
    )
    negatives_df = shards.fill(
        anchors.join(windows_df, "anchor_id"), mining.negatives, same_label=False
    )
    return negatives_df.join(positives_df, _WINDOW_KEY).selectExpr(
        "anchor_id",
        "slot AS positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


@dataclass(frozen=True)
class _Shards:
    """Vectors ``packed`` into one row per shard. Labels are hashed into ``groups`` buckets, each split into parts."""

    packed: DataFrame
    groups: int
    block_rows: int
    longest: float

    @classmethod
    def of(cls, df: DataFrame, shard_numbers: int) -> "_Shards":
        num_rows, max_dim, max_norm = df.select(
            F.count("*"), F.max(F.size("codes")), F.max("norm")
        ).first()
        block_rows = max(1, shard_numbers // (max_dim or 1))
        rows_per_core = math.ceil(
            num_rows / df.sparkSession.sparkContext.defaultParallelism
        )
        shard_rows = min(block_rows, max(rows_per_core, _MIN_SHARD_ROWS))
        num_buckets = num_rows // shard_rows + 1
        bucketed_df = df.withColumn("group", _label_bucket(num_buckets))
        part_counts_df = bucketed_df.groupBy("group").agg(
            F.ceil(F.count("*") / shard_rows).alias("parts")
        )
        joined_df = join_dimension(
            bucketed_df, part_counts_df, ["group"], "inner", spread_by="id"
        )
        shards = joined_df.withColumn("part", F.expr("pmod(hash(id), parts)")).groupBy(
            "group", "part"
        )
        schema = "group bigint, part bigint, longest double, ids array<bigint>, labels array<string>, matrix binary"
        return cls(
            materialize(shards.applyInArrow(_pack, schema)),
            num_buckets,
            block_rows,
            max_norm or 0,
        )

    def fill(self, anchors: DataFrame, size: int, same_label: bool) -> DataFrame:
        """Return the top ``size`` rows in each of the anchors' ``windows`` as anchor_id, slot, id, score and rank."""
        results = [create_empty_df(anchors.sparkSession, f"{_HITS_DDL}, rank int")]
        for depth in DEPTHS:
            anchors = materialize(anchors, counts := Counts("waiting"))
            if not counts["waiting"]:
                break
            hits_df = self._join(
                anchors,
                math.ceil(counts["waiting"] / self.block_rows),
                depth,
                size,
                same_label,
            )
            filled_windows_df = hits_df.filter(F.col("rank") == size).select(
                *_WINDOW_KEY
            )
            results.append(
                hits_df
                if depth == 1
                else hits_df.join(filled_windows_df, _WINDOW_KEY, "left_semi")
            )
            filled_slots_df = filled_windows_df.groupBy("anchor_id").agg(
                F.collect_list("slot").alias("done")
            )
            pending_windows = F.expr(
                "filter(windows, w -> done IS NULL OR NOT array_contains(done, w.slot))"
            )
            anchors = (
                anchors.join(filled_slots_df, "anchor_id", "left")
                .withColumn("windows", pending_windows)
                .drop("done")
            )
            anchors = anchors.filter(F.size("windows") > 0)
        return union_all(results)

    def _join(
        self,
        anchors: DataFrame,
        num_blocks: int,
        depth: float,
        size: int,
        same_label: bool,
    ) -> DataFrame:
        """Materialize the top hits in each window's upper ``depth`` fraction, using ``num_blocks`` anchor blocks."""

        def narrow_window(window: Column) -> Column:
            floor_offset = (window["ceiling"].cast("double") - window["floor"]) * (
                1 - depth
            )
            return window.withField("floor", window["floor"] + F.floor(floor_offset))

        buckets = (
            _label_bucket(self.groups) if same_label else _explode_range(self.groups)
        )
        queries_df = anchors.withColumn(
            "windows", F.transform("windows", narrow_window)
        ).withColumn("group", buckets)
        min_score = F.array_min("windows.floor")
        routed_queries = queries_df.join(
            self.packed.select("group", "part", "longest"), "group"
        )
        routed_queries = routed_queries.filter(
            F.col("norm") * F.col("longest") * (1 + 1e-9) >= min_score
        )

        # Tiles are compute-heavy for their byte size, so small ones must not be coalesced into a few tasks.
        tile_keys = ["group", "part", "block"]
        shuffle_partitions = int(
            anchors.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        shards, routed_queries = (
            df.withColumn("block", block_expr)
            .repartition(
                min(2 * self.groups * num_blocks, shuffle_partitions), *tile_keys
            )
            .groupBy(*tile_keys)
            for df, block_expr in (
                (self.packed.toDF(*self.packed.columns), _explode_range(num_blocks)),
                (
                    routed_queries.toDF(*routed_queries.columns),
                    F.pmod(F.xxhash64("anchor_id"), F.lit(num_blocks)),
                ),
            )
        )
        hits_df = shards.cogroup(routed_queries).applyInArrow(
            partial(_join_tile, size, same_label), _HITS_DDL
        )
        return materialize(top_k(hits_df, _WINDOW_KEY, [F.desc("score"), "id"], size))


def _quantize_vectors(
    df: DataFrame, is_anchor: Column, key: str, vector: str, label: str, scale: float
) -> DataFrame:
    """Return one row per valid id with its string label, integer ``codes``, their ``norm`` and ``is_anchor``."""

    def quantize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with np.errstate(over="ignore"):
                codes = np.floor(scale * as_matrix(batch["vector"]))
                norms = np.linalg.norm(codes, axis=1)
            is_valid = norms <= MAX_NORM
            code_lists = pa.FixedSizeListArray.from_arrays(
                codes[is_valid].astype(np.int32).ravel(), codes.shape[1]
            )
            valid_batch = (
                batch.drop_columns("vector")
                .filter(is_valid)
                .append_column("codes", code_lists.cast(pa.list_(pa.int32())))
            )
            yield valid_batch.append_column("norm", pa.array(norms[is_valid]))

    typed_df = df.select(
        F.col(key).cast("bigint"),
        F.col(label).cast("string"),
        is_anchor,
        F.col(vector).cast("array<double>"),
    )
    typed_df = typed_df.toDF("id", "label", "is_anchor", "vector").dropna(
        subset=["id", "label", "vector"]
    )
    quantized_df = typed_df.mapInArrow(
        quantize_batches,
        "id bigint, label string, is_anchor boolean, codes array<int>, norm double",
    )
    return (
        quantized_df.groupBy("id")
        .agg(F.expr("max(struct(label, codes, norm, is_anchor)) AS row"))
        .select("id", "row.*")
    )


def _label_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("label"), F.lit(num_buckets))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1)))


def _pack(shard: pa.Table) -> pa.Table:
    codes = as_matrix(shard["codes"])
    buffer = io.BytesIO()
    np.save(buffer, codes.astype(np.min_scalar_type(-int(np.abs(codes).max()) - 1)))
    contents = {"ids": [shard["id"].to_numpy()], "labels": [shard["label"].to_pylist()]}
    metadata = {
        "group": shard["group"][:1],
        "part": shard["part"][:1],
        "longest": [pc.max(shard["norm"]).as_py()],
    }
    return pa.table({**metadata, **contents, "matrix": [buffer.getvalue()]})


def _join_tile(
    size: int, same_label: bool, shard: pa.Table, anchors: pa.Table
) -> pa.Table:
    """Join one shard with one block of anchors and return the top ``size`` rows per score window."""
    hits = [_HITS_SCHEMA.empty_table()]
    if not shard.num_rows or not anchors.num_rows:
        return hits[0]
    ids = shard["ids"][0].values.to_numpy()
    encoded_labels = shard["labels"][0].values.dictionary_encode()
    labels = encoded_labels.indices.to_numpy()
    anchor_ids = anchors["anchor_id"].to_numpy()
    anchor_labels = (
        pc.index_in(anchors["label"], encoded_labels.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    windows = anchors["windows"].combine_chunks()
    offsets = list_offsets(windows)
    slots, min_scores, max_scores = (
        field.to_numpy() for field in windows.flatten().flatten()
    )

    matrix = np.load(io.BytesIO(shard["matrix"][0].as_py()))
    score_bounds = np.minimum.reduceat(min_scores, offsets[:-1]), np.maximum.reduceat(
        max_scores, offsets[:-1]
    )
    for anchor_idx, row_idx, scores in ThresholdJoin(
        matrix, as_matrix(anchors["codes"]), *score_bounds
    ).matches():
        is_eligible = ((labels[row_idx] == anchor_labels[anchor_idx]) == same_label) & (
            ids[row_idx] != anchor_ids[anchor_idx]
        )
        candidates = np.array([anchor_idx, ids[row_idx], scores])[:, is_eligible]
        anchor_idx, candidate_ids, scores = candidates[
            :, np.lexsort((candidates[1], -candidates[2], candidates[0]))
        ]
        for window_pos in range(np.diff(offsets).max()):
            window_idx = np.minimum(offsets[anchor_idx] + window_pos, len(slots) - 1)
            in_window = (
                (window_pos < np.diff(offsets)[anchor_idx])
                & (min_scores[window_idx] <= scores)
                & (scores <= max_scores[window_idx])
            )
            match_idx = np.flatnonzero(in_window)
            top_idx = match_idx[
                np.arange(len(match_idx))
                - np.searchsorted(anchor_idx[match_idx], anchor_idx[match_idx])
                < size
            ]
            columns = [
                anchor_ids[anchor_idx[top_idx]],
                slots[window_idx[top_idx]],
                candidate_ids[top_idx],
                scores[top_idx],
            ]
            hits.append(pa.table(columns, schema=_HITS_SCHEMA))
    return pa.concat_tables(hits).combine_chunks()
