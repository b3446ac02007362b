"""Compression-based toxicity classifier that compares how well two zstandard dictionaries compress each text window.

One dictionary is trained on toxic texts and the other on non-toxic texts. Each window of a text is compressed with both
and flagged if the toxic dictionary saves enough bytes. The savings thresholds, and the fraction of flagged windows that
makes a text toxic, are calibrated on labelled texts held out from dictionary training.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filinglake.llm.arrays import to_list_array, segment_sums
from filinglake.llm.dictionaries import (
    extract_windows,
    train_dictionaries,
    compression_savings,
)
from filinglake.llm.frames import bounded_sample, make_text_udf, sanitize_text
from filinglake.llm.minhash import SKETCH_TYPE, MinHash
from filinglake.operators.ranking import last_per_key
from filinglake.operators.rows import repartition_for_compute
from filinglake.session import materialize

# Texts this similar are near-duplicates, so the words they share do not count as independent evidence.
NEAR_DUPLICATE_MINHASH = MinHash(shingle_words=3, percent=50)

# At least one in every N sampled texts is held out from dictionary training for calibration.
CALIBRATE_EVERY = 4

# Candidate values, in bytes saved, for the weak and strong thresholds that flag a window as toxic.
THRESHOLDS = range(1, 10)


@dataclass(frozen=True)
class ToxicityModel:
    """Holds each dictionary's windows, the thresholds for flagging a window, and the logistic regression weights."""

    ordinary: Sequence[bytes]
    toxic: Sequence[bytes]
    thresholds: Sequence[int] = THRESHOLDS
    weights: Sequence[float] = ()

    def savings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes saved per window by the toxic over the non-toxic dictionary, and each text's offsets."""
        windows, offsets = extract_windows(texts)
        return compression_savings(windows, self.ordinary, self.toxic), offsets

    def window_counts(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text: its total window count, followed by the number flagged at each threshold."""
        bytes_saved, offsets = self.savings(texts)
        flagged_counts = (
            segment_sums((bytes_saved >= threshold).astype(np.int64), offsets)
            for threshold in self.thresholds
        )
        return np.column_stack([np.diff(offsets), *flagged_counts])

    def score(self, texts: pa.Array) -> pa.Array:
        counts = self.window_counts(texts)
        score = _sigmoid((_build_features(counts) * self.weights).sum(axis=1))
        return pa.StructArray.from_arrays(
            [score, *counts.T[:2]], ["score", "n_windows", "n_toxic_windows"]
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 3000,
    sample_bytes: int = 6_000_000,
) -> ToxicityModel:
    """Fit a toxicity model on at most ``sample_size`` full texts per label.

    Up to 75% of each label's sample, capped at ``sample_bytes``, trains its dictionary; the rest is for calibration.
    ``docs`` has doc_id and text; ``labels`` has doc_id and toxic (0 or 1). Null ids and labels are ignored, an id with
    conflicting labels is treated as toxic, and an id with several texts uses the one that sorts last. Duplicate texts
    count once, as does content shared by near-duplicates. With no labels, every score is 0.25; with only one class, all
    texts are assigned to that class.
    """
    labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels_df = bounded_sample(
        materialize(labels.join(docs.select("doc_id"), "doc_id", "semi")),
        "toxic",
        sample_size,
    )
    texts_df = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    texts_df = repartition_for_compute(
        last_per_key(texts_df, ["doc_id"], ["text"]), "text"
    )
    texts_df = materialize(last_per_key(texts_df, ["text"], ["toxic", "doc_id"]))
    sample_df = texts_df.select("doc_id", "text").join(
        F.broadcast(
            _assign_training_split(_group_near_duplicates(texts_df), sample_bytes)
        ),
        "doc_id",
    )

    model = ToxicityModel(
        *train_dictionaries(
            _count_window_frequencies(sample_df.filter("trains")).toArrow()
        )
    )
    counts_udf = make_text_udf(
        docs.sparkSession,
        lambda batch: pa.array(model.window_counts(batch).tolist()),
        "array<long>",
    )
    calibration_col = F.concat(
        counts_udf("text"), F.array(F.col("toxic").cast("int"), "weight")
    )
    rows = sample_df.filter("NOT trains").select(calibration_col).collect()
    calibration_data = np.array(sorted(row[0] for row in rows)).reshape(
        -1, len(THRESHOLDS) + 3
    )
    # Each threshold value is also the column index of its flagged-window count.
    fits = {
        pair: _fit_logistic_regression(
            _build_features(calibration_data[:, [0, *pair]]), *calibration_data.T[-2:]
        )
        for pair in combinations(THRESHOLDS, 2)
    }
    best_thresholds = min(fits, key=fits.get)
    return replace(model, thresholds=best_thresholds, weights=fits[best_thresholds][1])


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    output_col: str = "toxicity",
) -> DataFrame:
    """Add a struct of ``score`` (0 to 1), ``n_windows`` and ``n_toxic_windows`` for each full text, without a shuffle.

    A null or empty text has no windows and scores the same as a text with none flagged. All rows are preserved,
    identical texts get identical scores, and an existing ``output_col`` is overwritten.
    """
    return docs.withColumn(output_col, _build_toxicity_column(docs, model, text_col))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    max_score: float = 0.5,
) -> DataFrame:
    """Return the rows that score below ``max_score``, unchanged."""
    return docs.filter(
        _build_toxicity_column(docs, model, text_col)["score"] < max_score
    )


def _build_toxicity_column(
    docs: DataFrame, model: ToxicityModel, text_col: str
) -> Column:
    return_type = "struct<score: double, n_windows: bigint, n_toxic_windows: bigint>"
    return make_text_udf(docs.sparkSession, model.score, return_type)(text_col)


def _group_near_duplicates(sample_df: DataFrame) -> DataFrame:
    """Return each text's doc_id, label, ``size``, near-duplicate ``group`` and ``weight`` divided by the group size."""
    sketch = make_text_udf(
        sample_df.sparkSession, NEAR_DUPLICATE_MINHASH.sketch, SKETCH_TYPE
    )("text")
    size = F.octet_length("text").alias("size")
    table = sample_df.select(
        "doc_id", "toxic", "weight", size, sketch["signature"].alias("signature")
    ).toArrow()
    table = table.sort_by([("toxic", "ascending"), ("doc_id", "ascending")])
    n_hashes = NEAR_DUPLICATE_MINHASH.bands * NEAR_DUPLICATE_MINHASH.band_rows
    labels = table["toxic"].to_numpy()
    signatures = (
        np.frombuffer(b"".join(table["signature"].to_pylist()), "<u2")
        .reshape(-1, n_hashes)
        .T.copy()
    )
    group_ids = np.arange(len(table), dtype=np.int32)
    for i, label_start in enumerate(np.searchsorted(labels, labels)):
        match_counts = (signatures[:, label_start : i + 1] == signatures[:, [i]]).sum(
            axis=0, dtype=np.uint16
        )
        matched_groups = group_ids[label_start : i + 1][
            match_counts >= NEAR_DUPLICATE_MINHASH.percent / 100 * n_hashes
        ]
        if len(matched_groups) > 1:
            group_ids[np.isin(group_ids, matched_groups)] = matched_groups.min()
    columns = {name: table[name] for name in ("doc_id", "toxic", "size")}
    columns |= {
        "group": group_ids,
        "weight": table["weight"].to_numpy() / np.bincount(group_ids)[group_ids],
    }
    return sample_df.sparkSession.createDataFrame(pa.table(columns))


def _assign_training_split(groups_df: DataFrame, sample_bytes: int) -> DataFrame:
    """Flag dictionary training texts in ``trains`` and reweight the rest to represent all texts with their label.

    Texts are selected round-robin across groups, and each must be under an eighth of ``sample_bytes``, so that neither
    near-duplicates nor one long text can exhaust the budget. ``group_size`` is the number of training texts in a group.
    """
    label_window = Window.partitionBy("toxic")
    hash_order = [F.xxhash64("doc_id"), "doc_id"]
    is_holdout = (
        F.row_number().over(label_window.orderBy(*hash_order)) % CALIBRATE_EVERY == 1
    )
    is_eligible = ~is_holdout & (F.col("size") < sample_bytes / 8)
    rank_in_group = F.row_number().over(
        Window.partitionBy("toxic", "group").orderBy(*hash_order)
    )
    cumulative_bytes = F.sum(F.when(F.col("may_train"), F.col("size"))).over(
        label_window.orderBy("turn", *hash_order)
    )
    calibration_weight = F.sum(F.when(~F.col("trains"), F.col("weight"))).over(
        label_window
    )
    return (
        groups_df.withColumns({"may_train": is_eligible, "turn": rank_in_group})
        .withColumn("trains", F.col("may_train") & (cumulative_bytes <= sample_bytes))
        .withColumn(
            "weight",
            F.col("weight") * F.sum("weight").over(label_window) / calibration_weight,
        )
        .withColumn(
            "group_size",
            F.count_if("trains").over(Window.partitionBy("toxic", "group")),
        )
    )


def _count_window_frequencies(training_df: DataFrame) -> DataFrame:
    """Compute each window's document frequency per label.

    A window found in most texts of a near-duplicate group counts once for that group. Every text is treated as
    containing the empty window.
    """

    def extract_window_lists(texts: pa.Array) -> pa.Array:
        return to_list_array(*extract_windows(texts))

    windows = make_text_udf(
        training_df.sparkSession, extract_window_lists, "array<binary>"
    )("text").cast("array<string>")
    window = F.explode(F.array_union(windows, F.array(F.lit("")))).alias("window")
    occurrences_df = training_df.select("toxic", "group", "group_size", window)
    duplicate_group = F.when(F.col("group_size") > 1, F.col("group")).alias("copies")
    group_counts_df = occurrences_df.groupBy(
        "window", "toxic", "group_size", duplicate_group
    ).count()
    doc_count = F.when(
        (F.col("group_size") > 1) & (2 * F.col("count") > F.col("group_size")), 1
    ).otherwise(F.col("count"))
    non_toxic_count, toxic_count = (
        F.sum(F.when(F.col("toxic") == label, doc_count).otherwise(0))
        for label in (False, True)
    )
    counts_df = group_counts_df.groupBy("window").agg(
        non_toxic_count.alias("ordinary"), toxic_count.alias("toxic")
    )
    return counts_df.withColumn("window", F.col("window").cast("binary"))


def _build_features(counts: np.ndarray) -> np.ndarray:
    n_windows = counts[:, :1]
    n_flagged = counts[:, 1:]
    return np.hstack(
        [
            np.ones(n_windows.shape),
            n_flagged > 0,
            n_flagged > 1,
            np.log1p(100 * n_flagged / np.maximum(n_windows, 1)),
        ]
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weight: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit a logistic regression with Newton's method and return its loss and weights.

    Weak L2 regularisation shrinks the weights towards a prior that scores every text 0.25.
    """
    prior = np.pad([-math.log(3)], (0, features.shape[1] - 1))
    l2_penalty = 0.1 * np.eye(len(prior))
    weights = prior
    for _ in range(60):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weight * (probs - labels)) + l2_penalty @ (
            weights - prior
        )
        step = np.linalg.solve(
            (features.T * sample_weight * probs * (1 - probs)) @ features + l2_penalty,
            gradient,
        )
        weights = weights - step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return float(
        sample_weight @ np.logaddexp(0, (1 - 2 * labels) * (features @ weights))
    ), tuple(weights.tolist())


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
