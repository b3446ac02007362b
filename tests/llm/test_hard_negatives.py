"""Test hard negative mining against brute-force scoring of all pairs. All vectors and labels are synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from filinglake.llm.hard_negatives import Mining, mine_hard_negatives
from filinglake.llm.threshold_join import ThresholdJoin
from tests.llm.made_up import with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>, label string"


def brute_force_triples(rows, anchor_step, config=Mining()):
    quantized_rows = [
        (vec_id, [math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    triples = []
    for anchor_id, anchor_vector, anchor_label in (
        row for row in quantized_rows if row[0] % anchor_step == 0
    ):
        ranked = sorted(
            (-sum(a * b for a, b in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, vector, label in quantized_rows
        )
        positives = [
            (-negated_score, vec_id)
            for negated_score, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        for positive_score, positive_id in positives[: config.positives]:
            low, high = (
                config.lowest_percent * positive_score,
                config.highest_percent * positive_score,
            )
            negatives = [
                (vec_id, positive_score, -negated_score)
                for negated_score, vec_id, label in ranked
                if label != anchor_label and low <= -100 * negated_score <= high
            ]
            triples += [
                (anchor_id, positive_id, rank, *negative)
                for rank, negative in enumerate(negatives[: config.negatives], start=1)
            ]
    return sorted(triples)


def collect_hard_negatives(vectors_df, anchor_step, **options):
    return sorted(
        map(
            tuple,
            mine_hard_negatives(
                vectors_df, F.col("vec_id") % anchor_step == 0, **options
            ).collect(),
        )
    )


@pytest.mark.parametrize(
    ("greatest", "density"), [(3, 1), (100, 0.1), (10**5, 1), (10**8, 0.5)]
)
def test_threshold_join_is_exact_at_range_boundaries(greatest, density):
    rng = np.random.default_rng(greatest)
    vectors, queries = (
        rng.integers(-greatest, greatest, (n, 40)) * (rng.random((n, 40)) < density)
        for n in (500, 60)
    )
    scores = queries @ vectors.T
    for low, high in ((-3, -1), (-50, -20), (0, 250)):
        lower_bounds, upper_bounds = np.sort(scores)[:, [low, high]].T
        matches = np.hstack(
            list(ThresholdJoin(vectors, queries, lower_bounds, upper_bounds).matches())
        ).T
        expected_pairs = np.argwhere(
            (lower_bounds[:, None] <= scores) & (scores <= upper_bounds[:, None])
        )
        assert sorted(matches.tolist()) == [
            [query, row, scores[query, row]] for query, row in expected_pairs.tolist()
        ]


def test_high_threshold_skips_most_dimensions_and_prunes_most_pairs():
    vectors = np.random.default_rng(0).normal(size=(2000, 64))
    vectors = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    join = ThresholdJoin(
        vectors, vectors[:50], np.full(50, int(0.75 * 256**2)), np.full(50, 2 * 256**2)
    )
    assert join.cuts.mean() < 32
    assert 50 <= sum(len(pairs) for pairs, _, _ in join.candidates()) < 0.05 * 50 * 2000


@pytest.mark.parametrize(("session", "width"), [("spread", 3), ("shuffling", 40)])
def test_matches_brute_force_with_hot_label_duplicates_and_skewed_norms_in_small_shards(
    request, session, width
):
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(600, width)) * rng.lognormal(-2, 1, (600, 1))
    vectors[::3] = vectors[0]
    labels = np.where(rng.random(600) < 0.4, 0, rng.integers(0, 90, 600))
    rows = [
        (vec_id, vector, f"L{label}")
        for vec_id, (vector, label) in enumerate(zip(vectors.tolist(), labels))
    ]
    vectors = request.getfixturevalue(session).createDataFrame(rows, SCHEMA)
    assert collect_hard_negatives(
        vectors, 5, shard_numbers=70 * width
    ) == brute_force_triples(rows, 5)


def test_worked_example_with_edge_case_rows_and_conflicting_columns(spark):
    valid_rows = [
        (0, [1.0, 0.0], "a"),
        (1, [100.0], "a"),
        (2, [], "a"),
        (3, [-4.0, 1.0], "a"),
    ]
    valid_rows += [
        (vec_id, [float(score), 7.0], "b")
        for vec_id, score in enumerate([96, 95, 50, 50, 50, 49, 0, -3], start=4)
    ]
    invalid_vectors = [None, [math.nan], [70.0, math.inf], [70.0, None], [70.0, 1e300]]
    rows = [
        *valid_rows,
        valid_rows[5],
        *(
            (vec_id, vector, "b")
            for vec_id, vector in enumerate(invalid_vectors, start=20)
        ),
    ]
    rows += [(30, [70.0], None), (None, [70.0], "b"), (50, [1.0], "alone")]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    expected = [
        (0, 1, 1, 5, 100, 95),
        (0, 1, 2, 6, 100, 50),
        (0, 1, 3, 7, 100, 50),
        (0, 2, 1, 10, 0, 0),
    ]
    assert (
        collect_hard_negatives(vectors_df, 50, mining=Mining(scale=1))
        == expected
        == brute_force_triples(valid_rows, 50, Mining(scale=1))
    )


def test_empty_input_and_invalid_config(spark):
    assert collect_hard_negatives(spark.createDataFrame([], SCHEMA), 1) == []
    with pytest.raises(ValueError):
        Mining(lowest_percent=96)
