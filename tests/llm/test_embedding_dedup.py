"""Test embedding deduplication against a brute-force all-pairs reference. All vectors are synthetic."""

import math

import numpy as np
import pytest

from filinglake.llm import embedding_dedup, queries, queries_sql
from filinglake.llm.collisions import CollisionLSH
from filinglake.llm.embedding_dedup import (
    drop_embedding_duplicates,
    find_embedding_duplicates,
)
from tests.compare import assert_same_rows, run_sql
from tests.llm.made_up import with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def table(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(rng, vectors, cosines):
    """Return random unit vectors with exactly the given cosine similarities to the input vectors."""
    vectors, noise, cosines = (
        normalize_vectors(vectors),
        rng.normal(size=vectors.shape),
        np.reshape(cosines, (-1, 1)),
    )
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def brute_force_clusters(vectors):
    adjacency, roots = normalize_vectors(vectors) @ normalize_vectors(
        vectors
    ).T >= 0.95, np.arange(len(vectors))
    while (
        roots != (next_roots := np.where(adjacency, roots, len(roots)).min(axis=1))
    ).any():
        roots = next_roots
    return [
        (vec_id, adjacency[vec_id].sum() - 1, root, root == vec_id)
        for vec_id, root in enumerate(roots.tolist())
    ]


def test_bit_counters_match_brute_force_window_collision_counts():
    rng = np.random.default_rng(0)
    lsh = CollisionLSH()
    query_vectors = normalize_vectors(rng.normal(size=(300, 4)))
    corpus_vectors = normalize_vectors(rng.normal(size=(193, 4)))
    query_projections, corpus_projections = (
        lsh._project(vectors, lsh.projections, stream=0)
        for vectors in (query_vectors, corpus_vectors)
    )
    counts = (
        np.abs(query_projections[:, None] - corpus_projections) <= lsh.window
    ).sum(axis=2)
    candidate_pairs = np.concatenate(
        [np.column_stack(batch) for batch in lsh.passing(query_vectors, corpus_vectors)]
    )
    assert (
        0 < len(candidate_pairs) < counts.size / 10
        and candidate_pairs.tolist() == np.argwhere(counts >= lsh.needed).tolist()
    )


@pytest.mark.parametrize(
    ("recall", "block_rows"), [(0.998, 4096), (0.998, 200), (0.9, 200)]
)
def test_meets_target_recall_near_threshold_without_false_positives(
    spark, recall, block_rows
):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(2000, 64))
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(
                rng, base_vectors, np.repeat([0.950001, 0.949999], [1500, 500])
            ),
        ]
    )
    result_df = find_embedding_duplicates(
        table(spark, vectors), CollisionLSH(recall=recall), block_rows=block_rows
    )
    duplicates = result_df.filter("NOT kept").collect()
    assert all(
        row.vec_id == row.component_id + 2000 < 3500 and row.n_links == 1
        for row in duplicates
    )
    assert len(duplicates) >= 1500 * recall - 2 * math.sqrt(1500 * (1 - recall))


@pytest.mark.parametrize("session", ["spread", "shuffling"])
def test_dense_and_loose_clusters_duplicates_and_chains_in_small_blocks(
    request, session
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 16)) + 0.5
    vectors[:500] = rotate_vectors(rng, np.tile(vectors[0], (500, 1)), 0.999)
    vectors[500:700] = rotate_vectors(
        rng, np.tile(vectors[0], (200, 1)), rng.uniform(0.9, 1, 200)
    )
    vectors[700:900], vectors[900:910] = vectors[699], 3 * vectors[1000:1010]
    angles = np.arange(20) * 0.3
    vectors[910:930] = np.pad(
        np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 14))
    )
    vectors = rng.permutation(vectors)
    vectors_df = table(request.getfixturevalue(session), vectors)
    result_df = find_embedding_duplicates(
        vectors_df, CollisionLSH(recall=1 - 1e-7), block_rows=200
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_clusters(vectors)


def test_dense_cluster_is_compared_only_with_non_members_in_bounded_blocks(spark):
    assignments_df = spark.range(3050).selectExpr(
        "id", "if(id < 3000, 1, -1) AS crowd", "array(7L) AS cells"
    )
    tile_sizes = [
        row["count"]
        for row in embedding_dedup._assign_tiles(assignments_df, 100)
        .groupBy("low", "high")
        .count()
        .collect()
    ]
    assert len(tile_sizes) == 31 and max(tile_sizes) < 200


def test_edge_case_rows_conflicting_columns_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    parallel_vectors = [
        [1e300, 1e300],
        [1e-320, 1e-320],
        [1.0, 1.0],
        [1.0, 1.0],
        [2.0, 2.0, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors + parallel_vectors + [[-1.0]]),
        (10, [1.0, 1.0]),
        (11, None),
        (None, [1.0, 1.0]),
    ]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    expected = [
        (vec_id, 4, 8, vec_id == 8) if 8 <= vec_id < 13 else (vec_id, 0, vec_id, True)
        for vec_id in range(14)
    ]
    assert (
        sorted(map(tuple, find_embedding_duplicates(vectors_df).collect())) == expected
    )
    deduplicated_df = drop_embedding_duplicates(vectors_df)
    assert deduplicated_df.columns == vectors_df.columns and {
        row.vec_id for row in deduplicated_df.collect()
    } == {*range(9), 13, None}
    assert find_embedding_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        CollisionLSH(projections=2)


def test_query_matches_reference_sql(spark, corpus):
    assert_same_rows(
        queries.embedding_groups(spark, corpus),
        run_sql(queries_sql.EMBEDDING_GROUPS_SQL, corpus),
    )
