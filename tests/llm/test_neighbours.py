import math

import duckdb
import numpy as np
import pytest

from filinglake.llm import queries, queries_sql
from filinglake.llm.neighbours import build_index, recall, search, route_queries
from tests.llm.made_up import get_executed_plan, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def table(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)


def brute_force_neighbours(vectors, step, k):
    neighbours = []
    for query_id in range(0, len(vectors), step):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores.tolist())
            if vec_id != query_id
        )[:k]
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, start=1)
        ]
    return neighbours


@pytest.mark.parametrize("width", [2, 5, 48])
def test_unrelaxed_search_is_exact_with_many_duplicate_vectors(spread, width):
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(900, width)) * rng.uniform(0.2, 3, (900, 1))
    vectors[::3] = vectors[0]
    vectors_df = table(spread, vectors)
    index = build_index(vectors_df, shard_rows=300, leaf_rows=8)
    result_df = search(
        index, vectors_df.filter("vec_id % 10 = 0"), k=7, relaxation=1, block_rows=40
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_neighbours(
        vectors, 10, 7
    )
    assert "Broadcast" not in get_executed_plan(
        result_df
    ) and "Cartesian" not in get_executed_plan(result_df)


@pytest.mark.parametrize("longest", [1, 1.5])
def test_routing_prunes_distant_shards_without_losing_recall(spark, longest):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(12, 32))[rng.integers(12, size=4000)] + rng.normal(
        scale=0.1, size=(4000, 32)
    )
    vectors *= rng.uniform(1, longest, (4000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    vectors_df = table(spark, vectors)
    index = build_index(vectors_df, shard_rows=250)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert (
        route_queries(index, queries_df).count()
        < 0.25 * queries_df.count() * index.shards
    )
    assert sorted(
        map(tuple, search(index, queries_df, relaxation=1).collect())
    ) == brute_force_neighbours(vectors, 20, 20)


def test_search_is_exact_when_all_inner_products_are_negative(spark):
    rng = np.random.default_rng(4)
    vectors = rng.uniform(0.1, 1, (2000, 3)) * rng.uniform(0.1, 5, (2000, 1))
    vectors[0] *= -1
    vectors_df = table(spark, vectors)
    result_df = search(
        build_index(vectors_df, shard_rows=250),
        vectors_df.filter("vec_id = 0"),
        relaxation=1,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_neighbours(
        vectors, 2000, 20
    )


def test_duplicate_vectors_do_not_skew_shard_sizes(spark):
    vectors = np.random.default_rng(5).normal(size=(3000, 8))
    vectors[::2] = vectors[0]
    trees_df = build_index(table(spark, vectors), shard_rows=400).trees
    shard_sizes = dict(
        trees_df.selectExpr("shard", "size(ids) AS size")
        .groupBy("shard")
        .sum("size")
        .collect()
    )
    assert sum(shard_sizes.values()) == 3000 and max(shard_sizes.values()) < 500


def test_higher_relaxation_reduces_recall(spark):
    vectors = np.random.default_rng(0).normal(size=(6000, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = table(spark, vectors)
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    exact_df = spark.createDataFrame(
        brute_force_neighbours(vectors, 50, 20), ["query_id", "rank", "vec_id", "score"]
    )
    default_recall = recall(search(index, queries_df), exact_df)
    relaxed_recall = recall(search(index, queries_df, relaxation=20), exact_df)
    assert relaxed_recall < 0.9 < default_recall


def measure_sampled_recall(spark, vectors, indexed="true", **search_kwargs):
    vectors_df = table(spark, vectors)
    index = build_index(vectors_df.filter(indexed))
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    return recall(
        search(index, queries_df, **search_kwargs),
        search(index, queries_df, relaxation=1),
    )


@pytest.mark.parametrize("settings", [{}, {"relaxation": 1.5}])
def test_recall_stays_high_with_large_norm_outliers(spark, settings):
    vectors = np.random.default_rng(1).normal(size=(3000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[1:4] *= [[3], [4], [50]]
    assert measure_sampled_recall(spark, vectors, **settings) > 0.95


def test_recall_stays_high_when_vectors_cluster_far_from_queries(spark):
    vectors = np.random.default_rng(2).normal(size=(3000, 16))
    vectors[np.arange(3000) % 50 != 0, 0] += 40
    assert measure_sampled_recall(spark, vectors, indexed="vec_id % 50 != 0") > 0.95


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (10, None),
        (11, []),
        (12, [0.0, 0.0]),
        (13, [1.0, None]),
        (14, [math.nan, 1.0]),
        (15, [math.inf, 1.0]),
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [-1.0, 1.0]),
        (3, [2.0, 1.0, 5.0]),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame([*invalid_rows, *valid_rows, (None, [1.0, 1.0])], SCHEMA)
    )
    assert sorted(
        map(tuple, search(build_index(vectors_df, shard_rows=3), vectors_df).collect())
    ) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (2, 1, 3, 4.0),
        (2, 2, 1, 2.0),
        (3, 1, 2, 4.0),
        (3, 2, 1, 2.0),
    ]


def test_handles_empty_index_or_queries(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    single_row_df = spark.createDataFrame([(0, [1.0])], SCHEMA)
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert search(build_index(vectors_df), queries_df).collect() == []


def test_query_has_high_recall_against_exact_neighbours(spark, data_dir):
    conn = duckdb.connect()
    conn.read_parquet(str(data_dir / "sf0.1" / "embeddings.parquet")).create_view(
        "embeddings"
    )
    exact_scores = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in conn.sql(
            queries_sql.EXACT_NEIGHBOURS
        ).fetchall()
    }
    rows = queries.nearest_neighbours(spark, str(data_dir / "sf0.1")).collect()
    matches = [
        row
        for row in rows
        if row.score
        == pytest.approx(exact_scores.get((row.query_id, row.vec_id), 9), abs=1e-12)
    ]
    assert len(rows) == len(exact_scores) and len(matches) >= 0.95 * len(exact_scores)
