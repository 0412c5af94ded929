"""Tests for inner-product search against brute force, on synthetic vectors."""

import math

import numpy as np
import pytest

from shelfdrift.llm import vector_search
from shelfdrift.llm.kd_tree import KdTree
from shelfdrift.llm.vector_search import (
    ProjectionIndex,
    SearchSettings,
    chi_square_quantile,
    nearest_neighbours,
)
from tests.llm.corpus import documents

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def neighbors_by_query(result_df) -> dict[int, list[tuple[int, float]]]:
    neighbours = {}
    for row in sorted(result_df.collect()):
        neighbours.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


@pytest.mark.parametrize(
    "degrees, probability, value", [(1, 0.95, 3.841), (8, 0.99, 20.090)]
)
def test_chi_square_quantile_matches_tabulated_values(degrees, probability, value):
    assert chi_square_quantile(degrees, probability) == pytest.approx(value, abs=1e-3)


def test_kd_tree_finds_all_points_within_radius_nearest_leaf_first():
    points = np.random.default_rng(0).normal(size=(1000, 3))
    tree = KdTree(points, leaf_size=8)
    assert sorted(np.concatenate(tree.leaves)) == list(range(1000))
    query_ids, leaves, distances = tree.leaves_within(points[:20], np.full(20, 0.25))
    assert len(leaves) < 20 * len(tree.leaves) / 4
    for query in range(20):
        candidates = np.concatenate(
            [tree.leaves[leaf] for leaf in leaves[query_ids == query]]
        )
        within_radius = np.flatnonzero(
            ((points - points[query]) ** 2).sum(axis=1) <= 0.25
        )
        assert set(within_radius) <= set(candidates)
        assert (np.diff(distances[query_ids == query]) >= 0).all()


def test_early_stopping_skips_most_vectors_in_well_separated_clusters():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(200, 64)), 50, axis=0)
    vectors += rng.normal(scale=0.1, size=vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    query_ids = np.arange(0, len(vectors), 100)
    index = ProjectionIndex(np.arange(len(vectors)), vectors, SearchSettings())
    queries, neighbours, _ = index.search(query_ids, vectors[query_ids], 10)
    expected = np.argsort(-vectors[query_ids] @ vectors.T, axis=1)[:, 1:11]
    hits = sum(
        len(set(neighbours[queries == q]) & set(row))
        for q, row in zip(query_ids, expected)
    )
    assert hits >= 0.95 * expected.size
    assert index.verified < 0.2 * len(query_ids) * len(vectors)


def test_recall_across_shards_with_varying_norms_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(900, 16)) * rng.lognormal(size=(900, 1))
    matrix[::3] = 5 * matrix[0]
    vectors_df = documents(spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    settings = SearchSettings(block_values=600, leaf_size=4)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    actual = neighbors_by_query(nearest_neighbours(queries_df, vectors_df, 5, settings))
    hits = 0
    for query in range(0, 900, 20):
        scores = (matrix * matrix[query]).cumsum(axis=1)[:, -1]
        ranked = sorted(enumerate(scores), key=lambda pair: (-pair[1], pair[0]))
        ranked = [pair for pair in ranked if pair[0] != query]
        assert actual[query] == [pair for pair in ranked if pair in actual[query]]
        hits += len(set(actual[query]) & set(ranked[:5]))
    assert hits >= 0.95 * 45 * 5


def test_shuffle_size_scales_near_linearly_on_clustered_vectors(spark, monkeypatch):
    def spy_repartition(tiles_df, *keys):
        shuffle_counts[-1] += tiles_df.count()
        return tiles_df.repartition(*keys)

    monkeypatch.setattr(vector_search, "across_tasks", spy_repartition)
    rng, shuffle_counts = np.random.default_rng(3), []
    for num_clusters in (100, 400):
        shuffle_counts.append(0)
        matrix = np.repeat(rng.normal(size=(num_clusters, 16)), 30, axis=0)
        matrix += rng.normal(scale=0.05, size=matrix.shape)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        vectors_df = spark.createDataFrame(enumerate(matrix.tolist()), VECTOR_SCHEMA)
        queries_df = vectors_df.filter("vec_id % 10 = 0")
        settings = SearchSettings(block_values=1600)
        actual = neighbors_by_query(
            nearest_neighbours(queries_df, vectors_df, 5, settings)
        )
        expected = {query: np.argsort(-matrix @ matrix[query])[1:6] for query in actual}
        hits = sum(
            vec_id in expected[query] for query in actual for vec_id, _ in actual[query]
        )
        assert hits >= 0.95 * 5 * len(matrix) / 10
    assert shuffle_counts[1] < 6 * shuffle_counts[0]


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (4, [2.0, 1.0]),
        (3, [2.0]),
        (2, [-1.0, 5.0]),
    ]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    vectors_df = documents(
        spark, [*valid, *enumerate(invalid, 5), (None, [9.0, 9.0])], VECTOR_SCHEMA
    )
    actual = neighbors_by_query(nearest_neighbours(vectors_df, vectors_df))
    assert actual.keys() == {1, 2, 3, 4}
    assert actual[1] == [(3, 2.0), (4, 2.0), (2, -1.0)]
    assert nearest_neighbours(vectors_df, vectors_df.limit(0)).isEmpty()
    assert nearest_neighbours(vectors_df.limit(0), vectors_df).isEmpty()
