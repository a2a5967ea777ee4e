"""Tests for approximate nearest neighbour search against brute-force k-NN."""

import numpy as np
import pytest

from rankflow.llm import neighbours
from rankflow.llm.centroids import CentroidGraph, squared_distances
from rankflow.llm.neighbours import SearchConfig, find_nearest_neighbours
from tests.llm.corpus import table
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors, query_ids, k=10):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    for query_id in query_ids:
        distances = np.sqrt(np.square(matrix - matrix[ids == query_id]).sum(axis=1))
        nearest = [
            pair
            for pair in sorted(zip(distances.tolist(), ids.tolist()))
            if pair[1] != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(nearest, start=1)
        )


def generate_clustered_vectors(count, spread):
    rng = np.random.default_rng(0)
    return rng.normal(size=(40, 24))[rng.integers(40, size=count)] + rng.normal(
        0, spread, (count, 24)
    )


@pytest.mark.parametrize("spread", [0.2, 10])
def test_recall_on_clustered_and_unclustered_data_with_split_posting_lists(
    spark, monkeypatch, spread
):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 100)
    vectors = dict(enumerate(generate_clustered_vectors(4_000, spread).tolist()))
    df = table(spark, list(vectors.items()), VECTORS_SCHEMA)
    actual = collect_sorted_rows(
        find_nearest_neighbours(
            df, df.filter("vec_id % 20 = 0"), settings=SearchConfig(list_size=64)
        )
    )
    expected = list(brute_force_knn(vectors, range(0, 4_000, 20)))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {(q, v, s) for q, _, v, s in actual} & {(q, v, s) for q, _, v, s in expected}
    ) >= 0.92 * len(expected)


def test_posting_lists_are_balanced_replicated_and_pruned():
    points = generate_clustered_vectors(6_400, 0.2)
    graph = CentroidGraph.fit(points, 100, seed=0)
    assignments = graph.assign(points, replicas=3, slack=0.1)
    assert np.bincount([list_ids[0] for list_ids in assignments]).max() < 3 * 64
    assert {len(list_ids) for list_ids in assignments} == {1, 2, 3}
    nearest = (
        squared_distances(points[:100], graph.centroids).argsort()[:, :10].tolist()
    )
    assert [graph.select(point, 10, np.inf) for point in points[:100]] == nearest
    assert np.mean([len(graph.select(point, 10, 1.5)) for point in points[:100]]) < 4


def test_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    valid_vectors = {1: [1, 0], 2: [0, 1], 3: [0, -1], 4: [1, 0]}
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
        [1, 2, 3],
    ]
    df = table(
        spark,
        [
            *valid_vectors.items(),
            (2, [0, 1]),
            (None, [1, 1]),
            *enumerate(invalid_vectors, start=10),
        ],
        VECTORS_SCHEMA,
    )
    assert collect_sorted_rows(find_nearest_neighbours(df, df)) == list(
        brute_force_knn(valid_vectors, valid_vectors)
    )


def test_handles_many_identical_vectors(spark, many_partitions):
    points = generate_clustered_vectors(900, 0.2)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = table(spark, list(vectors.items()), VECTORS_SCHEMA)
    actual = find_nearest_neighbours(
        df, df.filter("vec_id % 30 = 0"), settings=SearchConfig(list_size=32)
    )
    assert collect_sorted_rows(actual) == list(
        brute_force_knn(vectors, range(0, 900, 30))
    )


def test_returns_k_neighbours_when_posting_lists_are_too_short(spark):
    df = table(
        spark,
        list(enumerate(generate_clustered_vectors(200, 0.2).tolist())),
        VECTORS_SCHEMA,
    )
    actual = find_nearest_neighbours(
        df, df.filter("vec_id < 5"), 50, SearchConfig(list_size=5, recall=0.01)
    )
    assert actual.count() == 5 * 50


@pytest.mark.parametrize("records", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_has_no_neighbours(spark, records):
    df = table(spark, records, VECTORS_SCHEMA)
    assert find_nearest_neighbours(df, df).count() == 0
