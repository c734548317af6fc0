"""Test the hash-prefix forest against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from kerbflow.llm.prefix_forest import (
    ShardForest,
    build_forest,
    find_nearest_neighbours,
)
from kerbflow.llm.queries import nearest_embeddings
from tests.llm.corpus import table
from tests.support import make_df, group_by_key, rows

SCHEMA = (
    "vec_id bigint, embedding array<double>, score string, shard string, dims string"
)
RNG = np.random.default_rng(0)
CLUSTERED = RNG.normal(size=(60, 24)).repeat(30, axis=0) + RNG.normal(
    5, 0.1, (1800, 24)
)
UNEQUAL_NORMS = RNG.normal(size=(1800, 16)) * RNG.lognormal(size=(1800, 1))


def compute_recall(result_df, points: np.ndarray, query_ids: range) -> float:
    """Return recall@10, asserting each query has ten sorted neighbours with exact distances."""
    neighbours_by_query = group_by_key(
        sorted(rows(result_df)), lambda row: row.query_id
    )
    hits = 0
    assert list(neighbours_by_query) == list(query_ids)
    for query_id, neighbours in neighbours_by_query.items():
        distances = np.linalg.norm(points - points[query_id], axis=1)
        distances[query_id] = np.inf
        _, ranks, ids, scores = map(list, zip(*neighbours))
        assert ranks == list(range(1, 11)) and scores == sorted(scores)
        assert scores == pytest.approx(distances[ids], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(distances)[:10]))
    return hits / len(query_ids) / 10


@pytest.mark.parametrize(
    "points", [CLUSTERED, UNEQUAL_NORMS], ids=["clustered", "unequal"]
)
def test_recall_across_multiple_shards_and_blocks(points):
    vectors_df = make_df(SCHEMA, enumerate(points.tolist()))
    forest_df = build_forest(vectors_df, shard_size=700)
    result_df = find_nearest_neighbours(
        forest_df, vectors_df.where("vec_id % 50 = 0"), block_size=20
    )
    assert (
        forest_df.count() == 1800 and forest_df.select("shard").distinct().count() == 3
    )
    assert compute_recall(result_df, points, range(0, 1800, 50)) >= 0.95


@pytest.mark.parametrize(
    "points", [CLUSTERED, UNEQUAL_NORMS], ids=["clustered", "unequal"]
)
def test_recall_across_multiple_search_rounds(points):
    vectors_df = make_df(SCHEMA, enumerate(points.tolist()))
    forest_df = build_forest(vectors_df, shard_size=90)
    result_df = find_nearest_neighbours(forest_df, vectors_df.where("vec_id % 50 = 0"))
    assert compute_recall(result_df, points, range(0, 1800, 50)) >= 0.95


@pytest.fixture
def measured(monkeypatch) -> list[int]:
    """Record the candidate rows visited by searches running in this process."""
    visited, original_ascend = [], ShardForest.ascend

    def ascend_spy(self, keys):
        for depth, candidates in original_ascend(self, keys):
            visited.extend(candidates)
            yield depth, candidates

    monkeypatch.setattr(ShardForest, "ascend", ascend_spy)
    return visited


def build_shard(points: list[list[float]]) -> ShardForest:
    return ShardForest.of_rows(
        build_forest(make_df(SCHEMA, enumerate(points))).toArrow()
    )


def test_search_stops_early_when_neighbours_are_close(measured):
    neighbours = build_shard(CLUSTERED.tolist()).search(
        np.array([0]), CLUSTERED[:1], k=10, recall=0.95
    )
    assert max(neighbours["vec_id"].to_pylist()) < 30 and len(measured) < 180


def test_distance_bound_stops_search_early_in_distant_shard(measured):
    distant_shard = build_shard(CLUSTERED[30:].tolist())
    search_args = (np.array([-1]), CLUSTERED[:1], 10, 0.95)
    kth_distance = np.sort(np.linalg.norm(CLUSTERED[:30] - CLUSTERED[0], axis=1))[10]
    assert (
        len(distant_shard.search(*search_args, to_beat=[(kth_distance, 0)])) == 0
        and len(measured) < 90
    )
    assert len(distant_shard.search(*search_args)) == 10 and len(measured) > 450


def test_ties_at_distance_bound_keep_only_smaller_ids():
    shard = build_shard([[0.5, 2]] * 50)
    neighbours = shard.search(
        np.array([1]), np.array([[0.5, 2]]), 10, 0.95, to_beat=[(0.0, 4)]
    )
    assert neighbours["vec_id"].to_pylist() == [0, 2, 3]


def test_ranking_is_exact_for_distances_below_float32_precision():
    points = np.vstack([CLUSTERED[0] + 1e-9 * CLUSTERED[::30], CLUSTERED[30:300]])
    neighbours = build_shard(points.tolist()).search(
        np.array([0]), points[:1], k=10, recall=0.95
    )
    expected_ids = np.argsort(np.linalg.norm(points - points[0], axis=1))[1:11]
    assert neighbours["vec_id"].to_pylist() == expected_ids.tolist()


def test_returns_k_neighbours_when_shards_are_smaller_than_k():
    vectors_df = make_df(SCHEMA, [(n, [n + 1.0, 1]) for n in range(12)])
    result_df = find_nearest_neighbours(
        build_forest(vectors_df, shard_size=3), vectors_df.where("vec_id = 0"), 11
    )
    assert sorted(rows(result_df)) == [(0, n, n, n) for n in range(1, 12)]


def test_handles_ties_duplicates_and_invalid_vectors():
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [-math.inf, 1]]
    valid_rows = [
        (0, [1, 0]),
        (9, [1, 1]),
        (3, [2, 0]),
        (3, [2, 0]),
        (5, [1, -1]),
        (5, [9, 9]),
    ]
    vectors_df = make_df(
        SCHEMA,
        [*valid_rows, (7, [1, 0, 0]), (None, [1, 0]), *enumerate(invalid_vectors, 20)],
    )
    forest_df = build_forest(vectors_df)
    queries_df = vectors_df.where("vec_id NOT IN (3, 5, 9)")
    expected = [(0, 1, 3, 1), (0, 2, 5, 1), (0, 3, 9, 1)]
    assert sorted(rows(find_nearest_neighbours(forest_df, queries_df))) == expected
    assert (
        sorted(rows(find_nearest_neighbours(forest_df, queries_df, k=2)))
        == expected[:2]
    )


def test_identical_vectors_break_ties_by_smallest_id():
    vectors_df = make_df(SCHEMA, [(n, [0.5, 2]) for n in range(300, 0, -1)])
    forest_df = build_forest(vectors_df, shard_size=100)
    result_df = find_nearest_neighbours(forest_df, vectors_df.where("vec_id = 2"), k=3)
    assert sorted(rows(result_df)) == [(2, 1, 1, 0), (2, 2, 3, 0), (2, 3, 4, 0)]


def test_empty_tables_return_no_rows():
    empty_df = make_df(SCHEMA, [])
    single_row_df = make_df(SCHEMA, [(1, [1.0])])
    assert rows(find_nearest_neighbours(build_forest(empty_df), single_row_df)) == []
    assert rows(find_nearest_neighbours(build_forest(single_row_df), empty_df)) == []


def test_recall_on_generated_embeddings(spark, large_dir):
    points = np.array([row.embedding for row in sorted(table(large_dir, "embeddings"))])
    result_df = nearest_embeddings(spark, large_dir)
    assert compute_recall(result_df, points, range(0, len(points), 100)) >= 0.9
