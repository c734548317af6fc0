"""Tests comparing graph operators and network queries with Python reference implementations."""

import math
from collections import Counter
from datetime import timedelta
from itertools import pairwise
from random import Random

import pytest

from kerbflow.operators.graphs import connected_components, page_rank, shortest_paths
from kerbflow.plans import network
from tests.support import assert_same_rows, make_df, group_by_key, rows, select


def reference_components(vertices, edges) -> set[frozenset]:
    component_by_vertex = {vertex: frozenset([vertex]) for vertex in vertices}
    for a, b in edges:
        merged = component_by_vertex[a] | component_by_vertex[b]
        component_by_vertex.update(dict.fromkeys(merged, merged))
    return set(component_by_vertex.values())


def reference_shortest_paths(origin, edges, max_cost) -> list[tuple]:
    distances = {origin: (0, 0)}
    previous_distances = None
    while distances != previous_distances:
        previous_distances = dict(distances)
        for source, target, cost in edges:
            if source in distances and distances[source][0] + cost <= max_cost:
                candidate = (distances[source][0] + cost, distances[source][1] + 1)
                distances[target] = min(candidate, distances.get(target, candidate))
    return [(vertex, *cost_and_hops) for vertex, cost_and_hops in distances.items()]


def reference_pagerank(vertices, weights: Counter, iterations) -> dict:
    out_weights = Counter(source for source, _ in weights.elements())
    scores = dict.fromkeys(vertices, 1 / len(vertices))
    for _ in range(iterations):
        dangling_mass = sum(
            score for vertex, score in scores.items() if not out_weights[vertex]
        )
        contributions = dict.fromkeys(vertices, dangling_mass / len(vertices))
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            vertex: 0.15 / len(vertices) + 0.85 * contribution
            for vertex, contribution in contributions.items()
        }
    return scores


@pytest.mark.parametrize("edges_per_task", [10_000, 60])
def test_connected_components_with_chain_star_and_isolated_vertices(edges_per_task):
    star_edges = [(500, vertex) for vertex in range(300, 500)]
    edges = [*pairwise(range(300)), *star_edges, (7, 6), (600, 600)]
    components_df = connected_components(
        make_df("vertex bigint", zip(range(610))),
        make_df("source bigint, target bigint", edges),
        edges_per_task,
    )
    groups = group_by_key(rows(components_df), lambda row: row.component).values()
    actual = {frozenset(row.vertex for row in group) for group in groups}
    assert actual == reference_components(range(610), edges)


def test_shortest_paths_with_ties_cycles_and_zero_cost_edges():
    rng = Random(2)
    vertices = [f"{letter}{number}" for letter in "abcdefgh" for number in range(8)]
    edges = [(*rng.choices(vertices, k=2), rng.randrange(4)) for _ in range(160)]
    origin = edges[0][0]
    paths_df = shortest_paths(
        make_df("vertex string", [(origin,)]),
        make_df("source string, target string, cost bigint", edges),
        6,
    )
    expected = reference_shortest_paths(origin, edges, 6)
    assert 10 < len(expected) < len(vertices)
    assert_same_rows(rows(paths_df), expected)


def test_shortest_paths_prefers_lower_cost_over_fewer_hops():
    edges = [*((a, b, 1) for a, b in pairwise(range(21))), (0, 18, 19)]
    edges_df = make_df("source bigint, target bigint, cost bigint", edges)
    paths_df = shortest_paths(make_df("vertex bigint", [(0,)]), edges_df, 19)
    assert sorted(rows(paths_df)) == [(n, n, n) for n in range(20)]


def test_page_rank_with_dangling_and_isolated_vertices():
    weights = Counter(
        {("a", "b"): 3, ("a", "c"): 1, ("b", "a"): 2, ("b", "d"): 5, ("e", "a"): 1}
    )
    edges = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = make_df("source string, target string, weight bigint", edges)
    scores_df = page_rank(
        make_df("vertex string", zip("abcdef")), edges_df, iterations=7
    )
    assert_same_rows(rows(scores_df), reference_pagerank("abcdef", weights, 7).items())


def test_road_importance_rank(spark, data_dir):
    roads = [road for (road,) in select(data_dir, "SELECT DISTINCT road FROM streets")]
    turns = select(data_dir, "SELECT source, target FROM turns")
    out_weights, in_weights = (Counter(endpoints) for endpoints in zip(*turns))
    scores = reference_pagerank(roads, Counter(turns), 20)
    expected = [
        (road, in_weights[road], out_weights[road], scores[road]) for road in roads
    ]
    assert_same_rows(rows(network.road_importance_rank(spark, data_dir)), expected)


def test_segment_reach_times(spark, data_dir):
    report_counts = Counter(
        segment for (segment,) in select(data_dir, "SELECT segment FROM streets")
    )
    traversals = select(data_dir, "SELECT * FROM passes WHERE left_at IS NOT NULL")
    edges = []
    for edge, group in group_by_key(
        traversals, lambda row: (row.segment, row.left_for)
    ).items():
        travel_times = sorted(row.left_at - row.first_at for row in group)
        edges.append(
            (
                *edge,
                travel_times[math.ceil(len(travel_times) / 2) - 1]
                // timedelta(milliseconds=1),
            )
        )
    expected = reference_shortest_paths(
        max(sorted(report_counts), key=report_counts.get), edges, 600_000
    )
    assert_same_rows(rows(network.segment_reach_times(spark, data_dir)), expected)


def test_congestion_clusters(spark, data_dir):
    congested_sql = """
        SELECT minute_start, segment FROM streets
        GROUP BY ALL HAVING 2 * count(*) FILTER (speed < 4) > count(speed)
    """
    transitions_sql = (
        "SELECT DISTINCT previous_segment, segment FROM street_steps WHERE gap_s <= 10"
    )
    congested = set(select(data_dir, congested_sql))
    neighbours = group_by_key(
        select(data_dir, transitions_sql), lambda row: row.previous_segment
    )
    edges = [
        ((m, s), (m, row.segment))
        for m, s in congested
        for row in neighbours.get(s, [])
    ]
    edges += [((m, s), (m + timedelta(minutes=1), s)) for m, s in congested]
    clusters = reference_components(
        congested, [(a, b) for a, b in edges if b in congested]
    )
    expected = [
        (s, m, *min(cluster), len(cluster)) for cluster in clusters for m, s in cluster
    ]
    assert max(map(len, clusters)) > 3
    assert_same_rows(rows(network.congestion_clusters(spark, data_dir)), expected)
