"""Test track simplification and corridor detection against brute-force and hand-computed results."""

import math
from itertools import accumulate, pairwise
from random import Random
from unittest.mock import patch

import pytest

from kerbflow.plans.ingest.archive import (
    archive_tracks,
    simplify_tracks,
    vehicle_track_compression,
)
from kerbflow.plans.network.corridors import find_corridors
from kerbflow.sources.feeds import FCD
from kerbflow.sources.scratch import Scratch
from tests.support import START, timestamp_at, group_by_key, history, rows, select

Point = tuple[float, float, float]


def positions(*tracks: list[Point]):
    records = (
        dict(vehicle_id=vehicle_id, reported_at=timestamp_at(t), x=float(x), y=float(y))
        for vehicle_id, track in enumerate(tracks)
        for t, x, y in track
    )
    return history(FCD, *records)


def point_of(row) -> Point:
    return (row.reported_at - START).total_seconds(), row.x, row.y


def can_skip(track: list[Point], start: int, end: int) -> bool:
    (t0, x0, y0), (t1, x1, y1) = track[start], track[end]
    normalized = (((t - t0) / (t1 - t0), x, y) for t, x, y in track[start + 1 : end])
    errors = (
        math.hypot(x0 + (x1 - x0) * s - x, y0 + (y1 - y0) * s - y)
        for s, x, y in normalized
    )
    return all(error <= 10 for error in errors)


def min_points_needed(trip: list[Point]) -> int:
    min_counts = [1]
    for end in range(1, len(trip)):
        min_counts.append(
            1 + min(min_counts[i] for i in range(end) if can_skip(trip, i, end))
        )
    return min_counts[-1]


def assert_reconstructs_track(simplified_rows: list, track: list[Point]) -> None:
    indices = [
        total - 1 for total in accumulate(row.reports for row in simplified_rows)
    ]
    assert [track[index] for index in indices] == list(map(point_of, simplified_rows))
    gap_starts = [
        i for i, (a, b) in enumerate(pairwise(track)) if b[0] - a[0] > 60 + 1e-7
    ]
    assert {0, len(track) - 1, *gap_starts, *(i + 1 for i in gap_starts)} <= set(
        indices
    )
    assert all(can_skip(track, start, end) for start, end in pairwise(indices))


def random_walk(seed: int, length: int) -> list[Point]:
    rng = Random(seed)
    t = 0
    position = 0j
    velocity = 0j
    trip = []
    for _ in range(length):
        dt = rng.choice([1, 2, 5, 60 * (seed % 2) or 1])
        jitter = seed % 7
        velocity += complex(rng.gauss(), rng.gauss()) * (rng.random() < 0.3)
        t, position = t + dt, position + velocity * dt
        trip.append(
            (t, rng.gauss(position.real, jitter), rng.gauss(position.imag, jitter))
        )
    return trip


@pytest.mark.parametrize("leg_rows, excess", [(1024, 1), (50, 1.5)])
def test_simplification_is_optimal_for_whole_trips_and_near_optimal_when_split(
    leg_rows, excess
):
    trips = [random_walk(seed, 90) for seed in range(28)]
    simplified = group_by_key(
        sorted(rows(simplify_tracks(positions(*trips), leg_rows=leg_rows))),
        lambda r: r[0],
    )
    for vehicle_id, trip in enumerate(trips):
        assert_reconstructs_track(simplified[vehicle_id], trip)
        assert len(simplified[vehicle_id]) <= excess * min_points_needed(trip)


def test_simplification_handles_boundary_cases_and_long_trips():
    cases = {
        "lone": ([(0, 1, 1)], [1]),
        "just within": ([(0, 0, 0), (1, 6, 8), (2, 0, 0)], [1, 2]),
        "just beyond": ([(0, 0, 0), (1, 6, 8.001), (2, 0, 0)], [1, 1, 1]),
        "on the line but early": ([(0, 0, 0), (1, 90, 0), (10, 100, 0)], [1, 1, 1]),
        "paused": ([(t, 0, 0) for t in (0, 60, 120, 180.001, 181, 182)], [1, 2, 1, 2]),
        "steady": ([(t, 3 * t, 0) for t in range(3000)], [1, 2999]),
        "one turn": ([(t, 20 * abs(t - 900), 0) for t in range(1500)], [1, 900, 599]),
    }
    tracks, expected = zip(*cases.values())
    simplified = group_by_key(
        sorted(rows(simplify_tracks(positions(*tracks)))), lambda row: row.vehicle_id
    )
    assert (
        tuple([row.reports for row in track] for track in simplified.values())
        == expected
    )


def test_archive_reconstructs_every_track(spark, data_dir):
    query = "SELECT vehicle_id, reported_at, x, y FROM located_steps ORDER BY ALL"
    tracks = group_by_key(select(data_dir, query), lambda row: row.vehicle_id)
    simplified = group_by_key(
        sorted(rows(vehicle_track_compression(spark, data_dir))), lambda row: row[0]
    )
    assert simplified.keys() == tracks.keys()
    for vehicle_id, track in tracks.items():
        assert_reconstructs_track(simplified[vehicle_id], list(map(point_of, track)))


def test_archive_rerun_overwrites_date_partitions(tmp_path):
    cross_midnight_df = positions([(-1, 0, 0), (0, 1, 0), (1, 2, 0)])
    for _ in range(2):
        archive = archive_tracks(cross_midnight_df, str(tmp_path))
    assert archive.partitions == {"2023-12-31", "2024-01-01"}
    assert sorted(rows(archive.read())) == [
        (0, timestamp_at(-1), 0, 0, 1),
        (0, timestamp_at(1), 2, 0, 2),
    ]


def make_route_history(*routes: tuple[int, list[str] | str]):
    records = (
        dict(
            vehicle_id=vehicle_id,
            reported_at=timestamp_at(1000 * trip_index + 10 * i),
            lane=f"{segment}_{i % 2}",
        )
        for trip_index, (vehicle_id, route) in enumerate(routes)
        for i, segment in enumerate(route)
    )
    return history(FCD, *records)


def test_corridors_handle_loops_long_routes_and_delimiter_collisions():
    long_route = [f"s{i}" for i in range(40)]
    routes = [
        (1, "abbcd"),
        (1, "abcd"),
        (2, "abcxabc"),
        (3, "pqrpqr"),
        (4, long_route),
        (5, long_route),
    ]
    colliding_routes = [(6, ["k;l", "m", "n"]), (7, ["k", "l;m", "n"])] * 2
    assert sorted(
        rows(find_corridors(make_route_history(*routes, *colliding_routes, (8, "a"))))
    ) == [
        ("a;b;c", 3, 3, 2, 11),
        ("a;b;c;d", 4, 2, 1, 11),
        ("k;l;m;n", 3, 2, 1, 11),
        ("k;l;m;n", 3, 2, 1, 11),
        (";".join(long_route), 40, 2, 2, 11),
    ]


@pytest.mark.parametrize("others, expected", [(3, [("a;b;c", 3, 3, 1, 6)]), (4, [])])
def test_corridor_requires_minimum_support(others, expected):
    input_df = make_route_history(*[(1, "abc")] * 3, *[(2, "z")] * others)
    assert rows(find_corridors(input_df, one_in=2)) == expected


def test_shortest_segment_sequences_use_one_shuffle_and_no_join(capsys):
    with patch.object(
        Scratch, "store", autospec=True, side_effect=Scratch.store
    ) as mock_store:
        find_corridors(make_route_history((1, "abc"), (2, "abc")))
    stored_dfs = [call.args[1] for call in mock_store.call_args_list]
    next(df for df in stored_dfs if "segments" in df.columns).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("FileScan") == 1 and "Join" not in plan


@pytest.mark.parametrize("shortest", [1, 3, 4])
def test_corridors_are_preserved_across_chunk_boundaries(shortest):
    # With seven steps per trip, this vehicle's chunk boundaries fall at every offset in the route.
    input_df = make_route_history(*[(1, "abcdefg")] * 1100)
    assert rows(find_corridors(input_df, shortest=shortest)) == [
        ("a;b;c;d;e;f;g", 7, 1100, 1, 1100)
    ]


def test_corridors_ignore_duplicates_and_rows_missing_key_or_lane():
    invalid_df = history(
        FCD,
        dict(vehicle_id=None, reported_at=timestamp_at(5), lane="x_0"),
        dict(reported_at=None, lane="x_0"),
        dict(reported_at=timestamp_at(5), lane=None),
        dict(reported_at=timestamp_at(15), lane=""),
    )
    valid_df = make_route_history((1, "abc"), (2, "abc"))
    assert rows(find_corridors(valid_df.union(valid_df).union(invalid_df))) == [
        ("a;b;c", 3, 2, 2, 2)
    ]
    assert rows(find_corridors(invalid_df)) == rows(find_corridors(history(FCD))) == []
