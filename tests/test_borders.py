"""Test query boundary cases (ties, thresholds and midnight) against hand-computed results."""

from datetime import date

import pytest

from kerbflow.catalog import QUERIES
from tests.support import (
    START,
    assert_same_rows,
    timestamp_at,
    clock,
    ems,
    fcd,
    rows,
    write_tables,
)


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a query on the given tables, leaving all others empty."""
    return lambda name, **tables: rows(
        QUERIES[name](spark, write_tables(tmp_path, tables))
    )


def records(*readings: tuple[float, dict]) -> list[dict]:
    """Build history rows from (second, values) pairs, defaulting to one vehicle in zone 0."""
    defaults = dict(vehicle_id=1, arrived_at=START, x=1, y=1)
    return [
        {
            "report_id": report_id,
            "reported_at": timestamp_at(second),
            **defaults,
            **values,
        }
        for report_id, (second, values) in enumerate(readings)
    ]


def test_peak_requires_ten_readings_and_is_dated_by_earliest_window_start(result):
    readings = [
        (second, dict(co=2, nox=None if second == 0 else 5)) for second in range(10)
    ]
    assert sorted(result("zone_peak_windows", ems_history=records(*readings))) == [
        (0, date(2023, 12, 31), "co", timestamp_at(-50), 10, 2),
        (0, date(2024, 1, 1), "co", timestamp_at(0), 10, 2),
    ]


def test_anomaly_requires_twenty_windows_nonzero_mad_and_score_beyond_threshold(result):
    # The median is 10 and the median absolute deviation (MAD) is 1, so the bounds are 10 +/- 5.1891.
    levels = [4.81, 4.82, *[9] * 8, *[11] * 8, 15.18, 15.19]
    readings = [
        (5 * n, dict(co=level, hc=None if n == 5 else level, nox=99 if n == 0 else 1))
        for n, level in enumerate(levels)
    ]
    assert_same_rows(
        result("zone_emission_anomalies", ems_history=records(*readings)),
        [
            (0, "co", timestamp_at(0), 4.81, 10.0, 1.0, -5.19 / 1.4826),
            (0, "co", timestamp_at(95), 15.19, 10.0, 1.0, 5.19 / 1.4826),
        ],
    )


def test_forward_fill_is_limited_to_55_seconds_and_excluded_from_trend(result):
    readings = [
        (-5, dict(co2=1)),
        (-0.5, dict(co2=3)),
        (50, dict(co2=8)),
        (115, dict(co2=6)),
    ]
    filled = result(
        "zone_series_gap_fill", ems_history=records(*readings, (110, dict(co2=None)))
    )
    assert sorted(filled) == [
        (0, timestamp_at(-5), 2, 2, 0, 2),
        *((0, timestamp_at(age - 5), 0, 2, age, 2) for age in range(5, 55, 5)),
        (0, timestamp_at(50), 1, 8, 0, 4),
        *((0, timestamp_at(50 + age), 0, 8, age, 8) for age in range(5, 60, 5)),
        *(
            (0, timestamp_at(115 + age), int(age == 0), 6, age, 6)
            for age in range(0, 60, 5)
        ),
    ]


def test_feed_health_counts_non_null_duplicates_by_arrival_minute(result):
    early, late = fcd(clock(1)), fcd(clock(-3))
    arrivals = [
        (-0.5, early),
        (-0.5, late),
        (0, late),
        (59.9, None),
        (60, None),
        (60, "?"),
        (61, "?"),
    ]
    messages = [
        (message_id, timestamp_at(second), payload)
        for message_id, (second, payload) in enumerate(arrivals)
    ]
    assert sorted(result("feed_health_by_minute", fcd_messages=messages)) == [
        ("fcd", timestamp_at(-60), 2, 2 * len(late), 0, 0, -1.5, 2.5, 2.5),
        ("fcd", timestamp_at(0), 2, len(late), 1, 1, 3, 3, 3),
        ("fcd", timestamp_at(60), 3, 2, 3, 1, None, None, None),
    ]


def test_file_audit_skips_lines_without_time_and_preserves_gap_sign(result):
    files = {1: ["7;x"], 2: ["h", "9;", "?;", "4;a", "3"], 3: ["h", "h", "2;a", "2;a"]}
    lines = [
        (file_id, n, 0, line)
        for file_id in files
        for n, line in enumerate(files[file_id], 1)
    ]
    assert sorted(result("trace_file_audit", ems_trace=lines)) == [
        ("ems", 1, 0, 0, 0, 0, None, None, 0, None),
        ("ems", 2, 4, 0, 3, 1, 3, 9, 2, -1),
        ("ems", 3, 3, 1, 2, 0, 2, 2, 0, 0),
    ]


def test_top_emitters_round_cutoff_up_and_break_ties_by_id(result):
    readings = [(0, dict(vehicle_id=vehicle_id, nox=4)) for vehicle_id in range(21)]
    last_reports = [(10, 7), (10, 5), (5, 3), (10.001, 2)]
    readings += [
        (second, dict(vehicle_id=vehicle_id, nox=999))
        for second, vehicle_id in last_reports
    ]
    top_emitters = result("top_emitting_vehicles", ems_history=records(*readings))
    assert sorted(top_emitters) == [(5, 1, 40, 10, 0.4), (7, 2, 40, 10, 0.8)]


def test_stop_requires_ten_seconds_and_ends_at_speed_threshold_or_long_gap(result):
    idling = dict(speed=0.099, co2=100)
    across_midnight = [(-4, idling | {"x": None}), (6, idling | {"x": 7000})]
    too_short = [(7, dict(speed=0.1)), (8, idling), (17.9, idling), (28, idling)]
    stops = result(
        "vehicle_idling_stops", ems_history=records(*across_midnight, *too_short)
    )
    assert stops == [(1, timestamp_at(-4), 10, 2, 1, 1, 0)]


def test_cell_with_exactly_one_percent_of_rows_is_not_split(result):
    corner_readings = [(second, dict(x=-74.273621, y=-1.68)) for second in range(99)]
    other_readings = [
        (99, dict(x=20_000, y=30_000, speed=3)),
        (100, dict(x=25447.74, y=1)),
    ]
    zones = result(
        "adaptive_zones", fcd_history=records(*corner_readings, *other_readings)
    )
    assert sorted(zones) == [(1, 1, 1, 1, 1, 3), (12, 0, 0, 99, 1, None)]


def test_scenario_ratio_is_null_for_zero_or_missing_baseline(result):
    lines = [(1, ems(0, co=3, hc="")), (2, ems(0, co=2, co2=0)), (2, ems(0, x=7000))]
    comparison = result(
        "scenario_zone_comparison",
        ems_trace=[
            (recording_id, 2 + i, recording_id, line)
            for i, (recording_id, line) in enumerate(lines)
        ],
        recordings=[(1, None, 2, None), (2, "base", None, None)],
    )
    assert {row[:1] + row[3:5] for row in comparison} == {(1, None, 2)} and len(
        comparison
    ) == 10
    metrics = {(row.zone, row.pollutant): row[5:] for row in comparison}
    assert metrics[0, "co"] == (1, 1, 3, 2, 1.5) and metrics[0, "co2"] == (
        1,
        1,
        1,
        0,
        None,
    )
    assert metrics[0, "hc"] == metrics[1, "nox"] == (0, 1, None, 1, None)
