"""Unit tests for column expressions, using hand-written cases."""

import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from kerbflow.functions.fields import Field
from kerbflow.functions.grid import CITY_GRID, Grid
from kerbflow.functions.lanes import on_street, road_of, segment_of
from kerbflow.functions.numbers import parse_decimal, parse_integer, two_places, usable
from kerbflow.functions.times import (
    add_elapsed,
    elapsed_millis,
    format_clock,
    parse_clock,
    parse_millis,
    period_start,
    utc_date,
)
from tests.support import timestamp_at, make_df, rows


def evaluate(column_fn, data_type: str, values) -> list:
    return [
        result
        for (result,) in rows(
            make_df(f"v {data_type}", zip(values)).select(column_fn(col("v")))
        )
    ]


def assert_cases(column_fn, data_type: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate(column_fn, data_type, cases))) == cases


def test_parse_decimal_accepts_only_decimal_literals():
    valid_cases = {
        "7": 7.0,
        "+7.": 7.0,
        "-.5": -0.5,
        "1.2e-3": 0.0012,
        " \t8.25\r": 8.25,
    }
    invalid_inputs = [
        "",
        ".",
        "-",
        "1e",
        "1d",
        "0x10",
        "NaN",
        "Infinity",
        "12,75",
        "1 2",
        "\xa01",
        None,
    ]
    assert_cases(
        parse_decimal,
        "string",
        valid_cases | dict.fromkeys([*invalid_inputs, "9" * 100_000 + "x"]),
    )


def test_parse_integer_rejects_decimals_and_overflow():
    assert_cases(
        parse_integer, "string", {" -12 ": -12, "1.0": None, "9" * 19: None, "": None}
    )


def test_out_of_range_and_non_finite_values_become_null():
    invalid_cases = dict.fromkeys([1e9, -1e9, math.inf, -math.inf, math.nan, None])
    assert_cases(
        usable,
        "double",
        {0.0: 0.0, -2.5: -2.5, 999_999_999.0: 999_999_999.0} | invalid_cases,
    )


def test_rounding_uses_exact_binary_value():
    cases = {2.675: "2.67", 2.665: "2.67", 0.125: "0.12", 0.375: "0.38", 1.005: "1.0"}
    assert_cases(
        two_places,
        "double",
        cases | {20.0: "20.0", 1e7: "10000000.0", 1e-4: "0.0", None: None},
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.floats(-1e9, 1e9) | st.integers(-(10**9), 10**9).map(lambda n: n / 200))
)
def test_rounding_matches_python(values):
    values = values + [n / 200 for n in range(-400, 400)]
    assert evaluate(two_places, "double", values) == [
        repr(round(value, 2)) for value in values
    ]


def test_parse_clock_requires_exact_format_and_valid_timestamp():
    invalid_inputs = [
        "1500",
        "2024-02-30 00:00:00",
        "2024-01-01 00:00:60",
        "1969-12-31 23:59:59",
    ]
    padded_inputs = [
        " 2024-01-01 00:01:01",
        "2024-01-01 00:01:01\n",
        "2024-01-01 00:01:01.5",
    ]
    assert_cases(
        parse_clock,
        "string",
        {"2024-01-01 00:01:01": timestamp_at(61)}
        | dict.fromkeys(invalid_inputs + padded_inputs),
    )


def test_clock_times_round_trip_across_session_dst_transitions():
    inputs = ["2024-03-10 02:30:00", "2024-11-03 01:30:00", "1970-01-01 00:00:00"]
    assert (
        evaluate(lambda text: format_clock(parse_clock(text)), "string", inputs)
        == inputs
    )


def test_millisecond_parsing_and_conversion():
    invalid_cases = dict.fromkeys(["+1", "1.0", " 1", "", "1" * 13])
    assert_cases(parse_millis, "string", {"1500": 1500, "-007": -7} | invalid_cases)
    assert_cases(elapsed_millis, "double", {61.0: 61_000, 1.001: 1000, -0.0009: 0})


def test_fractional_seconds_are_truncated_after_addition():
    cases = {
        0.5: "2024-01-01 00:00:01",
        0.39: "2024-01-01 00:00:00",
        -0.7: "2023-12-31 23:59:59",
    }
    assert_cases(
        lambda seconds: format_clock(add_elapsed(lit(timestamp_at(0.6)), seconds)),
        "double",
        cases,
    )


def test_periods_and_dates_are_in_utc():
    assert_cases(
        lambda time: period_start(time, 3600),
        "timestamp",
        {timestamp_at(-0.1): timestamp_at(-3600), timestamp_at(0): timestamp_at(0)},
    )
    assert_cases(
        utc_date,
        "timestamp",
        {timestamp_at(-0.1): date(2023, 12, 31), timestamp_at(0): date(2024, 1, 1)},
    )


def test_lane_id_parsing():
    assert_cases(
        road_of, "string", {"-12#3_0": "-12", "12_0": "12_0", "#1": "", "a#b#c": "a"}
    )
    assert_cases(
        segment_of,
        "string",
        {"-12#3_0": "-12#3", "a_1_22": "a_1", "a_": "a_", "a_1\n": "a_1\n"},
    )
    assert_cases(
        on_street, "string", {"a": True, " ": True, "": False, "#1": False, ":j": False}
    )


def test_zones_are_truncated_and_never_clamped():
    in_bounds = {
        (0, 0): 0,
        (7000, 0): 1,
        (0, 10000): 4,
        (13000, 19000): 10,
        (25000, 36000): 15,
    }
    out_of_bounds = {
        (-100, 0): 0,
        (-7000, 0): -1,
        (25447.74, 0): 4,
        (25447.74, 36412.67): 20,
    }
    points_df = make_df("x double, y double", [*in_bounds, *out_of_bounds])
    assert rows(points_df.select(CITY_GRID.zone, CITY_GRID.covers)) == [
        (zone, point in in_bounds)
        for point, zone in (in_bounds | out_of_bounds).items()
    ]


def test_fine_grid_widens_zone_type_for_out_of_bounds_points():
    grid = Grid(1000, 1000, 0, 1000, 0, 1000)
    assert rows(make_df("x double, y double", [(5, 9e8)]).select(grid.zone)) == [
        (9 * 10**11 + 5,)
    ]


@pytest.mark.parametrize(
    "kind, values",
    [(Grid, (0, 4)), (Grid, (4, 4, 1e6)), (Field, ("a", -1)), (Field, ("a", 0, "?"))],
)
def test_invalid_config_raises_value_error(kind, values):
    with pytest.raises(ValueError):
        kind(*values)
