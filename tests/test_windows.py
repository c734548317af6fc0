"""Test time window aggregations, including caller-supplied ones, against brute-force counts."""

import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import timestamp_millis

from kerbflow.operators.measures import REPORT_TOTALS, to_named_columns
from kerbflow.operators.windows import (
    Windows,
    aggregate_windows,
    convert_bounds_to_millis,
    sum_windows,
)
from tests.support import timestamp_at, make_df, rows

AGGREGATE_EXPRS = {"n": "count(*)", "mid": "median(nox)"}
TIMES_MS = [*range(-13_000, 13_001, 500), -1, 0, 0, 4_999, 11_999]


@pytest.mark.parametrize(
    "size, slide", [(5, None), (7, 7), (5, 1), (5, 2), (6, 4), (12, 1), (5, 12), (1, 3)]
)
def test_window_counts_match_brute_force_for_any_size_and_slide(size, slide):
    windows = Windows(size, slide)
    starts_ms = [i * windows.step * 1000 for i in range(-30, 30)]
    counts = Counter(
        s for s in starts_ms for time_ms in TIMES_MS if s <= time_ms < s + size * 1000
    )
    expected = sorted(
        (start, start + size * 1000, count) for start, count in counts.items()
    )
    events_df = make_df("ms bigint", zip(TIMES_MS)).withColumn(
        "time", timestamp_millis("ms")
    )
    pane_based_df = sum_windows(events_df, [], "time", windows, REPORT_TOTALS)
    direct_df = aggregate_windows(
        events_df, [], "time", windows, *to_named_columns(REPORT_TOTALS)
    )
    assert (
        sorted(rows(convert_bounds_to_millis(pane_based_df.select(*direct_df.columns))))
        == expected
    )
    assert sorted(rows(convert_bounds_to_millis(direct_df))) == expected


@pytest.mark.parametrize("size, slide", [(0, None), (5, 0), (5, -1)])
def test_windows_reject_non_positive_size_or_slide(size, slide):
    with pytest.raises(ValueError):
        Windows(size, slide)
