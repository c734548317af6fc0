"""Tests for ordered scans, quantiles, timelines and heavy hitters against plain Python results."""

import math
import statistics
from collections import Counter
from random import Random

import pytest
from kerbflow.operators.heavy_hitters import find_heavy_hitters
from kerbflow.operators.history import (
    get_located_rows,
    get_street_rows,
    build_timelines,
)
from kerbflow.operators.timelines import (
    SLICE_SECONDS,
    partition_by_time_slice,
    summarise_runs,
    as_of_join,
    with_neighbours,
)
from kerbflow.sources.feeds import FCD
from tests.support import timestamp_at, make_df, history, rows


@pytest.fixture(autouse=True)
def many_tasks(spark):
    """Disable AQE partition coalescing so that small shuffles still span multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def sequences():
    """Return sorted (position, value) pairs for each key, skewed towards one hot key."""
    rng = Random(0)
    return {
        key: sorted(
            (pos, rng.randint(-50, 49)) for pos in rng.sample(range(-999, 999), n)
        )
        for key, n in {"hot": 600, "pair": 2, "lone": 1, "some": 40}.items()
    }


def sequences_to_df(sequences):
    records = [(key, *pair) for key, pairs in sequences.items() for pair in pairs]
    return make_df("key string, pos bigint, value bigint", records).repartition(5)


def test_latest_version_is_selected_before_filtering():
    original = dict(reported_at=timestamp_at(0), x=1.0, y=1.0, lane="a")
    correction = original | {"x": math.nan, "lane": ":j"}
    null_vehicle = original | {"vehicle_id": None}
    history_df = history(FCD, original, correction, null_vehicle)
    assert rows(get_located_rows(history_df)) == rows(get_street_rows(history_df)) == []
    assert rows(build_timelines(get_street_rows(history_df))) == []


def test_skewed_versions_are_deduplicated_before_time_slicing(spark):
    versions_df = spark.range(100_000).selectExpr(
        *("id AS report_id", "1L AS vehicle_id", "string(id) AS lane"),
        "timestamp_seconds(100 + least(id, 2)) AS reported_at",
    )
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    job_ids_before = set(get_job_ids())
    timelines_df = build_timelines(get_street_rows(versions_df))
    assert set(get_job_ids()) <= job_ids_before
    assert timelines_df.count() == 3
    assert sorted(row.lane for row in rows(timelines_df)) == ["0", "1", "99999"]


def make_timeline(*labelled_seconds):
    records = [(1, timestamp_at(second), label) for second, label in labelled_seconds]
    return partition_by_time_slice(
        make_df("vehicle_id bigint, reported_at timestamp, label string", records), 10
    )


def test_neighbours_are_found_across_slice_boundary():
    boundary = SLICE_SECONDS
    timeline_df = make_timeline(
        (boundary - 10, "a"), (boundary, "b"), (boundary + 10.000001, "c")
    )
    neighbours_df = with_neighbours(timeline_df, ["label"], ["label"])
    assert sorted(
        rows(
            neighbours_df.select("label", "previous_label", "previous_s", "next_label")
        )
    ) == [
        ("a", None, None, "b"),
        ("b", "a", 10.0, None),
        ("c", None, None, None),
    ]


def test_run_can_span_multiple_slices():
    end = 5 * SLICE_SECONDS
    long_run = [(second, "a") for second in range(-5, end, 5)]
    timeline_df = make_timeline(
        (-6, "b"), *long_run, (end, "b"), (end + 1, "a"), (end + 12, "a")
    )
    runs_df = summarise_runs(
        with_neighbours(timeline_df, ["label"], ["label"]), "label", {}
    )
    assert sorted(rows(runs_df.select("first_at", "last_at", "label", "reports"))) == [
        (timestamp_at(-6), timestamp_at(-6), "b", 1),
        (timestamp_at(-5), timestamp_at(end - 5), "a", len(long_run)),
        (timestamp_at(end), timestamp_at(end), "b", 1),
        (timestamp_at(end + 1), timestamp_at(end + 1), "a", 1),
        (timestamp_at(end + 12), timestamp_at(end + 12), "a", 1),
    ]


def test_as_of_join_matches_latest_state_within_tolerance():
    expected_labels = {-6: None, -5: "a", 5: "a", 5.000001: None, 20: "b", 21: "c"}
    left_df = make_timeline(*expected_labels.items()).withColumnRenamed(
        "label", "wanted"
    )
    joined_rows = rows(
        as_of_join(left_df, make_timeline((-5, "a"), (20, "b"), (20.5, "c")), "label")
    )
    assert len(joined_rows) == len(expected_labels) and all(
        row.label == row.wanted for row in joined_rows
    )


def test_as_of_join_handles_empty_side():
    non_empty_df = make_timeline((0, "a"))
    empty_df = make_timeline((0, "a")).where("label = 'b'")
    assert rows(
        as_of_join(non_empty_df.drop("label"), empty_df, "label").select("label")
    ) == [(None,)]
    assert rows(as_of_join(empty_df.drop("label"), non_empty_df, "label")) == []


@pytest.mark.parametrize("heavy_first", [True, False])
def test_heavy_hitter_error_bounds_hold_regardless_of_input_order(heavy_first):
    counts = Counter({"a": 9000, "b": 3000, "": 2700, "d": 2399})
    counts.update(f"rare {n}" for n in range(60_000 - counts.total()))
    values = sorted(counts.elements(), reverse=not heavy_first)
    result = rows(
        find_heavy_hitters(
            make_df("t string", zip([*values, None])).coalesce(2), "t", 0.05, 0.01
        )
    )
    assert {"a", "b"} <= {row.t for row in result} <= {"a", "b", ""}
    assert all(
        row.total == 60_000 and 0 <= counts[row.t] - row.estimate <= 600
        for row in result
    )
