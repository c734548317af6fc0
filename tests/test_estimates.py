"""Tests comparing approximate queries with exact results."""

from bisect import bisect_left, bisect_right

from kerbflow import streaming
from kerbflow.plans import emissions, traffic
from kerbflow.plans.traffic.distinct_vehicles import (
    estimate_vehicles,
    store_vehicle_sketches,
)
from tests.support import group_by_key, rows, select


def assert_within_tolerance(
    estimated_rows: list, exact_rows: list, usually: tuple, always: tuple
) -> None:
    """Assert the last column is within ``usually`` for at least 95% of rows and ``always`` for all.

    Each tolerance is a (relative, absolute) pair; whichever allows the larger error applies.
    """
    estimates, exact_values = (
        {row[:-1]: row[-1] for row in table} for table in (estimated_rows, exact_rows)
    )
    assert (
        len(estimated_rows) == len(exact_rows)
        and estimates.keys() == exact_values.keys()
    )

    def count_within_tolerance(rel_tol: float, abs_tol: int) -> int:
        return sum(
            abs(estimates[key] - n) <= max(rel_tol * n, abs_tol)
            for key, n in exact_values.items()
        )

    assert count_within_tolerance(*usually) >= 0.95 * len(
        exact_rows
    ) and count_within_tolerance(*always) == len(exact_rows)


def test_lane_vehicles(spark, large_dir):
    exact_sql = """
        SELECT road, zone, time_bucket(INTERVAL 30 SECOND, clock_time) - to_seconds(age),
            count(*), count(DISTINCT vehicle)
        FROM (SELECT *, unnest([0, 30]) AS age FROM fcd_reports)
        WHERE clock_time IS NOT NULL AND vehicle <> '' GROUP BY ALL
    """
    estimated_rows = rows(streaming.lane_vehicles_approx_stream(spark, large_dir))
    assert_within_tolerance(
        estimated_rows, select(large_dir, exact_sql), usually=(0.1, 1), always=(0.25, 5)
    )


def test_zone_vehicles(spark, large_dir):
    exact_sql = """
        SELECT grain, zone, period, count(DISTINCT vehicle_id)
        FROM (
            SELECT vehicle_id, make_timestamp(epoch_us(reported_at)) AS time,
                TRY_CAST(4 * trunc((y + 1.68) / 9103.5875)
                    + trunc((x + 74.273621) / 6380.5034052500005) AS INTEGER) AS zone,
                unnest(['hour', 'day', 'all']) AS grain,
                unnest([date_trunc('hour', time), date_trunc('day', time), NULL]) AS period
            FROM fcd_history
            WHERE abs(x) < 1e9 AND abs(y) < 1e9 AND vehicle_id IS NOT NULL AND time IS NOT NULL
        )
        GROUP BY ALL
    """
    estimated_rows = rows(traffic.zone_distinct_vehicles_approx(spark, large_dir))
    assert_within_tolerance(
        estimated_rows, select(large_dir, exact_sql), usually=(0.05, 1), always=(0.1, 3)
    )


def test_pollutant_quantiles(spark, large_dir):
    query = "SELECT zone, hour_start, pollutant, reading FROM ems_readings WHERE zone IS NOT NULL"
    groups = group_by_key(select(large_dir, query), lambda row: row[:3])
    estimated_rows = rows(emissions.zone_pollutant_quantiles_approx(spark, large_dir))
    assert sorted(row[:3] for row in estimated_rows) == sorted(groups)
    for row in estimated_rows:
        values, n = sorted(record.reading for record in groups[row[:3]]), row.readings
        assert (
            n == len(values)
            and row.p50 <= row.p95 <= row.p99 <= row.max_value == values[-1]
        )
        for quantile, estimate in {0.5: row.p50, 0.95: row.p95, 0.99: row.p99}.items():
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(abs(rank - quantile * n) <= 0.005 * n + 1 for rank in ranks)


def test_heavy_roads(spark, large_dir):
    counts = dict(
        select(large_dir, "SELECT road, count(*) FROM fcd_reports GROUP BY road")
    )
    total = sum(counts.values())
    heavy_hitters = rows(traffic.heavy_roads_approx(spark, large_dir))
    required_roads, allowed_roads = (
        {road for road, n in counts.items() if n >= p * total} for p in (0.005, 0.004)
    )
    assert (
        required_roads
        and required_roads <= {row.road for row in heavy_hitters} <= allowed_roads
    )
    for road, reports, total_reports in heavy_hitters:
        assert total_reports == total and abs(reports - counts[road]) <= 0.001 * total


def test_vehicle_estimates_are_unaffected_by_duplicates_and_repartitioning(
    spark, tmp_path
):
    records_df = spark.range(0, 33_600, numPartitions=1).selectExpr(
        "id AS vehicle_id",
        "timestamp_seconds(0) AS reported_at",
        "7000D * (int(id >= 600) + int(id >= 3600)) AS x",
        "1D AS y",
    )
    baseline, duplicated, repartitioned = (
        sorted(
            rows(
                estimate_vehicles(
                    store_vehicle_sketches(input_df, f"{tmp_path}/{n}").read()
                )
            )
        )
        for n, input_df in enumerate(
            [records_df, records_df.union(records_df), records_df.repartition(7)]
        )
    )
    assert len(baseline) == 9 and baseline == duplicated == repartitioned
