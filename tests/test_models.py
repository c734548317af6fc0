"""Tests for model accuracy on held-out data and for leakage of held-out data into training."""

import math
from collections import Counter
from datetime import datetime
from itertools import product
from statistics import fmean, mode

import numpy as np
import pytest
from pyspark.sql.functions import expr

from kerbflow.plans import models
from kerbflow.plans.models.emission_models import fit_speed_curves, predict_co2
from kerbflow.plans.models.forecast import forecast_last_day
from kerbflow.plans.models.road_patterns import cluster_roads
from kerbflow.plans.models.roads import impute_roads
from kerbflow.plans.models.vehicle_types import VEHICLE_TYPES, classify_vehicles
from kerbflow.plans.models.zoning import learn_zones
from kerbflow.sources.feeds import EMS, FCD
from kerbflow.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    timestamp_at,
    group_by_key,
    history,
    rows,
    select,
)


def overwrite_held_out(df, column: str, value_sql: str):
    return df.withColumn(column, expr(f"if(vehicle_id % 5 = 0, {value_sql}, {column})"))


def test_speed_curves_match_least_squares_fit(spark, data_dir):
    query = "SELECT * FROM ems_readings WHERE speed BETWEEN 0 AND 70 AND emission_class IS NOT NULL"
    groups = group_by_key(
        select(data_dir, query), lambda row: (row.emission_class, row.pollutant)
    )
    expected = []
    for key, group in groups.items():
        speeds, rates = np.array([(row.speed, row.reading) for row in group]).T
        if len(set(speeds)) >= 30:
            curve = np.polynomial.Polynomial.fit(speeds, rates, 2)
            rmse = math.sqrt(fmean((rates - curve(speeds)) ** 2))
            expected.append((*key, len(group), *curve(np.array([5, 10, 15])), rmse))
    assert expected
    assert_same_rows(rows(models.speed_emission_curves(spark, data_dir)), expected)


def test_speed_curves_recover_exact_quadratic_from_narrow_speed_range():
    speeds = [69 + n / 32 for n in range(30)]
    records = [
        dict(
            reported_at=timestamp_at(n),
            emission_class="c",
            speed=v,
            co=0.0,
            co2=1000 + v * v,
        )
        for n, v in enumerate(speeds)
    ]
    assert_same_rows(
        rows(fit_speed_curves(history(EMS, *records))),
        [
            ("c", "co", 30, 0.0, 0.0, 0.0, 0.0),
            ("c", "co2", 30, 1025.0, 1100.0, 1225.0, 0.0),
        ],
    )


def test_co2_model_outperforms_mean_baseline(spark, large_dir):
    labelled_rows = rows(
        models.co2_from_motion_model(spark, large_dir).dropna(subset="co2")
    )
    train_mean = fmean(row.co2 for row in labelled_rows if not row.held_out)
    test_rows = [row for row in labelled_rows if row.held_out]
    squared_error = sum((row.predicted_co2 - row.co2) ** 2 for row in test_rows)
    assert squared_error <= 0.1 * sum((train_mean - row.co2) ** 2 for row in test_rows)


def test_co2_model_covers_every_step_and_ignores_held_out_readings(spark, odd_dir):
    steps_sql = """
        SELECT vehicle_id, reported_at, vehicle_id % 5 = 0, speed,
            (speed - lag(speed) OVER w) / epoch(reported_at - lag(reported_at) OVER w), co2
        FROM ems_current WHERE speed IS NOT NULL
        WINDOW w AS (PARTITION BY vehicle_id ORDER BY reported_at)
        QUALIFY epoch(reported_at - lag(reported_at) OVER w) <= 5
    """
    history_df = read_table(spark, odd_dir, "ems_history")
    result_df = predict_co2(history_df)
    assert_same_rows(rows(result_df.drop("predicted_co2")), select(odd_dir, steps_sql))
    assert all(0 <= row.predicted_co2 < math.inf for row in rows(result_df))
    perturbed_result_df = predict_co2(overwrite_held_out(history_df, "co2", "1e6"))
    assert_same_rows(rows(perturbed_result_df.drop("co2")), rows(result_df.drop("co2")))


def test_co2_model_fits_each_emission_class_separately():
    def make_record(class_index, second):
        vehicle = dict(
            vehicle_id=5 * class_index + 1, emission_class=f"class {class_index}"
        )
        return dict(
            vehicle,
            reported_at=timestamp_at(second),
            speed=10,
            co2=1000 + 100 * class_index,
        )

    records = (
        make_record(class_index, second)
        for class_index in range(40)
        for second in range(100)
    )
    predictions = rows(predict_co2(history(EMS, *records)))
    assert len({row.co2 for row in predictions}) == 40
    assert all(abs(row.predicted_co2 - row.co2) < 10 for row in predictions)


def test_forecast_outperforms_zone_mean_baseline(spark, large_dir):
    query = """
        SELECT zone, report_date, time_bucket(INTERVAL 5 MINUTE, reported_at) AS start,
            count(*) AS n
        FROM fcd_current WHERE zone IS NOT NULL GROUP BY ALL
    """
    counts = select(large_dir, query)
    last_day = max(row.report_date for row in counts)
    train_rows = [row for row in counts if 1 <= (last_day - row.report_date).days <= 7]
    rows_by_zone = group_by_key(train_rows, lambda row: row.zone)
    window_starts = {row.start for row in train_rows}
    result = rows(models.zone_traffic_forecast(spark, large_dir))
    slots = {datetime.combine(last_day, start.timetz()) for start in window_starts}
    assert sorted(row[:2] for row in result) == sorted(product(rows_by_zone, slots))
    actual = {(row.zone, row.start): row.n for row in counts}
    assert all(
        row.actual == actual.get(row[:2], 0) and row.forecast >= 0 for row in result
    )
    zone_means = {
        zone: sum(row.n for row in group) / len(window_starts)
        for zone, group in rows_by_zone.items()
    }
    absolute_error = sum(abs(row.forecast - row.actual) for row in result)
    assert absolute_error <= 0.6 * sum(
        abs(zone_means[row.zone] - row.actual) for row in result
    )


def test_forecast_trains_only_on_previous_week():
    def forecast(*seconds):
        records = (
            dict(reported_at=timestamp_at(second), x=1, y=1) for second in seconds
        )
        return rows(forecast_last_day(history(FCD, *records)))

    week = 7 * 86_400
    assert forecast(0, 1, week) == [(0, timestamp_at(week), 1, 2.0)]
    assert forecast(-86_400, 0, 1, week + 1, week + 2, week + 900) == [
        (0, timestamp_at(week), 2, 2.0)
    ]
    assert forecast(0, 1) == []


def test_learned_zones_converge_and_outperform_grid_baseline(spark, data_dir):
    in_bounds_sql = """
        SELECT x, y, zone FROM fcd_current
        WHERE x > -74.273621 AND x < 25447.74 AND y > -1.68 AND y < 36412.67
    """
    x, y, grid_zones = np.array(select(data_dir, in_bounds_sql)).T
    points = x + 1j * y
    zones = sorted(rows(models.learned_zones(spark, data_dir)))
    centroids = [(zone.centre_x, zone.centre_y) for zone in zones]
    assert [zone.zone for zone in zones] == list(range(16)) and centroids == sorted(
        set(centroids)
    )
    offsets = points[:, None] - np.array([complex(*centroid) for centroid in centroids])
    nearest_zone = np.abs(offsets).argmin(axis=1)
    for zone in zones:
        residuals = offsets[nearest_zone == zone.zone, zone.zone]
        assert zone.reports == len(residuals) and abs(residuals.mean()) <= 100
        assert zone.squared_error == pytest.approx((np.abs(residuals) ** 2).sum())
    grid_clusters = [points[grid_zones == zone] for zone in set(grid_zones)]
    assert sum(zone.squared_error for zone in zones) <= sum(
        len(p) * p.var() for p in grid_clusters
    )


@pytest.mark.parametrize("distinct", [1, 3, 17])
def test_nearby_points_get_separate_centroids(distinct):
    records = [
        dict(reported_at=timestamp_at(n), x=0.1 * (n % distinct), y=0.7)
        for n in range(3 * distinct)
    ]
    zones = rows(learn_zones(history(FCD, *records)))
    assert len(zones) == min(distinct, 16) and sum(
        zone.reports for zone in zones
    ) == len(records)


@pytest.mark.parametrize("apart", [5e-10, math.ulp(100.1)])
def test_nearly_identical_points_get_separate_centroids(apart):
    records = [
        dict(reported_at=timestamp_at(n), x=100.1 + n % 3 * apart, y=0.7)
        for n in range(21)
    ]
    assert [zone.reports for zone in rows(learn_zones(history(FCD, *records)))] == [
        7,
        7,
        7,
    ]


def test_points_share_centroid_when_squared_distance_underflows():
    records = [
        dict(reported_at=timestamp_at(n), x=x, y=1) for n, x in enumerate([0, 1e-200])
    ]
    assert [zone.reports for zone in rows(learn_zones(history(FCD, *records)))] == [2]


def test_classifier_outperforms_majority_class_baseline(spark, large_dir):
    labelled_rows = rows(
        models.vehicle_type_classifier(spark, large_dir).dropna(subset="stated_type")
    )
    majority_class = mode(row.stated_type for row in labelled_rows if not row.held_out)
    test_rows = [row for row in labelled_rows if row.held_out]
    accuracy = fmean(row.predicted_type == row.stated_type for row in test_rows)
    assert (
        accuracy >= fmean(row.stated_type == majority_class for row in test_rows) + 0.2
    )


def test_classifier_labels_every_vehicle_and_ignores_held_out_types(spark, data_dir):
    records = select(data_dir, "SELECT vehicle_id, vehicle_type FROM fcd_current")
    expected = []
    for vehicle_id, group in group_by_key(records, lambda row: row.vehicle_id).items():
        type_counts = Counter(
            row.vehicle_type for row in group if row.vehicle_type in VEHICLE_TYPES
        )
        label = max(sorted(type_counts), key=type_counts.get, default=None)
        expected.append((vehicle_id, vehicle_id % 5 == 0, label))
    history_df = read_table(spark, data_dir, "fcd_history")
    result_df = classify_vehicles(history_df)
    assert_same_rows(rows(result_df.drop("predicted_type")), expected)
    train_labels = {label for _, held_out, label in expected if label and not held_out}
    assert {row.predicted_type for row in rows(result_df)} <= train_labels
    perturbed_result_df = classify_vehicles(
        overwrite_held_out(history_df, "vehicle_type", "'motorcycle'")
    )
    assert_same_rows(
        rows(perturbed_result_df.drop("stated_type")),
        rows(result_df.drop("stated_type")),
    )


def test_classifier_handles_missing_motion_features_or_training_data():
    train_record, held_out_record = (
        dict(vehicle_id=n, reported_at=timestamp_at(0), vehicle_type="bus")
        for n in (1, 5)
    )
    predictions = rows(classify_vehicles(history(FCD, train_record, held_out_record)))
    assert [row.predicted_type for row in predictions] == ["bus", "bus"]
    assert rows(classify_vehicles(history(FCD, held_out_record))) == [
        (5, True, "bus", None)
    ]


LOCATED_REPORTS_SQL = """
    SELECT vehicle_id, reported_at, vehicle_id % 5 = 0 AS held_out, nullif(road, '') AS stated,
        floor(x / 50) AS i, floor(y / 50) AS j
    FROM fcd_current WHERE zone IS NOT NULL
"""


def test_road_imputation_is_accurate_for_held_out_vehicles(spark, sample_dir):
    located_reports = select(sample_dir, LOCATED_REPORTS_SQL)
    train_road_cells = {
        row[3:] for row in located_reports if row.stated and not row.held_out
    }
    result = rows(models.missing_road_recovery(spark, sample_dir))
    predictions = {row[:2]: row.predicted_road for row in result}
    matches = [
        predictions[row[:2]] == row.stated
        for row in located_reports
        if row.held_out and row[3:] in train_road_cells
    ]
    assert len(matches) > 500 and fmean(matches) >= 0.95


def test_road_imputation_covers_training_cells_and_ignores_held_out_lanes(
    spark, odd_dir
):
    splits = group_by_key(
        select(odd_dir, LOCATED_REPORTS_SQL),
        lambda row: bool(row.stated) and not row.held_out,
    )
    train_rows_by_cell = group_by_key(splits[True], lambda row: row[4:])
    history_df = read_table(spark, odd_dir, "fcd_history")
    result = rows(impute_roads(history_df))
    assert_same_rows((row[:4] for row in result), (row[:4] for row in splits[False]))
    predictions = {row[:2]: row.predicted_road for row in result}
    for row in splits[False]:
        assert predictions[row[:2]] in (
            {train_row.stated for train_row in train_rows_by_cell.get(row[4:], [])}
            or {None}
        )
    perturbed_result = rows(
        impute_roads(overwrite_held_out(history_df, "lane", "'elsewhere'"))
    )
    assert {row[:2]: row.predicted_road for row in perturbed_result} == predictions


def test_clustering_recovers_synthetic_road_patterns():
    traffic_by_pattern = {
        "commuter": [(1800 + 10 * n, "passenger", 4.0) for n in range(60)],
        "freight": [(100 * n, "truck", 12.0) for n in range(15)],
        "local": [(3000 + 400 * n, "passenger", 8.0) for n in range(4)],
    }
    records = [
        dict(
            lane=f"{pattern} {n}",
            reported_at=timestamp_at(second),
            vehicle_type=vehicle_type,
            speed=speed,
        )
        for pattern, traffic in traffic_by_pattern.items()
        for n in range(6)
        for second, vehicle_type, speed in traffic[n % 2 :]
    ]
    roads = rows(
        cluster_roads(
            history(
                FCD, *({**record, "vehicle_id": n} for n, record in enumerate(records))
            )
        )
    )
    assert len(roads) == 18 and all(
        road.road.startswith(road.pattern) for road in roads
    )


def test_every_road_is_assigned_a_pattern(spark, data_dir):
    roads = rows(models.road_traffic_patterns(spark, data_dir))
    expected = select(data_dir, "SELECT road, count(*) FROM streets GROUP BY road")
    assert_same_rows(((road.road, road.reports) for road in roads), expected)
    assert {road.pattern for road in roads} == {"commuter", "freight", "local"}


def test_single_road_is_labelled_local():
    (road,) = rows(
        cluster_roads(history(FCD, dict(reported_at=timestamp_at(0), lane="a")))
    )
    assert road.pattern == "local"
