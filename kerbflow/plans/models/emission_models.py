"""Regression models of emission rates from vehicle speed and acceleration."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, pandas_udf

from kerbflow.functions.numbers import sql_weighted_sum
from kerbflow.operators.history import get_current_rows, build_timelines
from kerbflow.operators.learning import HOLDOUT_CONDITION, gram_matrix, product_sums
from kerbflow.operators.measures import to_named_columns
from kerbflow.operators.timelines import with_neighbours
from kerbflow.sources.feeds import POLLUTANTS
from kerbflow.sources.scratch import materialize
from kerbflow.sources.tables import read_table

_MAX_SPEED = 70
_MAX_STEP_S = 5

# Speed v in tens of m/s and acceleration a in m/s^2, both clamped to physically plausible ranges.
_MOTION_FEATURES = {
    "v": f"least(greatest(speed, 0D), {_MAX_SPEED}D) / 10",
    "a": "least(greatest(acceleration, -10D), 10D)",
    "pulling": "double(acceleration > -0.7D)",
    "label": "lower(trim(emission_class))",
}
# Engine power terms: idling, rolling resistance, drag and acceleration. Hard braking cuts off fuel.
_TERMS = (
    "pulling",
    "pulling * v",
    "pulling * v * v",
    "pulling * v * v * v",
    "pulling * a",
    "pulling * a * v",
    "1 - pulling",
    "(1 - pulling) * v",
)
_RIDGE_PENALTY = 1.0

_CURVE_KEYS = ("emission_class", "pollutant")
_CURVE_SPEEDS = (5, 10, 15)


def with_acceleration(history: DataFrame) -> DataFrame:
    """Compute acceleration for current rows, dropping those with no recent prior speed reading."""
    timelines = build_timelines(
        get_current_rows(history, "speed", "co2", "emission_class"), _MAX_STEP_S
    )
    lagged = with_neighbours(timelines.dropna(subset="speed"), previous=["speed"])
    return lagged.dropna(subset="previous_s").selectExpr(
        "vehicle_id",
        "reported_at",
        f"{HOLDOUT_CONDITION} AS held_out",
        "speed",
        "(speed - previous_speed) / previous_s AS acceleration",
        "co2",
        "emission_class",
    )


def predict_co2(history: DataFrame) -> DataFrame:
    """Add ``predicted_co2`` from a ridge regression on engine power terms per emission class.

    Class weights are regularised toward the fleet-wide weights to stabilise classes with few
    readings. Rows whose class is null or has no training data fall back to the fleet-wide weights.
    """
    readings = materialize(with_acceleration(history))
    features = readings.withColumns(
        {name: F.expr(expr) for name, expr in _MOTION_FEATURES.items()}
    )
    fleet_weights, class_weights = _fit_co2(
        features.where("NOT held_out AND co2 IS NOT NULL")
    )
    class_prediction = " + ".join(
        f"weights[{index}] * ({term})" for index, term in enumerate(_TERMS)
    )
    prediction = f"greatest(coalesce({class_prediction}, {sql_weighted_sum(fleet_weights, _TERMS)}), 0D) AS predicted_co2"
    output_columns = readings.drop("emission_class").columns
    return features.join(class_weights, "label", "left").selectExpr(
        *output_columns, prediction
    )


def _fit_co2(training: DataFrame) -> tuple[np.ndarray, DataFrame]:
    """Return the fitted fleet-wide weights and a DataFrame of ``weights`` per ``label``."""
    group_stats = materialize(
        training.rollup("label").agg(
            grouping("label").alias("is_fleet"),
            count("*").alias("rows"),
            product_sums([*_TERMS, "co2"]).alias("sums"),
        )
    )
    fleet_weights = np.zeros(len(_TERMS))
    if fleet_stats := group_stats.where("is_fleet = 1").first():
        fleet_weights = _ridge_weights(
            fleet_stats.sums, fleet_weights, 1e-6 * fleet_stats.rows
        )

    @pandas_udf("array<double>")
    def solve_ridge(sums: pd.Series) -> pd.Series:
        return sums.map(
            lambda class_sums: _ridge_weights(class_sums, fleet_weights, _RIDGE_PENALTY)
        )

    class_weights = group_stats.where("label IS NOT NULL").select(
        "label", solve_ridge("sums").alias("weights")
    )
    return fleet_weights, materialize(class_weights)


def _ridge_weights(sums: list[float], prior: np.ndarray, penalty: float) -> np.ndarray:
    gram = gram_matrix(sums)
    xtx, xty = gram[:-1, :-1], gram[:-1, -1]
    return np.linalg.lstsq(xtx + penalty * np.eye(len(prior)), xty + penalty * prior)[0]


def fit_speed_curves(history: DataFrame, min_distinct_speeds: int = 30) -> DataFrame:
    """Fit a least-squares quadratic of rate against speed per class and pollutant, with its RMSE.

    Readings are pre-aggregated to one row per speed. To avoid catastrophic cancellation, the fit
    uses central moments and the RMSE is computed directly from the residuals.
    """
    rates = materialize(_rates_by_speed(history))
    means = rates.groupBy(*_CURVE_KEYS).agg(
        F.expr("count(*) AS speeds"),
        F.expr("sum(n * speed) / sum(n) AS mean_speed"),
        F.expr("sum(n * rate) / sum(n) AS mean_rate"),
    )
    centred = rates.join(
        means.where(col("speeds") >= min_distinct_speeds), list(_CURVE_KEYS)
    ).withColumns({"u": F.expr("speed - mean_speed"), "r": F.expr("rate - mean_rate")})
    # Each moment is named after its factors, e.g. "uur" is the weighted mean of u * u * r.
    moment_names = ["uu", "uuu", "uuuu", "ur", "uur"]
    moments = {name: f"sum(n * {' * '.join(name)}) / sum(n)" for name in moment_names}
    determinant = "uu * (uuuu - uu * uu) - uuu * uuu"
    curves = (
        centred.groupBy(*_CURVE_KEYS)
        .agg(*to_named_columns(moments))
        .withColumn("bend", F.expr(f"try_divide(uu * uur - uuu * ur, {determinant})"))
        .withColumn("slope", F.expr("try_divide(ur - bend * uuu, uu)"))
    )

    def predict_rate(speed: int | str) -> str:
        u = f"({speed} - mean_speed)"
        return f"(mean_rate + slope * {u} + bend * ({u} * {u} - uu))"

    aggregations = {
        "readings": "sum(n)",
        **{
            f"rate_at_{speed}": f"max({predict_rate(speed)})" for speed in _CURVE_SPEEDS
        },
        "rmse": f"sqrt(sum(n * (scatter + pow(rate - {predict_rate('speed')}, 2))) / sum(n))",
    }
    return (
        centred.join(curves, list(_CURVE_KEYS))
        .groupBy(*_CURVE_KEYS)
        .agg(*to_named_columns(aggregations))
    )


def _rates_by_speed(history: DataFrame) -> DataFrame:
    readings = get_current_rows(history, "speed", "emission_class", *POLLUTANTS)
    readings = readings.where(
        f"speed BETWEEN 0 AND {_MAX_SPEED} AND emission_class IS NOT NULL"
    )
    pollutant_stats = ", ".join(
        f"('{name}', count({name}), avg({name}), var_pop({name}))"
        for name in POLLUTANTS
    )
    speed_stats = readings.groupBy("emission_class", "speed").agg(
        F.expr(f"array({pollutant_stats}) AS figures")
    )
    unpivot_expr = "inline(figures) AS (pollutant, n, rate, scatter)"
    return speed_stats.selectExpr("emission_class", "speed", unpivot_expr).where(
        "n > 0"
    )


def co2_from_motion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict CO2 from speed, acceleration and emission class to impute missing sensor readings."""
    return predict_co2(read_table(spark, data_dir, "ems_history"))


def speed_emission_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit pollutant rate against speed for each emission class, for evaluating speed limits."""
    return fit_speed_curves(read_table(spark, data_dir, "ems_history"))
