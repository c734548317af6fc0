"""Vehicle type classification from motion features."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit, when

from kerbflow.functions.numbers import sql_weighted_sum
from kerbflow.operators.history import get_current_rows, build_timelines
from kerbflow.operators.learning import HOLDOUT_CONDITION, gram_matrix, product_sums
from kerbflow.operators.measures import to_named_columns
from kerbflow.operators.timelines import with_neighbours
from kerbflow.sources.scratch import materialize
from kerbflow.sources.tables import read_table

VEHICLE_TYPES = ("bus", "delivery", "motorcycle", "passenger", "truck")

# The reporting interval is a feature because longer intervals smooth out measured acceleration.
_FEATURES = {
    "top_speed": "max(speed)",
    "mean_speed": "avg(speed)",
    "top_gain": "max(gain)",
    "strong_gain": "try_divide(sum(gain * gain * gain * gain), sum(gain * gain * gain))",
    "interval_s": "min(previous_s)",
}
_TERMS = ("1", *_FEATURES)
_MIN_VARIANCE = 1e-6


def extract_vehicle_features(history: DataFrame) -> DataFrame:
    """Return each vehicle's most frequently reported type and log-transformed motion features."""
    timelines = build_timelines(get_current_rows(history, "speed", "vehicle_type"))
    lagged = with_neighbours(timelines, previous=["speed"])
    positive_acceleration = expr(
        "if(speed > previous_speed, (speed - previous_speed) / previous_s, NULL)"
    )
    # Counts are negated so that least() picks the most frequent type, or null if all are zero.
    type_counts = ", ".join(
        f"(-count_if(vehicle_type = '{name}'), '{name}')" for name in VEHICLE_TYPES
    )
    aggregations = {
        "held_out": HOLDOUT_CONDITION,
        "stated_type": f"least((0L, string(NULL)), {type_counts}).col2",
        **{name: f"ln(abs({feature}) + 0.1D)" for name, feature in _FEATURES.items()},
    }
    return (
        lagged.withColumn("gain", positive_acceleration)
        .groupBy("vehicle_id")
        .agg(*to_named_columns(aggregations))
    )


def classify_vehicles(history: DataFrame) -> DataFrame:
    """Add a ``predicted_type`` per vehicle using linear discriminant analysis of motion features.

    Vehicles with no observed positive acceleration fall back to the majority class.
    """
    features = materialize(extract_vehicle_features(history))
    prediction = _fit(features.where("NOT held_out AND stated_type IS NOT NULL"))
    return features.withColumn("predicted_type", prediction).drop(*_FEATURES)


def _fit(training: DataFrame) -> Column:
    has_all_features = expr(" + ".join(_FEATURES)).isNotNull().alias("is_complete")
    group_stats = training.groupBy("stated_type", has_all_features).agg(
        count("*").alias("vehicles"), product_sums(_TERMS).alias("sums")
    )
    class_counts = dict.fromkeys(VEHICLE_TYPES, 0)
    gram_matrices = {}
    for group in group_stats.take(2 * len(VEHICLE_TYPES)):
        class_counts[group.stated_type] += group.vehicles
        if group.is_complete:
            gram_matrices[group.stated_type] = gram_matrix(group.sums)
    majority_class = lit(
        max(class_counts, key=class_counts.get) if any(class_counts.values()) else None
    ).cast("string")
    if not gram_matrices:
        return majority_class
    scores = (
        f"({sql_weighted_sum(w, _TERMS)}, '{label}')"
        for label, w in _fit_discriminants(gram_matrices).items()
    )
    predicted_class = expr(f"array_max(array({', '.join(scores)})).col2")
    return when(has_all_features, predicted_class).otherwise(majority_class)


def _fit_discriminants(gram_matrices: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Return LDA weights per vehicle type, assuming Gaussian features with a pooled covariance."""
    class_counts = {label: gram[0, 0] for label, gram in gram_matrices.items()}
    class_means = {
        label: gram[0, 1:] / gram[0, 0] for label, gram in gram_matrices.items()
    }
    scatter = sum(
        gram_matrices[k][1:, 1:] - class_counts[k] * np.outer(mu, mu)
        for k, mu in sorted(class_means.items())
    )
    covariance = scatter / sum(class_counts.values()) + _MIN_VARIANCE * np.eye(
        len(_FEATURES)
    )
    weights = {}
    for label, mean in class_means.items():
        coefficients = np.linalg.solve(covariance, mean)
        weights[label] = np.append(
            np.log(class_counts[label]) - coefficients @ mean / 2, coefficients
        )
    return weights


def vehicle_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's reported and predicted type, for imputing missing types."""
    return classify_vehicles(read_table(spark, data_dir, "fcd_history"))
