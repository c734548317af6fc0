"""Clustering of roads into commuter, freight and local by their daily traffic profiles."""

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, log1p

from kerbflow.functions.numbers import sql_double
from kerbflow.functions.times import DAY, MINUTE
from kerbflow.operators.history import get_street_rows, build_timelines
from kerbflow.operators.measures import (
    REPORT_TOTALS,
    roll_up_totals,
    to_named_columns,
    mean_totals,
)
from kerbflow.operators.timelines import with_neighbours
from kerbflow.sources.scratch import materialize
from kerbflow.sources.tables import read_table

_FEATURES = ("volume", "early_share", "peak_share", "goods_share", "peak_speed_ratio")
_NUM_CLUSTERS = 3

# Pseudo-count for smoothing each road's features toward the citywide averages, so that roads
# with few passes do not get extreme values.
_PRIOR_PASSES = 3


def build_road_profiles(history: DataFrame) -> DataFrame:
    """Compute each road's ``passes``, time-of-day distribution, vehicle mix and speed.

    The peak period is the interquartile range of time of day over all passes citywide.
    ``early_share`` and ``peak_share`` are the fractions of a road's passes before and during it,
    ``goods_share`` is the fraction made by trucks and delivery vans, and ``peak_speed_ratio`` is
    the road's mean speed during the peak divided by its overall mean speed.
    """
    minute_totals = materialize(_aggregate_by_minute_of_day(history))
    peak_start, peak_end = _peak_minutes(minute_totals)
    peak_filter = f"FILTER (WHERE minute BETWEEN {peak_start} AND {peak_end})"
    avg_speed = "try_divide(sum(speed_sum), sum(speed_count))"
    peak_speed = (
        f"try_divide(sum(speed_sum) {peak_filter}, sum(speed_count) {peak_filter})"
    )
    speed_ratio = (
        f"least(2D, greatest(0D, nvl(try_divide({peak_speed}, {avg_speed}), 1D)))"
    )
    # Each feature multiplied by the pass count.
    weighted_features = {
        "early_share": f"nvl(sum(passes) FILTER (WHERE minute < {peak_start}), 0)",
        "peak_share": f"nvl(sum(passes) {peak_filter}, 0)",
        "goods_share": "sum(goods)",
        "peak_speed_ratio": f"sum(passes) * {speed_ratio}",
    }
    average_exprs = {
        name: f"nvl(try_divide({expr}, sum(passes)), 0D)"
        for name, expr in weighted_features.items()
    }
    city_averages = minute_totals.agg(*to_named_columns(average_exprs)).first()
    smoothed_passes = f"(sum(passes) + {_PRIOR_PASSES})"
    smoothed_features = {
        name: f"({expr} + {sql_double(_PRIOR_PASSES * city_averages[name])}) / {smoothed_passes}"
        for name, expr in weighted_features.items()
    }
    return minute_totals.groupBy("road").agg(
        *roll_up_totals(["passes", "reports"]),
        *to_named_columns({"avg_speed": avg_speed, **smoothed_features}),
    )


def _aggregate_by_minute_of_day(history: DataFrame) -> DataFrame:
    lagged = with_neighbours(
        build_timelines(get_street_rows(history, "speed", "vehicle_type")), ["road"]
    )
    is_road_entry = "NOT previous_road <=> road"
    aggregations = {
        "passes": f"count_if({is_road_entry})",
        "goods": f"count_if({is_road_entry} AND lower(trim(vehicle_type)) IN ('truck', 'delivery'))",
        **REPORT_TOTALS,
        **mean_totals(["speed"]),
    }
    minute = F.expr(f"pmod(unix_seconds(reported_at), {DAY}) div {MINUTE} AS minute")
    return lagged.groupBy("road", minute).agg(*to_named_columns(aggregations))


def _peak_minutes(minute_totals: DataFrame) -> list[int]:
    """Return the 25th and 75th percentiles of minute of day, weighted by pass count."""
    passes = np.zeros(DAY // MINUTE)
    for minute, count in minute_totals.groupBy("minute").sum("passes").collect():
        passes[minute] = count
    return np.searchsorted(
        passes.cumsum(), [0.25 * passes.sum(), 0.75 * passes.sum()]
    ).tolist()


def cluster_roads(history: DataFrame, seed: int = 0) -> DataFrame:
    """Add a ``pattern`` to each road's profile using k-means on the standardised features.

    The cluster with the highest ``goods_share`` is labelled ``freight``. Of the other two, the
    higher-volume cluster is ``commuter`` and the lower-volume one is ``local``.
    """
    profiles = materialize(build_road_profiles(history).sortWithinPartitions("road"))
    if profiles.isEmpty():
        return profiles.withColumn("pattern", lit("local"))
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="profile"),
        StandardScaler(inputCol="profile", outputCol="features"),
        # The default solver fails if there are fewer distinct profiles than clusters.
        KMeans(k=_NUM_CLUSTERS, seed=seed, tol=0.02, solver="row"),
    ]
    features = profiles.withColumn("volume", log1p("passes"))
    model = Pipeline(stages=stages).fit(features)
    labels = _name_clusters(
        [dict(zip(_FEATURES, c)) for c in model.stages[-1].clusterCenters()]
    )
    pattern = get(lit(labels), col("prediction")).alias("pattern")
    return model.transform(features).select(*profiles.columns, pattern)


def _name_clusters(centroids: list[dict[str, float]]) -> list[str]:
    labels = ["local"] * len(centroids)
    unassigned = set(range(len(centroids)))
    for label, feature in (("freight", "goods_share"), ("commuter", "volume")):
        if len({centroids[index][feature] for index in unassigned}) > 1:
            top_cluster = max(unassigned, key=lambda index: centroids[index][feature])
            labels[top_cluster] = label
            unassigned.remove(top_cluster)
    return labels


def road_traffic_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's traffic profile, labelled as commuter, freight or local."""
    return cluster_roads(read_table(spark, data_dir, "fcd_history"))
