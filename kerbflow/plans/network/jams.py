"""Spatiotemporal clustering of traffic jams across adjacent segments and consecutive minutes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from kerbflow.functions.times import MINUTE, add_seconds, period_start
from kerbflow.operators.graphs import connected_components, assign_vertex_ids
from kerbflow.operators.routes import get_street_transitions
from kerbflow.sources.scratch import materialize
from kerbflow.sources.tables import read_table

_SEGMENT_MINUTE_KEYS = ("segment", "minute_start")


def cluster_jams(history: DataFrame, speed_threshold: float = 4.0) -> DataFrame:
    """Return each jammed segment-minute with its cluster's start time, first segment and size.

    A segment is jammed when more than half its speed readings are below ``speed_threshold``.
    Clusters are connected components, with edges between consecutive minutes of the same segment
    and, within a minute, between segments linked by an observed transition in either direction.
    """
    speed_counts = materialize(
        get_street_transitions(history, "segment", "speed")
        .groupBy(
            "segment",
            period_start("reported_at", MINUTE).alias("minute_start"),
            "came_from",
        )
        .agg(
            count("speed").alias("speeds"),
            count_if(col("speed") < speed_threshold).alias("slow"),
        )
    )
    jam_flags = speed_counts.groupBy(*_SEGMENT_MINUTE_KEYS).agg(
        expr("2 * sum(slow) > sum(speeds) AS is_jammed")
    )
    vertices = assign_vertex_ids(
        jam_flags.where("is_jammed").select(*_SEGMENT_MINUTE_KEYS)
    )
    components = connected_components(
        vertices, _build_jam_edges(vertices, speed_counts)
    )
    cluster_stats = components.groupBy("component").agg(
        expr("min(minute_start) AS cluster_start"),
        expr("min(struct(minute_start, segment)).segment AS cluster_segment"),
        expr("count(*) AS cluster_size"),
    )
    return components.join(materialize(cluster_stats), "component").drop(
        "component", "vertex"
    )


def _build_jam_edges(vertices: DataFrame, transitions: DataFrame) -> DataFrame:
    sources = vertices.withColumnRenamed("vertex", "source")
    adjacency = transitions.select("segment", "came_from").dropna().distinct()
    upstream = sources.join(adjacency, "segment").withColumn(
        "segment", col("came_from")
    )
    next_minute = sources.withColumn(
        "minute_start", add_seconds("minute_start", MINUTE)
    )
    targets = vertices.withColumnRenamed("vertex", "target")
    return (
        upstream.drop("came_from")
        .unionByName(next_minute)
        .join(targets, list(_SEGMENT_MINUTE_KEYS))
    )


def congestion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each jammed segment-minute with its congestion cluster."""
    return cluster_jams(read_table(spark, data_dir, "fcd_history"))
