"""Traffic flow metrics: travel times, congestion and following gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, floor, isnotnull

from kerbflow.functions.times import MINUTE, period_start, seconds_between
from kerbflow.operators.history import STATIONARY_SPEED_THRESHOLD, get_street_rows
from kerbflow.operators.measures import mean_columns, report_and_vehicle_counts
from kerbflow.operators.ordered import with_previous
from kerbflow.operators.quantiles import percentiles
from kerbflow.operators.routes import get_segment_traversals
from kerbflow.sources.tables import read_table

# Bucket size in metres for the leader lookup. A lane has at most one row per vehicle per
# timestamp, but bucketing guards against skew if much of the fleet reports the same lane.
_STRETCH_M = 20


def travel_times(history_df: DataFrame, window_s: int = 15 * MINUTE) -> DataFrame:
    """Compute mean, p50 and p95 travel time per segment and window from complete traversals."""
    complete_df = get_segment_traversals(history_df).where(
        "seen_entering AND left_at IS NOT NULL"
    )
    durations_df = complete_df.select(
        "segment",
        period_start("first_at", window_s).alias("window_start"),
        seconds_between("first_at", "left_at").alias("travel_s"),
    )
    stats_df = percentiles(
        durations_df,
        ["segment", "window_start"],
        "travel_s",
        {"p50_s": 50, "p95_s": 95},
    )
    return stats_df.withColumnsRenamed({"n": "passes", "mean": "mean_s"})


def congestion_index(
    history_df: DataFrame, window_s: int = 5 * MINUTE, free_flow_percentile: int = 85
) -> DataFrame:
    """Compute vehicle count, mean speed and its ratio to free-flow speed per road and window.

    A road's free-flow speed is the ``free_flow_percentile`` of all its reported speeds.
    """
    speeds_df = get_street_rows(history_df, "speed").where("speed IS NOT NULL")
    free_flow_df = percentiles(
        speeds_df, ["road"], "speed", {"free_speed": free_flow_percentile}
    )
    return (
        speeds_df.groupBy(
            "road", period_start("reported_at", window_s).alias("window_start")
        )
        .agg(*report_and_vehicle_counts(), *mean_columns(["speed"]))
        .join(free_flow_df.select("road", "free_speed"), "road")
        .withColumn(
            "speed_ratio", expr("if(free_speed > 0, avg_speed / free_speed, NULL)")
        )
    )


def following_gaps(history_df: DataFrame) -> DataFrame:
    """Find each vehicle's leader in the same lane and timestamp, with the gap and headway."""
    positions_df = get_street_rows(history_df, "pos", "speed").dropna(subset="pos")
    bucketed_df = positions_df.withColumn("block", floor(-col("pos") / _STRETCH_M))
    followers_df = with_previous(
        bucketed_df,
        keys=["lane", "reported_at"],
        order=[desc("pos"), desc("vehicle_id")],
        columns=["vehicle_id", "pos"],
        only=isnotnull("previous_vehicle_id"),
    )
    return followers_df.selectExpr(
        "vehicle_id",
        "reported_at",
        "lane",
        "previous_vehicle_id AS leader_id",
        "previous_pos - pos AS gap_m",
        f"if(speed >= {STATIONARY_SPEED_THRESHOLD}D, (previous_pos - pos) / speed, NULL) AS headway_s",
    )


def segment_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean, median and p95 travel times per street segment and 15-minute window."""
    return travel_times(read_table(spark, data_dir, "fcd_history"))


def road_congestion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's mean speed relative to its free-flow speed per 5-minute window."""
    return congestion_index(read_table(spark, data_dir, "fcd_history"))


def lane_following_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's leader in its lane, with the gap in metres and headway in seconds."""
    return following_gaps(read_table(spark, data_dir, "fcd_history"))
