"""Vehicle movement between zones: position jumps, trips, origin-destination flows and visits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from kerbflow.functions.times import HOUR, period_start, seconds_between
from kerbflow.operators.history import get_located_rows, build_timelines
from kerbflow.operators.ordered import with_previous
from kerbflow.operators.quantiles import medians
from kerbflow.operators.timelines import SLICE_COLUMN, summarise_runs, with_neighbours
from kerbflow.sources.scratch import materialize
from kerbflow.sources.tables import read_table

# An implied speed above this threshold, in m/s, is treated as a position error.
MAX_SPEED = 70

# A vehicle with no reports for longer than this is considered parked.
TRIP_GAP_S = 60

_STEP_M = (
    "sqrt((x - previous_x) * (x - previous_x) + (y - previous_y) * (y - previous_y))"
)


def find_jumps(history_df: DataFrame, max_speed: float = MAX_SPEED) -> DataFrame:
    """Return reports that imply a speed above ``max_speed`` since the vehicle's previous position.

    There is no limit on the time gap between the two reports.
    """
    timelines_df = build_timelines(
        get_located_rows(history_df), within=0
    ).withColumnRenamed(SLICE_COLUMN, "block")
    distance_m = expr(_STEP_M)
    gap_s = seconds_between("previous_reported_at", "reported_at")
    jumps_df = with_previous(
        timelines_df,
        keys=["vehicle_id"],
        order=["reported_at"],
        columns=["reported_at", "x", "y", "zone"],
        only=distance_m > max_speed * gap_s,
    )
    return jumps_df.select(
        "vehicle_id",
        "reported_at",
        distance_m.alias("distance_m"),
        gap_s.alias("gap_s"),
        expr("previous_zone AS from_zone"),
        expr("zone AS to_zone"),
    )


def find_trips(history_df: DataFrame, gap_s: int = TRIP_GAP_S) -> DataFrame:
    """Sessionize each vehicle's reports into trips, splitting on gaps longer than ``gap_s``."""
    aggregations = {
        "distance_m": (
            "sum",
            f"if({_STEP_M} <= {MAX_SPEED} * previous_s, {_STEP_M}, 0D)",
        ),
        "start_zone": ("max", "if(is_first, zone, NULL)"),
        "end_zone": ("max", "if(is_last, zone, NULL)"),
    }
    timelines_df = build_timelines(get_located_rows(history_df), gap_s)
    neighbours_df = with_neighbours(timelines_df, previous=["x", "y"], following=[])
    # Window partitions stay small: a vehicle starts at most one trip per gap_s, regardless of
    # its report volume.
    trip_no = row_number().over(Window.partitionBy("vehicle_id").orderBy("first_at"))
    trips_df = summarise_runs(neighbours_df, None, aggregations).withColumn(
        "trip_no", trip_no
    )
    time_exprs = ["first_at AS started_at", "last_at AS ended_at"]
    return trips_df.selectExpr(
        "vehicle_id", "trip_no", *time_exprs, "reports", *aggregations
    )


def origin_destination_matrix(trips_df: DataFrame) -> DataFrame:
    """Compute trip counts and median duration per hour, origin zone and destination zone.

    Trips with a single report are excluded.
    """
    group_keys = ["hour_start", "origin_zone", "destination_zone"]
    valid_trips_df = materialize(
        trips_df.where("reports > 1").select(
            period_start("started_at", HOUR).alias("hour_start"),
            expr("start_zone AS origin_zone"),
            expr("end_zone AS destination_zone"),
            "vehicle_id",
            seconds_between("started_at", "ended_at").alias("duration_s"),
        )
    )
    flows_df = valid_trips_df.groupBy(*group_keys).agg(
        expr("count(*) AS trips"), expr("count(DISTINCT vehicle_id) AS vehicles")
    )
    durations_df = medians(
        valid_trips_df, group_keys, "duration_s", "median_duration_s"
    ).drop("n")
    origin_total = F.sum("trips").over(Window.partitionBy("hour_start", "origin_zone"))
    return flows_df.join(durations_df, group_keys).withColumn(
        "origin_share", col("trips") / origin_total
    )


def find_visits(history_df: DataFrame, gap_s: int = TRIP_GAP_S) -> DataFrame:
    """Group a vehicle's consecutive reports in a zone into visits, with previous and next zones."""
    aggregations = {
        "from_zone": ("max", "if(is_first, previous_zone, NULL)"),
        "to_zone": ("max", "if(is_last, next_zone, NULL)"),
        "left_at": ("max", "nvl(next_reported_at, reported_at)"),
    }
    neighbours_df = with_neighbours(
        build_timelines(get_located_rows(history_df), gap_s), ["zone"], ["zone"]
    )
    return summarise_runs(neighbours_df, "zone", aggregations).select(
        "vehicle_id",
        expr("first_at AS entered_at"),
        "zone",
        expr("last_at AS last_seen_at"),
        "reports",
        "from_zone",
        "to_zone",
        seconds_between("first_at", "left_at").alias("dwell_s"),
    )


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return position records that imply over 70 m/s and may assign traffic to the wrong zone."""
    return find_jumps(read_table(spark, data_dir, "fcd_history"))


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's trips with their times, distance, and start and end zones."""
    return find_trips(read_table(spark, data_dir, "fcd_history"))


def zone_origin_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly origin-destination matrix between zones, with median trip durations."""
    return origin_destination_matrix(vehicle_trips(spark, data_dir))


def zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's zone visits, used for cordon counts and dwell times."""
    return find_visits(read_table(spark, data_dir, "fcd_history"))
