"""Audit both topics for malformed, duplicate, late and out-of-bounds messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    min_by,
    when,
)

from kerbflow.functions.grid import CITY_GRID, Grid
from kerbflow.functions.times import MINUTE, Encoding, period_start, seconds_between
from kerbflow.operators.measures import (
    REPORT_TOTALS,
    roll_up_totals,
    to_named_columns,
    mean_totals,
)
from kerbflow.operators.ordered import quantile_blocks, with_max_before
from kerbflow.operators.quantiles import percentiles
from kerbflow.operators.reports import (
    message_error_reason,
    parse_messages,
    read_reports,
)
from kerbflow.sources.feeds import EMS, Feed
from kerbflow.sources.scratch import Scratch, materialize
from kerbflow.sources.tables import FeedTables, union_feeds, read_feeds, read_table


def write_message_faults(topics: FeedTables, path: str) -> DataFrame:
    """Write each invalid message with its first error to a new table, and return that table.

    The ``dropped=true`` partition is the dead-letter table: messages that are not reports, with
    their raw payloads. The other messages are only missing a pollutant, so jobs keep them.
    """

    def validate_messages(messages: DataFrame, feed: Feed) -> DataFrame:
        return parse_messages(messages, feed, feed.pollutants).select(
            "message_id",
            message_error_reason(feed).alias("reason"),
            "field_count",
            expr("if(is_report, NULL, payload) AS payload"),
            expr("NOT is_report AS dropped"),
        )

    invalid_messages = union_feeds(topics, validate_messages).where(
        "reason IS NOT NULL"
    )
    invalid_messages.write.partitionBy("dropped").parquet(path)
    return invalid_messages.sparkSession.read.schema(invalid_messages.schema).parquet(
        path
    )


def zone_extents(messages: DataFrame, feed: Feed, grid: Grid = CITY_GRID) -> DataFrame:
    """Compute the bounding box of each zone's reports and count those outside the grid bounds."""
    extent_aggs = {
        f"{agg_fn}_{axis}": f"{agg_fn}({axis})"
        for axis in "xy"
        for agg_fn in ("min", "max")
    }
    outside_count = count_if(~grid.covers).alias("outside_reports")
    reports = read_reports(messages, feed, None, grid=grid)
    return reports.groupBy("zone").agg(
        *to_named_columns(REPORT_TOTALS), outside_count, *to_named_columns(extent_aggs)
    )


def late_reports(topics: FeedTables, allowed_lateness_ms: int = 10_000) -> DataFrame:
    """Return reports more than ``allowed_lateness_ms`` behind the maximum event time seen so far.

    The maximum is tracked per feed and encoding, in ``message_id`` order.
    """

    def extract_event_times(messages: DataFrame, feed: Feed) -> DataFrame:
        return read_reports(
            quantile_blocks(messages, "message_id"), feed, None
        ).selectExpr(
            "message_id",
            f"nvl2(clock_time, '{Encoding.CLOCK}', '{Encoding.MILLIS}') AS encoding",
            "unix_millis(reported_at) AS time_ms",
            "block",
        )

    partition_keys = ["feed", "encoding"]
    event_times = materialize(union_feeds(topics, extract_event_times))
    running_max_df = with_max_before(
        event_times, partition_keys, "message_id", "time_ms"
    )
    return running_max_df.selectExpr(
        "feed", "message_id", "encoding", "time_ms", "max_before - time_ms AS behind_ms"
    ).where(col("behind_ms") > allowed_lateness_ms)


def compare_event_and_arrival_time(messages: DataFrame, window_s: int = 5) -> DataFrame:
    """Compare counts and mean CO2 by event time and arrival time, per zone and tumbling window."""
    reports = read_reports(messages, EMS, Encoding.CLOCK, EMS.fields("co2"))
    window_pair_totals = reports.groupBy(
        "zone",
        period_start("reported_at", window_s).alias("event"),
        period_start("arrived_at", window_s).alias("arrival"),
    ).agg(*to_named_columns({**REPORT_TOTALS, **mean_totals(["co2"])}))

    def sum_expr(column: str, *time_cols: str) -> str:
        in_window = " AND ".join(f"{time_col} = window_start" for time_col in time_cols)
        return f"sum(if({in_window}, {column}, 0))"

    def mean_co2_expr(time_col: str) -> str:
        return f"try_divide({sum_expr('co2_sum', time_col)}, {sum_expr('co2_count', time_col)})"

    agg_exprs = {
        "event_reports": sum_expr("reports", "event"),
        "arrival_reports": sum_expr("reports", "arrival"),
        "shared_reports": sum_expr("reports", "event", "arrival"),
        "event_avg_co2": mean_co2_expr("event"),
        "arrival_avg_co2": mean_co2_expr("arrival"),
    }
    window_starts = array_distinct(array("event", "arrival"))
    exploded = window_pair_totals.withColumn("window_start", explode(window_starts))
    return exploded.groupBy("zone", "window_start").agg(*to_named_columns(agg_exprs))


def summarize_feed_health(topics: FeedTables) -> DataFrame:
    """Compute health metrics per feed and arrival minute.

    The metrics are volume, unusable and duplicate message counts, and exact delay percentiles.
    """
    keys = ["feed", "minute_start"]
    minute = period_start("arrived_at", MINUTE)
    delay = when(col("is_report"), seconds_between("clock_time", "arrived_at"))
    volume_aggs = {
        "messages": "count(*)",
        "payload_bytes": "sum(nvl(length(payload), 0))",
        "unusable": "count_if(NOT is_report)",
        "payloads": "count(payload)",
    }
    by_delay = materialize(
        union_feeds(topics, parse_messages)
        .withColumns({"minute_start": minute, "delay": delay})
        .groupBy(*keys, "delay")
        .agg(*to_named_columns(volume_aggs))
    )
    delay_percentiles = {"p50_delay_s": 50, "p99_delay_s": 99, "max_delay_s": 100}
    # When an old trace is replayed, all its delays are very large and nearly equal.
    delays = percentiles(
        by_delay, keys, "delay", delay_percentiles, weight="messages", narrow=True
    )
    # The first occurrence of each payload is the original; later duplicates count as resent.
    original_counts = (
        union_feeds(topics)
        .where("payload IS NOT NULL")
        .groupBy("feed", "payload")
        .agg(min_by(minute, "message_id").alias("minute_start"))
        .groupBy(*keys)
        .agg(count("*").alias("originals"))
    )
    totals = by_delay.groupBy(*keys).agg(*roll_up_totals(volume_aggs))
    resent = "payloads - nvl(originals, 0) AS resent"
    joined = totals.join(original_counts, keys, "left").join(delays, keys, "left")
    return joined.selectExpr(
        *keys, "messages", "payload_bytes", "unusable", resent, *delay_percentiles
    )


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed messages in both topics, with their first error and whether jobs drop them."""
    dead_letter_path = (Scratch(spark) / "faults").path
    return write_message_faults(
        read_feeds(spark, data_dir, "messages"), dead_letter_path
    ).drop("payload")


def map_extent_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's observed extent to show where out-of-bounds points are assigned to it."""
    return union_feeds(read_feeds(spark, data_dir, "messages"), zone_extents)


def late_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reports more than 10 s out of order, which an event-time job may drop as late data."""
    return late_reports(read_feeds(spark, data_dir, "messages"))


def event_vs_arrival_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's counts and mean CO2 per 5 s window by event time and arrival time."""
    return compare_event_and_arrival_time(read_table(spark, data_dir, "ems_messages"))


def feed_health_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute volume, unusable and duplicate counts, and delays for both topics."""
    return summarize_feed_health(read_feeds(spark, data_dir, "messages"))
