"""Per-vehicle streaming views, built from clock-encoded reports that have a vehicle ID."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lag, struct, unix_seconds

from kerbflow.functions.fields import Field
from kerbflow.functions.times import Encoding, period_start
from kerbflow.operators.measures import REPORT_TOTALS, to_named_columns, mean_totals
from kerbflow.operators.reports import read_reports
from kerbflow.sources.batch_log import BatchLog
from kerbflow.sources.feeds import EMS, FCD, Feed
from kerbflow.sources.topics import Source, retained_topic
from kerbflow.streaming.backlog import replay
from kerbflow.streaming.runner import Job, Run, start_batches
from kerbflow.streaming.sinks import (
    PERIOD_PARTITION_EXPR,
    start_changelog_sink,
    start_upsert_sink,
)

# Nearly all reports arrive within this many seconds of their event time.
_TYPICAL_DELAY_S = 5

JOIN_SALTS = 2


def start_last_positions(
    spark: SparkSession, source: Source, run: Run, *, compact_every: int = 16
) -> Job:
    """Serve each vehicle's latest report by event time. Late data never replaces a newer report.

    Each batch writes only the vehicles that changed; see :func:`start_changelog_sink`.
    """
    reports = _vehicle_reports(spark, source, run, FCD, FCD.road, *FCD.fields("speed"))
    value_cols = ["road", "speed", "x", "y", "zone"]
    latest_df = reports.groupBy("vehicle").agg(
        F.max(struct("reported_at", "message_id", *value_cols)).alias("last"),
        *to_named_columns(REPORT_TOTALS),
    )
    flattened_cols = [
        f"last.{name}" for name in ("message_id", "reported_at", *value_cols)
    ]
    positions = latest_df.select("vehicle", *flattened_cols, "reports")
    return start_changelog_sink(positions, run, ["vehicle"], compact_every)


def start_sessions(
    spark: SparkSession, source: Source, run: Run, *, gap_s: int = 30
) -> Job:
    """Sessionize each vehicle's emission reports, splitting on gaps longer than ``gap_s``.

    The table stores one *partial session* per vehicle and ``gap_s``-second period, which never
    spans two sessions. A late report updates a single partial session, even if it connects two
    sessions, and a high-volume vehicle's state is distributed across all tasks. Partial sessions
    are merged when the result is read.
    """
    reports = _vehicle_reports(spark, source, run, EMS, *EMS.fields("co2", "nox"))
    partial_sessions = reports.groupBy(
        "vehicle", period_start("reported_at", gap_s).alias("window_start")
    ).agg(
        F.min("reported_at").alias("started_at"),
        F.max("reported_at").alias("ended_at"),
        F.max("nox").alias("max_nox"),
        *to_named_columns({**REPORT_TOTALS, **mean_totals(["co2"])}),
    )
    upsert_job = start_upsert_sink(
        partial_sessions, run, ["vehicle", "window_start"], PERIOD_PARTITION_EXPR
    )
    return Job(
        upsert_job.query, lambda: _merge_partial_sessions(upsert_job.result(), gap_s)
    )


def _merge_partial_sessions(partial_sessions: DataFrame, gap_s: int) -> DataFrame:
    vehicle_window = Window.partitionBy("vehicle").orderBy("started_at")
    inactivity_s = unix_seconds("started_at") - unix_seconds(
        lag("ended_at").over(vehicle_window)
    )
    sessionized_df = partial_sessions.withColumn(
        "session", count_if(inactivity_s > gap_s).over(vehicle_window)
    )
    sessions = sessionized_df.groupBy("vehicle", "session").agg(
        expr("min(started_at) AS started_at"),
        expr("max(ended_at) AS ended_at"),
        expr("sum(reports) AS reports"),
        expr("try_divide(sum(co2_sum), sum(co2_count)) AS avg_co2"),
        expr("max(max_nox) AS max_nox"),
    )
    return sessions.drop("session")


def start_feed_join(
    spark: SparkSession,
    emissions: Source,
    positions: Source,
    run: Run,
    *,
    max_apart_s: int = 30,
    allowance_s: int = 1,
    salts: int = JOIN_SALTS,
) -> Job:
    """Join the feeds on vehicle and event time, for reports arriving at most ``max_apart_s`` apart.

    A report is evicted from state once both feeds are ``max_apart_s + allowance_s`` seconds past
    its arrival time. State is therefore bounded by one batch plus that many seconds of data,
    regardless of how long the feeds run.

    A stuck device may resend the same report indefinitely, causing skew. The join key includes an
    arrival-delay band to distribute these duplicates across tasks; only delayed position reports
    are replicated to a second band. To handle bursts, each band is salted into a ``salts`` by
    ``salts`` grid. Each emission report is replicated across one row and each position report
    across one column. This distributes duplicates from either feed and matches every pair exactly
    once, at the cost of storing each report ``salts`` times.
    """

    def delay_band_expr(offset_s: int) -> str:
        delay = f"unix_seconds(arrived_at) - unix_seconds(reported_at) + {offset_s}"
        return f"floor(({delay}) / {2 * (max_apart_s + _TYPICAL_DELAY_S)} + 0.5D)"

    hashed_salt = f"pmod(xxhash64(message_id), {salts})"
    all_salts = f"explode(sequence(0L, {salts - 1}))"
    ems = _vehicle_reports(spark, emissions, run, EMS, *EMS.fields("co2", "nox"))
    ems = ems.selectExpr(
        "*",
        f"{delay_band_expr(0)} AS band",
        f"{hashed_salt} AS cell_y",
        f"{all_salts} AS cell_x",
    )
    fcd = _vehicle_reports(spark, positions, run, FCD, FCD.road, *FCD.fields("speed"))
    fcd = fcd.selectExpr(
        "*",
        f"explode(sequence({delay_band_expr(-max_apart_s)}, {delay_band_expr(max_apart_s)})) band",
    )
    fcd = fcd.selectExpr("*", f"{all_salts} AS cell_y", f"{hashed_salt} AS cell_x")
    ems, fcd = (
        df.withWatermark("arrived_at", f"{allowance_s} seconds") for df in (ems, fcd)
    )
    join_keys = ["vehicle", "reported_at", "band", "cell_x", "cell_y"]
    key_condition = " AND ".join(f"ems.{name} = fcd.{name}" for name in join_keys)
    join_condition = expr(
        f"{key_condition} AND ems.arrived_at >= fcd.arrived_at - INTERVAL {max_apart_s} SECONDS"
        f" AND ems.arrived_at <= fcd.arrived_at + INTERVAL {max_apart_s} SECONDS"
    )
    id_cols = ["ems.message_id AS ems_message_id", "fcd.message_id AS fcd_message_id"]
    value_cols = [
        "ems.vehicle",
        "ems.reported_at",
        "ems.zone",
        "road",
        "speed",
        "co2",
        "nox",
    ]
    joined_df = (
        ems.alias("ems")
        .join(fcd.alias("fcd"), join_condition)
        .selectExpr(*id_cols, *value_cols)
    )
    results = BatchLog(spark, run.path("results"), joined_df.schema)
    return Job(
        start_batches(joined_df, run, "append", results.append),
        results.read,
        run.on_loss,
    )


def _vehicle_reports(
    spark: SparkSession, source: Source, run: Run, feed: Feed, *fields: Field
) -> DataFrame:
    messages = source.stream(spark, run.batch_limit)
    reports = read_reports(
        messages, feed, Encoding.CLOCK, [*feed.fields("vehicle"), *fields]
    )
    return reports.where("vehicle <> ''")


def vehicle_last_position_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's last known position and its position report count."""
    return start_last_positions(
        spark, retained_topic(data_dir, FCD), Run.once(spark)
    ).finish()


def vehicle_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's driving sessions, which end after more than 30 s of inactivity."""
    return start_sessions(
        spark, retained_topic(data_dir, EMS), Run.once(spark)
    ).finish()


def ems_fcd_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emission reports enriched with the road and speed from matching position reports."""
    run, sources = replay(
        spark, retained_topic(data_dir, EMS), retained_topic(data_dir, FCD)
    )
    return start_feed_join(spark, *sources, run).finish()
