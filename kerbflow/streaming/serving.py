"""Serving tables of window results, updated incrementally with each batch's changes.

No clock-encoded report is dropped as late. Each job's result is the run's ``results`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, hll_sketch_agg

from kerbflow.functions.grid import CITY_GRID, Grid
from kerbflow.functions.sketches import estimate_distinct_count
from kerbflow.functions.times import Encoding
from kerbflow.operators.reports import read_reports
from kerbflow.operators.summaries import LANE_COUNTS, ZONE_MEANS
from kerbflow.operators.windows import TUMBLING, Windows, aggregate_windows, sum_windows
from kerbflow.sources.feeds import EMS, FCD, POLLUTANTS
from kerbflow.sources.topics import Source, retained_topic
from kerbflow.streaming.runner import Job, Run
from kerbflow.streaming.sinks import (
    PERIOD_PARTITION_EXPR,
    start_totals_sink,
    start_upsert_sink,
)

_LANE_WINDOW_KEYS = (*LANE_COUNTS.keys, "window_start")
HALF_OVERLAPPING_MINUTES = Windows(60, 30)

# 2**12 registers give a standard error of 1.6% and use at most 4 KB per group.
_SKETCH_BITS = 12


def start_lane_count_table(
    spark: SparkSession,
    source: Source,
    run: Run,
    *,
    windows: Windows = TUMBLING,
    grid: Grid = CITY_GRID,
) -> Job:
    """Upsert ``reports`` and ``last_message_id`` per lane, zone and event-time window."""
    messages = source.stream(spark, run.batch_limit)
    reports = read_reports(messages, FCD, Encoding.CLOCK, LANE_COUNTS.fields, grid=grid)
    agg_exprs = [
        count("*").alias("reports"),
        F.max("message_id").alias("last_message_id"),
    ]
    counts = aggregate_windows(
        reports, LANE_COUNTS.keys, "reported_at", windows, *agg_exprs
    )
    return start_upsert_sink(counts, run, _LANE_WINDOW_KEYS, PERIOD_PARTITION_EXPR)


def start_lane_vehicle_table(
    spark: SparkSession,
    source: Source,
    run: Run,
    *,
    windows: Windows = HALF_OVERLAPPING_MINUTES,
    grid: Grid = CITY_GRID,
) -> Job:
    """Upsert exact ``reports`` and a HyperLogLog estimate of ``vehicles`` per lane and window."""
    fields = [*LANE_COUNTS.fields, *FCD.fields("vehicle")]
    messages = source.stream(spark, run.batch_limit)
    reports = read_reports(messages, FCD, Encoding.CLOCK, fields, grid=grid).where(
        "vehicle <> ''"
    )
    approx_vehicles = estimate_distinct_count(hll_sketch_agg("vehicle", _SKETCH_BITS))
    agg_exprs = [count("*").alias("reports"), approx_vehicles.alias("vehicles")]
    counts = aggregate_windows(
        reports, LANE_COUNTS.keys, "reported_at", windows, *agg_exprs
    )
    return start_upsert_sink(
        counts.drop("window_end"), run, _LANE_WINDOW_KEYS, PERIOD_PARTITION_EXPR
    )


def deduplicate_payloads(reports: DataFrame, *columns: str) -> DataFrame:
    """Return an update-mode stream that emits ``columns`` once per payload, when first seen.

    ``dropDuplicates`` would shuffle every copy of a heavily duplicated message to one task, whereas
    partial aggregation combines them first. State is keyed by the payload's SHA-256 digest.
    """
    hashed_df = reports.selectExpr(
        "unhex(sha2(payload, 256)) AS digest",
        "current_timestamp() AS batch_time",
        *columns,
    )
    deduplicated_df = hashed_df.groupBy("digest").agg(
        expr("min(batch_time) = max(batch_time) AS is_new"),
        *(F.max(name).alias(name) for name in columns),
    )
    return deduplicated_df.where("is_new").select(*columns)


def start_deduplicated_means(
    spark: SparkSession,
    source: Source,
    run: Run,
    *,
    windows: Windows = TUMBLING,
    grid: Grid = CITY_GRID,
) -> Job:
    """Maintain pollutant means per zone and event-time window, deduplicating by payload."""
    messages = source.stream(spark, run.batch_limit)
    reports = read_reports(messages, EMS, Encoding.CLOCK, ZONE_MEANS.fields, grid=grid)
    totals_job = start_totals_sink(
        deduplicate_payloads(reports, "zone", "reported_at", *POLLUTANTS),
        run,
        lambda batch_df: sum_windows(
            batch_df, ["zone"], "reported_at", windows, ZONE_MEANS.totals
        ),
        ZONE_MEANS.totals,
    )
    return Job(totals_job.query, lambda: ZONE_MEANS.of_totals(totals_job.result()))


def lane_vehicles_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports and estimate distinct vehicles per lane, zone and 60 s window (30 s slide)."""
    return start_lane_vehicle_table(
        spark, retained_topic(data_dir, FCD), Run.once(spark)
    ).finish()


def ems_dedup_means_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pollutant means per zone and 5 s event-time window, ignoring duplicate messages."""
    job = start_deduplicated_means(
        spark, retained_topic(data_dir, EMS), Run.once(spark)
    )
    return job.finish().drop("window_end")
