"""Jobs that close windows by event time to keep their state bounded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit, unix_millis

from kerbflow.functions.grid import CITY_GRID, Grid
from kerbflow.functions.times import Encoding
from kerbflow.operators.measures import to_named_columns
from kerbflow.operators.ordered import quantile_blocks, with_max_before
from kerbflow.operators.reports import read_reports
from kerbflow.operators.summaries import LANE_COUNTS, ZONE_MEANS, Summary
from kerbflow.operators.windows import (
    TUMBLING,
    Windows,
    assign_windows,
    convert_bounds_to_millis,
)
from kerbflow.sources.batch_log import BatchLog
from kerbflow.sources.feeds import EMS, FCD
from kerbflow.sources.scratch import Scratch
from kerbflow.sources.stored_table import StoredTable
from kerbflow.sources.topics import Source, retained_topic
from kerbflow.streaming.backlog import replay
from kerbflow.streaming.closing import sum_closed_windows
from kerbflow.streaming.runner import Job, Run, start_batches
from kerbflow.streaming.sinks import (
    PERIOD_PARTITION_EXPR,
    add_totals,
    is_batch_committed,
)

ALLOWED_LATENESS_S = 10

_LATENESS_TOTALS = {
    "reports": "count_if(NOT is_late)",
    "late_reports": "count_if(is_late)",
}


def start_closed_windows(
    spark: SparkSession,
    source: Source,
    run: Run,
    summary: Summary,
    *,
    encoding: Encoding = Encoding.MILLIS,
    windows: Windows = TUMBLING,
    grid: Grid = CITY_GRID,
    allowance_s: int = ALLOWED_LATENESS_S,
) -> Job:
    """Append each window's summary to the run's ``results`` table once, with no later updates.

    A window closes when a report is ``allowance_s`` seconds past its end. Whether late reports are
    still counted depends on batch boundaries; :func:`start_on_time_counts` is exact.
    """
    messages = source.stream(spark, run.batch_limit)
    reports = read_reports(messages, summary.feed, encoding, summary.fields, grid=grid)
    closed_df = summary.of_totals(
        sum_closed_windows(
            reports, summary.keys, "reported_at", windows, summary.totals, allowance_s
        )
    )
    results = BatchLog(spark, run.path("results"), closed_df.schema)
    return Job(start_batches(closed_df, run, "append", results.append), results.read)


def start_on_time_counts(
    spark: SparkSession,
    source: Source,
    run: Run,
    *,
    windows: Windows = TUMBLING,
    grid: Grid = CITY_GRID,
    allowance_s: int = ALLOWED_LATENESS_S,
) -> Job:
    """Count on-time and late millisecond-encoded reports separately per lane, zone and window.

    A report is late if an earlier message had an event time at least ``allowance_s`` seconds past
    the end of the report's window. This is evaluated per report, so it is independent of batch
    boundaries. Late reports are also written to the run's ``late_reports`` table. The only state
    is the maximum event time seen, which is committed together with the counts.
    """
    messages = source.stream(spark, run.batch_limit)
    reports = read_reports(
        messages, FCD, Encoding.MILLIS, LANE_COUNTS.fields, grid=grid
    )
    keys = [*LANE_COUNTS.keys, "window_start"]
    windowed_df = assign_windows(reports, "reported_at", windows)
    windowed_df = windowed_df.select("message_id", "elapsed_ms", *keys)
    schema = windowed_df.select(
        *keys, *(expr(f"0L AS {name}") for name in _LATENESS_TOTALS)
    ).schema
    counts = StoredTable.create(
        spark, run.path("results"), schema, PERIOD_PARTITION_EXPR
    )
    late_reports = BatchLog(spark, run.path("late_reports"), windowed_df.schema)
    cutoff_ms = unix_millis("window_start") + (windows.size + allowance_s) * 1000

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(counts, batch_id):
            return
        previous_max_ms = lit(counts.notes.get("latest_ms")).cast("bigint")
        is_late = (greatest("max_before", previous_max_ms) >= cutoff_ms).eqNullSafe(
            True
        )
        with Scratch(spark) as scratch:
            blocks = quantile_blocks(scratch.store(batch_df), "message_id")
            running_max_df = with_max_before(blocks, [], "message_id", "elapsed_ms")
            flagged_df = scratch.store(
                running_max_df.select(*batch_df.columns, is_late.alias("is_late"))
            )
            late_reports.append(flagged_df.where("is_late").drop("is_late"), batch_id)
            (latest_ms,) = flagged_df.select(
                greatest(F.max("elapsed_ms"), previous_max_ms)
            ).first()
            batch_counts = flagged_df.groupBy(*keys).agg(
                *to_named_columns(_LATENESS_TOTALS)
            )
            add_totals(
                counts, batch_counts, batch_id, _LATENESS_TOTALS, latest_ms=latest_ms
            )

    return Job(start_batches(windowed_df, run, "append", update_counts), counts.read)


def ems_closed_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pollutant means per zone for 5 s event-time windows closed by a 10 s watermark."""
    run, (source,) = replay(spark, retained_topic(data_dir, EMS), order="message_id")
    return convert_bounds_to_millis(
        start_closed_windows(spark, source, run, ZONE_MEANS).finish()
    )


def fcd_on_time_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time and late report counts per lane, zone and 5 s event-time window."""
    run, (source,) = replay(spark, retained_topic(data_dir, FCD), order="message_id")
    return convert_bounds_to_millis(start_on_time_counts(spark, source, run).finish())
