"""Event-time jobs that never drop late reports and republish the full result after each batch.

State and output grow without bound over time. For unbounded feeds, see
:mod:`kerbflow.streaming.event_time` and :mod:`kerbflow.streaming.serving`.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.functions.grid import CITY_GRID, Grid
from kerbflow.functions.times import Encoding
from kerbflow.operators.reports import read_reports
from kerbflow.operators.summaries import (
    LANE_COUNTS,
    ZONE_MEANS,
    Summary,
    with_busy_rank,
)
from kerbflow.operators.windows import SLIDING, Windows, roll_up_panes, sum_panes
from kerbflow.sources.batch_log import BatchLog
from kerbflow.sources.topics import Source, retained_topic
from kerbflow.streaming.runner import Job, Run, start_batches
from kerbflow.streaming.sinks import CONSOLE, Output


def start_snapshots(
    spark: SparkSession,
    source: Source,
    run: Run,
    summary: Summary,
    *,
    windows: Windows = SLIDING,
    grid: Grid = CITY_GRID,
    output: Output = CONSOLE,
    strict: bool = False,
) -> Job:
    """After each batch, publish an event-time summary of all clock-encoded reports so far.

    State is stored as panes, which are rolled up into windows only on output. Each typed snapshot
    is appended as a batch to the run's ``results`` table, which retains the last two. The job's
    result is the latest snapshot.
    """
    messages = source.stream(spark, run.batch_limit)
    reports = read_reports(
        messages, summary.feed, Encoding.CLOCK, summary.fields, grid=grid, strict=strict
    )
    panes = sum_panes(reports, summary.keys, "reported_at", windows, summary.totals)

    def build_snapshot(state_df: DataFrame) -> DataFrame:
        return summary.of_totals(
            roll_up_panes(state_df, summary.keys, windows, summary.totals)
        )

    snapshot_log = BatchLog(
        spark, run.path("results"), build_snapshot(panes).schema, keep=2
    )

    def publish_snapshot(state_df: DataFrame, batch_id: int) -> None:
        snapshot = summary.in_order(
            snapshot_log.append(build_snapshot(state_df), batch_id)
        )
        delivery_id = run.delivery(spark, batch_id)
        output.emit(
            snapshot, delivery_id, summary.layouts.message, summary.layouts.console
        )

    return Job(
        start_batches(panes, run, "complete", publish_snapshot), snapshot_log.latest
    )


def ems_zone_means_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final snapshot of pollutant means per zone, over 5 s windows with a 1 s slide."""
    return ZONE_MEANS.with_messages(_run_snapshots(spark, data_dir, ZONE_MEANS)).drop(
        "reports"
    )


def fcd_busiest_lanes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final snapshot of ranked report counts per lane, zone and sliding 5 s window."""
    return LANE_COUNTS.with_messages(
        with_busy_rank(_run_snapshots(spark, data_dir, LANE_COUNTS))
    )


def _run_snapshots(spark: SparkSession, data_dir: str, summary: Summary) -> DataFrame:
    run = Run.once(spark)
    source = retained_topic(data_dir, summary.feed)
    return start_snapshots(
        spark, source, run, summary, output=Output.in_folder_of(run)
    ).finish()
