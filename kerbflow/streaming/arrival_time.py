"""Jobs that window reports by arrival time and emit each window once, when it closes."""

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from kerbflow.functions.grid import CITY_GRID, Grid
from kerbflow.functions.times import Encoding
from kerbflow.operators.reports import read_reports
from kerbflow.operators.summaries import (
    LANE_COUNTS,
    ZONE_MEANS,
    Summary,
    build_lane_count_summary,
)
from kerbflow.operators.windows import (
    SLIDING,
    TUMBLING,
    Windows,
    convert_bounds_to_millis,
)
from kerbflow.sources.batch_log import BatchLog
from kerbflow.sources.scratch import Scratch, cached
from kerbflow.sources.topics import Source, retained_topic
from kerbflow.streaming.backlog import replay
from kerbflow.streaming.closing import EndOfInput, sum_closed_windows, heartbeats
from kerbflow.streaming.runner import Job, Run
from kerbflow.streaming.sinks import CONSOLE, Output

_POLL_S = 0.02


def start_arrival_windows(
    spark: SparkSession,
    source: Source,
    run: Run,
    summary: Summary,
    *,
    windows: Windows = TUMBLING,
    grid: Grid = CITY_GRID,
    output: Output = CONSOLE,
    strict: bool = False,
    live_clock: bool = False,
    allowance_s: int = 0,
) -> Job:
    """Publish the summary of each window's millisecond-encoded reports as framed lines.

    Arrival time is the broker timestamp, so replays are deterministic. ``allowance_s`` delays the
    watermark to tolerate topic partitions being consumed at different rates. With ``live_clock``,
    arrival time is processing time, and windows close by the cluster's clock even if the feed is
    idle. The job's result is the run's ``results`` table.
    """
    messages = source.stream(spark, run.batch_limit)
    reports = read_reports(
        messages,
        summary.feed,
        Encoding.MILLIS,
        summary.fields,
        grid=grid,
        strict=strict,
    )
    end_of_input = EndOfInput(spark, run)
    tick_streams = [end_of_input.tick]
    if live_clock:
        reports = reports.withColumn("arrived_at", current_timestamp())
        tick_streams.append(heartbeats(spark))
    closed_df = summary.of_totals(
        sum_closed_windows(
            reports,
            summary.keys,
            "arrived_at",
            windows,
            summary.totals,
            allowance_s,
            tick_streams,
        )
    )
    results = BatchLog(spark, run.path("results"), closed_df.schema)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Skip empty batches: most close no window, and an idle feed yields them indefinitely.
            if batch_df.count():
                stored_df = results.append(batch_df, batch_id)
                layout = summary.layouts.framed
                output.emit(stored_df, run.delivery(spark, batch_id), layout, layout)

    return end_of_input.start(closed_df, publish_batch, results.read)


def await_idle(job: Job, windows: Windows) -> None:
    """Block until a live-clock job has no new messages and has published all pending windows."""
    last_message_s = 0
    while job.query.isActive:
        progress = job.query.lastProgress
        if progress is not None and "max" in progress.eventTime:
            now_s, watermark_s = (
                datetime.fromisoformat(progress.eventTime[name]).timestamp()
                for name in ("max", "watermark")
            )
            # Every batch includes one heartbeat row.
            if progress.numInputRows > 1 or not last_message_s:
                last_message_s = now_s
            elif (
                watermark_s
                >= last_message_s // windows.step * windows.step + windows.size
            ):
                return
        time.sleep(_POLL_S)
    job.wait()


def ems_arrival_means_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pollutant means per zone and 5 s arrival-time window, with rounded, framed lines."""
    means = _run_arrival_windows(spark, data_dir, ZONE_MEANS, TUMBLING)
    return ZONE_MEANS.with_frames(means).drop("reports")


def fcd_arrival_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return framed report counts per zone and 5 s arrival-time window, using field 1 as the lane.

    In this layout field 1 is the heading; :func:`fcd_arrival_sliding_stream` uses the actual lane.
    """
    summary = build_lane_count_summary(lane_field=1)
    return summary.with_frames(_run_arrival_windows(spark, data_dir, summary, TUMBLING))


def fcd_arrival_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per lane and zone over 5 s arrival-time windows that slide every second."""
    return convert_bounds_to_millis(
        _run_arrival_windows(spark, data_dir, LANE_COUNTS, SLIDING)
    )


def live_clock_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both arrival-time jobs concurrently with one-second processing-time windows.

    The feeds go idle after their retained messages, and the jobs are stopped once heartbeats have
    closed their windows. Window bounds vary between runs, but the totals are deterministic.
    """
    windows, jobs = Windows(1), {}
    try:
        for summary in (LANE_COUNTS, ZONE_MEANS):
            run = Run(Scratch(spark).path, interval="250 milliseconds")
            source, output = retained_topic(
                data_dir, summary.feed
            ), Output.in_folder_of(run)
            jobs[summary] = start_arrival_windows(
                spark,
                source,
                run,
                summary,
                windows=windows,
                output=output,
                live_clock=True,
            )
        for job in jobs.values():
            await_idle(job, windows)
    finally:
        for job in jobs.values():
            job.stop()
    counts, means = (
        summary.with_frames(job.result()).select(
            lit(summary.feed.name).alias("feed"), "*"
        )
        for summary, job in jobs.items()
    )
    return counts.unionByName(means, allowMissingColumns=True)


def _run_arrival_windows(
    spark: SparkSession, data_dir: str, summary: Summary, windows: Windows
) -> DataFrame:
    run, (source,) = replay(spark, retained_topic(data_dir, summary.feed))
    return start_arrival_windows(
        spark, source, run, summary, windows=windows, output=Output.in_folder_of(run)
    ).finish()
