"""Apply a user-supplied function to all reports in each closed window of a live feed."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, least, lit, sequence

from kerbflow.functions.fields import Field
from kerbflow.functions.grid import CITY_GRID, Grid
from kerbflow.functions.rendering import build_framed_layout
from kerbflow.functions.times import Encoding
from kerbflow.operators.quantiles import order_statistics
from kerbflow.operators.reports import read_reports
from kerbflow.operators.window_functions import FrameFunction, WindowFunction
from kerbflow.operators.windows import TUMBLING, Windows, convert_bounds_to_millis
from kerbflow.sources.batch_log import BatchLog
from kerbflow.sources.feeds import FCD, Feed
from kerbflow.sources.scratch import Scratch
from kerbflow.sources.topics import Source, retained_topic
from kerbflow.streaming.backlog import replay
from kerbflow.streaming.closing import EndOfInput, sum_closed_windows
from kerbflow.streaming.runner import Job, Run
from kerbflow.streaming.sinks import CONSOLE, Output

_COPIES_PER_CHUNK = 10_000


def start_window_function(
    spark: SparkSession,
    source: Source,
    run: Run,
    feed: Feed,
    keys: Sequence[str],
    function: WindowFunction,
    *,
    windows: Windows = TUMBLING,
    grid: Grid = CITY_GRID,
    output: Output = CONSOLE,
    strict: bool = False,
    allowance_s: int = 0,
) -> Job:
    """Publish the function's result once per key and arrival-time window, as a framed line.

    Keys and inputs are ``zone`` or fields of the feed's millisecond-encoded reports, with ``lane``
    truncated at its first ``#``. State holds a count per distinct row in each open window, which
    spreads a hot key across all tasks. When the window closes, the function receives every row,
    including duplicates. The job's result is the run's ``results`` table.
    """
    group = [*keys, "window_start", "window_end"]
    columns = list(dict.fromkeys([*keys, *function.inputs]))
    fields = [_resolve_field(feed, name) for name in columns if name in feed.layout]
    messages = source.stream(spark, run.batch_limit)
    reports = read_reports(
        messages, feed, Encoding.MILLIS, fields, grid=grid, strict=strict
    )
    end_of_input = EndOfInput(spark, run)
    totals = {"copies": "count(*)"}
    closed_df = sum_closed_windows(
        reports,
        columns,
        "arrived_at",
        windows,
        totals,
        allowance_s,
        [end_of_input.tick],
    )
    schema = function.apply(
        spark.createDataFrame([], _replicate_rows(closed_df).schema), group
    ).schema
    results = BatchLog(spark, run.path("results"), schema)
    layout = build_framed_layout(schema)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(spark) as scratch:
            row_counts = scratch.store(batch_df)
            if not row_counts.isEmpty():
                stored_df = results.append(
                    function.apply(_replicate_rows(row_counts), group), batch_id
                )
                output.emit(stored_df, run.delivery(spark, batch_id), layout, layout)

    return end_of_input.start(closed_df, publish_batch, results.read)


def _resolve_field(feed: Feed, name: str) -> Field:
    return replace(feed.road, name=name) if name == "lane" else feed.fields(name)[0]


def _replicate_rows(row_counts: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in two steps to limit array sizes."""
    remaining = explode(sequence("copies", lit(1), lit(-_COPIES_PER_CHUNK)))
    copy_index = explode(sequence(lit(1), least("copies", lit(_COPIES_PER_CHUNK))))
    return (
        row_counts.withColumn("copies", remaining)
        .withColumn("copies", copy_index)
        .drop("copies")
    )


def _lane_speeds(rows: DataFrame, group: list[str]) -> DataFrame:
    counts = rows.groupBy(*group).agg(
        expr("count(*) AS reports"),
        expr("count(DISTINCT nullif(vehicle, '')) AS vehicles"),
    )
    ranks = {
        "lower": "({n} + 1) div 2",
        "upper": "{n} div 2 + 1",
        "p85": "(85 * {n} + 99) div 100",
    }
    joined_df = counts.join(
        order_statistics(rows, group, "speed", ranks), group, "left"
    )
    return joined_df.selectExpr(
        *counts.columns, "(lower + upper) / 2 median_speed", "p85 p85_speed"
    )


LANE_SPEEDS = FrameFunction(("vehicle", "speed"), _lane_speeds)


def fcd_window_function_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle count, median and p85 speed per lane, zone and 5 s arrival-time window."""
    run, (source,) = replay(spark, retained_topic(data_dir, FCD))
    job = start_window_function(
        spark,
        source,
        run,
        FCD,
        ["lane", "zone"],
        LANE_SPEEDS,
        output=Output.in_folder_of(run),
    )
    return convert_bounds_to_millis(job.finish())
