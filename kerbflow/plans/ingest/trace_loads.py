"""Load recorded traces directly, bypassing the message broker."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull, when

from kerbflow.functions.fields import Field
from kerbflow.functions.grid import CITY_GRID, Grid
from kerbflow.functions.times import add_elapsed
from kerbflow.operators.parsing import extract_fields, line_error_reason
from kerbflow.operators.summaries import LANE_COUNTS, SUMMARIES, ZONE_MEANS, Summary
from kerbflow.operators.trace_lines import IS_DATA_LINE, parse_lines, with_start_time
from kerbflow.operators.windows import TUMBLING, Windows
from kerbflow.session import run_concurrently
from kerbflow.sources.feeds import EMS, FCD, Feed
from kerbflow.sources.scratch import Scratch, materialize
from kerbflow.sources.stored_table import StoredTable
from kerbflow.sources.tables import union_feeds, read_feeds, read_table
from kerbflow.sources.traces import Trace, recorded_trace


class MalformedTraceError(ValueError):
    """Raised when a trace file fails strict validation."""


def backfill(
    spark: SparkSession,
    trace: Trace,
    start: datetime | DataFrame,
    folder: str,
    summary: Summary,
    *,
    windows: Windows = TUMBLING,
    grid: Grid = CITY_GRID,
) -> StoredTable:
    """Write a trace's summary per recording and event-time window to the folder's ``results``.

    ``start`` is a timestamp or a table of recordings. Invalid lines go to the folder's
    ``quarantine``. In both tables, only the partitions for this trace's recordings are overwritten.
    """
    lines = trace.read(spark)
    parsed = parse_lines(lines.where(IS_DATA_LINE), summary.feed, summary.fields, grid)
    error = line_error_reason(summary.feed, isnotnull("seconds"))
    reason = when(~col("is_record"), error).when(isnull("started_at"), "unknown_start")
    validated = with_start_time(parsed.where("NOT is_skipped"), start).select(
        "recording_id",
        "file_id",
        "line_no",
        "zone",
        *(field.name for field in summary.fields),
        add_elapsed("started_at", col("seconds")).alias("time"),
        reason.alias("reason"),
        when(reason.isNotNull(), col("line")).alias("line"),
    )
    with Scratch(spark) as scratch:
        validated = scratch.store(validated)
        aggregated = summary.of_records(
            validated.where("reason IS NULL"), "time", windows, "recording_id"
        )
        rejected = validated.where("reason IS NOT NULL").select(
            *lines.columns, "reason"
        )
        results = StoredTable.create(
            spark, f"{folder}/results", aggregated.schema, "recording_id"
        )
        quarantine = StoredTable.create(
            spark, f"{folder}/quarantine", rejected.schema, "recording_id"
        )
        recordings = results.partitions_of(lines)
        quarantine.replace(rejected, clear=recordings)
        results.replace(aggregated, clear=recordings)
    return results


def load_strictly(
    lines: DataFrame, feed: Feed, path: str, *, fail: bool = False
) -> DataFrame:
    """Write the parsed rows of valid files to a new table, and return per-file validation results.

    A single short line or invalid number rejects the whole file. If ``fail`` is set, raise
    :class:`MalformedTraceError` instead, before anything is written.
    """
    fields = SUMMARIES[feed.name].fields
    columns = [
        "file_id",
        "line_no",
        "recording_id",
        "seconds",
        *(field.name for field in fields),
    ]
    is_checked = expr(f"{IS_DATA_LINE} AND NOT is_skipped")
    validated = parse_lines(lines, feed, fields).select(
        *columns,
        "x",
        "y",
        "zone",
        is_checked.alias("is_checked"),
        when(is_checked, line_error_reason(feed, isnotnull("seconds"))).alias("fault"),
    )
    with Scratch(lines.sparkSession) as scratch:
        validated = scratch.store(validated)
        file_results = materialize(_summarize_file_validation(validated))
        rejected_files = file_results.where("NOT accepted")
        if fail and (first := rejected_files.orderBy("file_id").first()):
            raise MalformedTraceError(
                f"{feed.name} file {first.file_id}, line {first.first_bad_line}: {first.reason}"
            )
        rows = validated.where("is_checked").join(
            rejected_files, "file_id", "left_anti"
        )
        rows.drop("is_checked", "fault").write.parquet(path)
    return file_results


def _summarize_file_validation(validated: DataFrame) -> DataFrame:
    counts_by_error = validated.groupBy("file_id", "fault").agg(
        expr("count_if(is_checked) AS lines"),
        expr("min(line_no) FILTER (WHERE fault IS NOT NULL) AS first_line"),
    )
    return counts_by_error.groupBy("file_id").agg(
        expr("sum(lines) AS checked_lines"),
        expr("sum(nvl2(fault, lines, 0)) AS bad_lines"),
        expr("count(fault) = 0 AS accepted"),
        expr("min(first_line) AS first_bad_line"),
        expr("min_by(fault, first_line) AS reason"),
        expr("if(count(fault) = 0, sum(lines), 0) AS loaded_rows"),
    )


def ems_trace_to_zone_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill pollutant means per recording, zone and 5 s window from the emission trace."""
    trace = recorded_trace(data_dir, EMS)
    recordings = read_table(spark, data_dir, "recordings")
    return backfill(spark, trace, recordings, Scratch(spark).path, ZONE_MEANS).read()


def fcd_trace_to_lane_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill report counts per recording, lane, zone and 5 s window from the position trace."""
    trace = recorded_trace(data_dir, FCD)
    recordings = read_table(spark, data_dir, "recordings")
    return backfill(spark, trace, recordings, Scratch(spark).path, LANE_COUNTS).read()


def strict_trace_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both traces with strict validation, and return each file's result and first error."""
    traces = read_feeds(spark, data_dir, "trace")
    output_dir = Scratch(spark)
    load_tasks = (
        partial(load_strictly, lines, feed, (output_dir / feed.name).path)
        for feed, lines in traces.items()
    )
    return union_feeds(dict(zip(traces, run_concurrently(spark, *load_tasks))))


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract time, class, vehicle, road, fuel, noise and speed from each emission trace line."""
    fields = [
        Field("seconds", 0),
        *EMS.fields("emission_class", "fuel", "vehicle"),
        EMS.road,
        *EMS.fields("noise", "speed"),
    ]
    lines = recorded_trace(data_dir, EMS).read(spark).where(IS_DATA_LINE)
    return extract_fields(lines, fields).select(
        "file_id", "line_no", *(f.name for f in fields)
    )
