"""Watch a folder for position trace files and keep their lane counts up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis

from kerbflow.functions.grid import CITY_GRID, Grid
from kerbflow.functions.times import elapsed_millis
from kerbflow.operators.summaries import LANE_COUNTS
from kerbflow.operators.trace_lines import IS_DATA_LINE, parse_lines
from kerbflow.operators.windows import Windows, convert_bounds_to_millis
from kerbflow.sources.feeds import FCD
from kerbflow.sources.traces import TraceFolder
from kerbflow.streaming.runner import Job, Run
from kerbflow.streaming.sinks import start_totals_sink

TRACE_WINDOWS = Windows(5, 2)


def start_trace_counts(
    spark: SparkSession,
    folder: TraceFolder,
    run: Run,
    *,
    windows: Windows = TRACE_WINDOWS,
    grid: Grid = CITY_GRID,
) -> Job:
    """Incrementally count reports in new files per recording, lane, zone and elapsed-time window.

    Files may arrive in any order. The results table is the only state, and each batch rewrites
    only the partitions of the recordings it contains.
    """

    def count_reports(files: DataFrame) -> DataFrame:
        lines = folder.lines_of(files).where(IS_DATA_LINE)
        records = parse_lines(lines, FCD, LANE_COUNTS.fields, grid).where("is_record")
        timestamped_df = records.withColumn(
            "elapsed", timestamp_millis(elapsed_millis(col("seconds")))
        )
        return convert_bounds_to_millis(
            LANE_COUNTS.of_records(timestamped_df, "elapsed", windows, "recording_id")
        )

    files = folder.stream(spark, run.batch_limit)
    return start_totals_sink(
        files, run, count_reports, LANE_COUNTS.totals, partition_by="recording_id"
    )
