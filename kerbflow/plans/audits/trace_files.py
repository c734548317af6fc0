"""Profile trace files so that their data quality can be reviewed before replay."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lag

from kerbflow.operators.trace_lines import IS_DATA_LINE, is_empty_step, parse_steps
from kerbflow.sources.tables import FeedTables, union_feeds, read_feeds

_FILE_KEYS = ("feed", "file_id")


def profile_files(traces: FeedTables, lines_per_block: int = 50_000) -> DataFrame:
    """Profile each file's line count, duplicates, time coverage, and empty and backward steps."""
    lines = union_feeds(traces)
    line_counts = lines.groupBy(*_FILE_KEYS).agg(
        expr(f"count_if({IS_DATA_LINE}) AS data_lines"),
        expr(f"count(DISTINCT if({IS_DATA_LINE}, line, NULL)) AS texts"),
    )
    line_counts = line_counts.selectExpr(
        *_FILE_KEYS, "data_lines", "data_lines - texts AS repeated_lines"
    )
    profile = line_counts.join(
        _profile_time_steps(lines, lines_per_block), list(_FILE_KEYS), "left"
    )
    return profile.fillna(0, ["timed_lines", "empty_steps", "backward_steps"])


def _profile_time_steps(lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Compute time step statistics per file, first within blocks of lines, then across blocks."""
    timed_lines = parse_steps(lines.where(IS_DATA_LINE)).where("seconds IS NOT NULL")
    block = expr(f"line_no div {lines_per_block} AS block")
    steps = timed_lines.select(
        *_FILE_KEYS, block, "line_no", "seconds", is_empty_step().alias("is_empty")
    )
    block_window = Window.partitionBy(*_FILE_KEYS, "block").orderBy("line_no")
    block_stats = (
        steps.withColumn("step", col("seconds") - lag("seconds").over(block_window))
        .groupBy(*_FILE_KEYS, "block")
        .agg(
            expr("count(*) AS timed_lines"),
            expr("count_if(is_empty) AS empty_steps"),
            expr("min(seconds) AS first_second"),
            expr("max(seconds) AS last_second"),
            expr("count_if(step < 0) AS backward_steps"),
            expr("max(step) AS longest_gap_s"),
            expr("min_by(seconds, line_no) AS opening"),
            expr("max_by(seconds, line_no) AS closing"),
        )
    )
    file_window = Window.partitionBy(*_FILE_KEYS).orderBy("block")
    return (
        block_stats.withColumn(
            "step", col("opening") - lag("closing").over(file_window)
        )
        .groupBy(*_FILE_KEYS)
        .agg(
            expr("sum(timed_lines) AS timed_lines"),
            expr("sum(empty_steps) AS empty_steps"),
            expr("min(first_second) AS first_second"),
            expr("max(last_second) AS last_second"),
            expr("sum(backward_steps) + count_if(step < 0) AS backward_steps"),
            expr("max(greatest(longest_gap_s, step)) AS longest_gap_s"),
        )
    )


def trace_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, time coverage and anomalies of every file in both traces."""
    return profile_files(read_feeds(spark, data_dir, "trace"))
