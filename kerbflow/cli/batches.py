"""CLI commands that run batch jobs."""

import inspect
from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql import SparkSession

from kerbflow.catalog import QUERIES
from kerbflow.cli import options
from kerbflow.cli.options import (
    FEED_OPTION,
    FOLDER_OPTION,
    SOURCE_OPTIONS,
    TRACE_OPTIONS,
    command,
    flag_option,
    option,
)
from kerbflow.operators.windows import TUMBLING
from kerbflow.plans.ingest import compaction, merges, trace_loads
from kerbflow.plans.ingest.reload import reload_messages
from kerbflow.sources.feeds import EMS, FCD, FEEDS


@command(
    FEED_OPTION,
    TRACE_OPTIONS,
    FOLDER_OPTION,
    options.window_options(TUMBLING),
    options.LANE_FIELD_OPTION,
    options.start(required=True),
)
def backfill(spark: SparkSession, given: Namespace) -> None:
    """Backfill a table of window aggregates from trace files."""
    traces = options.traces_from_args(given)
    summary = options.summary_from_args(given)
    window_kwargs = options.windowing_from_args(given)
    trace_loads.backfill(
        spark, traces, given.start, given.folder, summary, **window_kwargs
    )


@command(
    FEED_OPTION,
    TRACE_OPTIONS,
    option("table", "a new folder for the typed rows"),
    flag_option("--fail", "fail if any file is refused"),
)
def load(spark: SparkSession, given: Namespace) -> None:
    """Load only fully valid trace files, and show which were rejected."""
    lines_df = options.traces_from_args(given).read(spark)
    validation_df = trace_loads.load_strictly(
        lines_df, FEEDS[given.feed], given.table, fail=given.fail
    )
    validation_df.where("NOT accepted").show(truncate=False)


@command(
    FEED_OPTION,
    SOURCE_OPTIONS,
    FOLDER_OPTION,
    options.GRID_OPTIONS,
    option(
        "--date",
        "reload only this date of arrival",
        type=date.fromisoformat,
        action="append",
    ),
)
def reload(spark: SparkSession, given: Namespace) -> None:
    """Reload a retained topic into a typed table with zones, quarantining invalid messages."""
    messages_df = options.source_from_args(given).read(spark)
    grid = options.grid_from_args(given)
    reload_messages(
        messages_df, FEEDS[given.feed], given.folder, dates=given.date, grid=grid
    )


@command(FEED_OPTION, option("records", "history records, as Parquet"), FOLDER_OPTION)
def merge(spark: SparkSession, given: Namespace) -> None:
    """Merge full days of records into a table; emissions also update the zone summary."""
    records_df = spark.read.parquet(given.records)
    table_cls = merges.ZoneSummary if given.feed == EMS.name else merges.CurrentRecords
    merges.merge_daily(table_cls(given.folder, records_df), records_df)


@command(SOURCE_OPTIONS, option("table", "a new folder for the compacted rows"))
def compact(spark: SparkSession, given: Namespace) -> None:
    """Compact a topic of lane count snapshots to the latest row per group."""
    snapshot_topic = options.build_topic(
        given.source, options.SNAPSHOT_TOPIC.format(feed=FCD.name), given
    )
    compaction.compact_snapshots(snapshot_topic.read_deliveries(spark), given.table)


def _add_query_parsers(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="QUERY")
    for name, query_fn in sorted(QUERIES.items()):
        help_text = inspect.getdoc(query_fn).splitlines()[0]
        query_parser = subparsers.add_parser(name, help=help_text.replace("%", "%%"))
        query_parser.add_argument("data_dir", help="the folder with the input tables")
        query_parser.add_argument(
            "--out", help="write the whole result to this new Parquet folder"
        )
        query_parser.add_argument(
            "--rows", type=int, default=20, help="rows to show otherwise"
        )


@command(_add_query_parsers)
def query(spark: SparkSession, given: Namespace) -> None:
    """Run a built-in query against a data directory."""
    result_df = QUERIES[given.name](spark, given.data_dir)
    if given.out:
        result_df.write.parquet(given.out)
    else:
        result_df.show(given.rows, truncate=False)


COMMANDS = (backfill, load, reload, merge, compact, query)
