"""Schemas and readers for input tables, each a file or directory named ``<table>.parquet``."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbflow.sources.feeds import FEEDS, Feed

FeedTables = Mapping[Feed, DataFrame]

MESSAGE_SCHEMA = "message_id bigint, arrived_at timestamp, payload binary"
TRACE_SCHEMA = "file_id bigint, line_no bigint, recording_id bigint, line string"
_RECORD_SCHEMA = (
    "report_id bigint, vehicle_id bigint, reported_at timestamp, arrived_at timestamp"
)

SCHEMAS = {
    "recordings": "recording_id bigint, scenario string, baseline_id bigint, started_at timestamp",
    "zone_grids": (
        "grid_id bigint, grid_name string, min_x double, max_x double, min_y double, "
        "max_y double, x_zones int, y_zones int"
    ),
    "ems_trace": TRACE_SCHEMA,
    "fcd_trace": TRACE_SCHEMA,
    "ems_messages": MESSAGE_SCHEMA,
    "fcd_messages": MESSAGE_SCHEMA,
    "ems_history": (
        f"{_RECORD_SCHEMA}, co double, co2 double, hc double, nox double, pmx double, speed double, "
        "emission_class string, x double, y double"
    ),
    "fcd_history": (
        f"{_RECORD_SCHEMA}, lane string, pos double, speed double, angle double, vehicle_type string, "
        "x double, y double"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema to avoid opening files for schema inference."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_feeds(spark: SparkSession, data_dir: str, table_type: str) -> FeedTables:
    """Read each feed's table of the given type: ``trace``, ``messages`` or ``history``."""
    return {
        feed: read_table(spark, data_dir, f"{name}_{table_type}")
        for name, feed in FEEDS.items()
    }


def union_feeds(
    tables: FeedTables,
    transform_fn: Callable[[DataFrame, Feed], DataFrame] = lambda df, _: df,
) -> DataFrame:
    """Apply ``transform_fn`` to each table, prepend a ``feed`` column and union the results."""
    feed_dfs = (
        transform_fn(df, feed).select(lit(feed.name).alias("feed"), "*")
        for feed, df in tables.items()
    )
    return reduce(DataFrame.unionByName, feed_dfs)
