"""Sources for recorded traces: folders of text files, or tables with one row per line.

Both produce ``file_id``, ``line_no`` (the header is line 1), ``recording_id`` and ``line``.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    substring_index,
    when,
)

from kerbflow.sources.feeds import Feed
from kerbflow.sources.location import Location
from kerbflow.sources.scratch import materialize
from kerbflow.sources.tables import TRACE_SCHEMA, table_path
from kerbflow.sources.topics import file_stream


class Trace(Protocol):
    """A source of numbered trace lines."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all lines as a batch DataFrame."""

    def stream(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        """Stream whole files, at most ``batch_limit`` per micro-batch."""

    def lines_of(self, batch_df: DataFrame) -> DataFrame:
        """Return the numbered lines in one micro-batch of :meth:`stream`."""


@dataclass(frozen=True)
class TraceTable:
    """A Parquet table of trace lines that already have line numbers."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all lines as a batch DataFrame."""
        return spark.read.schema(TRACE_SCHEMA).parquet(self.path)

    def stream(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        """Stream the table's Parquet files."""
        reader = file_stream(spark, batch_limit).schema(TRACE_SCHEMA)
        return reader.parquet(Location(spark, self.path).watchable_path())

    def lines_of(self, batch_df: DataFrame) -> DataFrame:
        """Return the micro-batch unchanged."""
        return batch_df


@dataclass(frozen=True)
class TraceFolder:
    """A text file or a directory tree of text files, each with one header line.

    ``file_id`` is the file's path. The recording ID comes from a ``recording_id=<number>`` folder
    in that path and defaults to ``recording_id``. Large files are split across tasks.
    """

    path: str
    recording_id: int = 0

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all lines as a batch DataFrame."""
        text_df = spark.read.text(self.path, lineSep="\n", recursiveFileLookup=True)
        # Spark sizes file splits by the cores available, so splits can differ between scans.
        # Materialize the scan because line numbering needs stable splits.
        return _number_lines(materialize(_with_position(self._with_origin(text_df))))

    def stream(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        """Stream files as they appear in the folder."""
        path = Location(spark, self.path).watchable_path()
        return self._with_origin(
            file_stream(spark, batch_limit).text(path, lineSep="\n")
        )

    def lines_of(self, batch_df: DataFrame) -> DataFrame:
        """Number the lines and sort within partitions. A micro-batch's splits are stable."""
        return _number_lines(_with_position(batch_df)).sortWithinPartitions(
            "file_id", "line_no"
        )

    def _with_origin(self, text_df: DataFrame) -> DataFrame:
        return text_df.select(
            col("_metadata.file_path").alias("file_id"),
            col("_metadata.file_block_start").alias("split_start"),
            self._recording(),
            col("value").alias("line"),
        )

    def _recording(self) -> Column:
        path = col("_metadata.file_path")
        prefix = "/recording_id="
        parsed_id = substring_index(substring_index(path, prefix, -1), "/", 1).cast(
            "bigint"
        )
        recording_id = when(path.contains(prefix), parsed_id).otherwise(
            self.recording_id
        )
        return recording_id.alias("recording_id")


def _with_position(lines: DataFrame) -> DataFrame:
    return lines.withColumn("position", monotonically_increasing_id())


def _number_lines(lines: DataFrame) -> DataFrame:
    """Compute line numbers from one offset per split, as a split's positions are consecutive."""
    splits = lines.groupBy("file_id", "split_start").agg(
        count("*").alias("lines"), F.max("position").alias("last_position")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split_start")
    )
    offsets = splits.withColumn("offset", last_line_no - col("last_position"))
    return lines.join(offsets, ["file_id", "split_start"]).selectExpr(
        "file_id", "position + offset AS line_no", "recording_id", "line"
    )


def recorded_trace(data_dir: str, feed: Feed) -> TraceTable:
    """Return the feed's trace table in ``data_dir``."""
    return TraceTable(table_path(data_dir, f"{feed.name}_trace"))
