"""Message topics backed by Kafka or by a Parquet directory.

Both provide ``message_id`` (unique, in stream order), ``arrived_at`` and ``payload`` columns.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    try_element_at,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from kerbflow.sources.batch_log import BatchLog
from kerbflow.sources.feeds import Feed
from kerbflow.sources.location import Location
from kerbflow.sources.scratch import materialize
from kerbflow.sources.tables import MESSAGE_SCHEMA, table_path

_KAFKA_SCHEME = "kafka://"
# Broker timestamp in milliseconds, followed by a 5-digit partition and a 19-digit offset.
_KAFKA_MESSAGE_ID = "unix_millis(timestamp) * 1e24BD + partition * 1e19BD + offset"


class Source(Protocol):
    """A stream of unkeyed messages."""

    def stream(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        """Stream from the earliest message, with ``batch_limit`` capping each micro-batch."""


class Topic(Source, Protocol):
    """A source that retains its messages and supports publishing."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as one batch."""

    def read_deliveries(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages, setting ``arrived_at`` to the earliest in each delivery."""

    def read_published(self, spark: SparkSession, label_schema: str) -> DataFrame:
        """Read the ``label_schema`` columns and ``message`` text of all published messages."""

    def publish(self, messages_df: DataFrame, delivery_id: str) -> None:
        """Publish the ``message`` column as UTF-8, attaching the other columns as labels.

        ``delivery_id`` identifies this set of messages and stays the same across retries.
        """


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package.

    ``options`` are passed through to the connector, e.g. security settings, ``minPartitions`` or
    ``groupIdPrefix``. ``batch_limit`` counts messages. Publishing is at least once. Labels are sent
    as record headers, along with each message's ``delivery`` and its ``position`` within it.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self, batch_limit: int | None = None) -> dict[str, str]:
        """Return the connector options for reading."""
        limit_options = (
            {} if batch_limit is None else {"maxOffsetsPerTrigger": str(batch_limit)}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **limit_options,
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        """Return the connector options for writing."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.linger.ms": "10",
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as one batch."""
        return from_kafka_records(self._records(spark))

    def read_deliveries(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages, setting ``arrived_at`` to the earliest in each delivery."""
        messages_df = from_kafka_records(
            self._records(spark), _get_header("delivery").alias("delivery")
        )
        start_times_df = materialize(
            messages_df.groupBy("delivery").agg(F.min("arrived_at").alias("start"))
        )
        joined_df = messages_df.join(start_times_df, "delivery", "left")
        return joined_df.selectExpr(
            "message_id", "nvl(start, arrived_at) AS arrived_at", "payload"
        )

    def read_published(self, spark: SparkSession, label_schema: str) -> DataFrame:
        """Read the ``label_schema`` columns and ``message`` text of all published messages."""
        fields = StructType.fromDDL(label_schema)
        label_cols = (
            _get_header(field.name).cast(field.dataType).alias(field.name)
            for field in fields
        )
        return self._records(spark).select(
            *label_cols, col("value").cast("string").alias("message")
        )

    def stream(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        """Stream messages starting from the earliest offset."""
        options = self.source_options(batch_limit)
        return from_kafka_records(spark.readStream.load(format="kafka", **options))

    def publish(self, messages_df: DataFrame, delivery_id: str) -> None:
        """Publish the messages from all executors in parallel."""
        label_cols = {
            "delivery": lit(delivery_id),
            "position": monotonically_increasing_id(),
        }
        records_df = to_kafka_records(messages_df.withColumns(label_cols))
        records_df.write.save(format="kafka", **self.sink_options())

    def _records(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(format="kafka", **self.source_options())


def from_kafka_records(records_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Convert Kafka records to messages with decimal IDs ordered by time, partition and offset.

    Offsets alone do not define an order across partitions.
    """
    return records_df.select(
        expr(_KAFKA_MESSAGE_ID).cast("decimal(38, 0)").alias("message_id"),
        col("timestamp").alias("arrived_at"),
        col("value").alias("payload"),
        *extra_cols,
    )


def _get_header(name: str) -> Column:
    matching_headers = F.filter("headers", lambda header: header["key"] == name)
    return try_element_at(matching_headers, lit(-1))["value"].cast("string")


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Build unkeyed Kafka records with ``message`` as the value and other columns as headers."""
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in messages_df.columns
        if name != "message"
    ]
    value = col("message").cast("binary").alias("value")
    return messages_df.select(
        value, *([array(*headers).alias("headers")] if headers else [])
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, streamed in order of modification time.

    ``batch_limit`` counts files. Publishing is exactly once per delivery, and labels are stored as
    extra columns. Multiple jobs may publish to the same directory, but not concurrently.
    """

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages in the directory as one batch."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_deliveries(self, spark: SparkSession) -> DataFrame:
        """Delegate to :meth:`read`, since messages in a delivery already share ``arrived_at``."""
        return self.read(spark)

    def stream(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        """Stream messages from existing and newly added files."""
        reader = file_stream(spark, batch_limit).schema(MESSAGE_SCHEMA)
        return reader.parquet(Location(spark, self.path).watchable_path())

    def publish(self, messages_df: DataFrame, delivery_id: str) -> None:
        """Append the messages, assigning IDs in row order after the highest existing ID."""
        topic_dir = Location(messages_df.sparkSession, self.path)
        published_delivery_ids = [
            dir_name.partition("-")[2] for dir_name in topic_dir.names()
        ]
        if delivery_id in published_delivery_ids:
            return
        previous_batches = BatchLog(
            topic_dir.spark, self.path, MESSAGE_SCHEMA
        ).newest_first()
        max_ids = (
            batch_df.agg(F.max("message_id")).first()[0]
            for batch_df in previous_batches
        )
        first_id = next((max_id + 1 for max_id in max_ids if max_id is not None), 0)
        envelope_cols = {
            "message_id": monotonically_increasing_id() + first_id,
            "arrived_at": current_timestamp(),
            "payload": col("message").cast("binary"),
        }
        dir_name = f"{len(published_delivery_ids):012d}-{delivery_id}"
        topic_dir.add_table(
            dir_name, messages_df.withColumns(envelope_cols).drop("message")
        )

    def read_published(self, spark: SparkSession, label_schema: str) -> DataFrame:
        """Read the ``label_schema`` columns and ``message`` text of all published messages."""
        published_df = BatchLog(
            spark, self.path, f"{label_schema}, payload binary"
        ).read()
        return published_df.withColumn("message", col("payload").cast("string")).drop(
            "payload"
        )


def file_stream(spark: SparkSession, batch_limit: int | None) -> DataStreamReader:
    """Return a recursive file stream reader limited to ``batch_limit`` files per micro-batch."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    # Files that are moved in keep their old modification time; by default Spark would skip them.
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader
        if batch_limit is None
        else reader.option("maxFilesPerTrigger", batch_limit)
    )


def open_topic(
    address: str, default_name: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Return a Kafka topic for ``kafka://host:port[,host:port][/name]``, else a ``FolderTopic``."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address)
    servers, _, topic_name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    return KafkaTopic(servers, topic_name or default_name, options or {})


def retained_topic(data_dir: str, feed: Feed) -> FolderTopic:
    """Expose a feed's message table in ``data_dir`` as a topic without copying data."""
    return FolderTopic(table_path(data_dir, f"{feed.name}_messages"))
