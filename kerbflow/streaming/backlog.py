"""Replay complete topics in bounded micro-batches for jobs that require ordered input.

The files of a retained table are unordered, so reading a few of them per batch would advance the
watermark past messages that have not been read yet.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kerbflow.session import task_count
from kerbflow.sources.location import Location
from kerbflow.sources.scratch import Scratch
from kerbflow.sources.tables import MESSAGE_SCHEMA
from kerbflow.sources.topics import FolderTopic, Source, file_stream
from kerbflow.streaming.runner import Run

BYTES_PER_FILE = 128 << 20


def replay(
    spark: SparkSession,
    *topics: FolderTopic,
    order: str = "arrived_at",
    bytes_per_file: int = BYTES_PER_FILE,
) -> tuple[Run, list[Source]]:
    """Return a final run in a scratch folder and one replay source per topic.

    Each batch reads about one file of messages per task. If the input spans multiple batches, the
    topics are range-partitioned together into files that are read in order, keeping them in sync.
    """
    total_bytes = sum(Location(spark, topic.path).size() for topic in topics)
    num_files = math.ceil(total_bytes / bytes_per_file)
    files_per_batch = task_count(spark)
    if num_files <= files_per_batch:
        return Run(Scratch(spark).path, final=True), list(topics)
    topic_dfs = (
        topic.read(spark).withColumn("topic", lit(i)) for i, topic in enumerate(topics)
    )
    partitioned_df = reduce(DataFrame.union, topic_dfs).repartitionByRange(
        num_files, order, "message_id"
    )
    staging = Scratch(spark).write_table(
        "messages", partitioned_df.sortWithinPartitions("topic")
    )
    staging.date_by_name()
    sources = [_SortedTopic(staging.path, i) for i in range(len(topics))]
    return Run(Scratch(spark).path, batch_limit=files_per_batch, final=True), sources


@dataclass(frozen=True)
class _SortedTopic:
    path: str
    number: int

    def stream(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        reader = file_stream(spark, batch_limit).schema(f"{MESSAGE_SCHEMA}, topic int")
        return (
            reader.parquet(self.path).where(col("topic") == self.number).drop("topic")
        )
