"""Micro-batch sinks. Every sink must tolerate receiving the same batch more than once."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, lit, row_number

from kerbflow.functions.rendering import render
from kerbflow.operators.measures import roll_up_totals
from kerbflow.sources.scratch import cached
from kerbflow.sources.stored_table import StoredTable
from kerbflow.sources.topics import FolderTopic, Topic
from kerbflow.streaming.runner import Job, Run, start_batches

# Windowed results are partitioned into ten-minute periods, so a batch rewrites only its own
# partition and those affected by its late reports.
PERIOD_PARTITION_EXPR = "unix_seconds(window_start) div 600"


@dataclass(frozen=True)
class Output:
    """Result destinations: an optional ``topic`` for all rows and a console preview per batch."""

    topic: Topic | None = None
    console_rows: int = 5

    @classmethod
    def in_folder_of(cls, run: Run) -> "Output":
        """Create an output that publishes to the ``output`` folder topic in the run directory."""
        return cls(FolderTopic(run.path("output")))

    def emit(
        self,
        results: DataFrame,
        delivery_id: str,
        message_layout: str,
        console_layout: str,
    ) -> None:
        """Print and publish a batch's results in order, using the console and message layouts."""
        preview_rows = results.select(render(console_layout)).take(
            max(self.console_rows, 1)
        )
        for (line,) in preview_rows[: self.console_rows]:
            print(line)
        if preview_rows and self.topic is not None:
            self.topic.publish(
                results.select(render(message_layout).alias("message")), delivery_id
            )


CONSOLE = Output()


def upsert(table: StoredTable, changes: DataFrame, key_cols: Sequence[str]) -> None:
    """Upsert ``changes`` into the table by key. The key must determine a row's partition."""

    def apply_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            existing.join(updates, list(key_cols), "left_anti")
            .unionByName(updates)
            .hint("rebalance")
        )

    with cached(changes):
        table.merge(changes, apply_updates)


def add_totals(
    table: StoredTable,
    agg_df: DataFrame,
    batch_id: int,
    total_cols: Collection[str],
    **metadata: Any
) -> None:
    """Add a batch's ``total_cols`` to the stored totals, unless the batch is already committed.

    All other columns form the grouping key.
    """
    if is_batch_committed(table, batch_id):
        _force_evaluation(agg_df)
        return
    key_cols = [name for name in agg_df.columns if name not in total_cols]

    def merge_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            existing.unionByName(updates)
            .groupBy(*key_cols)
            .agg(*roll_up_totals(total_cols))
        )

    with cached(agg_df):
        table.merge(agg_df, merge_totals, batch=batch_id, **metadata)


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether the table's metadata records the batch as committed."""
    return table.notes.get("batch", -1) >= batch_id


def _force_evaluation(batch_df: DataFrame) -> None:
    """Run a no-op write, since a stateful stream saves state only if the batch is evaluated."""
    batch_df.write.format("noop").mode("append").save()


def start_upsert_sink(
    agg_df: DataFrame, run: Run, key_cols: Sequence[str], partition_by: str
) -> Job:
    """Keep the run's ``results`` table in sync with a streaming aggregation using upserts."""
    spark = agg_df.sparkSession
    table = StoredTable.create(spark, run.path("results"), agg_df.schema, partition_by)
    query = start_batches(
        agg_df, run, "update", lambda changes, _: upsert(table, changes, key_cols)
    )
    return Job(query, table.read)


def start_changelog_sink(
    agg_df: DataFrame, run: Run, key_cols: Sequence[str], compact_every: int
) -> Job:
    """Like :func:`start_upsert_sink`, but for updates spread across the whole key space.

    Each batch appends only its changed rows; use :func:`read_latest_rows` to read the table. Once
    the table holds ``compact_every`` batches, the next batch compacts them into one.
    """
    spark = agg_df.sparkSession
    versioned_df = agg_df.withColumn("batch", lit(0).cast("bigint"))
    table = StoredTable.create(spark, run.path("results"), versioned_df.schema, "batch")

    def append_batch(changes: DataFrame, batch_id: int) -> None:
        if is_batch_committed(table, batch_id):
            _force_evaluation(changes)
            return
        batch_col = lit(batch_id).cast("bigint")
        compacted_partitions = set()
        if len(table.partitions) >= compact_every:
            combined_df = table.read().unionByName(
                changes.withColumn("batch", batch_col)
            )
            changes = _keep_latest_per_key(combined_df, key_cols)
            compacted_partitions = table.partitions
        table.replace(
            changes.withColumn("batch", batch_col),
            compacted_partitions,
            batch=batch_id,
            key=list(key_cols),
        )

    return Job(
        start_batches(agg_df, run, "update", append_batch),
        lambda: read_latest_rows(table),
    )


def read_latest_rows(table: StoredTable) -> DataFrame:
    """Return the latest row per key from a table written by :func:`start_changelog_sink`."""
    changelog_df = table.read()
    return _keep_latest_per_key(
        changelog_df, table.notes.get("key", changelog_df.columns)
    )


def _keep_latest_per_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    recency_rank = row_number().over(
        Window.partitionBy(*key_cols).orderBy(desc("batch"))
    )
    return df.withColumn("batch", recency_rank).where("batch = 1").drop("batch")


def start_totals_sink(
    stream_df: DataFrame,
    run: Run,
    aggregate: Callable[[DataFrame], DataFrame],
    total_cols: Collection[str],
    partition_by: str = PERIOD_PARTITION_EXPR,
) -> Job:
    """Aggregate each micro-batch and add its ``total_cols`` to the run's ``results`` table."""
    schema = aggregate(stream_df).schema
    table = StoredTable.create(
        stream_df.sparkSession, run.path("results"), schema, partition_by
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        add_totals(table, aggregate(batch_df), batch_id, total_cols)

    return Job(start_batches(stream_df, run, "update", process_batch), table.read)
