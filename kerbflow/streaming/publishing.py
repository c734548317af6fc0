"""Publish recorded traces as the messages that vehicles would have sent."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbflow.functions.times import Encoding
from kerbflow.operators.trace_lines import encode_trace_messages
from kerbflow.session import run_concurrently
from kerbflow.sources.batch_log import BatchLog
from kerbflow.sources.feeds import FEEDS, Feed
from kerbflow.sources.tables import read_table
from kerbflow.sources.topics import FolderTopic, Topic
from kerbflow.sources.traces import Trace, recorded_trace
from kerbflow.streaming.runner import Job, Run, start_batches


def start_publishing(
    spark: SparkSession,
    trace: Trace,
    run: Run,
    feed: Feed,
    encoding: Encoding,
    destination: Topic,
    start: datetime | DataFrame | None = None,
) -> Job:
    """Publish a trace's lines with their elapsed seconds converted to ``encoding``.

    Clock times are relative to ``start``: a timestamp or a table of recordings. Each message is
    labelled with its ``file_id`` and ``line_no`` so that the original line order can be restored.
    Invalid lines are written to the run's ``quarantine`` table, which is the job's result.
    Each batch is committed separately, so a restart reprocesses at most one.
    """
    if encoding == Encoding.CLOCK and start is None:
        raise ValueError("clock times need the time at which the trace starts")
    trace_df = trace.stream(spark, run.batch_limit)
    schema = f"file_id {dict(trace_df.dtypes)['file_id']}, line_no bigint, line string, reason string"
    quarantine = BatchLog(spark, run.path("quarantine"), schema)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = encode_trace_messages(trace.lines_of(batch_df), feed, encoding, start)
        valid_df = lines.where("reason IS NULL").drop("line", "reason")
        invalid_df = lines.where("reason IS NOT NULL").drop("message")
        # Only two fields per line are parsed, so reading the batch twice is cheaper than caching it.
        run_concurrently(
            spark,
            lambda: quarantine.append(invalid_df, batch_id),
            lambda: destination.publish(valid_df, run.delivery(spark, batch_id)),
        )

    return Job(start_batches(trace_df, run, "append", publish_batch), quarantine.read)


def trace_publish_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both traces for event-time jobs, in clock time based on each recording's start."""
    return _publish_both_feeds(
        spark, data_dir, Encoding.CLOCK, read_table(spark, data_dir, "recordings")
    )


def trace_publish_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both traces for arrival-time jobs, in elapsed milliseconds."""
    return _publish_both_feeds(spark, data_dir, Encoding.MILLIS, None)


def _publish_both_feeds(
    spark: SparkSession, data_dir: str, encoding: Encoding, recordings: DataFrame | None
) -> DataFrame:
    topics, jobs = {}, []
    for feed in FEEDS.values():
        run = Run.once(spark)
        trace = recorded_trace(data_dir, feed)
        topic = topics[feed.topic] = FolderTopic(run.path(feed.topic))
        jobs.append(
            start_publishing(spark, trace, run, feed, encoding, topic, recordings)
        )
    for job in jobs:
        job.wait()
    label_schema = "file_id bigint, line_no bigint"
    published_dfs = (
        topic.read_published(spark, label_schema).select(lit(name).alias("topic"), "*")
        for name, topic in topics.items()
    )
    return reduce(DataFrame.unionByName, published_dfs)
