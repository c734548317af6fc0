"""Shared utilities for configuring, starting and awaiting streaming jobs."""

import json
import threading
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbflow.session import default_settings, is_local, task_count
from kerbflow.sources.location import Location
from kerbflow.sources.scratch import Scratch

_STREAMING_CONF_PREFIX = "spark.sql.streaming"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_START_LOCK = threading.Lock()
_POLL_S = 1


class LostReportsError(RuntimeError):
    """Raised when reports arrive after their window or join state has been evicted."""


@dataclass(frozen=True)
class Run:
    """Configuration for one run of a streaming job.

    ``folder`` holds the job's checkpoint and tables; reusing a folder resumes from its checkpoint.
    With a trigger ``interval`` such as ``"1 second"``, the job runs until it is stopped. Without
    one, it processes the available input and terminates. ``batch_limit`` bounds each micro-batch.

    ``final`` declares that no more input will arrive: all open arrival-time windows close after
    the last batch has been read. A job that must count every report fails if one is dropped as
    late, unless ``accept_loss`` is set.
    """

    folder: str
    interval: str | None = None
    batch_limit: int | None = None
    final: bool = False
    accept_loss: bool = False

    def __post_init__(self) -> None:
        if self.final and self.interval:
            raise ValueError("a final run ends by itself, and so has no interval")

    @classmethod
    def once(cls, spark: SparkSession) -> "Run":
        """Create a one-off final run in a scratch folder, with one file per task in each batch.

        File order is not guaranteed. For ordered input, see :mod:`kerbflow.streaming.backlog`.
        """
        return cls(Scratch(spark).path, batch_limit=task_count(spark), final=True)

    def path(self, name: str) -> str:
        """Return the path of one of the job's tables."""
        return f"{self.folder}/{name}"

    @property
    def on_loss(self) -> str | None:
        """The error hint for dropped late reports, or ``None`` if ``accept_loss`` is set."""
        hint = (
            "put the input in order of arrival, raise the allowance, or accept the loss"
        )
        return None if self.accept_loss else hint

    def delivery(self, spark: SparkSession, batch_id: int) -> str:
        """Return a batch's delivery ID, unique to the started job and stable across restarts."""
        metadata = Location(spark, self.path("checkpoint/metadata")).read_text()
        return f"{json.loads(metadata)['id']}-{batch_id}"


@dataclass
class Job:
    """A handle to a started job: its streaming query and a reader for its results so far.

    If ``on_loss`` is set, waiting raises an error with that hint as soon as a late row is dropped.
    ``then`` starts a final query after the first terminates.
    """

    query: StreamingQuery
    result: Callable[[], DataFrame]
    on_loss: str | None = None
    then: Callable[[], StreamingQuery] | None = None
    _dropped: int = field(default=0, init=False)
    _last_counted: int = field(default=-1, init=False)

    def dropped(self) -> int:
        """Count the late rows dropped in this run. Reports in the same group may count as one."""
        latest_batch_id = self._last_counted
        # Converting all recent progress updates to Python objects would take longer than a batch.
        recent_progress = self.query._jsq.recentProgress()
        for i in reversed(range(len(recent_progress))):
            progress = json.loads(recent_progress[i].json())
            if progress["batchId"] <= self._last_counted:
                break
            if "addBatch" in progress["durationMs"]:
                latest_batch_id = max(latest_batch_id, progress["batchId"])
                state_operators = progress["stateOperators"]
                self._dropped += sum(
                    op["numRowsDroppedByWatermark"] for op in state_operators
                )
        self._last_counted = latest_batch_id
        return self._dropped

    def wait(self) -> None:
        """Wait for the run to end. If the wait fails or is interrupted, the job is stopped."""
        self._watch()
        if self.then:
            self.query, self.then = self.then(), None
            self._watch()

    def finish(self) -> DataFrame:
        """Wait for the run to end, and return the result."""
        self.wait()
        return self.result()

    def stop(self) -> None:
        """Stop the run without closing open windows. A later run resumes from the checkpoint."""
        self.then = None
        self.query.stop()

    def _watch(self) -> None:
        try:
            terminated = False
            while not terminated:
                terminated = self.query.awaitTermination(_POLL_S)
                if (num_dropped := self.dropped()) and self.on_loss:
                    raise LostReportsError(
                        f"{num_dropped} rows came too late: {self.on_loss}"
                    )
        finally:
            self.query.stop()


def start_query(
    spark: SparkSession, writer: DataStreamWriter, run: Run
) -> StreamingQuery:
    """Start a streaming query with the run's checkpoint and trigger."""
    trigger = (
        {"processingTime": run.interval} if run.interval else {"availableNow": True}
    )
    # A streaming query copies the session configuration when it starts.
    with _START_LOCK, default_settings(spark, _stream_settings(spark)):
        return writer.trigger(**trigger).start(
            checkpointLocation=run.path("checkpoint")
        )


def start_batches(
    df: DataFrame,
    run: Run,
    output_mode: str,
    on_batch: Callable[[DataFrame, int], object],
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``on_batch``, which must be idempotent."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(on_batch)
    return start_query(df.sparkSession, writer, run)


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    # RocksDB keeps state on disk, which allows it to exceed executor memory.
    settings = {
        f"{_STREAMING_CONF_PREFIX}.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
        f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local(spark):
        # State partitions are never coalesced, and on a local disk the default checkpoint file
        # manager spawns a process for every rename.
        manager_class = (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        settings["spark.sql.shuffle.partitions"] = str(task_count(spark))
        settings[f"{_STREAMING_CONF_PREFIX}.checkpointFileManagerClass"] = manager_class
    return settings
