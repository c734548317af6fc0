"""Windows that are emitted once and evicted from state when the watermark passes their end.

A watermark only advances when rows arrive. *Ticks* are timestamp-only rows that advance it, so
windows also close on a feed that is idle or has ended.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, timestamp_seconds, when
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions.times import add_seconds
from kerbflow.operators.measures import Totals, to_named_columns
from kerbflow.operators.windows import Windows, aggregate_windows
from kerbflow.sources.location import Location
from kerbflow.streaming.runner import Job, Run, start_batches

# Spark's watermark starts at the epoch, so earlier timestamps would be treated as late. To avoid
# that, timestamps are shifted forward by about this many seconds while in streaming state.
_HEADROOM_S = 10**11
_END_OF_TIME_S = 10**12


def sum_closed_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    windows: Windows,
    totals: Totals,
    allowance_s: int,
    tick_streams: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return an append-mode stream of totals per key and non-empty window.

    A window closes once any row or tick is ``allowance_s`` seconds past its end.
    """
    events = df.withColumn("_counted", lit(True))
    for tick_stream in tick_streams:
        events = events.unionByName(
            tick_stream.toDF(time_col), allowMissingColumns=True
        )
    shift_s = _HEADROOM_S // windows.step * windows.step
    watermarked_df = events.withColumn(
        time_col, add_seconds(time_col, shift_s)
    ).withWatermark(time_col, f"{allowance_s} seconds")
    # Use max: in a batch without ticks, a count would merge with count(*) and change the state schema.
    agg_exprs = to_named_columns({**totals, "_counted": "max(_counted)"})
    closed_df = aggregate_windows(watermarked_df, keys, time_col, windows, *agg_exprs)
    bounds = {
        name: add_seconds(name, -shift_s) for name in ("window_start", "window_end")
    }
    # Ticks have null keys and form separate groups, which are dropped here. Making the keys depend
    # on the aggregate blocks predicate pushdown. Otherwise a downstream filter or join on the keys
    # would remove the ticks before they advance the watermark.
    guarded_keys = {name: when(col("_counted"), col(name)) for name in keys}
    return (
        closed_df.where("_counted").withColumns(bounds | guarded_keys).drop("_counted")
    )


class EndOfInput:
    """Closes a job's open windows at the end of its final run with a far-future ``tick``."""

    def __init__(self, spark: SparkSession, run: Run) -> None:
        self._run = run
        self._markers = Location(spark, run.path("end_of_input"))
        self._markers.make_folder()
        markers = spark.readStream.text(self._markers.path)
        self.tick = markers.select(timestamp_seconds(lit(_END_OF_TIME_S)))

    def start(
        self,
        closed_df: DataFrame,
        on_batch: Callable[[DataFrame, int], object],
        read_result: Callable[[], DataFrame],
    ) -> Job:
        """Start a stream of closed windows whose input includes ``tick``."""
        run = self._run

        def start_stream() -> StreamingQuery:
            return start_batches(closed_df, run, "append", on_batch)

        def start_final_stream() -> StreamingQuery:
            self._markers.add_text_file("marker", "No more input follows.")
            return start_stream()

        if self._markers.names():
            return Job(
                start_stream(),
                read_result,
                f"a final run has closed {run.folder}; use a new folder",
            )
        if run.final and not run.batch_limit:
            return Job(start_final_stream(), read_result, run.on_loss)
        # With a batch limit the tick would be read ahead of the backlog, so drain the backlog first.
        return Job(
            start_stream(),
            read_result,
            run.on_loss,
            then=start_final_stream if run.final else None,
        )


def heartbeats(spark: SparkSession) -> DataFrame:
    """Return a stream with one tick per trigger, at the cluster's current time."""
    rate_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return rate_df.select(current_timestamp())
