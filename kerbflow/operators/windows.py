"""Epoch-aligned time windows with an inclusive start and an exclusive end."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, timestamp_seconds, unix_millis

from kerbflow.functions.times import period_start
from kerbflow.operators.measures import Totals, roll_up_totals, to_named_columns


@dataclass(frozen=True)
class Windows:
    """Windows of ``size`` seconds that start every ``slide`` seconds.

    Omit ``slide`` for tumbling windows. They overlap if ``slide < size`` and leave gaps if
    ``slide > size``.
    """

    size: int
    slide: int | None = None

    def __post_init__(self) -> None:
        if self.size < 1 or self.step < 1:
            raise ValueError(f"size and slide must be at least one second: {self}")

    @property
    def step(self) -> int:
        """The interval between consecutive window starts, in seconds."""
        return self.size if self.slide is None else self.slide

    @property
    def pane(self) -> int:
        """The pane length in seconds: the longest period that no window boundary splits."""
        return math.gcd(self.size, self.step)

    @property
    def end(self) -> Column:
        """The end of the window that starts at ``window_start``."""
        return expr(f"timestamp_seconds(unix_seconds(window_start) + {self.size})")


TUMBLING = Windows(5)
SLIDING = Windows(5, 1)


def assign_windows(df: DataFrame, time_col: str, windows: Windows) -> DataFrame:
    """Emit each row once per window that contains it, adding ``window_start``."""
    epoch_s = f"unix_seconds({time_col})"
    offset = f"pmod({epoch_s}, {windows.step})"
    if windows.size > windows.step:
        starts = f"sequence({epoch_s} - {offset}, {epoch_s} - {windows.size - 1}, -{windows.step})"
        exploded = df.withColumn("window_start", expr(f"explode({starts})"))
        return exploded.withColumn("window_start", timestamp_seconds("window_start"))
    start = expr(f"timestamp_seconds({epoch_s} - {offset})")
    return df.where(f"{offset} < {windows.size}").withColumn("window_start", start)


def sum_panes(
    df: DataFrame, keys: Sequence[str], time_col: str, windows: Windows, totals: Totals
) -> DataFrame:
    """Pre-aggregate totals per key and ``pane``. Each row counts once, even if windows overlap."""
    pane = period_start(time_col, windows.pane).alias("pane")
    return df.groupBy(*keys, pane).agg(*to_named_columns(totals))


def roll_up_panes(
    panes: DataFrame, keys: Sequence[str], windows: Windows, totals: Iterable[str]
) -> DataFrame:
    """Roll up the totals from :func:`sum_panes` per key, ``window_start`` and ``window_end``."""
    grouped = assign_windows(panes, "pane", windows).groupBy(*keys, "window_start")
    return grouped.agg(*roll_up_totals(totals)).withColumn("window_end", windows.end)


def sum_windows(
    df: DataFrame, keys: Sequence[str], time_col: str, windows: Windows, totals: Totals
) -> DataFrame:
    """Compute batch totals per key and non-empty window. Overlapping windows reuse pane totals."""
    if windows.size > windows.step:
        return roll_up_panes(
            sum_panes(df, keys, time_col, windows, totals), keys, windows, totals
        )
    grouped = assign_windows(df, time_col, windows).groupBy(*keys, "window_start")
    return grouped.agg(*to_named_columns(totals)).withColumn("window_end", windows.end)


def aggregate_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    windows: Windows,
    *agg_exprs: Column,
) -> DataFrame:
    """Aggregate per key, ``window_start`` and ``window_end``, in batch or streaming mode.

    A watermark on ``time_col`` closes each window at its end.
    """
    if windows.size >= windows.step:
        window = F.window(
            time_col, f"{windows.size} seconds", f"{windows.step} seconds"
        )
    else:
        # Spark does not support windows with gaps, so extend each window over the preceding gap
        # and filter out the rows in that gap.
        step = f"{windows.step} seconds"
        window = F.window(time_col, step, step, startTime=f"{windows.size} seconds")
        df = df.where(
            f"pmod(unix_seconds({time_col}), {windows.step}) < {windows.size}"
        )
    aggregated = df.groupBy(*keys, window).agg(*agg_exprs)
    return aggregated.select(
        *keys,
        expr(
            f"timestamp_seconds(unix_seconds(window.end) - {windows.size}) AS window_start"
        ),
        expr("window.end AS window_end"),
        *aggregated.columns[len(keys) + 1 :],
    )


def convert_bounds_to_millis(df: DataFrame) -> DataFrame:
    """Convert window bounds to ``window_start_ms`` and ``window_end_ms``, keeping column order."""
    bounds = [name for name in ("window_start", "window_end") if name in df.columns]
    converted = df.withColumns({name: unix_millis(name) for name in bounds})
    return converted.withColumnsRenamed({name: f"{name}_ms" for name in bounds})
