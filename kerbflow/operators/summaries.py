"""The two standard windowed summaries: mean emissions per zone and position reports per lane."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc

from kerbflow.functions.fields import Field
from kerbflow.functions.grid import CITY_GRID, Grid
from kerbflow.functions.rendering import (
    LANE_COUNT_LAYOUTS,
    ZONE_MEAN_LAYOUTS,
    Layouts,
    render,
)
from kerbflow.functions.times import Encoding, format_clock
from kerbflow.operators.measures import (
    REPORT_TOTALS,
    Totals,
    mean_totals,
    means_from_totals,
)
from kerbflow.operators.reports import read_reports
from kerbflow.operators.windows import Windows, convert_bounds_to_millis, sum_windows
from kerbflow.sources.feeds import EMS, FCD, POLLUTANTS, Feed


@dataclass(frozen=True)
class Summary:
    """The input fields, grouping keys and output layouts of a windowed summary of a feed.

    Each result row has the ``keys``, ``window_start``, ``window_end``, the ``reports`` count and
    an ``avg_`` column for each name in ``averaged``. Averages ignore nulls.
    """

    feed: Feed
    fields: tuple[Field, ...]
    keys: tuple[str, ...]
    averaged: tuple[str, ...]
    layouts: Layouts
    busiest_first: bool = False

    @property
    def totals(self) -> Totals:
        """The sums and counts needed to compute a result row."""
        return {**REPORT_TOTALS, **mean_totals(self.averaged)}

    def of_totals(self, totals: DataFrame, *extra_keys: str) -> DataFrame:
        """Compute the summary from per-window totals, retaining any ``extra_keys``."""
        columns = [*extra_keys, *self.keys, "window_start", "window_end", "reports"]
        return totals.select(*columns, *means_from_totals(self.averaged))

    def of_records(
        self, records: DataFrame, time_col: str, windows: Windows, *extra_keys: str
    ) -> DataFrame:
        """Compute the summary from a batch of typed records with zones."""
        totals = sum_windows(
            records, [*extra_keys, *self.keys], time_col, windows, self.totals
        )
        return self.of_totals(totals, *extra_keys)

    def of_messages(
        self,
        messages: DataFrame,
        windows: Windows,
        encoding: Encoding = Encoding.CLOCK,
        *,
        time: str = "reported_at",
        grid: Grid = CITY_GRID,
    ) -> DataFrame:
        """Summarise a batch of raw messages, windowed by ``reported_at`` or ``arrived_at``."""
        reports = read_reports(messages, self.feed, encoding, self.fields, grid=grid)
        return self.of_records(reports, time, windows)

    def in_order(self, results: DataFrame) -> DataFrame:
        """Sort results for publishing by descending report count if ``busiest_first`` is set."""
        if not self.busiest_first:
            return results
        # Many counts are equal, so break ties on the keys to spread the sort across tasks.
        return results.orderBy(desc("reports"), "window_start", *self.keys)

    def with_messages(self, results: DataFrame) -> DataFrame:
        """Add ``message`` and ``console_line``, and format the window bounds as clock times."""
        rendered = results.withColumns(
            {
                "message": render(self.layouts.message),
                "console_line": render(self.layouts.console),
            }
        )
        bounds = ("window_start", "window_end")
        return rendered.withColumns({name: format_clock(name) for name in bounds})

    def with_frames(self, results: DataFrame) -> DataFrame:
        """Add the framed, rounded ``message``, and convert the window bounds to milliseconds."""
        return convert_bounds_to_millis(
            results.withColumn("message", render(self.layouts.framed))
        )


def build_lane_count_summary(lane_field: int = FCD.road.index) -> Summary:
    """Build the spec for report counts per lane and zone.

    The lane is the text before the first ``#`` in the field at index ``lane_field``.
    """
    lane = Field("lane", lane_field, "text", cut=True)
    return Summary(
        FCD, (lane,), ("lane", "zone"), (), LANE_COUNT_LAYOUTS, busiest_first=True
    )


ZONE_MEANS = Summary(EMS, EMS.pollutants, ("zone",), POLLUTANTS, ZONE_MEAN_LAYOUTS)
LANE_COUNTS = build_lane_count_summary()
SUMMARIES = {summary.feed.name: summary for summary in (ZONE_MEANS, LANE_COUNTS)}


def with_busy_rank(counts: DataFrame) -> DataFrame:
    """Add ``busy_rank``, the rank by descending ``reports``, with gaps after ties.

    Only the distinct counts are ranked and broadcast. Counts that sum to n have fewer than
    sqrt(2n) distinct values, which is under five million for ten trillion reports.
    """
    frequencies = counts.groupBy("reports").agg(count("*").alias("rows"))
    preceding_rows = F.sum("rows").over(Window.orderBy(desc("reports"))) - col("rows")
    ranks = frequencies.select("reports", (preceding_rows + 1).alias("busy_rank"))
    return counts.join(broadcast(ranks), "reports").select(*counts.columns, "busy_rank")
