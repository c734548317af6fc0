"""Batch-reload a retained topic into a typed table with zones assigned."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbflow.functions.grid import CITY_GRID, Grid
from kerbflow.functions.times import on_utc_dates
from kerbflow.operators.landing import (
    OUTCOME_EXPR,
    select_landed,
    select_quarantined,
    classify_messages,
)
from kerbflow.sources.feeds import FCD, Feed
from kerbflow.sources.scratch import Scratch
from kerbflow.sources.stored_table import StoredTable
from kerbflow.sources.topics import retained_topic


class ReloadedTopic:
    """Reader for the ``results`` table that :func:`reload_messages` writes to a folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = StoredTable(spark, f"{folder}/results")

    def reports(self) -> DataFrame:
        """Return the parsed reports."""
        return select_landed(self._with_outcome("landed"))

    def quarantine(self) -> DataFrame:
        """Return the quarantined messages with their raw payload and rejection reason."""
        return select_quarantined(self._with_outcome("quarantined"))

    def _with_outcome(self, outcome: str) -> DataFrame:
        return self.table.read(
            {name for name in self.table.partitions if name.endswith(outcome)}
        )


def reload_messages(
    messages: DataFrame,
    feed: Feed,
    folder: str,
    *,
    dates: Collection[date] | None = None,
    grid: Grid = CITY_GRID,
) -> ReloadedTopic:
    """Write the messages partitioned by arrival date and outcome (landed or quarantined).

    Both outcomes are written in one pass and committed atomically, so they always add up to the
    input. Every arrival date in the input is overwritten, restricted to ``dates`` if given.
    """
    spark = messages.sparkSession
    if dates is not None:
        messages = messages.where(on_utc_dates("arrived_at", dates))
    rows = classify_messages(messages, feed, grid)
    table = StoredTable.create(
        spark, f"{folder}/results", rows.schema, "arrival_date", OUTCOME_EXPR
    )
    table.replace(rows, whole=True)
    return ReloadedTopic(spark, folder)


def fcd_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the position topic into a typed table with zones assigned, one row per report."""
    messages = retained_topic(data_dir, FCD).read(spark)
    return reload_messages(messages, FCD, Scratch(spark).path).reports()
