"""Split a topic's messages into typed rows and quarantined records, in batch or streaming mode."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from kerbflow.functions.grid import CITY_GRID, Grid
from kerbflow.functions.times import utc_date
from kerbflow.operators.reports import message_error_reason, parse_messages
from kerbflow.operators.summaries import SUMMARIES
from kerbflow.sources.feeds import Feed

OUTCOME_EXPR = "nvl2(reason, 'quarantined', 'landed')"


def classify_messages(
    messages: DataFrame, feed: Feed, grid: Grid = CITY_GRID
) -> DataFrame:
    """Parse each message into a typed row, setting ``reason`` and ``payload`` only if it is invalid."""
    fields = SUMMARIES[feed.name].fields
    is_rejected = ~col("is_report")
    return parse_messages(messages, feed, fields, grid).select(
        "message_id",
        utc_date("arrived_at").alias("arrival_date"),
        "clock_time",
        "elapsed_ms",
        *(field.name for field in fields),
        "x",
        "y",
        "zone",
        when(is_rejected, message_error_reason(feed)).alias("reason"),
        when(is_rejected, col("payload")).alias("payload"),
    )


def select_landed(classified_df: DataFrame) -> DataFrame:
    """Select the valid, typed reports from the output of :func:`classify_messages`."""
    return classified_df.where("reason IS NULL").drop("reason", "payload")


def select_quarantined(classified_df: DataFrame) -> DataFrame:
    """Select the messages rejected by :func:`classify_messages`, with their raw payloads."""
    rejected_df = classified_df.where("reason IS NOT NULL")
    return rejected_df.select("message_id", "arrival_date", "reason", "payload")
