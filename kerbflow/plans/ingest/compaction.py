"""Compact the lane count snapshots from their output topic to the latest row per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from kerbflow.functions.fields import Field
from kerbflow.operators.parsing import extract_fields

_FIELDS = (
    Field("zone", 0, "integer"),
    Field("window_start", 1, "text"),
    Field("lane", 3, "text"),
    Field("reports", 4, "integer"),
)
_GROUP_KEYS = ("lane", "zone", "window_start")


def parse_lane_counts(messages: DataFrame) -> DataFrame:
    """Parse ``lane``, ``zone``, ``window_start`` and ``reports``, dropping unparseable messages."""
    lines = messages.withColumn("line", col("payload").cast("string"))
    parsed = extract_fields(lines, _FIELDS).withColumns(
        {
            "zone": expr("try_cast(zone AS int)"),
            # A window may start before 1970, outside the valid range for report timestamps.
            "window_start": expr("try_cast(window_start || 'Z' AS timestamp)"),
        }
    )
    return parsed.dropna(subset=[*_GROUP_KEYS, "reports"]).drop("line", "field_count")


def compact_snapshots(messages: DataFrame, path: str) -> DataFrame:
    """Write each group's latest count to a new table, and return that table.

    A snapshot is identified by its messages' ``arrived_at``, from the topic's ``read_deliveries``.
    ``first_snapshot`` is the first containing the group, ``settled_snapshot`` is the first with its
    final count, and ``versions`` is the number of distinct counts it had.
    """
    # Most messages are exact duplicates from an earlier snapshot, so deduplicate before parsing.
    deduplicated = messages.groupBy("payload").agg(
        F.min("arrived_at").alias("first_seen"), F.max("arrived_at").alias("last_seen")
    )
    compacted = (
        parse_lane_counts(deduplicated)
        .groupBy(*_GROUP_KEYS)
        .agg(
            expr("max_by(reports, last_seen) AS reports"),
            expr("min(first_seen) AS first_snapshot"),
            expr("max_by(first_seen, last_seen) AS settled_snapshot"),
            expr("count(*) AS versions"),
        )
    )
    compacted.write.parquet(path)
    return messages.sparkSession.read.schema(compacted.schema).parquet(path)
