"""Approximate distinct vehicle counts per zone and period from stored, mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hll_sketch_agg, hll_union_agg

from kerbflow.functions.sketches import estimate_distinct_count
from kerbflow.functions.times import DAY, HOUR, period_start, utc_date
from kerbflow.operators.history import (
    HAS_RECORD_KEY,
    assign_zones,
    nullify_invalid_doubles,
)
from kerbflow.sources.scratch import Scratch
from kerbflow.sources.stored_table import StoredTable
from kerbflow.sources.tables import read_table

# 2**14 registers: a standard error of 0.8% in at most 16 KB per sketch.
_SKETCH_BITS = 14


def store_vehicle_sketches(history: DataFrame, path: str) -> StoredTable:
    """Write a HyperLogLog vehicle sketch per zone and hour, overwriting affected date partitions.

    Duplicate vehicle IDs do not change a sketch, so the history need not be deduplicated first.
    """
    sketches = (
        assign_zones(nullify_invalid_doubles(history.where(HAS_RECORD_KEY)))
        .groupBy("zone", period_start("reported_at", HOUR).alias("hour_start"))
        .agg(hll_sketch_agg("vehicle_id", _SKETCH_BITS).alias("sketch"))
        .withColumn("report_date", utc_date("hour_start"))
    )
    table = StoredTable.create(
        history.sparkSession, path, sketches.schema, "report_date"
    )
    table.replace(sketches)
    return table


def estimate_vehicles(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct vehicles per zone at hour, day and all-time ``grain``."""
    unpivot_expr = "stack(3, 'hour', hour_start, 'day', day_start, 'all', NULL) AS (grain, period_start)"
    return (
        sketches.withColumn("day_start", period_start("hour_start", DAY))
        .selectExpr("zone", "sketch", unpivot_expr)
        .groupBy("grain", "zone", "period_start")
        .agg(estimate_distinct_count(hll_union_agg("sketch")).alias("vehicles"))
    )


def zone_distinct_vehicles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles per zone by hour, by day and overall."""
    table = store_vehicle_sketches(
        read_table(spark, data_dir, "fcd_history"), Scratch(spark).path
    )
    return estimate_vehicles(table.read())
