"""Simplify the position history to the points needed to reconstruct every track.

Trips are simplified in *legs* of bounded length, so no task holds a vehicle's full history or an
unbounded trip. Most trips fit in one leg. Longer ones are split, using aggregations, where they
deviate most from constant-velocity motion.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    hypot,
    sort_array,
    struct,
    when,
)

from kerbflow.functions.times import DAY
from kerbflow.operators.history import get_located_rows, build_timelines
from kerbflow.operators.ordered import running_sums
from kerbflow.operators.shortcuts import simplify_track
from kerbflow.operators.timelines import SLICE_COLUMN, with_neighbours
from kerbflow.plans.traffic.journeys import TRIP_GAP_S
from kerbflow.session import task_count
from kerbflow.sources.scratch import Scratch, materialize
from kerbflow.sources.stored_table import StoredTable
from kerbflow.sources.tables import read_table

# A trip's first leg has id 0. Later legs use the index of the point shared with the previous leg.
_LEG_KEYS = ["vehicle_id", "trip", "leg"]
_REPORT_DATE = f"date_from_unix_date(int(floor(unix_seconds(reported_at) / {DAY})))"


def simplify_tracks(
    history: DataFrame,
    tolerance_m: float = 10.0,
    gap_s: int = TRIP_GAP_S,
    leg_rows: int = 1024,
) -> DataFrame:
    """Return the current, located rows needed to reconstruct the rest within ``tolerance_m``.

    A dropped row is reconstructed by interpolating in time between the retained rows around it. A
    gap longer than ``gap_s`` ends a trip, and both endpoints of a trip are retained. ``reports``
    counts a row plus those dropped immediately before it.

    A trip of up to ``leg_rows`` rows retains the fewest rows possible. A longer one retains the
    fewest that include its split points, which are at least a quarter of ``leg_rows`` apart.
    """
    if leg_rows < 4:
        raise ValueError("a leg must have room for at least four rows")
    points = _number_points(history, gap_s)
    results = []
    while True:
        points = materialize(points)
        oversized = materialize(
            points.groupBy(*_LEG_KEYS).count().where(col("count") > leg_rows)
        )
        results.append(
            _simplify_legs(points.join(oversized, _LEG_KEYS, "left_anti"), tolerance_m)
        )
        if oversized.isEmpty():
            return reduce(DataFrame.union, results)
        points = _collapse_or_split_legs(
            points.join(oversized, _LEG_KEYS, "left_semi"), tolerance_m
        )


def archive_tracks(
    history: DataFrame, path: str, tolerance_m: float = 10.0
) -> StoredTable:
    """Write simplified tracks partitioned by date, overwriting each partition that gets rows."""
    simplified = simplify_tracks(history, tolerance_m)
    archive = StoredTable.create(
        history.sparkSession, path, simplified.schema, _REPORT_DATE
    )
    archive.replace(simplified)
    return archive


def _number_points(history: DataFrame, gap_s: int) -> DataFrame:
    with_previous = with_neighbours(
        build_timelines(get_located_rows(history), gap_s), previous=[]
    )
    rows = with_previous.selectExpr(
        "vehicle_id",
        f"{SLICE_COLUMN} AS block",
        "reported_at",
        "x",
        "y",
        "previous_s IS NULL AS sets_off",
    )
    counters = {"row": "1", "trip": "int(sets_off)"}
    return running_sums(
        materialize(rows), ["vehicle_id"], ["reported_at"], counters
    ).selectExpr(
        "vehicle_id",
        "trip_through AS trip",
        "0L AS leg",
        "struct(row_through AS n, unix_micros(reported_at) AS micros, x, y) AS point",
    )


def _simplify_legs(points: DataFrame, tolerance_m: float) -> DataFrame:
    legs = points.repartition(task_count(points.sparkSession), *_LEG_KEYS).groupBy(
        *_LEG_KEYS
    )
    tracks = legs.agg(sort_array(collect_list("point")).alias("track"))
    simplified = tracks.withColumn("kept", simplify_track(col("track"), tolerance_m))
    counts_sql = "transform(kept, (p, i) -> struct(p AS point, p.n - get(kept, i - 1).n AS reports))"
    exploded = simplified.selectExpr("vehicle_id", "leg", f"inline_outer({counts_sql})")
    return exploded.where("leg = 0 OR reports IS NOT NULL").selectExpr(
        "vehicle_id",
        "timestamp_micros(point.micros) AS reported_at",
        "point.x",
        "point.y",
        "nvl(reports, 1) AS reports",
    )


def _collapse_or_split_legs(points: DataFrame, tolerance_m: float) -> DataFrame:
    """Collapse each leg to its endpoints if within tolerance, or split it in its middle half."""
    endpoints = points.groupBy(*_LEG_KEYS).agg(
        F.min("point").alias("head"), F.max("point").alias("tail")
    )
    with_endpoints = points.join(materialize(endpoints), _LEG_KEYS)
    fraction = "(point.micros - head.micros) / (tail.micros - head.micros)"
    residuals = (
        expr(f"head.{a} + (tail.{a} - head.{a}) * ({fraction}) - point.{a}")
        for a in "xy"
    )
    error = hypot(*residuals).alias("error")
    in_middle_half = expr("2 * abs(2 * point.n - head.n - tail.n) <= tail.n - head.n")
    split_index = F.max(when(in_middle_half, struct(error, "point.n")))["n"]
    splits = with_endpoints.groupBy(*_LEG_KEYS).agg(
        when(F.max(error) > tolerance_m, split_index).alias("cut")
    )
    is_retained = "cut IS NOT NULL OR point.n IN (head.n, tail.n)"
    leg_ids = expr(
        "if(point.n = cut, array(leg, cut), array(if(point.n > cut, cut, leg)))"
    )
    rows = with_endpoints.join(materialize(splits), _LEG_KEYS).where(is_retained)
    return rows.withColumn("leg", explode(leg_ids)).select(*_LEG_KEYS, "point")


def vehicle_track_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the position records needed to reconstruct every vehicle's track within 10 metres."""
    return archive_tracks(
        read_table(spark, data_dir, "fcd_history"), Scratch(spark).path
    ).read()
