"""Derive the current state from history tables, which retain all duplicates and corrections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number

from kerbflow.functions.grid import CITY_GRID, Grid
from kerbflow.functions.lanes import on_street, road_of, segment_of
from kerbflow.operators.parsing import usable_columns
from kerbflow.operators.timelines import partition_by_time_slice

RECORD_KEY = ("vehicle_id", "reported_at")
HAS_RECORD_KEY = "vehicle_id IS NOT NULL AND reported_at IS NOT NULL"

# Speed in m/s below which a vehicle is considered stationary.
STATIONARY_SPEED_THRESHOLD = 0.1

# A moving vehicle reports at least every 5 s, so a gap above this threshold is treated as a pause.
MAX_GAP_S = 10


def build_timelines(current_df: DataFrame, within: int = MAX_GAP_S) -> DataFrame:
    """Partition deduplicated rows into time slices for :mod:`kerbflow.operators.timelines`.

    Deduplicate first with the functions below: slicing cannot fix skew from copies of one record.
    """
    return partition_by_time_slice(current_df, within)


def get_latest_versions(history: DataFrame, *columns: str) -> DataFrame:
    """Return the raw ``columns`` of the row with the highest ``report_id`` per vehicle and time.

    Rows with a null vehicle or time are dropped. Duplicates are reduced map-side before the
    shuffle, however many there are.
    """
    columns, newest_first = tuple(dict.fromkeys(columns)), desc("report_id")
    keyed_df = history.where(HAS_RECORD_KEY)
    dtypes = dict(history.dtypes)
    if all(dtypes[name] != "string" for name in columns):
        latest_cols = [expr(f"max_by({name}, report_id) AS {name}") for name in columns]
        return keyed_df.groupBy(*RECORD_KEY).agg(*latest_cols)
    # Strings rule out hash aggregation, and once a sort is needed a top-1 window is faster.
    version_rank = row_number().over(
        Window.partitionBy(*RECORD_KEY).orderBy(newest_first)
    )
    return (
        keyed_df.withColumn("_age", version_rank)
        .where("_age = 1")
        .select(*RECORD_KEY, *columns)
    )


def nullify_invalid_doubles(df: DataFrame) -> DataFrame:
    """Replace invalid values in all double columns with null."""
    double_cols = (name for name, dtype in df.dtypes if dtype == "double")
    return df.withColumns(usable_columns(*double_cols))


def assign_zones(df: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Filter to rows with non-null ``x`` and ``y``, and add their ``zone``."""
    return df.where("x IS NOT NULL AND y IS NOT NULL").withColumn("zone", grid.zone)


def get_current_rows(history: DataFrame, *columns: str) -> DataFrame:
    """Return the latest versions with invalid doubles nulled. Apply other filters only after this."""
    return nullify_invalid_doubles(get_latest_versions(history, *columns))


def get_located_rows(
    history: DataFrame, *columns: str, grid: Grid = CITY_GRID
) -> DataFrame:
    """Return the current rows that have a position, with ``x``, ``y`` and ``zone``."""
    return assign_zones(get_current_rows(history, "x", "y", *columns), grid)


def get_street_rows(history: DataFrame, *columns: str) -> DataFrame:
    """Return the current position rows on a street, with ``lane``, ``road`` and ``segment``."""
    street_df = get_current_rows(history, "lane", *columns).where(on_street("lane"))
    return street_df.withColumns(
        {"road": road_of("lane"), "segment": segment_of("lane")}
    )
