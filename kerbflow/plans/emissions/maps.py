"""Daily NOx maps on fine square grids."""

from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from kerbflow.functions.grid import square_cells
from kerbflow.functions.times import utc_date
from kerbflow.operators.graphs import connected_components, assign_vertex_ids
from kerbflow.operators.history import get_located_rows
from kerbflow.operators.measures import TOLERANCE, to_named_columns, mean_totals
from kerbflow.sources.tables import read_table

_CELL_KEYS = ("report_date", "cell_x", "cell_y")

# Adjacency is symmetric, so four of the eight neighbour offsets cover every edge.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def _cell_totals(history: DataFrame, cell_size_m: float) -> DataFrame:
    readings = get_located_rows(history, "nox").dropna(subset="nox")
    binned = readings.withColumns(
        {"report_date": utc_date("reported_at"), **square_cells(cell_size_m)}
    )
    return binned.groupBy(*_CELL_KEYS).agg(*to_named_columns(mean_totals(["nox"])))


def _shift_cells(cells: DataFrame, offsets: Iterable[tuple[int, int]]) -> DataFrame:
    """Return a shifted copy of each cell per offset, with the offset in ``dx`` and ``dy``."""
    offsets_sql = ", ".join(f"({dx}, {dy})" for dx, dy in offsets)
    shifted = {"cell_x": expr("cell_x + dx"), "cell_y": expr("cell_y + dy")}
    return cells.selectExpr(
        "*", f"inline(array({offsets_sql})) AS (dx, dy)"
    ).withColumns(shifted)


def smooth_nox(
    history: DataFrame, cell_size_m: float = 100, radius: int = 2
) -> DataFrame:
    """Compute daily mean NOx per cell, smoothed with a triangular kernel of ``radius`` cells."""
    offsets = product(range(-radius, radius + 1), repeat=2)
    weight = f"({radius + 1} - abs(dx)) * ({radius + 1} - abs(dy))"
    return (
        _shift_cells(_cell_totals(history, cell_size_m), offsets)
        .groupBy(*_CELL_KEYS)
        .agg(
            expr("sum(if(dx = 0 AND dy = 0, nox_count, 0)) AS readings"),
            expr(f"sum({weight} * nox_count) AS weight"),
            expr(f"sum({weight} * nox_sum) / sum({weight} * nox_count) AS smooth_nox"),
        )
    )


def find_hotspot_regions(
    history: DataFrame, cell_size_m: float = 250, threshold: float = 25.0
) -> DataFrame:
    """Find daily connected regions of cells whose mean NOx exceeds ``threshold``.

    Each region is identified by its smallest ``(cell_x, cell_y)``.
    """
    cells = _cell_totals(history, cell_size_m).withColumn(
        "mean", expr("nox_sum / nox_count")
    )
    hotspots = assign_vertex_ids(cells.where(col("mean") - threshold > TOLERANCE))
    sources = _shift_cells(hotspots, _NEIGHBOUR_OFFSETS).selectExpr(
        *_CELL_KEYS, "vertex AS source"
    )
    edges = sources.join(
        hotspots.selectExpr(*_CELL_KEYS, "vertex AS target"), list(_CELL_KEYS)
    )
    return (
        connected_components(hotspots, edges)
        .groupBy("report_date", "component")
        .agg(
            expr("min(cell_x) AS cell_x"),
            expr("min(struct(cell_x, cell_y)).cell_y AS cell_y"),
            expr("count(*) AS cells"),
            expr("sum(nox_count) AS readings"),
            expr("sum(nox_sum) / sum(nox_count) AS avg_nox"),
            expr("max(mean) AS peak_nox"),
        )
        .drop("component")
    )


def nox_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily NOx map on a 100 m grid, smoothed over neighbouring cells."""
    return smooth_nox(read_table(spark, data_dir, "ems_history"))


def emission_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily connected regions of 250 m cells whose mean NOx exceeds 25 mg/s."""
    return find_hotspot_regions(read_table(spark, data_dir, "ems_history"))
