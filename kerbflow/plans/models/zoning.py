"""Traffic-adaptive quadtree and k-means zones, as alternatives to the uniform grid."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, floor

from kerbflow.functions.grid import CITY_GRID, Grid
from kerbflow.functions.numbers import sql_double
from kerbflow.operators.history import get_located_rows
from kerbflow.operators.measures import (
    to_named_columns,
    mean_columns,
    report_and_vehicle_counts,
)
from kerbflow.sources.scratch import materialize
from kerbflow.sources.tables import read_table

# Centroids are initialised from points aggregated onto a raster with this many cells per side.
_RASTER_SIZE = 160
_RASTER_ITERATIONS = 100

Point = tuple[float, float]


def split_zones(
    history: DataFrame,
    split_factor: int = 100,
    max_depth: int = 12,
    grid: Grid = CITY_GRID,
) -> DataFrame:
    """Build a quadtree over the grid, splitting cells with over ``1 / split_factor`` of the rows.

    A cell's index at any depth is a prefix of the index at ``max_depth``, so one aggregation finds
    all oversized cells without a separate pass per level.
    """
    rasterised = _with_raster_cell(
        get_located_rows(history, "speed"), grid, 2**max_depth
    )
    in_bounds = rasterised.where(
        f"least(i, j) >= 0 AND greatest(i, j) < {2**max_depth}"
    )
    points = materialize(in_bounds.select("i", "j", "vehicle_id", "speed"))

    def encode_cell_id(depth: int | str) -> str:
        return (
            f"((i >> ({max_depth} - {depth})) << 32) + (j >> ({max_depth} - {depth}))"
        )

    cell_counts = (
        points.groupBy("i", "j")
        .count()
        .withColumn("depth", expr(f"explode(sequence(0, {max_depth}))"))
        .groupBy("depth", expr(f"{encode_cell_id('depth')} AS cell"))
        .agg(F.sum("count").alias("rows"))
    )
    # Fewer than `split_factor` cells per depth can be oversized. The root has the highest count.
    top_cells = (
        cell_counts.where(f"depth < {max_depth}")
        .orderBy(desc("rows"))
        .take(split_factor * max_depth)
    )
    oversized_cells: dict[int, list[str]] = {}
    for row in top_cells:
        if row.rows * split_factor > top_cells[0].rows:
            oversized_cells.setdefault(row.depth, []).append(f"{row.cell}L")
    split_flags = [
        f"int({encode_cell_id(depth)} IN ({', '.join(cells)}))"
        for depth, cells in oversized_cells.items()
    ]
    return (
        points.withColumn("depth", expr(" + ".join(["0", *split_flags])))
        .groupBy(
            "depth",
            expr(f"int(i >> ({max_depth} - depth)) AS cell_x"),
            expr(f"int(j >> ({max_depth} - depth)) AS cell_y"),
        )
        .agg(*report_and_vehicle_counts(), *mean_columns(["speed"]))
    )


def learn_zones(
    history: DataFrame, grid: Grid = CITY_GRID, tolerance_m: float = 50
) -> DataFrame:
    """Run k-means on the points strictly inside the grid's bounds, with k set to its zone count.

    Lloyd's algorithm is initialised from the grid's zones and can only lower the squared error, so
    the result is never worse than the grid. It runs on a fixed-size raster aggregate first, then on
    all points until every centroid is within ``tolerance_m`` of its cluster mean; one full pass is
    usually enough.
    """
    is_in_bounds = grid.covers & (col("x") > grid.min_x) & (col("y") > grid.min_y)
    points = materialize(
        get_located_rows(history, grid=grid)
        .where(is_in_bounds)
        .select("x", "y", "zone")
    )
    num_clusters = grid.x_zones * grid.y_zones
    centroids = _initialize_centres(points, grid, num_clusters)
    while True:
        cluster_stats = materialize(_compute_cluster_stats(points, centroids))
        clusters = cluster_stats.collect()
        # Reseed missing centroids at the farthest points of the highest-error clusters.
        clusters_by_error = sorted(clusters, key=lambda cluster: -cluster.squared_error)
        farthest_points = [
            (cluster.far_x, cluster.far_y)
            for cluster in clusters_by_error
            if cluster.can_split
        ]
        reseeded_centroids = farthest_points[: num_clusters - len(clusters)]
        means = [(cluster.mean_x, cluster.mean_y) for cluster in clusters]
        converged = all(
            math.dist(m, centroids[c.zone]) <= tolerance_m
            for m, c in zip(means, clusters)
        )
        if not clusters or (
            converged and not reseeded_centroids and len(clusters) == len(centroids)
        ):
            return cluster_stats.select(
                "zone", "centre_x", "centre_y", "reports", "squared_error"
            )
        # Keep converged centroids fixed: a rounded mean could land on another cluster's point.
        retained_centroids = (
            [centroids[cluster.zone] for cluster in clusters] if converged else means
        )
        centroids = sorted({*retained_centroids, *reseeded_centroids})


def _with_raster_cell(points: DataFrame, grid: Grid, cells_per_side: int) -> DataFrame:
    """Add each point's column ``i`` and row ``j`` on a square raster over the grid's bounds."""
    normalised_x = (col("x") - grid.min_x) / (grid.max_x - grid.min_x)
    normalised_y = (col("y") - grid.min_y) / (grid.max_y - grid.min_y)
    return points.withColumns(
        {
            "i": floor(normalised_x * cells_per_side),
            "j": floor(normalised_y * cells_per_side),
        }
    )


def _initialize_centres(
    points: DataFrame, grid: Grid, num_clusters: int
) -> list[Point]:
    """Run weighted k-means on raster cells, whose count is bounded regardless of data volume."""
    cells = _with_raster_cell(points, grid, _RASTER_SIZE).groupBy("zone", "i", "j")
    cell_stats = np.array(sorted(cells.agg(count("*"), avg("x"), avg("y")).collect()))
    if not len(cell_stats):
        return [(grid.min_x, grid.min_y)]
    # Coordinates are encoded as complex numbers, x + iy.
    labels, weights, coords = (
        cell_stats[:, 0],
        cell_stats[:, 3],
        cell_stats[:, 4] + 1j * cell_stats[:, 5],
    )
    for _ in range(_RASTER_ITERATIONS):
        labels = np.unique(labels, return_inverse=True)[1]
        sum_x, sum_y, cluster_sizes = (
            np.bincount(labels, weights * values)
            for values in (coords.real, coords.imag, 1)
        )
        centroids = (sum_x + 1j * sum_y) / cluster_sizes
        distances = np.abs(coords[:, None] - centroids)
        new_labels = distances.argmin(axis=1)
        if len(centroids) < num_clusters:
            new_labels[(weights * distances.min(axis=1) ** 2).argmax()] = len(centroids)
        if (new_labels == labels).all():
            break
        labels = new_labels
    return sorted(
        {(centroid.real, centroid.imag) for centroid in centroids[:num_clusters]}
    )


def _compute_cluster_stats(points: DataFrame, centroids: list[Point]) -> DataFrame:
    """Aggregate points by nearest centroid, breaking ties by the lowest centroid index."""
    xs, ys = ([sql_double(value) for value in axis] for axis in zip(*centroids))
    squared_distances = ", ".join(
        f"(x - {cx}) * (x - {cx}) + (y - {cy}) * (y - {cy})" for cx, cy in zip(xs, ys)
    )
    assignments = points.withColumn(
        "squares", expr(f"array({squared_distances})")
    ).selectExpr(
        "x",
        "y",
        "array_min(squares) AS square",
        "int(array_position(squares, array_min(squares))) - 1 AS zone",
    )
    aggregations = {
        "centre_x": f"array({', '.join(xs)})[zone]",
        "centre_y": f"array({', '.join(ys)})[zone]",
        "reports": "count(*)",
        "squared_error": "sum(square)",
        "mean_x": "avg(x)",
        "mean_y": "avg(y)",
        "far_x": "max_by(x, square)",
        "far_y": "max_by(y, square)",
        "can_split": "(max(x) > min(x) OR max(y) > min(y)) AND max(square) > 0",
    }
    return assignments.groupBy("zone").agg(*to_named_columns(aggregations))


def adaptive_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build quadtree zones with at most 1% of position records each, to a maximum depth of 12."""
    return split_zones(read_table(spark, data_dir, "fcd_history"))


def learned_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster observed vehicle positions into 16 zones with k-means."""
    return learn_zones(read_table(spark, data_dir, "fcd_history"))
