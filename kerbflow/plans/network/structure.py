"""Road centrality and segment reachability in the observed street network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from kerbflow.operators.graphs import page_rank, shortest_paths
from kerbflow.operators.quantiles import percentiles
from kerbflow.operators.routes import get_segment_traversals, get_street_transitions
from kerbflow.sources.scratch import materialize
from kerbflow.sources.tables import read_table


def rank_roads(history: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each road's inbound and outbound turn counts and its turn-weighted PageRank."""
    edges = materialize(
        get_street_transitions(history, "road")
        .groupBy(expr("came_from AS source"), expr("road AS target"))
        .agg(count("came_from").alias("weight"))
    )
    unpivot_expr = "stack(2, target, weight, 0L, source, 0L, weight) AS (vertex, turns_in, turns_out)"
    vertices = (
        edges.selectExpr(unpivot_expr)
        .dropna()
        .groupBy("vertex")
        .agg(F.sum("turns_in").alias("turns_in"), F.sum("turns_out").alias("turns_out"))
    )
    scores = page_rank(vertices, edges.dropna(), iterations)
    return vertices.join(scores, "vertex").withColumnRenamed("vertex", "road")


def compute_shortest_travel_times(
    history: DataFrame, limit_ms: int = 600_000, origins: DataFrame | None = None
) -> DataFrame:
    """Find segments within ``limit_ms`` of the origins, using median travel times as edge costs.

    ``origins`` must have a ``segment`` column. It defaults to the segment with the most reports.
    """
    travel_ms = expr(
        "(unix_micros(left_at) - unix_micros(first_at)) div 1000 AS travel_ms"
    )
    traversal_counts = materialize(
        get_segment_traversals(history)
        .groupBy(expr("segment AS source"), expr("left_for AS target"), travel_ms)
        .agg(count("*").alias("moves"), F.sum("reports").alias("reports"))
    )
    if origins is None:
        report_counts = traversal_counts.groupBy(expr("source AS segment")).agg(
            F.sum("reports").alias("reports")
        )
        origins = report_counts.orderBy(desc("reports"), "segment").limit(1)
    edges = percentiles(
        traversal_counts,
        ["source", "target"],
        "travel_ms",
        {"cost": 50},
        weight="moves",
    )
    reachable = shortest_paths(origins.selectExpr("segment AS vertex"), edges, limit_ms)
    return reachable.selectExpr(
        "vertex AS segment", "cost AS reach_ms", "hops AS links"
    )


def road_importance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score road importance by PageRank over the observed traffic flow."""
    return rank_roads(read_table(spark, data_dir, "fcd_history"))


def segment_reach_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segments reachable within ten minutes of the busiest one, by observed travel times."""
    return compute_shortest_travel_times(read_table(spark, data_dir, "fcd_history"))
