"""Graph algorithms over edge DataFrames with ``source`` and ``target`` columns.

All algorithms run to completion in Spark and checkpoint every few iterations to truncate lineage.
"""

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from kerbflow.sources.scratch import Scratch, materialize

EDGES_PER_TASK = 500_000
_ITERATIONS_PER_CHECKPOINT = 5
_HOPS_PER_CHECKPOINT = 8


def assign_vertex_ids(df: DataFrame) -> DataFrame:
    """Assign each row a unique ``vertex`` id, materialized so that recomputation cannot change it."""
    return materialize(df.withColumn("vertex", monotonically_increasing_id()))


def connected_components(
    vertices: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``vertex`` id with the id of its connected ``component``.

    Uses randomised contraction (Boegeholz et al., "In-database Connected Component Analysis",
    2020): each vertex merges into the known reachable vertex with the lowest random priority, so
    the graph shrinks by a constant factor per iteration. Edges are hash-partitioned on both
    endpoints to avoid skew from high-degree vertices, and each task finds its local components.
    """
    labelled = vertices.withColumn("component", col("vertex"))
    for iteration in itertools.count():
        ordered_endpoints = [
            "least(source, target) AS source",
            "greatest(source, target) AS target",
        ]
        edges = materialize(
            edges.where("source <> target").selectExpr(*ordered_endpoints).distinct()
        )
        num_partitions = math.ceil(edges.count() / edges_per_task)
        if num_partitions == 0:
            break
        leaders = materialize(_elect_leaders(edges, num_partitions, iteration))
        labelled = materialize(_relabel_with_leaders(labelled, "component", leaders))
        edges = _relabel_with_leaders(
            _relabel_with_leaders(edges, "source", leaders), "target", leaders
        )
    return labelled


def _elect_leaders(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    def find_leaders(partition_edges: pd.DataFrame) -> pd.DataFrame:
        return _find_local_leaders(partition_edges, seed)

    partition_key = pmod(
        xxhash64("source", "target", lit(seed)), lit(num_partitions)
    ).alias("part")
    local_leaders = edges.groupBy(partition_key).applyInPandas(
        find_leaders, "vertex long, leader long, priority long"
    )
    return local_leaders.groupBy("vertex").agg(
        min_by("leader", "priority").alias("leader")
    )


def _find_local_leaders(edges: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Map each vertex to the lowest-priority vertex reachable through the given edges."""
    vertices, endpoints = np.unique(
        edges[["source", "target"]].to_numpy(), return_inverse=True
    )
    priorities = pd.util.hash_array(
        pd.util.hash_array(vertices) + np.uint64(seed)
    ).view(np.int64)
    priority_order = np.argsort(priorities)
    vertices = vertices[priority_order]
    priorities = priorities[priority_order]
    sources, targets = np.argsort(priority_order)[endpoints.reshape(-1, 2)].T
    root = local_connected_components(sources, targets, len(vertices))
    return pd.DataFrame(
        dict(vertex=vertices, leader=vertices[root], priority=priorities[root])
    )


def local_connected_components(
    sources: np.ndarray, targets: np.ndarray, num_vertices: int
) -> np.ndarray:
    """Label each vertex with the lowest index in its component, using in-memory union-find."""
    parent = np.arange(num_vertices)
    while ((a := parent[sources]) != (b := parent[targets])).any():
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent


def _relabel_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    joined_df = df.join(leaders.withColumnRenamed("vertex", column), column, "left")
    return joined_df.withColumn(column, coalesce("leader", column)).select(*df.columns)


def shortest_paths(origins: DataFrame, edges: DataFrame, max_cost: int) -> DataFrame:
    """Return the ``cost`` and ``hops`` to each ``vertex`` within ``max_cost`` of an origin.

    Edges are directed and have a non-negative integer ``cost``. Ties on cost go to the fewest hops.
    Vertices whose label just improved are *pending*, and their edges are relaxed until none remain.
    """
    eligible_edges = edges.where(col("cost") <= max_cost)
    edges = materialize(eligible_edges.selectExpr("source", "target", "cost AS step"))
    distances = origins.selectExpr(
        "vertex", "0L AS cost", "0 AS hops", "true AS pending"
    )
    prev_checkpoint = None
    while True:
        for _ in range(_HOPS_PER_CHECKPOINT):
            distances = _relax_edges(distances, edges, max_cost)
        checkpoint = Scratch(edges.sparkSession)
        distances = checkpoint.store(distances)
        if prev_checkpoint:
            prev_checkpoint.remove()
        if distances.where("pending").isEmpty():
            return distances.drop("pending")
        prev_checkpoint = checkpoint


def _relax_edges(distances: DataFrame, edges: DataFrame, max_cost: int) -> DataFrame:
    """Run one relaxation step. Existing labels pass through the same join to keep the plan linear."""
    labels_expr = (
        "stack(2, vertex, cost, hops, false, target, cost + step, hops + 1, true)"
    )
    joined_df = distances.join(edges, expr("vertex = source AND pending"), "left")
    candidates = joined_df.selectExpr(f"{labels_expr} AS (vertex, cost, hops, pending)")
    best_label = F.min(struct("cost", "hops", "pending")).alias("best")
    eligible_candidates = candidates.where(col("cost") <= max_cost)
    return (
        eligible_candidates.groupBy("vertex").agg(best_label).select("vertex", "best.*")
    )


def page_rank(
    vertices: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``vertex``, starting from uniform scores.

    Edges must have a positive ``weight``. Dangling vertices (those with no outgoing edges)
    redistribute their score uniformly, so the scores always sum to 1.
    """
    out_edges = edges.selectExpr("source AS vertex", "weight")
    weights = out_edges.unionByName(vertices.select("vertex"), allowMissingColumns=True)
    vertices = materialize(
        weights.groupBy("vertex").agg(F.sum("weight").alias("leaving"))
    )
    num_vertices, num_dangling = vertices.selectExpr(
        "count(*)", "count_if(leaving IS NULL)"
    ).first()
    uniform_prob = 1 / max(num_vertices, 1)
    transitions = materialize(
        _build_transitions(vertices, edges, uniform_prob, num_dangling, damping)
    )
    scores = transitions.where("source IS NULL").selectExpr(
        "target AS vertex", "portion AS score"
    )
    score_expr = f"sum({damping!r}D * portion * score + bonus) AS score"
    for iteration in range(1, iterations + 1):
        contributions = transitions.join(scores, expr("source <=> vertex"))
        scores = contributions.groupBy(expr("target AS vertex")).agg(expr(score_expr))
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
            scores = materialize(scores)
    return scores.where("vertex IS NOT NULL")


def _build_transitions(
    vertices: DataFrame,
    edges: DataFrame,
    uniform_prob: float,
    num_dangling: int,
    damping: float,
) -> DataFrame:
    """Compute each edge's transition probability (``portion``) and teleport term (``bonus``).

    A virtual vertex with a null id holds the total score of the dangling vertices: it receives a
    copy of their incoming contributions and links to every vertex. Each iteration then takes one
    join and one aggregation, without collecting a total to the driver.
    """
    sources = vertices.selectExpr("vertex AS source", "leaving")
    targets = vertices.selectExpr("vertex AS target", "leaving IS NULL AS dead_end")
    edge_transitions = (
        edges.join(sources, "source")
        .join(targets, "target")
        .selectExpr(
            "source", "target", "dead_end", "weight / leaving AS portion", "0D AS bonus"
        )
    )
    with_virtual_target = edge_transitions.withColumn(
        "target", expr("explode(if(dead_end, array(target, NULL), array(target)))")
    )
    virtual_self_loop = vertices.sparkSession.range(1).select(
        lit(uniform_prob * num_dangling).alias("portion")
    )
    virtual_out_edges = targets.select("target", lit(uniform_prob).alias("portion"))
    virtual_transitions = virtual_out_edges.unionByName(
        virtual_self_loop, allowMissingColumns=True
    )
    with_teleport = virtual_transitions.withColumn(
        "bonus", col("portion") * (1 - damping)
    )
    return with_virtual_target.drop("dead_end").unionByName(
        with_teleport, allowMissingColumns=True
    )
