"""Approximate nearest neighbour search by Euclidean distance, using an LSH forest.

As in LSH Forest (Bawa, Condie and Ganesan, 2005), each tree is a sorted array of long hashes, here
made of random-hyperplane bits. A query descends each tree to its longest matching prefix. All trees
are then ascended in lockstep, one bit at a time, and each step adds new candidates. Candidates are
pruned with a cheap lower bound before exact distances are computed. The search stops once any
vector closer than the current k-th best would have been found with the target probability
(Aumueller et al., "PUFFINN", 2019). The recall guarantee therefore holds for any data distribution;
only the fraction of vectors scanned varies.

Vectors are hash-partitioned into shards of bounded size, each with its own forest, so even a large
group of identical vectors causes no skew. Queries are split into blocks, and shards are searched in
batches of increasing size. Each query carries its current k-th best into the next batch as an upper
bound. This lets it stop early in shards with no close vectors, and makes the size of the
intermediate results grow with the number of batches rather than the number of shards.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from kerbflow.llm.ragged import Ragged, concat_ranges
from kerbflow.llm.tasks import Columns, map_groups, materialize

# A key is the tree index followed by the hash bits, so all trees sort into a single array.
_HASH_BITS = 56
_MAX_TREES = 1 << (64 - _HASH_BITS)
_FOREST_SCHEMA = (
    "shard long, dims int, place int, vec_id long, embedding array<double>, "
    "keys binary, members binary"
)
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": "int64", "vec_id": "int64", "score": "double"}
)
_SHARD_BATCH_GROWTH = 4


def build_forest(
    vectors: DataFrame, num_trees: int = 64, shard_size: int = 16_384
) -> DataFrame:
    """Index all valid ``(vec_id, embedding)`` rows; see ``find_nearest_neighbours``.

    The index is a regular table that can be saved and reloaded. The row at position ``place`` of a
    shard holds one vector and, per tree, the key at that position and the position of its vector.
    """
    if not 0 < num_trees <= _MAX_TREES:
        raise ValueError(f"a forest has 1 to {_MAX_TREES} trees")

    def build_shard_index(shard: pa.RecordBatch) -> Iterator[Columns]:
        shard = shard.sort_by("vec_id")
        points = _to_matrix(shard["embedding"])
        keys = _compute_lsh_keys(points - points.mean(axis=0), num_trees)
        order = np.argsort(keys, axis=0)
        row_sizes = np.full(len(points), num_trees)
        sorted_keys = np.take_along_axis(keys, order, axis=0)
        yield {
            **{name: shard[name] for name in shard.schema.names},
            "place": np.arange(len(points)),
            "keys": Ragged.of_sizes(sorted_keys.ravel(), row_sizes).to_bytes(),
            "members": Ragged.of_sizes(
                order.astype(np.int32).ravel(), row_sizes
            ).to_bytes(),
        }

    valid_vectors = materialize(_filter_valid_vectors(vectors))
    sharded = valid_vectors.withColumn(
        "shard", _hash_partition_id(math.ceil(valid_vectors.count() / shard_size))
    )
    return materialize(
        map_groups(sharded, ["shard", "dims"], build_shard_index, _FOREST_SCHEMA)
    )


def find_nearest_neighbours(
    forest: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    block_size: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank``, ``vec_id`` and exact ``score``.

    Queries need ``vec_id`` and ``embedding``, and never match their own id. Each true neighbour is
    found with probability at least ``recall``. With fewer than ``k`` candidates, all are returned.

    Ties are broken by the smaller id. Rows are dropped if the id is null or the vector is null,
    empty, zero or has a null or non-finite component. Only vectors of the same dimension are
    compared. Rows are deduplicated, and an id with several vectors is scored by its nearest one. If
    either input is empty, the result is empty. Other columns are ignored.
    """

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(shard) or not len(query_block):
            return _NEIGHBOUR_SCHEMA.empty_table()
        ids = query_block["vec_id"].to_numpy()
        points = _to_matrix(query_block["embedding"].combine_chunks())
        bounds = [
            bound and tuple(bound.values())
            for bound in query_block["to_beat"].to_pylist()
        ]
        return ShardForest.of_rows(shard).search(ids, points, k, recall, bounds)

    def search_shard_batch(shard_ids: range, bounded_queries: DataFrame) -> DataFrame:
        group_keys = ["shard", "dims", "block"]
        shards = forest.where(col("shard").between(shard_ids[0], shard_ids[-1]))
        shards = shards.withColumn(
            "block", _explode_partition_ids(range(num_blocks))
        ).groupBy(*group_keys)
        probes = bounded_queries.withColumn(
            "block", _hash_partition_id(num_blocks)
        ).withColumn("shard", _explode_partition_ids(shard_ids))
        return shards.cogroup(probes.groupBy(*group_keys)).applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        )

    valid_queries = materialize(_filter_valid_vectors(queries))
    num_blocks = max(1, math.ceil(valid_queries.count() / block_size))
    num_shards = (forest.agg(F.max("shard")).first()[0] or 0) + 1
    top_k = valid_queries.selectExpr(
        "vec_id AS query_id", "0 AS rank", "vec_id", "0D AS score"
    ).limit(0)
    for shard_ids in _iter_shard_batches(num_shards):
        kth_best = top_k.where(col("rank") == k)
        upper_bounds = kth_best.selectExpr(
            "query_id AS vec_id", "struct(score, vec_id) AS to_beat"
        )
        candidates = search_shard_batch(
            shard_ids, valid_queries.join(upper_bounds, "vec_id", "left")
        )
        top_k = materialize(_rank_top_k(candidates.unionByName(top_k.drop("rank")), k))
    return top_k


def _iter_shard_batches(num_shards: int) -> Iterator[range]:
    """Yield consecutive ranges of shard ids that grow geometrically in size."""
    start, end = 0, 1
    while start < num_shards:
        yield range(start, min(end, num_shards))
        start, end = end, end * _SHARD_BATCH_GROWTH


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    min_scores = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = min_scores.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(col("rank") <= k)


@dataclass(frozen=True)
class ShardForest:
    """One shard's LSH forest: sorted ``keys``, which ``members`` maps to rows of ``points``."""

    ids: np.ndarray
    points: np.ndarray
    keys: np.ndarray
    members: np.ndarray

    @classmethod
    def of_rows(cls, rows: pa.Table) -> "ShardForest":
        """Load the forest from the index rows of one shard."""
        (shard,) = rows.sort_by("place").combine_chunks().to_batches()

        def unpack_by_tree(name: str, dtype: type) -> np.ndarray:
            return (
                Ragged.of_bytes(shard[name], dtype)
                .values.reshape(len(shard), -1)
                .T.ravel()
            )

        keys = unpack_by_tree("keys", np.uint64)
        members = unpack_by_tree("members", np.int32)
        return cls(
            shard["vec_id"].to_numpy(), _to_matrix(shard["embedding"]), keys, members
        )

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        recall: float,
        to_beat: Sequence[tuple[float, int] | None] = (),
    ) -> pa.Table:
        """Return the ``k`` nearest neighbours in this shard for each query.

        If ``to_beat`` has a ``(distance, id)`` bound for a query, results must rank ahead of it.
        """
        centroid = self.points.mean(axis=0)
        polar_points = _Bearings.of_centred(self.points - centroid)
        query_keys = _compute_lsh_keys(
            queries - centroid, len(self.keys) // len(self.ids)
        )
        results = []
        for query_id, query, keys, bound in zip_longest(
            query_ids, queries, query_keys, to_beat
        ):
            polar_query = _Bearings.of_centred(query - centroid)
            max_distance, kth_id = bound or (np.inf, np.inf)
            best_ids = self.ids[:0]
            best_distances = np.empty(0)
            for depth, rows in self.ascend(keys):
                rows = polar_points.possibly_within(max_distance, polar_query, rows)
                if len(rows := rows[self.ids[rows] != query_id]):
                    distances = np.sqrt(
                        np.square(self.points[rows] - query).sum(axis=1)
                    )
                    within_bound = (distances < max_distance) | (
                        distances == max_distance
                    ) & (self.ids[rows] < kth_id)
                    best_ids = np.append(best_ids, self.ids[rows[within_bound]])
                    best_ids, best_distances = _select_k_nearest(
                        best_ids, np.append(best_distances, distances[within_bound]), k
                    )
                if len(best_distances) == k:
                    max_distance = best_distances[-1]
                    kth_id = best_ids[-1]
                if max_distance < np.inf:
                    prefix_match_prob = (
                        _min_collision_probability(
                            max_distance, polar_query.radii, polar_points.shell
                        )
                        ** depth
                    )
                    if (1 - prefix_match_prob) ** len(keys) <= 1 - recall:
                        break
            results.append(
                pa.record_batch(
                    [np.full(len(best_distances), query_id), best_ids, best_distances],
                    _NEIGHBOUR_SCHEMA,
                )
            )
        return pa.Table.from_batches(results).combine_chunks()

    def ascend(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each prefix length and its newly visited rows, from the longest match down to 0."""
        leaves = np.searchsorted(self.keys, keys)
        adjacent_keys = self.keys.take([leaves - 1, leaves], mode="clip")
        max_depth = max(_HASH_BITS - int((adjacent_keys ^ keys).min()).bit_length(), 0)
        depths = range(max_depth, -1, -1)
        suffix_masks = np.array(
            [(1 << _HASH_BITS - depth) - 1 for depth in depths], np.uint64
        )
        lows = np.vstack(
            [leaves, np.searchsorted(self.keys, keys[:, None] & ~suffix_masks).T]
        )
        highs = np.vstack(
            [
                leaves,
                np.searchsorted(self.keys, keys[:, None] | suffix_masks, "right").T,
            ]
        )
        # Each step extends a tree's key range on both sides.
        starts = np.hstack([lows[1:], highs[:-1]])
        sizes = np.diff(np.hstack([-lows, highs]), axis=0)
        visited = np.zeros(len(self.ids), bool)
        for depth, ranges in zip(depths, zip(starts, sizes)):
            prev_visited = visited.copy()
            visited.put(self.members.take(concat_ranges(*ranges)), True)
            yield depth, np.flatnonzero(visited != prev_visited)


@dataclass(frozen=True)
class _Bearings:
    """Centred points in polar form: their norms and single-precision unit vectors."""

    radii: np.ndarray
    directions: np.ndarray

    @classmethod
    def of_centred(cls, points: np.ndarray) -> "_Bearings":
        radii = np.linalg.norm(points, axis=-1)
        return cls(
            radii,
            (points / np.where(radii > 0, radii, 1)[..., None]).astype(np.float32),
        )

    @cached_property
    def shell(self) -> tuple[float, float]:
        return self.radii.min(), self.radii.max()

    def possibly_within(
        self, max_distance: float, query: "_Bearings", rows: np.ndarray
    ) -> np.ndarray:
        """Prune rows using a law-of-cosines lower bound that allows for all rounding errors."""
        tolerance = (len(query.directions) + 2) * np.finfo(np.float32).eps
        cosines = self.directions.take(rows, axis=0) @ query.directions
        radii = self.radii[rows]
        min_sq_distances = (radii**2 + query.radii**2) * (
            1 - tolerance
        ) - 2 * radii * query.radii * cosines
        return rows[~(min_sq_distances > np.square(max_distance))]


def _min_collision_probability(
    distance: float, radius: float, radius_range: tuple[float, float]
) -> float:
    """Return the minimum probability that a point within ``distance`` shares a query's hash bit.

    The query is at ``radius`` from the centroid, and every point's radius is in ``radius_range``.
    """
    max_angle_radius = min(
        max(math.sqrt(max(radius**2 - distance**2, 0)), radius_range[0]),
        radius_range[1],
    )
    if distance == 0 or not radius * max_angle_radius > 0:
        return float(distance == 0)
    cosine = (radius**2 + max_angle_radius**2 - distance**2) / (
        2 * radius * max_angle_radius
    )
    return 1 - math.acos(min(max(cosine, -1), 1)) / math.pi


def _select_k_nearest(
    ids: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, distances))
    first_indices = np.sort(np.unique(ids[order], return_index=True)[1])
    return ids[order[first_indices[:k]]], distances[order[first_indices[:k]]]


def _compute_lsh_keys(centred_points: np.ndarray, num_trees: int) -> np.ndarray:
    """Compute one key per point and tree. The hyperplanes are seeded by the tree index."""
    keys = np.empty((len(centred_points), num_trees, 8), np.uint8)
    for tree in range(num_trees):
        planes = np.random.RandomState(tree).standard_normal(
            (centred_points.shape[1], _HASH_BITS)
        )
        keys[:, tree, 0] = tree
        keys[:, tree, 1:] = np.packbits(centred_points @ planes > 0, axis=1)
    return keys.view(">u8")[:, :, 0].astype(np.uint64)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_vectors = typed.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )
    return valid_vectors.distinct().withColumn("dims", size("embedding"))


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(len(embeddings), -1)


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id", "embedding"), lit(max(num_partitions, 1)))


def _explode_partition_ids(partition_ids: range) -> Column:
    return explode(sequence(lit(partition_ids[0]).cast("long"), lit(partition_ids[-1])))
