"""The brute-force step of a set similarity join: turn buckets of sets into exactly verified links.

Buckets are split into *tiles* of bounded size, within which sketches are compared. A pair that
shares several buckets is assigned to the largest, so it is verified only once. Candidate pairs are
then partitioned into *jobs* of bounded text size, and each text is shuffled once per job rather
than once per pair. Links are stored as adjacency lists, so the row count scales with the number of
sets even when the number of links is quadratic.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kerbflow.llm.ragged import Ragged
from kerbflow.llm.tasks import Columns, chunk_slices, map_groups, materialize
from kerbflow.llm.words import build_shingle_sets
from kerbflow.operators.graphs import local_connected_components

SHINGLES_PER_SIDE = 500_000

_SET_COLUMNS = ["set_id", "n_shingles", "sketch"]
_TILE_KEYS = ["bucket", "first_part", "second_part"]
_JOB_KEYS = [*_TILE_KEYS, "job"]
_MAX_MATRIX_CELLS = 1 << 22


def get_bucket_members(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """Return one row per distinct ``bucket`` and set; ``earlier`` lists its higher-priority buckets."""
    largest_first = sort_array(collect_set(struct("size", "bucket")), asc=False)
    buckets_by_set = buckets.groupBy("set_id").agg(largest_first.alias("homes"))
    members = buckets_by_set.join(sets.select(*_SET_COLUMNS), "set_id").select(
        "*", posexplode("homes").alias("place", "home")
    )
    earlier = F.slice("homes.bucket", 1, col("place")).alias("earlier")
    return members.select("home.*", earlier, *_SET_COLUMNS)


def build_all_pairs_tiles(members: DataFrame, part_size: int) -> DataFrame:
    """Build tiles that cover every pair of members in a bucket exactly once."""
    num_parts = ceil(col("size") / part_size)
    return _assign_tiles(members, _hash_partition_id(num_parts), lit(0), num_parts - 1)


def build_adjacent_tiles(members: DataFrame, part_size: int) -> DataFrame:
    """Build tiles that pair each partition of a bucket with itself and its adjacent partitions.

    The tile count is linear in bucket size. Up to ``2 * part_size`` members, all pairs are covered.
    """
    num_parts = ceil(col("size") / part_size)
    part = _hash_partition_id(num_parts)
    return _assign_tiles(
        members, part, greatest(part - 1, lit(0)), least(part + 1, num_parts - 1)
    )


def build_unresolved_tiles(members: DataFrame, part_size: int) -> DataFrame:
    """Build tiles that cover every pair once, except pairs within the largest ``component``."""
    component_sizes = members.groupBy("bucket", "component").count()
    largest = F.max(struct("count", "component")).alias("largest")
    with_largest = members.join(
        materialize(component_sizes.groupBy("bucket").agg(largest)), "bucket"
    )
    inner_parts = ceil(col("largest.count") / part_size)
    outer_parts = ceil((col("size") - col("largest.count")) / part_size)
    in_largest = col("component") == col("largest.component")
    part = when(in_largest, outer_parts + _hash_partition_id(inner_parts)).otherwise(
        _hash_partition_id(outer_parts)
    )
    num_paired_parts = when(in_largest, outer_parts).otherwise(
        outer_parts + inner_parts
    )
    return _assign_tiles(
        with_largest.where(outer_parts > 0), part, lit(0), num_paired_parts - 1
    )


def build_candidate_jobs(
    tiles: DataFrame, threshold: float, min_matches: int
) -> DataFrame:
    """Return one row per job and ``set_id``, with the candidate ``partners`` to verify in that job."""

    def build_tile_jobs(tile: pa.RecordBatch) -> Iterator[Columns]:
        return _partition_into_jobs(
            tile, *_find_candidate_pairs(tile, threshold, min_matches)
        )

    schema = (
        ", ".join(f"{name} long" for name in [*_JOB_KEYS, "set_id"])
        + ", partners array<long>"
    )
    return map_groups(tiles, _TILE_KEYS, build_tile_jobs, schema)


def verify_candidate_pairs(
    jobs: DataFrame, texts: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity, given ``text`` and ``copies`` per ``set_id``.

    Returns one row per set and job in which it was linked. ``partners`` and ``similarities`` record
    each link at one endpoint only, ``linked`` sums the copies of all the set's neighbours in the
    job, and ``anchor`` is the representative of its connected component in the job.
    """

    def verify_job(job: pa.RecordBatch) -> Iterator[Columns]:
        job = job.sort_by("set_id")
        ids = job["set_id"].to_numpy()
        copies = job["copies"].to_numpy()
        sets = Ragged.stacked(
            [
                build_shingle_sets(job["text"][c], width)
                for c in chunk_slices(job["text"])
            ]
        )
        partners = Ragged.of_lists(job["partners"])
        first = partners.owners
        second = np.searchsorted(ids, partners.values)
        overlap = compute_intersection_sizes(sets, first, second)
        similarities = overlap / (sets.sizes[first] + sets.sizes[second] - overlap)
        is_match = similarities >= threshold
        first = first[is_match]
        second = second[is_match]
        partners = partners.where(is_match)
        src = np.append(first, second)
        dst = np.append(second, first)
        linked_copies = np.bincount(src, copies[dst], len(ids)).astype(np.int64)
        rows = np.flatnonzero(linked_copies)
        yield {
            "set_id": ids[rows],
            "anchor": ids[local_connected_components(first, second, len(ids))[rows]],
            "linked": linked_copies[rows],
            "partners": partners.take(rows).to_lists(),
            "similarities": Ragged(similarities[is_match], partners.offsets)
            .take(rows)
            .to_lists(),
        }

    array_fields = "partners array<long>, similarities array<double>"
    schema = f"set_id long, anchor long, linked long, {array_fields}"
    return map_groups(jobs.join(texts, "set_id"), _JOB_KEYS, verify_job, schema)


def compute_intersection_sizes(
    sets: Ragged, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each pair of rows by multiplying incidence matrices."""
    _, elements, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_repeated = counts > 1
    rows = sets.owners[is_repeated[elements]]
    columns = (np.cumsum(is_repeated) - 1)[elements[is_repeated[elements]]]
    left, first = np.unique(first, return_inverse=True)
    right, second = np.unique(second, return_inverse=True)
    overlap = np.zeros((len(left), len(right)))
    step = max(1, min(is_repeated.sum(), _MAX_MATRIX_CELLS // len(sets)))
    for start in range(0, is_repeated.sum(), step):
        in_chunk = (columns >= start) & (columns < start + step)
        incidence = np.zeros((len(sets), step), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlap += incidence[left] @ incidence[right].T
    return overlap[first, second]


def _hash_partition_id(num_parts: Column) -> Column:
    return pmod(xxhash64("set_id"), num_parts)


def _assign_tiles(
    members: DataFrame, part: Column, min_part: Column, max_part: Column
) -> DataFrame:
    """Replicate each member to the tiles pairing its partition with ``min_part`` through ``max_part``."""
    return members.withColumn("other", explode(sequence(min_part, max_part))).select(
        "bucket",
        least(part, "other").alias("first_part"),
        greatest(part, "other").alias("second_part"),
        part.alias("part"),
        "earlier",
        *_SET_COLUMNS,
    )


def _find_candidate_pairs(
    tile: pa.RecordBatch, threshold: float, min_matches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row pairs that pass the sketch and size filters and share no higher-priority bucket."""
    part = tile["part"].to_numpy()
    left, right = (
        np.flatnonzero(part == tile[side][0].as_py()) for side in _TILE_KEYS[1:]
    )
    sketches = Ragged.of_bytes(tile["sketch"], np.uint8).values.reshape(len(tile), -1)
    match_counts = np.zeros((len(left), len(right)), np.uint8)
    for start in range(0, len(left), 16):
        equal = sketches[left[start : start + 16], None] == sketches[right]
        match_counts[start : start + 16] = np.bitwise_count(equal.view(np.uint64)).sum(
            -1, np.uint8
        )
    rows, columns = np.nonzero(match_counts >= min_matches)
    first, second = left[rows], right[columns]
    sizes = tile["n_shingles"].to_numpy()[[first, second]]
    is_canonical = (part[first] != part[second]) | (first < second)
    is_candidate = is_canonical & (sizes.min(axis=0) / sizes.max(axis=0) >= threshold)
    first = first[is_candidate]
    second = second[is_candidate]
    if not len(first):
        return first, second
    is_first_bucket = (
        compute_intersection_sizes(Ragged.of_lists(tile["earlier"]), first, second) == 0
    )
    return first[is_first_bucket], second[is_first_bucket]


def _partition_into_jobs(
    tile: pa.RecordBatch, first: np.ndarray, second: np.ndarray
) -> Iterator[Columns]:
    if not len(first):
        return
    ids = tile["set_id"].to_numpy()
    sizes = tile["n_shingles"].to_numpy() * np.isin(
        np.arange(len(ids)), [first, second]
    )
    chunk_ids = (np.cumsum(sizes) - sizes) // SHINGLES_PER_SIDE
    job_ids = chunk_ids[first] * (chunk_ids[-1] + 1) + chunk_ids[second]
    for job_id in np.unique(job_ids):
        src = first[job_ids == job_id]
        dst = second[job_ids == job_id]
        members = np.union1d(src, dst)
        partners = Ragged.of_sizes(
            ids[dst], np.bincount(src, minlength=len(ids))[members]
        )
        yield {
            **{name: tile[name][: len(members)] for name in _TILE_KEYS},
            "job": np.full(len(members), job_id),
            "set_id": ids[members],
            "partners": partners.to_lists(),
        }
