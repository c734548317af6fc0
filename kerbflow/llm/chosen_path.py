"""Group similar sets into candidate buckets with the Chosen Path algorithm.

This follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join", 2018. A set
is represented by ``NUM_MINHASHES`` MinHash values. A bucket samples ``1 / threshold`` signature
positions on average and, for each one, partitions its sets by the value at that position. A pair at
the threshold therefore collides in one child bucket on average, while less similar pairs quickly
separate. Splitting stops when a bucket is small, or when its sets are so similar that splitting
would only duplicate it.

Each recursion level is a Spark aggregation, so no bucket is ever collected into a single task. Both
sides of its joins grow with the corpus, so they are always shuffled and never broadcast.
"""

import itertools
import math
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from kerbflow.llm.ragged import Ragged
from kerbflow.llm.tasks import chunked_udf, materialize, uniform_hash
from kerbflow.llm.words import mix64, build_shingle_sets
from kerbflow.sources.scratch import Scratch

NUM_MINHASHES = 128

_MULTIPLIERS = (
    mix64(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_SIGNATURE_SCHEMA = (
    "fingerprint binary, n_shingles long, tokens binary, sketch binary, bits long"
)
_EXPECTED_DEPTH = 6
_HIGH_SIMILARITY = 0.75


def shingle_set_signature(text: Column, width: int) -> Column:
    """Return a struct column with the signature of a text's shingle set.

    Its fields are a 128-bit ``fingerprint``, ``n_shingles``, ``tokens`` (the 32-bit MinHash values),
    ``sketch`` (one byte per value) and ``bits`` (one bit from each of the first 64 values).
    """

    def compute_signatures(texts: pa.Array) -> pa.Array:
        sets = build_shingle_sets(texts, width)
        values = sets.values.astype(np.uint32)
        starts = sets.offsets[:-1]
        minhashes = np.column_stack(
            [np.minimum.reduceat(values * m, starts) for m in _MULTIPLIERS]
        )
        sketch = (minhashes >> 4).astype(np.uint8)
        sizes = np.full(len(sets), NUM_MINHASHES)
        fields = {
            "fingerprint": [
                xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))
            ],
            "n_shingles": sets.sizes,
            "tokens": Ragged.of_sizes(minhashes.ravel(), sizes).to_bytes(),
            "sketch": Ragged.of_sizes(sketch.ravel(), sizes).to_bytes(),
            "bits": np.packbits(sketch[:, :64] & 1).view(np.int64),
        }
        return pa.record_batch(fields).to_struct_array()

    return chunked_udf(compute_signatures, _SIGNATURE_SCHEMA)(text)


def min_matching_hashes(threshold: float, recall: float) -> int:
    """Return how many MinHash values candidates must share, using 1% of the false-negative budget."""
    return int(
        np.searchsorted(np.cumsum(_match_count_pmf(threshold)), (1 - recall) / 100)
    )


def required_repetitions(threshold: float, recall: float, depth: int) -> int:
    """Return the repetitions needed to reach ``recall`` at ``depth`` for pairs at the threshold."""
    match_fraction = np.arange(NUM_MINHASHES + 1) / NUM_MINHASHES
    num_children, extra_prob = divmod(1 / threshold, 1)
    collision_prob = np.ones(NUM_MINHASHES + 1)
    for _ in range(depth):
        miss_prob = 1 - match_fraction * collision_prob
        collision_prob = 1 - miss_prob**num_children * (
            1 - extra_prob + extra_prob * miss_prob
        )
    collision_prob[: min_matching_hashes(threshold, recall)] = 0
    pmf = _match_count_pmf(threshold)
    return next(
        n for n in itertools.count(1) if pmf @ (1 - collision_prob) ** n <= 1 - recall
    )


def build_leaf_buckets(
    sets: DataFrame, threshold: float, recall: float, leaf_size: int
) -> DataFrame:
    """Return ``set_id``, ``bucket`` and ``size`` for the leaf buckets to compare by brute force.

    Repetitions run in parallel. Deeper levels miss more pairs, so if the recursion exceeds the
    expected depth, repetitions are added until the target recall holds at the deepest level.
    Buckets with the same members have the same id.
    """
    leaves = []
    repetitions = 0
    depth = _EXPECTED_DEPTH
    while repetitions < (required := required_repetitions(threshold, recall, depth)):
        roots = explode(sequence(lit(repetitions).cast("long"), lit(required - 1)))
        levels = _split_to_leaves(
            sets, sets.withColumn("path", roots), threshold, leaf_size
        )
        leaves += levels
        repetitions = required
        depth = max(depth, len(levels))
    return reduce(DataFrame.union, leaves)


def _split_to_leaves(
    sets: DataFrame, members: DataFrame, threshold: float, leaf_size: int
) -> list[DataFrame]:
    """Return each level's leaf bucket members. Only sets in non-leaf buckets reach the next level."""
    levels = []
    with Scratch(sets.sparkSession) as scratch:
        while True:
            bucketed = materialize(
                _drop_singleton_buckets(_split_buckets(members, threshold), scratch)
            )
            oversized = bucketed.where(col("size") > leaf_size).groupBy("path")
            stats = oversized.agg(_mean_similarity().alias("similarity"))
            to_split = materialize(
                stats.where(col("similarity") < _HIGH_SIMILARITY * threshold).select(
                    "path"
                )
            )
            leaves = bucketed.join(to_split, "path", "left_anti")
            levels.append(leaves.select("set_id", "bucket", "size"))
            if to_split.isEmpty():
                return levels
            by_set = bucketed.join(to_split, "path").groupBy("set_id")
            paths = by_set.agg(collect_list("path").alias("paths"))
            active_sets = sets.select("set_id", "tokens", "bits").join(
                paths.hint("merge"), "set_id"
            )
            sets = materialize(active_sets, scratch)
            members = sets.withColumn("path", explode("paths"))


def _drop_singleton_buckets(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Drop single-member buckets and add each remaining bucket's ``size`` and content hash."""
    content_hash = bit_xor(xxhash64("set_id")).alias("bucket")
    sizes = members.groupBy("path").agg(F.count("*").alias("size"), content_hash)
    # Spark's skew join optimization only applies if neither side ends in an aggregation.
    return members.join(
        materialize(sizes.where("size > 1"), scratch).hint("merge"), "path"
    )


def _split_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """Assign members to child buckets. The sampled positions depend only on the parent's path."""
    num_children = floor(1 / threshold + uniform_hash("path"))
    position = pmod(xxhash64("path", "child"), lit(NUM_MINHASHES)).cast("int")
    minhash = substring("tokens", position * 4 + 1, 4)
    exploded = members.withColumn("child", explode(sequence(lit(1), num_children)))
    return exploded.select(
        xxhash64("path", "child", minhash).alias("path"), "set_id", "bits"
    )


def _mean_similarity() -> Column:
    """Estimate a group's mean pairwise similarity from the imbalance of each sketch bit."""
    squares = " + ".join(
        f"pow(sum(2 * getbit(bits, {bit}) - 1), 2)" for bit in range(64)
    )
    return expr(f"(({squares}) / 64 - count(*)) / count(*) / (count(*) - 1)")


def _match_count_pmf(similarity: float) -> np.ndarray:
    """Return the binomial PMF of the number of MinHash values that two sets share."""
    match_counts = np.arange(NUM_MINHASHES + 1)
    coefficients = np.array(
        [float(math.comb(NUM_MINHASHES, count)) for count in match_counts]
    )
    return (
        coefficients
        * similarity**match_counts
        * (1 - similarity) ** (NUM_MINHASHES - match_counts)
    )
