"""Corridor mining: frequent contiguous sequences of street segments across drives.

Candidate sequences start at every position of every route. Each iteration extends the frequent ones
to up to three times their length, so the iteration count is logarithmic in the longest corridor.
A route is never collected into one row; sequences are keyed by length and a 128-bit hash until the
final output.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from kerbflow.functions.times import period_index
from kerbflow.operators.ordered import running_sums
from kerbflow.operators.routes import get_segment_traversals
from kerbflow.operators.timelines import SLICE_SECONDS
from kerbflow.sources.scratch import Scratch, materialize
from kerbflow.sources.tables import read_table

_HASH_COLUMNS = ["high_hash", "low_hash"]
_CHAIN_KEYS = ["segments", *_HASH_COLUMNS]
_STEP_KEYS = ["vehicle_id", "step"]
_GROWTH_FACTOR = 3
_BLOCK_STEPS = 1000


def find_corridors(
    history: DataFrame, one_in: int = 1000, shortest: int = 3
) -> DataFrame:
    """Find closed frequent sequences of at least ``shortest`` segments.

    A drive ends at a pause, and its route is its street segments without consecutive duplicates.
    Support is the number of distinct drives containing a sequence, and must be at least two and at
    least ``1 / one_in`` of all drives. A sequence is excluded if a longer one containing it has the
    same support. ``corridor`` holds the segments delimited by ``;``.
    """
    steps = _route_steps(history)
    total_drives = steps.where("came_from IS NULL").count()
    passages = _frequent_passages(
        steps, shortest, least=max(2, -(-total_drives // one_in))
    )
    corridors = (
        passages.join(
            materialize(_find_extensible_chains(passages)), _CHAIN_KEYS, "left_anti"
        )
        .groupBy(*_CHAIN_KEYS, "drives")
        .agg(
            count_distinct("vehicle_id").alias("vehicles"),
            F.min(struct(*_STEP_KEYS)).alias("end"),
        )
    )
    return _resolve_segments(corridors, steps).withColumn(
        "total_drives", lit(total_drives).cast("long")
    )


def _route_steps(history: DataFrame) -> DataFrame:
    """Number each vehicle's segment traversals with running ``step`` and ``drive`` counters."""
    traversals = get_segment_traversals(history).withColumn(
        "block", period_index("first_at", SLICE_SECONDS)
    )
    counters = {"step": "1", "drive": "int(NOT seen_entering)"}
    numbered = running_sums(
        materialize(traversals), ["vehicle_id"], ["first_at"], counters
    )
    counter_columns = (f"{name}_through AS {name}" for name in counters)
    return materialize(
        numbered.selectExpr(
            "vehicle_id", *counter_columns, "segment", "came_from", "left_for"
        )
    )


def _frequent_passages(steps: DataFrame, shortest: int, least: int) -> DataFrame:
    """Return one row per passage (occurrence) of a frequent sequence, with its final ``step``.

    ``least`` is the minimum support. Sequences that always have the same predecessor are pruned
    early, since neither they nor their extensions can be corridors. A long shared route is
    therefore extended only from its start.
    """
    single_predecessor_expr = (
        "count(came_from) = count(*) AND min(came_from) = max(came_from) AS one_way_in"
    )
    results = []
    candidates = _shortest_passages(steps, shortest)
    max_length = shortest
    while True:
        with Scratch(steps.sparkSession) as scratch:
            passages = scratch.store(candidates)
            sequence_stats = passages.groupBy(*_CHAIN_KEYS).agg(
                _count_drives().alias("drives"), expr(single_predecessor_expr)
            )
            frequent = scratch.store(
                sequence_stats.where(f"drives >= {least} AND NOT one_way_in")
            )
            results.append(
                materialize(passages.join(frequent.drop("one_way_in"), _CHAIN_KEYS))
            )
        frontier = results[-1].where(
            f"segments = {max_length} AND left_for IS NOT NULL"
        )
        if frontier.isEmpty():
            return reduce(DataFrame.union, results)
        candidates = _extend_passages(
            frontier, steps, max_length + 1, max_length * _GROWTH_FACTOR
        )
        max_length = max_length * _GROWTH_FACTOR


def _shortest_passages(steps: DataFrame, length: int) -> DataFrame:
    """Return a passage for every sliding window of ``length`` segments within a drive.

    Routes are partitioned into blocks so that no task has to process a vehicle's full history.
    Steps near a block boundary are replicated into the adjacent block.
    """
    block_ids = (
        f"sequence((step - {length}) div {_BLOCK_STEPS}, (step + 1) div {_BLOCK_STEPS})"
    )
    route_window = Window.partitionBy("vehicle_id", "drive", "block").orderBy("step")
    positions = range(1, length + 1)
    blocks = steps.selectExpr(
        *_STEP_KEYS, "drive", "segment", f"explode({block_ids}) AS block"
    )
    windowed = blocks.withColumns(
        {
            "came_from": lag("segment").over(route_window),
            **{
                f"segment_{n}": lead("segment", n - 1).over(route_window)
                for n in positions
            },
            "left_for": lead("segment", length).over(route_window),
        }
    )
    hashes = (
        reduce(
            Column.bitwiseXOR,
            (_hash_segment(name, lit(n), f"segment_{n}") for n in positions),
        )
        for name in _HASH_COLUMNS
    )
    return windowed.where(
        f"block = step div {_BLOCK_STEPS} AND segment_{length} IS NOT NULL"
    ).select(
        "vehicle_id",
        (col("step") + length - 1).alias("step"),
        "drive",
        col("step").alias("start"),
        "came_from",
        "left_for",
        lit(length).alias("segments"),
        *(value.alias(name) for name, value in zip(_HASH_COLUMNS, hashes)),
    )


def _extend_passages(
    passages: DataFrame, steps: DataFrame, min_length: int, max_length: int
) -> DataFrame:
    """Extend each passage within its drive to all lengths from ``min_length`` to ``max_length``."""
    lengths = explode(sequence(lit(min_length), lit(max_length)))
    candidates = passages.drop("left_for").withColumn("segments", lengths)
    candidates = candidates.withColumn("step", expr("start + segments - 1"))
    extended = candidates.join(steps.drop("came_from"), [*_STEP_KEYS, "drive"])
    cumulative_window = Window.partitionBy("vehicle_id", "start").orderBy("segments")
    suffix_hashes = {
        name: bit_xor(_hash_segment(name, "segments", "segment")).over(
            cumulative_window
        )
        for name in _HASH_COLUMNS
    }
    combined_hashes = (
        suffix_hash.bitwiseXOR(col(name)).alias(name)
        for name, suffix_hash in suffix_hashes.items()
    )
    return extended.select(
        *_STEP_KEYS,
        "drive",
        "start",
        "came_from",
        "left_for",
        "segments",
        *combined_hashes,
    )


def _hash_segment(salt: str, position: Column | str, segment: str) -> Column:
    """Hash a segment with its position. A sequence's hash is the XOR of its segment hashes."""
    return xxhash64(lit(salt), position, segment)


def _find_extensible_chains(passages: DataFrame) -> DataFrame:
    """Find sequences that keep the same support when extended by one segment at either end."""
    exploded_neighbours = posexplode(array("came_from", "left_for")).alias(
        "side", "neighbour"
    )
    extensions = passages.select("*", exploded_neighbours).dropna(subset="neighbour")
    extension_support = extensions.groupBy(
        *_CHAIN_KEYS, "drives", "side", "neighbour"
    ).agg(_count_drives().alias("kept"))
    return extension_support.where("kept = drives").select(*_CHAIN_KEYS)


def _resolve_segments(corridors: DataFrame, steps: DataFrame) -> DataFrame:
    """Reconstruct each corridor's segments from the representative passage keyed by ``end``."""
    exploded_steps = explode(expr("sequence(end.step - segments + 1, end.step)")).alias(
        "step"
    )
    count_columns = ["segments", "drives", "vehicles"]
    ordered_segments = sort_array(collect_list(struct("step", "segment")))["segment"]
    corridor_steps = corridors.select("*", "end.vehicle_id", exploded_steps).join(
        steps, _STEP_KEYS
    )
    resolved = corridor_steps.groupBy(*_HASH_COLUMNS, *count_columns).agg(
        array_join(ordered_segments, ";").alias("corridor")
    )
    return resolved.select("corridor", *count_columns)


def _count_drives() -> Column:
    return count_distinct("vehicle_id", "drive")


def frequent_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of three or more segments that occur in at least 0.1% of drives."""
    return find_corridors(read_table(spark, data_dir, "fcd_history"))
