"""Find the most frequent values of a column in a single pass with bounded memory.

Uses the mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012). Each task
keeps a fixed number of counters, and only those are shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kerbflow.sources.scratch import materialize

_COUNTERS_SCHEMA = pa.schema([("value", pa.string()), ("estimate", pa.int64())])


def find_heavy_hitters(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Return strings with a relative frequency of at least ``share``, with ``estimate`` and ``total``.

    Regardless of row order, estimates never overcount, and undercount by at most ``error * total``.
    Values with a frequency below ``share - error`` are never returned. Nulls are ignored.
    """
    if not 0 < error < share <= 1:
        raise ValueError(f"need 0 < error < share <= 1, got {error} and {share}")
    values = df.select(col(column).alias("value")).dropna()
    summarise = partial(_summarise_partition, counters=math.ceil(1 / error))
    summaries = materialize(
        values.mapInArrow(summarise, "value string, estimate bigint")
    )
    total = summaries.agg(F.sum("estimate")).scalar()
    merged = (
        summaries.dropna().groupBy("value").agg(F.sum("estimate").alias("estimate"))
    )
    heavy_hitters = merged.withColumn("total", total).where(
        f"estimate >= total * {share - error!r}D"
    )
    return heavy_hitters.withColumnRenamed("value", column)


def _summarise_partition(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's Misra-Gries counters, then a null-valued row with the discarded count."""
    summary = _COUNTERS_SCHEMA.empty_table()
    num_rows = 0
    for batch in batches:
        num_rows += batch.num_rows
        counts = pa.table(
            batch.column(0).value_counts().flatten(), schema=_COUNTERS_SCHEMA
        )
        grouped = pa.concat_tables([summary, counts]).group_by(
            "value", use_threads=False
        )
        merged = grouped.aggregate([("estimate", "sum")])
        estimates = merged["estimate_sum"].to_numpy()
        if len(estimates) > counters:
            estimates = (
                estimates - np.partition(estimates, -counters - 1)[-counters - 1]
            )
        summary = pa.table(
            [merged["value"], estimates], schema=_COUNTERS_SCHEMA
        ).filter(estimates > 0)
    yield from summary.to_batches()
    yield pa.record_batch(
        [[None], [num_rows - summary["estimate"].to_numpy().sum()]],
        schema=_COUNTERS_SCHEMA,
    )
