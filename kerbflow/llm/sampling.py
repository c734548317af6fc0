"""Deterministic, size-bounded sampling for model training, and the held-out split."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, greatest, lit, octet_length

from kerbflow.llm.tasks import uniform_hash
from kerbflow.sources.scratch import materialize

_ROW_OVERHEAD_BYTES = 64


def is_held_out() -> Column:
    """Return true for the 25% of ids held out for evaluation, and false for a null id."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def estimate_row_bytes() -> Column:
    """Estimate a row's size as its text bytes plus a fixed overhead, so empty texts count too."""
    return octet_length("text") + _ROW_OVERHEAD_BYTES


def balanced_sample(
    df: DataFrame, key_column: str, cost: Column, budget: int
) -> DataFrame:
    """Sample distinct ``(label, key)`` rows, splitting the budget equally across labels.

    Each label's rows are taken in key-hash order until their cumulative cost reaches the label's
    budget. The sample therefore costs at most ``budget`` plus one row per label, and includes every
    label. A hash prefilter limits the data to be sorted to about twice that amount.
    """
    hashed = df.select(
        "label", key_column, cost.alias("cost"), uniform_hash(key_column).alias("draw")
    )
    aggregations = [
        F.sum("cost").alias("total_cost"),
        F.min("draw").alias("first_draw"),
    ]
    label_stats = materialize(hashed.groupBy("label").agg(*aggregations))
    label_budget = budget / max(label_stats.count(), 1)
    is_candidate = col("draw") <= greatest(
        "first_draw", 2 * label_budget / col("total_cost")
    )
    label_window = Window.partitionBy("label").orderBy("draw", key_column)
    preceding_cost = F.sum("cost").over(label_window) - col("cost")
    candidates = hashed.join(label_stats, "label").where(is_candidate).distinct()
    sampled = candidates.withColumn("spent", preceding_cost).where(
        col("spent") < label_budget
    )
    return sampled.select("label", key_column)


def sample_texts(texts: DataFrame, target_rows: int, byte_budget: int) -> DataFrame:
    """Sample about ``target_rows`` distinct ``text`` values within a byte budget, in one scan."""
    sampled = texts.where(uniform_hash("text") < target_rows / max(texts.count(), 1))
    candidates = materialize(
        sampled.select("text").distinct().withColumn("label", lit(0))
    )
    return balanced_sample(
        candidates, "text", estimate_row_bytes(), byte_budget
    ).select("text")
