"""Cardinality estimation from HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_estimate, hll_union


def estimate_distinct_count(sketch: Column) -> Column:
    """Return a distinct count estimate that depends only on the set of input values.

    An unmerged sketch's estimate depends on update order, while a merged sketch estimates from its
    registers. A self-union makes the result independent of duplicate rows and partitioning.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
