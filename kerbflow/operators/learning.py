"""Shared model training helpers: the holdout split and Gram matrix aggregation.

Sums of products are sufficient statistics for linear models, so one aggregation gives an exact fit.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

# Hold out every fifth vehicle from training so that models can be evaluated on unseen vehicles.
# Predictions are still made for all vehicles.
HOLDOUT_CONDITION = "vehicle_id % 5 = 0"


def product_sums(terms: Sequence[str]) -> Column:
    """Sum each pairwise product of the SQL terms, returning an array for :func:`gram_matrix`."""
    sum_exprs = (
        f"sum(double({a}) * ({b}))" for a, b in combinations_with_replacement(terms, 2)
    )
    return expr(f"array({', '.join(sum_exprs)})")


def gram_matrix(sums: Sequence[float]) -> np.ndarray:
    """Build the symmetric Gram matrix from the output of :func:`product_sums`."""
    size = int((2 * len(sums)) ** 0.5)
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = sums
    return upper + np.triu(upper, 1).T
