"""Additive aggregates. Means are stored as sums and counts so they can be rolled up."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from kerbflow.sources.feeds import POLLUTANTS

Totals = Mapping[str, str]
"""Additive aggregates, as a mapping from column name to SQL expression."""

REPORT_TOTALS: Totals = {"reports": "count(*)"}

# Means closer than this are treated as equal, so that summation order cannot affect a result.
TOLERANCE = 1e-9


def mean_totals(names: Iterable[str] = POLLUTANTS) -> Totals:
    """Build ``<name>_sum`` and ``<name>_count`` aggregates over each column's non-null values."""
    return {
        f"{name}_{agg_func}": f"{agg_func}({name})"
        for name in names
        for agg_func in ("sum", "count")
    }


def to_named_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a mapping of names to SQL expressions into aliased columns."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def report_and_vehicle_counts() -> list[Column]:
    """Build aggregates for the count of ``reports`` and the exact distinct count of ``vehicles``."""
    return to_named_columns({**REPORT_TOTALS, "vehicles": "count(DISTINCT vehicle_id)"})


def roll_up_totals(totals: Iterable[str]) -> list[Column]:
    """Build aggregates that roll up totals from a finer grain."""
    return [expr(f"sum({name}) AS {name}") for name in totals]


def mean_columns(names: Iterable[str] = POLLUTANTS) -> list[Column]:
    """Compute ``avg_<name>`` for each column from unaggregated rows."""
    return [expr(f"avg({name}) AS avg_{name}") for name in names]


def means_from_totals(names: Iterable[str] = POLLUTANTS) -> list[Column]:
    """Compute ``avg_<name>`` for each column from the sums and counts of :func:`mean_totals`."""
    return [
        expr(f"try_divide({name}_sum, {name}_count) AS avg_{name}") for name in names
    ]


def unpivot_pollutants(totals: DataFrame, *keys: str) -> DataFrame:
    """Unpivot totals to one row per key and ``pollutant``, with its ``readings`` and ``mean``."""
    stack_args = ", ".join(
        f"'{name}', {name}_count, try_divide({name}_sum, {name}_count)"
        for name in POLLUTANTS
    )
    stack_expr = (
        f"stack({len(POLLUTANTS)}, {stack_args}) AS (pollutant, readings, mean)"
    )
    return totals.selectExpr(*keys, stack_expr)
