"""Time-ordered operations per vehicle, partitioned by time slice to avoid data skew.

A shared or faulty device can send a large part of a feed under one id, so each vehicle's rows are
split into time slices instead of going to a single task. A row near a slice boundary is also copied
to the adjacent slice. These overlap rows are used for lag/lead lookups and then dropped.

:func:`partition_by_time_slice` performs the only shuffle here. Downstream steps may filter and
reshape the rows, as long as they keep ``SLICE_COLUMN`` and leave one row per vehicle, slice and
timestamp.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    lag,
    last,
    lead,
    sequence,
)

from kerbflow.session import task_count

SLICE_COLUMN = "time_slice"
SLICE_SECONDS = 300


def partition_by_time_slice(df: DataFrame, max_gap_s: int) -> DataFrame:
    """Partition by vehicle and time slice. Neighbours are at most ``max_gap_s`` seconds apart."""
    slice_ids = explode(
        sequence(_slice_at(max_gap_s, -max_gap_s), _slice_at(max_gap_s, max_gap_s))
    )
    sliced = df.withColumn(SLICE_COLUMN, slice_ids).withMetadata(
        SLICE_COLUMN, {"within": max_gap_s}
    )
    # These rows compress so well that Spark's size-based partition count would leave cores idle.
    return sliced.repartition(task_count(df.sparkSession), "vehicle_id", SLICE_COLUMN)


def slice_window(*tiebreakers: Column) -> WindowSpec:
    """Return a window partitioned by vehicle and slice, ordered by time, then ``tiebreakers``."""
    return Window.partitionBy("vehicle_id", SLICE_COLUMN).orderBy(
        "reported_at", *tiebreakers
    )


def with_neighbours(
    sliced: DataFrame,
    previous: Sequence[str] | None = None,
    following: Sequence[str] | None = None,
) -> DataFrame:
    """Add lag and lead columns per vehicle, then drop the overlap rows.

    ``previous`` adds ``previous_<column>`` and the time gap ``previous_s``. ``following`` adds
    ``next_<column>`` and ``next_s``. An empty list adds only the gap and the neighbour's timestamp.
    Values are null if there is no neighbour within the maximum gap.
    """
    max_gap_s = _get_max_gap(sliced)
    window = slice_window()
    neighbour_cols, masked_cols = {}, {}
    for prefix, shift, columns in (
        ("previous", lag, previous),
        ("next", lead, following),
    ):
        if columns is None:
            continue
        gap = f"abs(unix_micros(reported_at) - unix_micros({prefix}_reported_at)) / 1e6"
        masked_cols[f"{prefix}_s"] = F.expr(f"if({gap} <= {max_gap_s}, {gap}, NULL)")
        for name in ("reported_at", *columns):
            neighbour_cols[f"{prefix}_{name}"] = shift(name).over(window)
            masked_cols[f"{prefix}_{name}"] = F.expr(
                f"if({gap} <= {max_gap_s}, {prefix}_{name}, NULL)"
            )
    return _drop_overlap_rows(sliced.withColumns(neighbour_cols)).withColumns(
        masked_cols
    )


def summarise_runs(
    df: DataFrame, label_col: str | None, measures: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Aggregate each run of consecutive rows into one row (gaps and islands).

    A run is a maximal sequence of neighbouring rows with the same ``label_col``, if one is given.
    ``df`` must come from :func:`with_neighbours` and include the previous and next label. Whole
    runs may have been filtered out. Each measure pairs ``sum``, ``min`` or ``max`` with a SQL
    expression, in which ``is_first`` and ``is_last`` flag a run's first and last rows. The result
    has ``vehicle_id``, the label, ``first_at``, ``last_at``, ``reports`` and the measures.
    """
    label_cols = [] if label_col is None else [label_col]
    boundary = (
        "{}_s IS NULL" if label_col is None else f"NOT {{}}_{label_col} <=> {label_col}"
    )
    measures = {
        "first_at": ("min", "reported_at"),
        "last_at": ("max", "reported_at"),
        "reports": ("sum", "1"),
        **measures,
    }
    flagged = df.withColumns(
        {
            "is_first": F.expr(boundary.format("previous")),
            "is_last": F.expr(boundary.format("next")),
        }
    )
    run_start_count = F.expr("count_if(is_first)")
    partial_runs = (
        flagged.withColumn(
            "_piece", run_start_count.over(_cumulative_window(slice_window()))
        )
        .groupBy("vehicle_id", SLICE_COLUMN, "_piece", *label_cols)
        .agg(
            F.expr("max(is_first) AS is_first"),
            F.expr("max(is_last) AS is_last"),
            *(
                F.expr(f"{agg_fn}({expr}) AS {name}")
                for name, (agg_fn, expr) in measures.items()
            ),
        )
    )
    # Only partial runs that cross a slice boundary (at most two per slice) are merged per vehicle.
    grouped = partial_runs.withColumn(
        "_group", F.expr(f"if(is_first AND is_last, {SLICE_COLUMN}, NULL)")
    )
    merge_window = Window.partitionBy("vehicle_id", "_group").orderBy("first_at")
    return (
        grouped.withColumn(
            "_run", run_start_count.over(_cumulative_window(merge_window))
        )
        .groupBy("vehicle_id", "_group", "_run", *label_cols)
        .agg(
            *(
                F.expr(f"{agg_fn}({name}) AS {name}")
                for name, (agg_fn, _) in measures.items()
            )
        )
        .drop("_group", "_run")
    )


def as_of_join(df: DataFrame, states: DataFrame, column: str) -> DataFrame:
    """As-of join: add ``column`` from the vehicle's latest state within the maximum gap.

    Both sides must be sliced with the same maximum gap. They are unioned and forward-filled, which
    avoids generating row pairs.
    """
    max_gap_s = _get_max_gap(states)
    if _get_max_gap(df) != max_gap_s:
        raise ValueError("both sides of an as-of join must be sliced alike")
    valid_states = states.dropna(subset=column).selectExpr(
        "vehicle_id", SLICE_COLUMN, "reported_at", "reported_at AS _stated_at", column
    )
    combined = _drop_overlap_rows(df).unionByName(
        valid_states, allowMissingColumns=True
    )
    fill_window = _cumulative_window(slice_window(asc_nulls_last("_stated_at")))
    forward_filled = combined.withColumns(
        {
            "_latest_at": last("_stated_at", ignorenulls=True).over(fill_window),
            column: last(column, ignorenulls=True).over(fill_window),
        }
    )
    within_gap = (
        f"unix_micros(reported_at) - unix_micros(_latest_at) <= {max_gap_s * 1_000_000}"
    )
    matched = forward_filled.withColumn(
        column, F.expr(f"if({within_gap}, {column}, NULL)")
    )
    return matched.where("_stated_at IS NULL").select(*df.columns, column)


def _get_max_gap(sliced: DataFrame) -> int:
    return sliced.schema[SLICE_COLUMN].metadata["within"]


def _slice_at(max_gap_s: int, offset_s: int) -> Column:
    """Return the slice id for ``reported_at`` plus ``offset_s`` seconds.

    Slices span at least ten times the maximum gap, so few rows fall near a boundary.
    """
    slice_length_s = max(SLICE_SECONDS, 10 * max_gap_s)
    return F.expr(f"floor((unix_seconds(reported_at) + {offset_s}) / {slice_length_s})")


def _drop_overlap_rows(sliced: DataFrame) -> DataFrame:
    return sliced.where(col(SLICE_COLUMN) == _slice_at(_get_max_gap(sliced), 0))


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
