"""Reconstruct vehicle routes as segment traversals and transitions between roads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import nullif

from kerbflow.operators.history import get_street_rows, build_timelines
from kerbflow.operators.timelines import summarise_runs, with_neighbours


def get_segment_traversals(history: DataFrame) -> DataFrame:
    """Return one row per run of a vehicle's consecutive rows on the same street ``segment``.

    ``seen_entering`` is true if the vehicle came directly from another segment, which is given in
    ``came_from``. ``left_at`` and ``left_for`` are the time and segment of its next row, or null if
    it stopped reporting.
    """
    measures = {
        "seen_entering": ("max", "is_first AND previous_s IS NOT NULL"),
        "came_from": ("max", "if(is_first, previous_segment, NULL)"),
        "left_at": ("max", "if(is_last, next_reported_at, NULL)"),
        "left_for": ("max", "if(is_last, next_segment, NULL)"),
    }
    neighbours_df = with_neighbours(
        build_timelines(get_street_rows(history)), ["segment"], ["segment"]
    )
    return summarise_runs(neighbours_df, "segment", measures)


def get_street_transitions(
    history: DataFrame, location_col: str, *columns: str
) -> DataFrame:
    """Return street rows with ``came_from``, the previous ``road`` or ``segment`` if it changed."""
    lagged = with_neighbours(
        build_timelines(get_street_rows(history, *columns)), previous=[location_col]
    )
    return lagged.withColumn(
        "came_from", nullif(f"previous_{location_col}", location_col)
    )
