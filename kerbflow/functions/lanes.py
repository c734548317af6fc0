"""Lane name parsing. In ``-4711#3_0`` the road is ``-4711`` and the segment is ``-4711#3``."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, substring, substring_index


def road_of(lane: Column | str) -> Column:
    """Extract the road: the text before the first ``#``, or the full name if there is none."""
    return substring_index(lane, "#", 1)


def segment_of(lane: Column | str) -> Column:
    """Extract the segment by stripping the ``_<number>`` suffix, if present."""
    return regexp_replace(lane, r"_\d+\z", "")


def on_street(lane: Column | str) -> Column:
    """Return whether the lane has a road name and is not a junction lane (prefixed with ``:``)."""
    return ~substring(lane, 1, 1).isin("", "#", ":")
