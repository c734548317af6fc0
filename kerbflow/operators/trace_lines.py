"""Parse numbered trace lines into typed records, or encode them as messages for replay."""

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, isnull, lit, substring_index, when

from kerbflow.functions.fields import SEPARATOR, Field
from kerbflow.functions.grid import CITY_GRID, Grid
from kerbflow.functions.times import Encoding, add_elapsed, elapsed_millis, format_clock
from kerbflow.operators.parsing import extract_fields
from kerbflow.sources.feeds import Feed

IS_DATA_LINE = "line_no <> 1"

_SECONDS_FIELD = Field("seconds", 0)
_FIRST_VALUE_FIELD = Field("first_value", 1, "text")

# The characters with Unicode's White_Space property.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Trailing characters to trim from a message. Clock encoding adds the ASCII separator controls.
_TRAILING_WHITE_SPACE = {
    Encoding.MILLIS: _WHITE_SPACE,
    Encoding.CLOCK: _WHITE_SPACE + "\x1c\x1d\x1e\x1f",
}


def is_empty_step() -> Column:
    """Check whether a parsed line is a time step with no vehicles (field 1 is empty)."""
    return col(_FIRST_VALUE_FIELD.name).eqNullSafe("")


def parse_steps(lines: DataFrame) -> DataFrame:
    """Parse only the first two fields: ``seconds`` and the one :func:`is_empty_step` checks."""
    prefixes = lines.withColumn("_head", substring_index("line", SEPARATOR, 2))
    return extract_fields(prefixes, [_SECONDS_FIELD, _FIRST_VALUE_FIELD], "_head").drop(
        "_head"
    )


def parse_lines(
    lines: DataFrame, feed: Feed, fields: Iterable[Field] = (), grid: Grid = CITY_GRID
) -> DataFrame:
    """Add ``seconds``, ``x``, ``y``, ``zone`` and ``fields`` without dropping any lines.

    ``is_skipped`` flags the empty time steps that the feed omits. ``is_record`` flags the remaining
    lines that have a valid time and position.
    """
    parsed = extract_fields(
        lines, [_SECONDS_FIELD, _FIRST_VALUE_FIELD, *feed.fields("x", "y"), *fields]
    )
    is_skipped = is_empty_step() & feed.skips_empty_steps
    is_complete = expr("seconds IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL")
    derived_cols = {
        "zone": grid.zone,
        "is_skipped": is_skipped,
        "is_record": is_complete & ~is_skipped,
    }
    return parsed.withColumns(derived_cols)


def with_start_time(lines: DataFrame, start: datetime | DataFrame) -> DataFrame:
    """Add ``started_at`` from a fixed timestamp or a lookup table keyed by ``recording_id``.

    Naive datetimes are treated as UTC. Lines with no matching recording get null.
    """
    if isinstance(start, DataFrame):
        return lines.join(
            start.select("recording_id", "started_at"), "recording_id", "left"
        )
    start_time = start if start.tzinfo else start.replace(tzinfo=UTC)
    return lines.withColumn("started_at", lit(start_time))


def encode_trace_messages(
    lines: DataFrame,
    feed: Feed,
    encoding: Encoding,
    start: datetime | DataFrame | None = None,
) -> DataFrame:
    """Encode trace lines as messages, converting elapsed seconds to the given time encoding.

    Headers and skipped empty steps are dropped. Every other line gets either a ``message`` or an
    error ``reason``. Clock encoding requires ``start``; see :func:`with_start_time`.
    """
    steps = parse_steps(lines.where(IS_DATA_LINE))
    steps = steps.where(~(is_empty_step() & feed.skips_empty_steps))
    seconds = col("seconds")
    reason = when(col("field_count") < 2, "no_separator").when(
        seconds.isNull(), "bad_time"
    )
    if encoding == Encoding.MILLIS:
        encoded_time = elapsed_millis(seconds).cast("string")
    elif start is None:
        raise ValueError("clock times need the time at which the trace starts")
    else:
        steps = with_start_time(steps, start)
        encoded_time = format_clock(add_elapsed("started_at", seconds))
        reason = reason.when(isnull("started_at"), "unknown_start")
    fields = f"substr(line, instr(line, '{SEPARATOR}'))"
    trimmed_fields = expr(
        f"trim(TRAILING '{_TRAILING_WHITE_SPACE[encoding]}' FROM {fields})"
    )
    message = when(reason.isNull(), concat(encoded_time, trimmed_fields))
    return steps.select(
        "file_id", "line_no", "line", message.alias("message"), reason.alias("reason")
    )
