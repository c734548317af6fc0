"""Parse raw messages into typed reports with zones, in batch or streaming mode.

A message is a *report* if its payload is valid UTF-8, starts with a clock time or a millisecond
time, and has a valid position. Its other fields may be empty or malformed.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, format_string, isnull, raise_error, when

from kerbflow.functions.fields import SEPARATOR, Field
from kerbflow.functions.grid import CITY_GRID, Grid
from kerbflow.functions.times import Encoding
from kerbflow.operators.parsing import extract_fields, line_error_reason
from kerbflow.sources.feeds import Feed

_TIME_FIELDS = {
    Encoding.CLOCK: Field("clock_time", 0, "clock"),
    Encoding.MILLIS: Field("elapsed_ms", 0, "millis"),
}
_HAS_TIME = "(clock_time IS NOT NULL OR elapsed_ms IS NOT NULL)"
_HAS_POSITION = "x IS NOT NULL AND y IS NOT NULL"
_DECODED_PAYLOAD = "try_validate_utf8(cast(payload AS string))"
_CLOCK_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def parse_messages(
    messages: DataFrame,
    feed: Feed,
    fields: Iterable[Field] = (),
    grid: Grid = CITY_GRID,
) -> DataFrame:
    """Parse message payloads into typed columns without dropping any rows.

    Adds ``is_report``, ``field_count``, ``clock_time``, ``elapsed_ms``, ``x``, ``y``, ``zone``
    and a column for each of ``fields``.
    """
    lines = messages.withColumn("line", expr(_DECODED_PAYLOAD))
    parsed = extract_fields(
        lines, [*_TIME_FIELDS.values(), *feed.fields("x", "y"), *fields]
    )
    derived_cols = {
        "zone": grid.zone,
        "is_report": expr(f"{_HAS_TIME} AND {_HAS_POSITION}"),
    }
    return parsed.withColumns(derived_cols).drop("line")


def message_error_reason(feed: Feed) -> Column:
    """Return the first validation error of a parsed message, or null if it is valid.

    The feed's pollutant fields must already be parsed.
    """
    return (
        when(isnull("payload"), "null_payload")
        .when(isnull("field_count"), "not_utf8")
        .otherwise(line_error_reason(feed, expr(_HAS_TIME)))
    )


def read_reports(
    messages: DataFrame,
    feed: Feed,
    encoding: Encoding | None,
    fields: Iterable[Field] = (),
    *,
    grid: Grid = CITY_GRID,
    strict: bool = False,
) -> DataFrame:
    """Return the reports in the given time encoding, or in both if ``encoding`` is ``None``.

    ``reported_at`` is the event time; millisecond times are relative to the epoch. Malformed
    messages are dropped and invalid measurements are null. With ``strict``, either fails the job.
    """
    in_encoding = (
        "true" if encoding is None else f"{_TIME_FIELDS[encoding].name} IS NOT NULL"
    )
    predicate = expr(f"is_report AND {in_encoding}")
    if strict:
        fields = [*fields, *feed.pollutants]
        predicate = _raise_if_malformed(feed, otherwise=predicate)
    else:
        messages = _prefilter_by_encoding(messages, encoding)
    reports = parse_messages(messages, feed, fields, grid).where(predicate)
    event_time = expr("coalesce(clock_time, timestamp_millis(elapsed_ms))")
    return reports.withColumn("reported_at", event_time)


def _prefilter_by_encoding(messages: DataFrame, encoding: Encoding | None) -> DataFrame:
    """Filter out the other encoding by the length of field 0, before splitting any lines."""
    if encoding is None:
        return messages
    comparison = "=" if encoding == Encoding.CLOCK else "<"
    field_length = f"instr(cast(payload AS string), '{SEPARATOR}') - 1"
    return messages.where(f"{field_length} {comparison} {_CLOCK_LENGTH}")


def _raise_if_malformed(feed: Feed, otherwise: Column) -> Column:
    """Build a predicate that raises on malformed messages and applies ``otherwise`` to the rest.

    This must be a single predicate, since Spark may reorder filters and drop a message before it
    is validated.
    """
    reason = message_error_reason(feed)
    message_id = col("message_id").cast("string")
    error = format_string(
        f"{feed.name} message %s is malformed: %s", message_id, reason
    )
    return when(reason.isNotNull(), raise_error(error)).otherwise(otherwise)
