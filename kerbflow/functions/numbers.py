"""Parsing and formatting of numeric sensor values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when

# Sensors signal an overflow with a value of at least this magnitude.
OVERFLOW_THRESHOLD = 1e9

# An ASCII decimal with optional padding. A plain cast would also accept "1d", "0x1p3" and "NaN".
# The first branch is a fast path for the common form. The second uses possessive quantifiers so
# that a long malformed field fails in linear time.
_DECIMAL_PATTERN = (
    r"\A(?:\d+\.\d+|\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+)\z"
)
_INTEGER_PATTERN = r"\A\s*+[+-]?+\d{1,18}+\s*+\z"


def parse_decimal(text: Column) -> Column:
    """Parse text as a double, returning null if it is not a plain decimal."""
    return when(text.rlike(_DECIMAL_PATTERN), text.cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse text as a bigint, returning null if it is not an integer of at most 18 digits."""
    return when(text.rlike(_INTEGER_PATTERN), text.cast("bigint"))


def usable(value: Column) -> Column:
    """Replace NaN, infinite and sensor overflow values with null."""
    # Spark orders NaN above every number, so one comparison covers all three cases.
    return when(F.abs(value) < OVERFLOW_THRESHOLD, value)


def two_places(value: Column) -> Column:
    """Format a value rounded to two decimal places, with no exponent or second trailing zero.

    The exact binary value is rounded half to even, so 2.675 formats as 2.67 and 0.125 as 0.12.
    ``F.round`` and ``F.bround`` use the shortest decimal representation and round 2.675 to 2.68.
    """
    return call_function("format_number", value, lit("0.0#"))


def sql_double(value: float) -> str:
    """Format a finite number as an exact SQL DOUBLE literal, so it is not parsed as DECIMAL."""
    return f"({float(value)!r}D)"


def sql_weighted_sum(weights: Iterable[float], terms: Iterable[str]) -> str:
    """Build a SQL expression for the weighted sum of ``terms``."""
    return " + ".join(
        f"{sql_double(w)} * ({term})" for w, term in zip(weights, terms, strict=True)
    )
