"""Parse ``;``-delimited lines into typed columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    expr,
    inline,
    isnull,
    split,
    struct,
    when,
)

from kerbflow.functions.fields import SEPARATOR, Field
from kerbflow.functions.numbers import usable
from kerbflow.functions.reuse import built_once
from kerbflow.sources.feeds import Feed


def extract_fields(
    lines: DataFrame, fields: Iterable[Field], line_col: str = "line"
) -> DataFrame:
    """Add ``field_count`` and one typed column per field, in batch or streaming mode.

    Bad input never drops a row or raises an error: a missing, malformed or overflowing field
    becomes null without affecting other columns.
    """
    fields = tuple(dict.fromkeys(fields))
    split_df = lines.withColumn("_parts", split(line_col, SEPARATOR))
    typed_df = split_df.select("*", _read_fields(fields)).drop("_parts")
    return typed_df.withColumns(
        usable_columns(*(f.name for f in fields if f.kind == "number"))
    )


@built_once
def _read_fields(fields: tuple[Field, ...]) -> Column:
    # Use a generator to block predicate pushdown. Otherwise Catalyst inlines the projection's
    # expressions into the filter, splitting each line again for every field tested.
    field_cols = [field.read("_parts").alias(field.name) for field in fields]
    return inline(array(struct(array_size("_parts").alias("field_count"), *field_cols)))


@built_once
def usable_columns(*names: str) -> dict[str, Column]:
    """Map each double column name to an expression that replaces invalid values with null."""
    return {name: usable(col(name)) for name in names}


def line_error_reason(feed: Feed, has_valid_time: Column) -> Column:
    """Return a line's first validation error, or null. Requires its position and pollutant fields."""
    reason = (
        when(col("field_count") < len(feed.layout), "too_few_fields")
        .when(~has_valid_time, "bad_time")
        .when(expr("x IS NULL OR y IS NULL"), "bad_position")
    )
    for pollutant in feed.pollutants:
        reason = reason.when(isnull(pollutant.name), "bad_pollutant")
    return reason
