"""Render window results in the text formats that downstream consumers expect."""

from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit, unix_millis
from pyspark.sql.types import StructType, TimestampType

from kerbflow.functions.numbers import two_places
from kerbflow.functions.reuse import built_once
from kerbflow.functions.times import format_clock

_FORMATTERS = {
    "": lambda value: value,
    "clock": format_clock,
    "millis": unix_millis,
    "rounded": two_places,
}


@dataclass(frozen=True)
class Layouts:
    """The three output templates for a result type; see :func:`render` for the syntax."""

    message: str
    console: str
    framed: str


# Published line formats. Consumers depend on every character, including the trailing ";" and the
# missing space after "WindowStart:" in the lane count layouts.
ZONE_MEAN_LAYOUTS = Layouts(
    message=(
        "{zone};{window_start:clock};{window_end:clock};"
        "{avg_co};{avg_co2};{avg_hc};{avg_nox};{avg_pmx}"
    ),
    console=(
        "Zone: {zone}, Window Start: {window_start:clock}, Window End: {window_end:clock}, "
        "Avg CO: {avg_co}, Avg CO2: {avg_co2}, Avg HC: {avg_hc}, Avg NOx: {avg_nox}, "
        "Avg PMx: {avg_pmx}"
    ),
    framed=(
        "|Zone: {zone};\tWindowStart: {window_start:millis};\tWindowEnd: {window_end:millis};"
        "\tCO: {avg_co:rounded};\tCO2: {avg_co2:rounded};\tHC: {avg_hc:rounded};"
        "\tNOx: {avg_nox:rounded};\tPMx: {avg_pmx:rounded}|"
    ),
)
LANE_COUNT_LAYOUTS = Layouts(
    message="{zone};{window_start:clock};{window_end:clock};{lane};{reports};",
    console=(
        "Zone: {zone}, Window Start: {window_start:clock}, Window End: {window_end:clock}, "
        "Lane: {lane}, Count: {reports}"
    ),
    framed=(
        "|Zone: {zone};\tWindowStart:{window_start:millis};\tWindowEnd: {window_end:millis};"
        "\tLane: {lane};\tCount: {reports}|"
    ),
)


def build_framed_layout(schema: StructType) -> str:
    """Build a ``|``-framed layout that labels every column, with timestamps in epoch millis."""
    field_templates = (
        f"{field.name}: {{{field.name}{':millis' if field.dataType == TimestampType() else ''}}}"
        for field in schema
    )
    return "|" + ";\t".join(field_templates) + "|"


@built_once
def render(layout: str) -> Column:
    """Substitute row values into a layout's ``{column}`` and ``{column:style}`` placeholders.

    The styles are ``clock`` and ``millis`` for timestamps and ``rounded`` for doubles. Without a
    style, doubles are formatted to round-trip exactly. Nulls render as empty strings.
    """
    parts = []
    for literal, col_name, style, _ in Formatter().parse(layout):
        parts.append(lit(literal))
        if col_name is not None:
            parts.append(_FORMATTERS[style](col(col_name)).cast("string"))
    return concat_ws("", *parts)
