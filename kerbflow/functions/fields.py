"""Typed fields of a ``;``-delimited line. Quoting is not supported, and indexes are zero-based."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import get

from kerbflow.functions.lanes import road_of
from kerbflow.functions.numbers import parse_decimal, parse_integer
from kerbflow.functions.times import parse_clock, parse_millis

SEPARATOR = ";"

_FIELD_PARSERS: dict[str, Callable[[Column], Column]] = {
    "text": lambda text: text,
    "number": parse_decimal,
    "integer": parse_integer,
    "clock": parse_clock,
    "millis": parse_millis,
}


@dataclass(frozen=True)
class Field:
    """A column to extract from a delimited line.

    ``kind`` is ``text``, ``number``, ``integer``, ``clock`` or ``millis``. If ``cut`` is set, only
    the text before the field's first ``#`` is parsed.
    """

    name: str
    index: int
    kind: str = "number"
    cut: bool = False

    def __post_init__(self) -> None:
        if self.kind not in _FIELD_PARSERS:
            raise ValueError(
                f"unknown kind {self.kind!r}; choose from {sorted(_FIELD_PARSERS)}"
            )
        if self.index < 0:
            raise ValueError(f"fields count from 0, got {self.index}")

    def read(self, parts: Column | str) -> Column:
        """Parse this field from a split line, returning null if it is missing or malformed."""
        text = get(parts, self.index)
        return _FIELD_PARSERS[self.kind](road_of(text) if self.cut else text)
