"""Vehicle feed definitions: emissions (EMS) and positions, or floating-car data (FCD)."""

from dataclasses import dataclass

from kerbflow.functions.fields import SEPARATOR, Field

POLLUTANTS = ("co", "co2", "hc", "nox", "pmx")

_TEXT_FIELDS = frozenset({"emission_class", "vehicle", "lane", "route", "vehicle_type"})


@dataclass(frozen=True)
class Feed:
    """A feed's name, topic and record layout, with the field order defined by ``header``.

    In a trace, a time step with no vehicles is a line whose field at index 1 is empty.
    ``skips_empty_steps`` controls whether these lines are dropped when the trace is loaded.
    """

    name: str
    topic: str
    header: str
    skips_empty_steps: bool

    @property
    def layout(self) -> list[str]:
        """The field names, in header order."""
        return self.header.split(SEPARATOR)

    @property
    def pollutants(self) -> tuple[Field, ...]:
        """The pollutant fields, if the feed has any."""
        return self.fields(*(name for name in POLLUTANTS if name in self.layout))

    @property
    def road(self) -> Field:
        """The road part of the lane field."""
        return Field("road", self.layout.index("lane"), "text", cut=True)

    def fields(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields with their indexes and types."""
        return tuple(
            Field(
                name,
                self.layout.index(name),
                "text" if name in _TEXT_FIELDS else "number",
            )
            for name in names
        )


EMS = Feed(
    name="ems",
    topic="emsTopic",
    header=(
        "time;co;co2;hc;nox;pmx;angle;emission_class;electricity;fuel;"
        "vehicle;lane;noise;pos;route;speed;vehicle_type;waiting;x;y"
    ),
    skips_empty_steps=False,
)
FCD = Feed(
    name="fcd",
    topic="fcdTopic",
    header="time;angle;vehicle;lane;pos;slope;speed;vehicle_type;x;y",
    skips_empty_steps=True,
)
FEEDS = {feed.name: feed for feed in (EMS, FCD)}
