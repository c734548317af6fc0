"""Map zones: equal cells of a bounding box, numbered in row-major order from the lower left."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, try_divide

from kerbflow.functions.numbers import OVERFLOW_THRESHOLD
from kerbflow.functions.reuse import built_once


@dataclass(frozen=True)
class Grid:
    """A grid of ``x_zones`` columns and ``y_zones`` rows; by default 4 x 4 over the city map."""

    x_zones: int = 4
    y_zones: int = 4
    # Bounding box of the city map, in metres.
    min_x: float = -74.273621
    max_x: float = 25447.74
    min_y: float = -1.68
    max_y: float = 36412.67

    def __post_init__(self) -> None:
        if self.x_zones < 1 or self.y_zones < 1:
            raise ValueError(f"a grid needs at least one column and one row: {self}")
        if not (self.min_x < self.max_x and self.min_y < self.max_y):
            raise ValueError(
                f"each maximum of a grid must lie above its minimum: {self}"
            )

    @property
    def cell_width(self) -> float:
        """The width of one zone."""
        return (self.max_x - self.min_x) / self.x_zones

    @property
    def cell_height(self) -> float:
        """The height of one zone."""
        return (self.max_y - self.min_y) / self.y_zones

    @property
    @built_once
    def zone(self) -> Column:
        """The zone id of the point in columns ``x`` and ``y``.

        Cell indexes are truncated toward zero and not clamped, so an out-of-bounds point either
        shares a zone with in-bounds points or gets a negative or too large id. The type is int,
        or bigint if the grid is fine enough that an outlier could overflow an int.
        """
        col_index = try_divide(col("x") - self.min_x, lit(self.cell_width)).try_cast(
            "bigint"
        )
        row_index = try_divide(col("y") - self.min_y, lit(self.cell_height)).try_cast(
            "bigint"
        )
        return (row_index * float(self.x_zones) + col_index).try_cast(self._zone_type)

    @property
    def _zone_type(self) -> str:
        max_offset = OVERFLOW_THRESHOLD + max(abs(self.min_x), abs(self.min_y))
        min_cell_size = min(self.cell_width, self.cell_height)
        return (
            "int"
            if max_offset * (self.x_zones + 1) < 2**31 * min_cell_size
            else "bigint"
        )

    @property
    @built_once
    def covers(self) -> Column:
        """Whether the point (``x``, ``y``) is in the bounding box. Upper bounds are exclusive."""
        x, y = col("x"), col("y")
        return (
            (x >= self.min_x) & (x < self.max_x) & (y >= self.min_y) & (y < self.max_y)
        )


CITY_GRID = Grid()


def square_cells(cell_size_m: float) -> dict[str, Column]:
    """Map columns ``x`` and ``y`` to ``cell_x`` and ``cell_y`` on an unbounded square grid."""
    return {f"cell_{axis}": floor(col(axis) / cell_size_m).cast("int") for axis in "xy"}
