"""North-up pixel grids."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from landgauge.functions.crs import EQUAL_AREA, convert_x, convert_y
from landgauge.functions.expressions import double, floor_div


@dataclass(frozen=True)
class Grid:
    """A grid of square pixels, ``cell_size`` map units wide, indexed east and south from the origin ``(x0, y0)``.

    ``u`` and ``v`` are continuous pixel coordinates: pixel ``(px, py)`` is the unit square whose
    north-west corner lies at ``u = px, v = py``.
    """

    grid_id: str
    crs: str
    x0: float
    y0: float
    cell_size: float

    def u(self, x: str, crs: str) -> str:
        """Convert an x coordinate in ``crs`` to a pixel coordinate."""
        return f"(({convert_x(x, crs, self.crs)} - {double(self.x0)}) / {double(self.cell_size)})"

    def v(self, y: str, crs: str) -> str:
        """Convert a y coordinate in ``crs`` to a pixel coordinate."""
        return f"(({double(self.y0)} - {convert_y(y, crs, self.crs)}) / {double(self.cell_size)})"

    def x(self, u: str, crs: str) -> str:
        """Convert a pixel coordinate to an x coordinate in ``crs``."""
        return convert_x(
            f"{double(self.x0)} + ({u}) * {double(self.cell_size)}", self.crs, crs
        )

    def y(self, v: str, crs: str) -> str:
        """Convert a pixel coordinate to a y coordinate in ``crs``."""
        return convert_y(
            f"{double(self.y0)} - ({v}) * {double(self.cell_size)}", self.crs, crs
        )

    def pixel_area(self, py: str = "py") -> str:
        """Compute the ground area of a pixel in row ``py``, in square metres."""
        if self.crs == EQUAL_AREA:
            return double(self.cell_size**2)
        width = convert_x(double(self.cell_size), self.crs, EQUAL_AREA)
        return f"({width} * ({self.y(py, EQUAL_AREA)} - {self.y(f'{py} + 1', EQUAL_AREA)}))"

    def resized(self, cell_size: float) -> Grid:
        """Return a grid with the same origin and the given cell size."""
        return replace(
            self, grid_id=f"{self.grid_id}@{cell_size:g}", cell_size=float(cell_size)
        )

    def describe(self) -> dict[str, str | float]:
        """Return the grid's fields as a dict, as stored in raster metadata."""
        return asdict(self)


def tile_indices(tile_size: int) -> list[str]:
    """Return the column and row index of the tile containing pixel ``(px, py)``. ``tile_size`` is in pixels."""
    return [floor_div("px", tile_size), floor_div("py", tile_size)]


def tile_id_expr(tile_size: int, x: str = "px", y: str = "py") -> str:
    """Pack a pixel's tile column and row into a single 64-bit tile id."""
    return f"(shiftleft(bigint({floor_div(x, tile_size)}), 32) ^ {floor_div(y, tile_size)})"


def area_partition_columns(tile_size: int) -> list[str]:
    """Return the tile indices as ``area_x`` and ``area_y``, the partition columns of stored rasters."""
    return [
        f"{index} AS area_{axis}"
        for index, axis in zip(tile_indices(tile_size), "xy", strict=True)
    ]
