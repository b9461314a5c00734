"""Great-circle distances between points or bounding boxes, and Web Mercator tile coordinates."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_METRES = 6_371_000.0
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_METRES)

# Pad bounds by this many metres so they remain valid despite floating-point error.
_TOLERANCE = 1e-6


class Extent(NamedTuple):
    """Names of the four columns that define a bounding box in degrees."""

    south: str
    north: str
    west: str
    east: str

    @classmethod
    def named(cls, prefix: str) -> "Extent":
        """Create an extent with the columns `<prefix>_south`, `<prefix>_north` and so on."""
        return cls(*(f"{prefix}_{side}" for side in cls._fields))

    @classmethod
    def of_point(cls, lat: str, lon: str) -> "Extent":
        """Create a zero-area extent from a single point."""
        return cls(lat, lat, lon, lon)

    def around(self, lat: str, lon: str) -> list[Column]:
        """Return aggregates for a group's bounding box, aliased to this extent's column names."""
        bounds = (f"min({lat})", f"max({lat})", f"min({lon})", f"max({lon})")
        return [expr(f"{bound} AS {name}") for bound, name in zip(bounds, self)]


def _haversine_sql(delta_lat: str, delta_lon: str, lat_a: str, lat_b: str) -> str:
    return f"""2 * {EARTH_RADIUS_METRES}D * asin(sqrt(
        pow(sin(radians({delta_lat}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({delta_lon}) / 2), 2)
    ))"""


def distance_metres_sql(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return a SQL expression for the haversine distance between two points."""
    distance_sql = _haversine_sql(
        f"{lat_b} - {lat_a}", f"{lon_b} - {lon_a}", lat_a, lat_b
    )
    # Most sightings are of parked vehicles, so skip the trigonometry for identical points.
    return f"if({lat_a} = {lat_b} AND {lon_a} = {lon_b}, 0D, {distance_sql})"


def distance_metres(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance between the points in the given columns."""
    return expr(distance_metres_sql(lat_a, lon_a, lat_b, lon_b))


def min_distance_metres(a: Extent, b: Extent) -> Column:
    """Return a lower bound on the distance between any point in `a` and any point in `b`."""
    bound = _haversine_sql(
        f"greatest({a.south} - {b.north}, {b.south} - {a.north}, 0D)",
        f"greatest({a.west} - {b.east}, {b.west} - {a.east}, 0D)",
        *(f"greatest({box.north}, -{box.south})" for box in (a, b)),
    )
    return expr(bound) - _TOLERANCE


def max_distance_metres(a: Extent, b: Extent) -> Column:
    """Return an upper bound on the distance between any point in `a` and any point in `b`."""
    bound = _haversine_sql(
        f"greatest({a.north} - {b.south}, {b.north} - {a.south})",
        f"greatest({a.east} - {b.west}, {b.east} - {a.west})",
        *(f"greatest({box.south}, -{box.north}, 0D)" for box in (a, b)),
    )
    return expr(bound) + _TOLERANCE


def degree_margins_sql(extent: Extent, metres: str) -> tuple[str, str]:
    """Return SQL for the latitude and longitude margins that buffer `extent` by `metres`."""
    lat_margin = f"(({metres} + {_TOLERANCE}) / {METRES_PER_DEGREE}D)"
    max_abs_lat = (
        f"least(greatest({extent.north}, -{extent.south}) + {lat_margin}, 90D)"
    )
    return lat_margin, f"least({lat_margin} / cos(radians({max_abs_lat})), 180D)"


def cells_near(
    extent: Extent, metres: float, cell_degrees: float
) -> tuple[Column, Column]:
    """Return the row and column indices of the grid cells within `metres` of `extent`."""
    lat_margin, lon_margin = degree_margins_sql(extent, f"{float(metres)}D")

    def cell_range(low: str, high: str, margin: str) -> Column:
        first = f"({low} - {margin}) / {cell_degrees}D"
        last = f"({high} + {margin}) / {cell_degrees}D"
        return expr(f"sequence(floor({first}), floor({last}))")

    row_indices = cell_range(extent.south, extent.north, lat_margin)
    return row_indices, cell_range(extent.west, extent.east, lon_margin)


def tile_x(lon: str, zoom: int) -> Column:
    """Return the Web Mercator tile x index for a longitude."""
    return expr(f"int(floor(({lon} + 180) / 360 * {2**zoom}))")


def tile_y(lat: str, zoom: int) -> Column:
    """Return the Web Mercator tile y index for a latitude, counted from the north."""
    mercator = f"ln(tan(radians({lat})) + 1 / cos(radians({lat})))"
    return expr(f"int(floor((1 - {mercator} / pi()) / 2 * {2**zoom}))")
