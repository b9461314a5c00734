"""Expressions for polygons as nested arrays: parts, rings (exterior first), vertices and [x, y]."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, get_json_object

from kerbflow.functions import ColumnOrName
from kerbflow.schemas import POLYGON

# EPSG codes for WGS84 (longitude, latitude) and the Swiss grid (easting, northing in metres).
WGS84_EPSG = 4326
SWISS_GRID_EPSG = 2056
SUPPORTED_EPSG = (WGS84_EPSG, SWISS_GRID_EPSG)

# Published approximation for converting the Swiss grid to WGS84, accurate to a few metres. Its
# inputs are the offsets east (y) and north (x) of the grid origin in units of 1000 km.
_SWISS_Y = "((v[0] - 2600000) / 1000000)"
_SWISS_X = "((v[1] - 1200000) / 1000000)"
_SWISS_LON = (
    "(2.6779094 + 4.728982 * {y} + 0.791484 * {y} * {x} + 0.1306 * {y} * pow({x}, 2)"
    " - 0.0436 * pow({y}, 3)) * 100 / 36"
)
_SWISS_LAT = (
    "(16.9023892 + 3.238272 * {x} - 0.270978 * pow({y}, 2) - 0.002528 * pow({x}, 2)"
    " - 0.0447 * pow({y}, 2) * {x} - 0.0140 * pow({x}, 3)) * 100 / 36"
)


def geometry_type(geojson: ColumnOrName) -> Column:
    """Extract the `type` field of a GeoJSON geometry."""
    return get_json_object(geojson, "$.type")


def parse_polygon(geojson: str) -> Column:
    """Parse GeoJSON Polygon or MultiPolygon coordinates from a string column.

    A Polygon becomes a single part. Other types, malformed JSON and incomplete vertices yield null.
    """
    parts_ddl = POLYGON.simpleString()
    rings_ddl = POLYGON.elementType.simpleString()
    return expr(f"""get(filter(
            array(CASE get_json_object({geojson}, '$.type')
                WHEN 'Polygon' THEN array(from_json({geojson}, 'coordinates {rings_ddl}').coordinates)
                WHEN 'MultiPolygon' THEN from_json({geojson}, 'coordinates {parts_ddl}').coordinates
            END),
            polygon -> forall(flatten(flatten(polygon)), v -> get(v, 0) + get(v, 1) IS NOT NULL)
        ), 0)""")


def to_geojson(polygon: str) -> Column:
    """Serialize a polygon column as a GeoJSON MultiPolygon string."""
    geometry = f"named_struct('type', 'MultiPolygon', 'coordinates', {polygon})"
    return expr(f"if({polygon} IS NULL, NULL, to_json({geometry}))")


def to_lon_lat(polygon: str, epsg: str) -> Column:
    """Reproject a polygon column to WGS84, or return null if its EPSG code is unsupported."""
    lon, lat = (
        formula.format(x=_SWISS_X, y=_SWISS_Y) for formula in (_SWISS_LON, _SWISS_LAT)
    )
    return expr(f"""CASE {epsg}
            WHEN {WGS84_EPSG} THEN {polygon}
            WHEN {SWISS_GRID_EPSG} THEN transform({polygon}, part ->
                transform(part, ring -> transform(ring, v -> array({lon}, {lat}))))
        END""")


def planar_area(polygon: str) -> Column:
    """Compute the area of a polygon column, excluding holes, in squared coordinate units.

    The shoelace formula is applied relative to each ring's first vertex, which keeps the terms
    small and avoids precision loss from floating-point cancellation.
    """
    twice_ring_area = """aggregate(
        transform(ring, (v, i) -> coalesce(
            (v[0] - ring[0][0]) * (get(ring, i + 1)[1] - ring[0][1])
            - (get(ring, i + 1)[0] - ring[0][0]) * (v[1] - ring[0][1]), 0D)),
        0D, (total, term) -> total + term)"""
    return expr(f"""aggregate(
            flatten(transform({polygon}, part ->
                transform(part, (ring, place) -> if(place = 0, 1, -1) * abs({twice_ring_area})))),
            0D, (total, term) -> total + term) / 2""")
