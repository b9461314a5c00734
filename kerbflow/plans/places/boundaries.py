"""Transformations on zone boundary geometries."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from kerbflow.functions.geometry import (
    WGS84_EPSG,
    SUPPORTED_EPSG,
    geometry_type,
    parse_polygon,
    to_geojson,
    to_lon_lat,
)
from kerbflow.schemas import ZONE_PROPERTIES

log = logging.getLogger(__name__)


def find_unsupported_features(features: DataFrame) -> DataFrame:
    """Return the features with an unsupported coordinate reference system (CRS)."""
    return features.filter(~col("epsg").isin(*SUPPORTED_EPSG)).select(
        "feature_idx", "epsg"
    )


def log_unsupported_features(features: DataFrame) -> None:
    """Log a warning for each feature with an unsupported CRS."""
    for feature in find_unsupported_features(features).toLocalIterator():
        log.warning("Feature %s is skipped: EPSG:%s is not supported", *feature)


def reproject(features: DataFrame) -> DataFrame:
    """Parse each geometry into a WGS84 `polygon` column, null if there is no usable polygon."""
    parsed = features.withColumn("polygon", parse_polygon("geometry"))
    return parsed.withColumn("polygon", to_lon_lat("polygon", "epsg")).drop(
        "epsg", "geometry"
    )


def convert_geojson_to_degrees(features: DataFrame) -> DataFrame:
    """Reproject each feature's GeoJSON to WGS84 so that loads accept it as a zone."""
    wgs84_columns = {"epsg": lit(WGS84_EPSG), "geometry": to_geojson("polygon")}
    return reproject(features).withColumns(wgs84_columns).drop("polygon")


def explode_vertices(zones: DataFrame) -> DataFrame:
    """Explode polygons into one row per vertex, indexed in source order."""
    return (
        zones.selectExpr("feature_idx", "posexplode_outer(polygon) AS (part_idx, part)")
        .selectExpr("*", "posexplode(part) AS (ring_idx, ring)")
        .selectExpr("*", "posexplode(ring) AS (vertex_idx, vertex)")
        .selectExpr(
            "* EXCEPT (part, ring, vertex)", "vertex[0] AS lon", "vertex[1] AS lat"
        )
    )


def summarise_geometries(features: DataFrame) -> DataFrame:
    """Return each feature's properties, geometry type, ring and vertex counts, and bounding box."""
    parsed = features.withColumn("polygon", parse_polygon("geometry"))
    geometries = parsed.withColumns(
        {"kind": geometry_type("geometry"), "points": expr("flatten(flatten(polygon))")}
    )
    bbox_exprs = (
        f"array_{agg_name}(transform(points, v -> v[{axis}])) AS {agg_name}_{axis_name}"
        for agg_name in ("min", "max")
        for axis, axis_name in enumerate(("lon", "lat"))
    )
    return geometries.selectExpr(
        "int(feature_idx) AS file_idx",
        *ZONE_PROPERTIES.names,
        "if(polygon IS NULL, NULL, kind) AS geometry_type",
        "array_size(flatten(polygon)) AS rings",
        "array_size(points) AS vertices",
        *bbox_exprs,
    )
