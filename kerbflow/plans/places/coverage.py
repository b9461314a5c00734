"""Share of each zone within walking distance of an available vehicle.

Zones are sampled on a grid of points, with each grid row stored as a bitmap of 64-bit words. A
walking radius covers one contiguous bit range in each of a few rows, so an hour's coverage is
aggregated map-side with a bitwise OR. This avoids joining vehicles to grid points and keeps the
shuffle size independent of fleet size.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    lit,
)

from kerbflow.functions.clock import nearest_epoch_hour, hour_start
from kerbflow.functions.distance import EARTH_RADIUS_METRES, METRES_PER_DEGREE
from kerbflow.operators.checkpoints import materialize, materialize_with_metrics
from kerbflow.operators.containment import ZoneIndex
from kerbflow.operators.filters import filter_bbox
from kerbflow.operators.skew import join_lookup
from kerbflow.plans.places.walking import get_station_positions
from kerbflow.settings import CITY_BBOX, Box

SHORT_WALK_METRES = 300.0
# Grid resolution in points per degree. Points are at the cell centres.
COLUMNS_PER_DEGREE, ROWS_PER_DEGREE = 512, 1024


def compute_walk_coverage(
    zone_index: ZoneIndex,
    vehicle_log: DataFrame,
    station_status: DataFrame,
    station_loc: DataFrame,
    radius_metres: float = SHORT_WALK_METRES,
    bbox: Box = CITY_BBOX,
) -> DataFrame:
    """Count grid points per zone and polled hour: total, and near a vehicle, station or either."""
    hour = nearest_epoch_hour("last_updated").alias("hour")
    vehicles = vehicle_log.select(
        hour, "lat", "lon", expr("NOT is_disabled AND NOT is_reserved AS is_vehicle")
    )
    stations = join_lookup(
        station_status,
        get_station_positions(station_loc),
        ["station_id"],
        ["last_updated"],
        "left",
    ).select(
        hour,
        "lat",
        "lon",
        expr("is_renting AND number_vehicles_available > 0 AS is_station"),
    )
    coverage_bitmaps, metrics = materialize_with_metrics(
        _build_coverage_bitmaps(
            vehicles.unionByName(stations, allowMissingColumns=True), radius_metres
        ),
        hours=collect_set("hour"),
    )

    zone_bitmaps = materialize(
        _build_zone_bitmaps(vehicle_log.sparkSession, zone_index, bbox)
    )
    masks = {
        "by_vehicle": "vehicle",
        "by_station": "station",
        "covered": "(vehicle | station)",
    }
    covered_counts = (
        coverage_bitmaps.join(zone_bitmaps, ["row", "word"])
        .groupBy("qnr", "hour")
        .agg(
            *(
                expr(f"sum(bit_count({mask} & area)) AS {name}")
                for name, mask in masks.items()
            )
        )
    )
    zone_sizes = zone_bitmaps.groupBy("qnr").agg(
        F.sum(bit_count("area")).alias("points")
    )
    zone_hours = zone_sizes.withColumn(
        "hour", explode(lit(metrics["hours"]).cast("array<long>"))
    )
    return (
        zone_hours.join(covered_counts, ["qnr", "hour"], "left")
        .fillna(0, list(masks))
        .select("qnr", hour_start("hour").alias("nearest_hour"), "points", *masks)
        .withColumn("share", col("covered") / col("points"))
    )


def _build_coverage_bitmaps(observations: DataFrame, radius_metres: float) -> DataFrame:
    """Build `vehicle` and `station` coverage bitmaps, keeping at least one row per polled hour."""
    radius_degrees = radius_metres / METRES_PER_DEGREE
    row_bounds = (
        f"ceil((lat - {radius_degrees}D) * {ROWS_PER_DEGREE} - 0.5D)",
        f"floor((lat + {radius_degrees}D) * {ROWS_PER_DEGREE} - 0.5D)",
    )
    # Solve the haversine formula for the longitude term to get the circle's half-width in each row.
    lon_haversine = f"""({math.sin(radius_metres / EARTH_RADIUS_METRES / 2) ** 2}D
        - pow(sin(radians(row_lat - lat) / 2), 2)) / cos(radians(row_lat)) / cos(radians(lat))"""
    range_mask = """shiftleft(-1L, int(greatest(west - word * 64, 0)))
        & shiftrightunsigned(-1L, int(greatest(word * 64 + 63 - east, 0)))"""
    return (
        observations.selectExpr(
            "*",
            f"explode_outer(if(is_vehicle OR is_station, sequence({', '.join(row_bounds)}), NULL)) row",
        )
        .selectExpr("*", f"(row + 0.5D) / {ROWS_PER_DEGREE} AS row_lat")
        .selectExpr(
            "*", f"degrees(2 * asin(nanvl(sqrt({lon_haversine}), NULL))) AS across"
        )
        .selectExpr(
            "*",
            f"ceil((lon - across) * {COLUMNS_PER_DEGREE} - 0.5D) AS west",
            f"floor((lon + across) * {COLUMNS_PER_DEGREE} - 0.5D) AS east",
        )
        .withColumn(
            "words", expr("if(west <= east, sequence(west >> 6, east >> 6), NULL)")
        )
        .withColumn("word", explode_outer("words"))
        .groupBy("hour", "row", "word")
        .agg(
            expr(f"bit_or(if(is_vehicle, {range_mask}, 0L)) AS vehicle"),
            expr(f"bit_or(if(is_station, {range_mask}, 0L)) AS station"),
        )
    )


def _build_zone_bitmaps(
    spark: SparkSession, zone_index: ZoneIndex, bbox: Box
) -> DataFrame:
    """Build an `area` bitmap of the grid points inside `bbox` for each zone that has a `qnr`."""
    min_row, max_row = (
        math.floor(lat * ROWS_PER_DEGREE) for lat in (bbox.min_lat, bbox.max_lat)
    )
    min_col, max_col = (
        math.floor(lon * COLUMNS_PER_DEGREE) for lon in (bbox.min_lon, bbox.max_lon)
    )
    grid_points = (
        spark.range(min_row, max_row + 1)
        .selectExpr("id AS row", f"explode(sequence({min_col}L, {max_col}L)) AS place")
        .withColumn("lat", (col("row") + 0.5) / ROWS_PER_DEGREE)
        .withColumn("lon", (col("place") + 0.5) / COLUMNS_PER_DEGREE)
    )
    return (
        zone_index.assign(filter_bbox(grid_points, bbox))
        .filter("qnr IS NOT NULL")
        .groupBy("qnr", "row", expr("place >> 6 AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(place & 63))) AS area"))
    )
