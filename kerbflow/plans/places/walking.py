"""Nearest-neighbour searches and station clustering within walking distance."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr

from kerbflow.functions.clock import nearest_epoch_hour, hour_start
from kerbflow.functions.distance import (
    METRES_PER_DEGREE,
    Extent,
    cells_near,
    min_distance_metres,
)
from kerbflow.operators.checkpoints import materialize
from kerbflow.operators.components import label_components
from kerbflow.operators.nearest import join_nearest_within
from kerbflow.plans.reports.series import repartition_by_station_hour, station_stock

WALK_METRES = 500.0
HUB_LINK_METRES = 100.0


def get_station_positions(station_loc: DataFrame) -> DataFrame:
    """Deduplicate to one position per station, keeping the minimum (lat, lon)."""
    return (
        station_loc.filter("station_id IS NOT NULL")
        .groupBy("station_id")
        .agg(expr("min(struct(lat, lon)) AS position"))
        .select("station_id", "position.*")
    )


def find_nearest_stations(
    vehicle_log: DataFrame, station_loc: DataFrame, radius_metres: float = WALK_METRES
) -> DataFrame:
    """Return the sighting count and nearest station in range for each vehicle position."""
    positions = vehicle_log.groupBy("lat", "lon").agg(count("*").alias("sightings"))
    stations = station_loc.filter("station_id IS NOT NULL")
    return join_nearest_within(positions, stations, radius_metres, "station_id")


def find_empty_station_alternatives(
    station_status: DataFrame,
    station_loc: DataFrame,
    vehicle_log: DataFrame,
    radius_metres: float = WALK_METRES,
) -> DataFrame:
    """Find the nearest available free-floating vehicle for each hour a station is empty."""
    empty_hours = (
        station_stock(repartition_by_station_hour(station_status))
        .filter("stock = 0")
        .drop("stock")
    )
    empty_stations = empty_hours.join(get_station_positions(station_loc), "station_id")
    available = vehicle_log.filter("NOT is_disabled AND NOT is_reserved")
    vehicles = available.withColumn("hour", nearest_epoch_hour("last_updated"))
    return join_nearest_within(
        empty_stations, vehicles, radius_metres, "provider_id", on=["hour"]
    ).select(
        "station_id", hour_start("hour").alias("nearest_hour"), "provider_id", "metres"
    )


def cluster_stations_into_hubs(
    station_loc: DataFrame, radius_metres: float = HUB_LINK_METRES
) -> DataFrame:
    """Assign stations to hubs by single-linkage clustering, with links up to `radius_metres`.

    A grid avoids enumerating station pairs. Cells are small enough that all stations in a cell are
    connected, and two cells share an edge if any station in one is in range of one in the other.
    """
    cell_size = 0.99 * radius_metres / METRES_PER_DEGREE / math.sqrt(2)
    stations = materialize(
        get_station_positions(station_loc).selectExpr(
            "*",
            f"floor(lon / {cell_size}D) AS cell_x",
            f"floor(lat / {cell_size}D) AS cell_y",
        )
    )
    targets = stations.withColumnsRenamed({"cell_x": "to_x", "cell_y": "to_y"})
    target_extent = Extent.named("cell")
    probe_extent = Extent.of_point("lat", "lon")
    grid_rows, grid_columns = cells_near(probe_extent, radius_metres, cell_size)
    probes = (
        stations.drop("station_id")
        .distinct()
        .withColumn("to_y", explode(grid_rows))
        .withColumn("to_x", explode(grid_columns))
        .filter("to_y > cell_y OR to_y = cell_y AND to_x > cell_x")
        .join(
            targets.groupBy("to_x", "to_y").agg(*target_extent.around("lat", "lon")),
            ["to_x", "to_y"],
        )
        .filter(min_distance_metres(probe_extent, target_extent) <= radius_metres)
        .drop(*target_extent)
    )
    matches = join_nearest_within(
        probes, targets, radius_metres, "station_id", on=["to_x", "to_y"]
    )
    edges = matches.dropna().select("cell_x", "cell_y", "to_x", "to_y").distinct()
    labelled = materialize(label_components(stations, edges))
    hubs = labelled.groupBy("component").agg(
        F.min("station_id").alias("hub_id"), count("*").alias("hub_size")
    )
    return labelled.join(hubs, "component").select("station_id", "hub_id", "hub_size")
