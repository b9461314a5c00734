"""Entry points for running the spatial jobs against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators.containment import ZoneIndex
from kerbflow.plans.lake.store import Lake
from kerbflow.plans.places import boundaries, coverage, hotspots, walking
from kerbflow.session import new_scratch_path
from kerbflow.sources import geojson
from kerbflow.sources.landing import Landing


def assign_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sighting in the unzoned legacy log to its containing neighbourhood, if any."""
    zone_index = ZoneIndex.of_features(Landing(spark, data_dir).zone_features())
    return zone_index.assign(Lake(spark, data_dir).legacy_log.read())


def reproject_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return boundary vertices in WGS84. Log and skip features with an unsupported CRS."""
    features = Landing(spark, data_dir).zone_features()
    boundaries.log_unsupported_features(features)
    return boundaries.explode_vertices(boundaries.reproject(features))


def zone_geojson_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the neighbourhoods through a GeoJSON file and summarise each one."""
    export_dir = new_scratch_path(spark)
    geojson.write_zones(Landing(spark, data_dir).zone_features(), export_dir)
    return boundaries.summarise_geometries(geojson.read_zones(spark, export_dir))


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station within 500 m of each observed vehicle position."""
    lake = Lake(spark, data_dir)
    return walking.find_nearest_stations(
        lake.vehicle_log.read(), lake.station_loc.read()
    )


def empty_station_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each empty station to the nearest free-floating vehicle."""
    lake = Lake(spark, data_dir)
    return walking.find_empty_station_alternatives(
        lake.station_status.read(), lake.station_loc.read(), lake.vehicle_log.read()
    )


def zone_walk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly share of each neighbourhood within 300 m of an available vehicle."""
    zone_index = ZoneIndex.of_features(Landing(spark, data_dir).zone_features())
    lake = Lake(spark, data_dir).rows()
    return coverage.compute_walk_coverage(
        zone_index, lake.vehicle_log, lake.station_status, lake.station_loc
    )


def station_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all providers' stations into hubs, linking stations at most 100 m apart."""
    return walking.cluster_stations_into_hubs(Lake(spark, data_dir).station_loc.read())


def parking_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas of high vehicle density, regardless of neighbourhood boundaries."""
    return hotspots.find_parking_hotspots(Lake(spark, data_dir).vehicle_log.read())
