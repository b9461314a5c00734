"""Scan and map layer queries over a data directory. Feed timestamps are in UTC."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.plans.explore import layers
from kerbflow.plans.lake.jobs import Lookups
from kerbflow.plans.lake.store import Lake
from kerbflow.plans.lake.transforms import join_feed_providers, join_status_stations
from kerbflow.session import new_scratch_path
from kerbflow.sources import feeds, weather
from kerbflow.sources.landing import (
    Landing,
    read_response_archive,
    write_response_archive,
)


def _scan(documents: DataFrame, feed: feeds.Feed, strict: bool = False) -> DataFrame:
    """Return all records from valid responses. Timestamps outside years 1 to 9999 become null."""
    return feeds.scan_records(documents, feed, strict=strict, any_time=True).drop(
        "fetched_at"
    )


def scan_vehicles(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return all polled vehicle records, read from a directory of archived responses.

    With `strict`, an invalid response fails the scan instead of being skipped.
    """
    archive_dir = new_scratch_path(spark)
    write_response_archive(Landing(spark, data_dir).vehicles(), archive_dir)
    return _scan(read_response_archive(spark, archive_dir), feeds.VEHICLES, strict)


def scan_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all polled station status records."""
    return _scan(Landing(spark, data_dir).station_status(), feeds.STATION_STATUS)


def scan_station_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from all station snapshots, including name and position."""
    return _scan(
        Landing(spark, data_dir).station_information(), feeds.STATION_INFORMATION
    )


def scan_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from all provider snapshots, including the snapshot timestamp."""
    return _scan(Landing(spark, data_dir).providers(), feeds.PROVIDERS)


def scan_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every condition from all weather responses, including pressure and humidity."""
    return weather.scan_conditions(Landing(spark, data_dir).weather())


def map_layer_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return map points for the city's scooter and bike stations that reported in each poll."""
    landing = Landing(spark, data_dir)
    providers_df, station_lookup = Lookups(landing).providers_and_stations()
    status_df = feeds.scan_records(landing.station_status(), feeds.STATION_STATUS)
    return layers.build_map_points(
        join_status_stations(status_df, providers_df, station_lookup)
    )


def map_layer_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return map points for the free-floating scooters and bikes in the city in each poll."""
    landing = Landing(spark, data_dir)
    records_df = feeds.scan_records(landing.vehicles(), feeds.VEHICLES)
    return layers.build_map_points(
        join_feed_providers(records_df, Lookups(landing).providers)
    )


def preview_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest rows of the vehicle log."""
    vehicle_log_df = Lake(spark, data_dir).vehicle_log.read()
    return layers.preview(vehicle_log_df, first_by=["last_updated", "provider_id"])


def vehicle_heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all sightings of enabled vehicles into map tiles at three zoom levels."""
    return layers.build_heat_grid(Lake(spark, data_dir).vehicle_log.read())


def map_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 50 sightings per provider and day, few enough for an interactive map."""
    return layers.stratified_sample(Lake(spark, data_dir).vehicle_log.read())
