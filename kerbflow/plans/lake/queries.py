"""Queries that load feeds from a data directory into a scratch lake and return the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbflow.plans.lake.jobs import LakeLoader
from kerbflow.plans.lake.store import Lake
from kerbflow.session import new_scratch_path
from kerbflow.sources.landing import Landing


def _create_scratch_loader(spark: SparkSession, data_dir: str) -> LakeLoader:
    return LakeLoader(Landing(spark, data_dir), Lake(spark, new_scratch_path(spark)))


def lake_free_floating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load scooter fleet sightings, enriched with their neighbourhoods."""
    loader = _create_scratch_loader(spark, data_dir)
    loader.vehicles()
    return loader.lake.vehicle_log.read()


def lake_free_floating_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load scooter fleet sightings in the legacy format: no neighbourhoods, summer time offset."""
    loader = _create_scratch_loader(spark, data_dir)
    loader.unzoned_vehicles()
    return loader.lake.legacy_log.read()


def lake_ebikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sightings of free-floating e-bikes in the city from all providers."""
    loader = _create_scratch_loader(spark, data_dir)
    loader.ebikes()
    return loader.lake.ebike_log.read()


def lake_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the status of the city's bike stations from each poll."""
    loader = _create_scratch_loader(spark, data_dir)
    loader.station_status()
    return loader.lake.station_status.read()


def lake_station_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load scooter and bike station locations, enriched with their neighbourhoods."""
    loader = _create_scratch_loader(spark, data_dir)
    loader.stations()
    return loader.lake.station_loc.read()


def lake_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records from all provider snapshots."""
    loader = _create_scratch_loader(spark, data_dir)
    loader.providers()
    return loader.lake.providers.read()


def lake_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new weather observations to the existing history and return them with their ids."""
    loader = _create_scratch_loader(spark, data_dir)
    table = loader.lake.weather_log
    table.append(Lake(spark, data_dir).weather_log.read())
    load_id = loader.weather()
    return table.read_loads().filter(col("load_id") == load_id).drop("load_id")


def lake_weather_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first condition of each weather response."""
    loader = _create_scratch_loader(spark, data_dir)
    loader.weather_conditions()
    return loader.lake.weather_info.read()
