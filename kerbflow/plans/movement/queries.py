"""Entry points that run the movement analyses on the lake in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.plans.lake.store import Lake
from kerbflow.plans.movement import patterns, trips


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count moves for each origin-destination pair of neighbourhoods."""
    return patterns.zone_flows(Lake(spark, data_dir).vehicle_log.read())


def zone_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the steady-state distribution of vehicles across zones from the observed moves."""
    return patterns.compute_steady_state(Lake(spark, data_dir).vehicle_log.read())


def usage_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often vehicles move between polls, by weather and hour of day."""
    lake = Lake(spark, data_dir)
    return patterns.usage_by_weather(
        lake.vehicle_log.read(), lake.weather_log.read(), lake.weather_info.read()
    )


def idle_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles that were idle for at least a day, with their locations."""
    return patterns.find_long_stays(Lake(spark, data_dir).vehicle_log.read())


def ride_or_relocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each move, absence and id change as customer or operator activity."""
    return trips.detect_vehicle_events(Lake(spark, data_dir).vehicle_log.read())


def zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily arrivals and departures per neighbourhood, split into rides and operator activity."""
    return trips.aggregate_zone_demand(ride_or_relocation(spark, data_dir))
