"""The star schema: an availability fact at provider, hour and zone grain, and four dimensions.

The lake has no unique constraints, so joins can fan out. A provider with two names, an hour with
two observations or a condition with two descriptions duplicates the affected facts, and an hour
without weather has no facts. `quality.audits` measures the effect.

Both large inputs are pre-aggregated by provider, hour and zone before joining providers or weather.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from kerbflow import schemas
from kerbflow.functions.clock import calendar_parts, nearest_epoch_hour, hour_start
from kerbflow.functions.values import finite_number
from kerbflow.operators.containment import city_zones
from kerbflow.operators.filters import (
    filter_enabled,
    filter_renting,
    filter_vehicle_types,
)
from kerbflow.operators.skew import reduce_by_key
from kerbflow.plans.lake.store import LakeInputs
from kerbflow.settings import LIGHT_VEHICLE_TYPES


def dim_provider(
    providers: DataFrame, vehicle_types: Collection[str] = LIGHT_VEHICLE_TYPES
) -> DataFrame:
    """Build the provider dimension: distinct id, name and type for the given vehicle types."""
    filtered = filter_vehicle_types(providers, vehicle_types)
    return filtered.select(schemas.DIM_PROVIDER.names).distinct()


def dim_location(features: DataFrame) -> DataFrame:
    """Build the location dimension: city zones with district and typed polygon, as published."""
    return city_zones(features).select(schemas.DIM_LOCATION.names)


def join_weather_conditions(
    weather_log: DataFrame, weather_info: DataFrame
) -> DataFrame:
    """Left join observations to each distinct description of their condition, and add `hour`."""
    joined = weather_log.join(weather_info.distinct(), "weather_id", "left")
    return joined.withColumn("hour", nearest_epoch_hour("time_request"))


def dim_weather(weather_log: DataFrame, weather_info: DataFrame) -> DataFrame:
    """Build the weather dimension, keyed by observation, with `nearest_hour` for partitioning."""
    return join_weather_conditions(weather_log, weather_info).select(
        col("id").alias("weather_id"),
        "description",
        "main",
        finite_number("temperature").alias("temperature"),
        finite_number("temp_fees_like").alias("temp_feels_like"),
        hour_start("hour").alias("nearest_hour"),
    )


def dim_time(weather_log: DataFrame, weather_info: DataFrame) -> DataFrame:
    """Build the time dimension: calendar attributes for the hour of each weather dimension row."""
    hours = dim_weather(weather_log, weather_info).select("nearest_hour")
    return hours.withColumns(calendar_parts("nearest_hour"))


def count_free_floating(vehicle_log: DataFrame) -> DataFrame:
    """Count sightings of enabled vehicles per provider, `hour` and zone, across all polls."""
    return (
        filter_enabled(vehicle_log)
        .groupBy(
            "provider_id",
            nearest_epoch_hour("last_updated").alias("hour"),
            col("qnr").alias("location_id"),
        )
        .agg(count("*").alias("no_of_vehicles"))
    )


def sum_station_hours(station_status: DataFrame) -> DataFrame:
    """Sum reports and vehicles per renting station and `hour`, across all polls.

    The output is partitioned by station with bounded task sizes, and a join with any number of
    stations can reuse that partitioning.
    """
    reports = filter_renting(station_status).select(
        "station_id",
        nearest_epoch_hour("last_updated").alias("hour"),
        expr("1L AS reports"),
        col("number_vehicles_available").alias("no_of_vehicles"),
    )

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("reports", "no_of_vehicles"))
        return df.groupBy("station_id", "hour").agg(*sums)

    return reduce_by_key(
        reports, station_status.count(), "station_id", aggregate_hourly
    )


def join_station_providers(station_loc: DataFrame, providers: DataFrame) -> DataFrame:
    """Join each distinct version of a scooter or bike station to each version of its provider."""
    stations = station_loc.selectExpr(
        "station_id", "name AS station_name", "qnr AS location_id", "provider_id"
    )
    provider_dim = dim_provider(providers).withColumnRenamed("name", "provider_name")
    return stations.distinct().join(provider_dim, "provider_id")


def dedup_stations(station_loc: DataFrame) -> DataFrame:
    """Return one row per station, provider and zone, with its distinct name count as `weight`."""
    with_zone = station_loc.filter("qnr IS NOT NULL")
    versions = with_zone.select("station_id", "name", "provider_id", "qnr").distinct()
    return versions.groupBy("station_id", "provider_id", "qnr").agg(
        count("*").alias("weight")
    )


def sum_zone_hours(station_status: DataFrame, stations: DataFrame) -> DataFrame:
    """Sum reports and vehicles per provider, `hour` and zone, weighted by station `weight`.

    Reports are pre-aggregated by station and hour to limit join skew: each station contributes
    at most one row per hour, however often it reports.
    """
    return sum_over_zones(sum_station_hours(station_status), stations)


def sum_over_zones(
    station_hours: DataFrame, stations: DataFrame, *extra_keys: str
) -> DataFrame:
    """Roll up the output of `sum_station_hours` by provider, hour, zone and `extra_keys`."""
    return (
        station_hours.join(stations, "station_id")
        .groupBy("provider_id", "hour", col("qnr").alias("location_id"), *extra_keys)
        .agg(
            expr("sum(reports * weight) AS reports"),
            expr("coalesce(sum(no_of_vehicles * weight), 0) AS no_of_vehicles"),
        )
    )


def add_expired_counts(counts: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add the hourly summaries of expired sightings to the free-floating `counts`."""
    expired = summaries.filter("enabled > 0").select(
        "provider_id", nearest_epoch_hour("nearest_hour"), "qnr", "enabled"
    )
    grouped = counts.union(expired).groupBy("provider_id", "hour", "location_id")
    return grouped.agg(F.sum("no_of_vehicles").alias("no_of_vehicles"))


def fact_availability(
    lake: LakeInputs, summaries: DataFrame | None = None
) -> DataFrame:
    """Union free-floating and docked counts as separate facts, joined to weather by hour.

    Free-floating vehicles with an unknown provider are kept. Stations require a known provider,
    and their vehicles count once per stored provider version. `summaries` supplies the counts
    for expired sightings.
    """
    providers = dim_provider(lake.providers).select("provider_id")
    counts = count_free_floating(lake.vehicle_log)
    if summaries is not None:
        counts = add_expired_counts(counts, summaries)
    free_floating = counts.join(providers, "provider_id", "left")
    docked = (
        sum_zone_hours(lake.station_status, dedup_stations(lake.station_loc))
        .join(
            providers.groupBy("provider_id").agg(count("*").alias("versions")),
            "provider_id",
        )
        .withColumn("no_of_vehicles", expr("no_of_vehicles * versions"))
        .join(providers, "provider_id")
        .select(free_floating.columns)
    )
    observations = join_weather_conditions(lake.weather_log, lake.weather_info).select(
        "hour", hour_start("hour").alias("nearest_hour"), col("id").alias("weather_id")
    )
    return (
        free_floating.unionByName(docked)
        .join(observations, "hour")
        .select(schemas.FACT.names)
    )
