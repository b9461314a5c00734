"""Hourly time series shared by the reports and models. `hour` is always an epoch hour.

Unlike the fact table, these count each vehicle and station once per hour, so they are unaffected
by duplicate polls and loads.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, expr, max_by

from kerbflow.functions.clock import nearest_epoch_hour
from kerbflow.functions.values import finite_number
from kerbflow.operators.checkpoints import materialize
from kerbflow.operators.runs import count_distinct_per_hour
from kerbflow.operators.skew import repartition_by_row_count, reduce_by_key
from kerbflow.settings import WET_CONDITIONS

_HAS_VALID_STOCK_SQL = "is_renting AND number_vehicles_available >= 0"


def hourly_supply(vehicle_log: DataFrame, *keys: str) -> DataFrame:
    """Count distinct enabled vehicles as `supply` for each key and `hour` that has a sighting."""
    sightings = vehicle_log.select(
        *keys,
        nearest_epoch_hour("last_updated").alias("hour"),
        expr("if(NOT is_disabled, vehicle_id, NULL) AS enabled"),
    )
    return count_distinct_per_hour(sightings, keys, "enabled").withColumnRenamed(
        "count", "supply"
    )


def zone_supply(vehicle_log: DataFrame) -> DataFrame:
    """Return the zero-filled `supply` for every zone with a `qnr` in every polled hour.

    Hours with no polls are omitted rather than zero-filled. The log is scanned once; later stages
    scale with the number of zones and hours, not fleet size. The result is partitioned by zone.
    """
    counts = materialize(hourly_supply(vehicle_log, "qnr"))
    zone_counts = counts.filter("qnr IS NOT NULL")
    polled_hours = counts.select(collect_set("hour")).scalar()
    zones = zone_counts.select("qnr").distinct().withColumn("hours", polled_hours)
    zero_counts = zones.selectExpr("qnr", "explode(hours) AS hour", "0 AS supply")
    zero_filled = zone_counts.unionByName(zero_counts).repartition("qnr")
    return zero_filled.groupBy("qnr", "hour").agg(F.sum("supply").alias("supply"))


def repartition_by_station_hour(station_status: DataFrame) -> DataFrame:
    """Repartition status reports by station and hour into partitions of bounded size.

    The key is nearly unique per report, so map-side aggregation would only waste memory.
    """
    keys = ("station_id", nearest_epoch_hour("last_updated"))
    return repartition_by_row_count(station_status, station_status.count(), *keys)


def _select_station_reports(station_status: DataFrame) -> DataFrame:
    return station_status.select(
        "station_id",
        nearest_epoch_hour("last_updated").alias("hour"),
        col("is_renting").alias("was_renting"),
        expr(f"if({_HAS_VALID_STOCK_SQL}, number_vehicles_available, NULL) AS stock"),
    )


def _aggregate_station_hours(reports: DataFrame) -> DataFrame:
    return reports.groupBy("station_id", "hour").agg(
        bool_or("was_renting").alias("was_renting"), F.max("stock").alias("stock")
    )


def station_hours(station_status: DataFrame) -> DataFrame:
    """Return `was_renting` and `stock` for each station and `hour` that has a status report.

    `stock` is the maximum non-negative count reported while renting, or null if there is none.
    """
    return _aggregate_station_hours(_select_station_reports(station_status))


def station_series(station_status: DataFrame) -> DataFrame:
    """Return `station_hours` partitioned by station, so per-station work needs no extra shuffle."""
    reports = _select_station_reports(station_status)
    return reduce_by_key(
        reports, station_status.count(), "station_id", _aggregate_station_hours
    )


def station_stock(station_status: DataFrame) -> DataFrame:
    """Return each station's hourly `stock`, omitting hours where it is unknown."""
    return station_hours(station_status.filter(_HAS_VALID_STOCK_SQL)).drop(
        "was_renting"
    )


def hourly_temperature(weather_log: DataFrame) -> DataFrame:
    """Return the last stored valid `temperature` for each hour that has one."""
    parsed = weather_log.withColumn("temperature", finite_number("temperature"))
    return (
        parsed.filter("temperature IS NOT NULL")
        .groupBy(nearest_epoch_hour("time_request").alias("hour"))
        .agg(max_by("temperature", "id").alias("temperature"))
    )


def hourly_wetness(weather_log: DataFrame, weather_info: DataFrame) -> DataFrame:
    """Return whether any observation was `wet` for each hour with a known weather condition."""
    conditions = (
        weather_info.filter("main IS NOT NULL")
        .groupBy("weather_id")
        .agg(bool_or(col("main").isin(*WET_CONDITIONS)).alias("wet"))
    )
    return (
        weather_log.join(conditions, "weather_id")
        .groupBy(nearest_epoch_hour("time_request").alias("hour"))
        .agg(bool_or("wet").alias("wet"))
    )
