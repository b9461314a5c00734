"""Audits of the lake and the star schema, neither of which enforces key constraints."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    grouping,
    lit,
    when,
)

from kerbflow.functions.clock import nearest_epoch_hour, hour_start
from kerbflow.functions.values import sum_or_zero
from kerbflow.operators.runs import find_gaps, run_columns
from kerbflow.plans.lake.store import LakeInputs
from kerbflow.plans.reports.series import hourly_supply, station_series

# Dimension name -> (foreign key in the fact table, key in the dimension table).
_DIMENSION_JOIN_KEYS = {
    "provider": ("provider_id", "provider_id"),
    "time": ("nearest_hour", "nearest_hour"),
    "weather": ("weather_id", "weather_id"),
    "location": ("location_id", "qnr"),
}


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def find_poll_gaps(
    vehicle_log: DataFrame, station_status: DataFrame, weather_log: DataFrame
) -> DataFrame:
    """Find runs of consecutive hours with no rows for a provider, a station or the weather."""

    def select_entity_hours(
        df: DataFrame, source: str, entity: Column, time_col: str
    ) -> DataFrame:
        return df.select(
            lit(source).alias("source"),
            entity.alias("entity"),
            nearest_epoch_hour(time_col).alias("hour"),
        )

    polled_hours = _union_by_name(
        select_entity_hours(
            vehicle_log, "vehicle_log", col("provider_id"), "last_updated"
        ),
        select_entity_hours(
            station_status, "station_status", col("station_id"), "last_updated"
        ),
        select_entity_hours(weather_log, "weather_log", lit("city"), "time_request"),
    )
    return find_gaps(polled_hours, ["source", "entity"]).select(
        "source", "entity", *run_columns()
    )


def find_lookup_conflicts(
    providers: DataFrame, station_loc: DataFrame, weather_info: DataFrame
) -> DataFrame:
    """Find lookup keys with multiple versions, comparing the columns the fact table joins use."""

    def find_conflicts(
        df: DataFrame, source: str, key: str, *version_cols: str
    ) -> DataFrame:
        return (
            df.dropna(subset=key)
            .groupBy(key, *version_cols)
            .count()
            .groupBy(lit(source).alias("source"), col(key).alias("lookup_key"))
            .agg(count("*").alias("versions"), F.sum("count").alias("stored_rows"))
            .filter("versions > 1")
        )

    return _union_by_name(
        find_conflicts(providers, "providers", "provider_id", "name", "vehicle_type"),
        find_conflicts(
            station_loc, "station_loc", "station_id", "name", "qnr", "provider_id"
        ),
        find_conflicts(
            weather_info, "weather_info", "weather_id", "description", "main"
        ),
    )


def audit_fact_overcount(fact: DataFrame, lake: LakeInputs) -> DataFrame:
    """Reconcile hourly fact table totals against deduplicated vehicle counts from the lake."""
    fact_totals = fact.groupBy(nearest_epoch_hour("nearest_hour").alias("hour")).agg(
        F.sum("no_of_vehicles").alias("fact_vehicles")
    )
    weather_counts = lake.weather_log.groupBy(
        nearest_epoch_hour("time_request").alias("hour")
    ).agg(count("*").alias("weather_rows"))
    free_floating = hourly_supply(lake.vehicle_log).withColumnRenamed(
        "supply", "free_vehicles"
    )
    known_stations = lake.station_loc.selectExpr(
        "station_id", "true AS is_known"
    ).distinct()
    docked = (
        station_series(lake.station_status)
        .join(known_stations, "station_id", "left")
        .selectExpr("hour", "if(is_known, stock, 0) AS station_vehicles")
    )
    measures = ("weather_rows", "fact_vehicles", "free_vehicles", "station_vehicles")
    totals = (
        _union_by_name(fact_totals, weather_counts, free_floating, docked)
        .groupBy("hour")
        .agg(*(sum_or_zero(name).alias(name) for name in measures))
    )
    return totals.select(
        hour_start("hour").alias("nearest_hour"),
        *measures,
        expr("fact_vehicles - free_vehicles - station_vehicles AS excess"),
    )


def check_referential_integrity(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Count facts per dimension whose foreign key is null or matches zero, one or multiple rows.

    Both sides are aggregated by key rather than joined, so the fact table is scanned once and
    duplicate dimension rows cause no fan-out.
    """
    foreign_keys = [column for column, _ in _DIMENSION_JOIN_KEYS.values()]
    dimension_labels = (
        when(grouping(key) == 0, name)
        for name, key in zip(_DIMENSION_JOIN_KEYS, foreign_keys)
    )
    fact_key_counts = (
        fact.groupingSets([[key] for key in foreign_keys], *foreign_keys)
        .agg(coalesce(*dimension_labels).alias("dimension"), count("*").alias("facts"))
        .withColumn("key", coalesce(*(col(key).cast("string") for key in foreign_keys)))
    )
    dimension_keys = (
        dimensions[name].selectExpr(
            f"'{name}' AS dimension", f"string({key}) AS key", "1 AS rows"
        )
        for name, (_, key) in _DIMENSION_JOIN_KEYS.items()
    )
    placeholder_rows = fact.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(_DIMENSION_JOIN_KEYS))).alias("dimension")
    )
    key_counts = (
        _union_by_name(fact_key_counts, *dimension_keys, placeholder_rows)
        .groupBy("dimension", "key")
        .agg(sum_or_zero("facts").alias("facts"), sum_or_zero("rows").alias("rows"))
    )
    return key_counts.groupBy("dimension").agg(
        expr("sum(if(key IS NULL, facts, 0)) AS null_keys"),
        expr("sum(if(key IS NOT NULL AND rows = 0, facts, 0)) AS orphans"),
        expr("sum(if(key IS NOT NULL AND rows = 1, facts, 0)) AS matched"),
        expr("sum(if(key IS NOT NULL AND rows > 1, facts, 0)) AS ambiguous"),
    )
