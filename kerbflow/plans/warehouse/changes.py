"""Detect which warehouse date partitions are stale after a load into the lake.

Polls and observations affect only their own dates. Lookup tables are joined to all dates, but
nearly all their rows are duplicates, and a version already in the lake invalidates nothing.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, collect_set, count

from kerbflow import schemas
from kerbflow.functions.clock import service_date
from kerbflow.operators.checkpoints import materialize_with_metrics, broadcast_if_small
from kerbflow.plans.lake.store import Lake
from kerbflow.plans.warehouse.star import dim_provider
from kerbflow.sources.tables import LoadTable


def find_affected_days(lake: Lake, load_id: str) -> set[dt.date]:
    """Return the days whose fact or dimension rows a load may have changed.

    Retrying the load yields the same days.
    """
    days = lake.vehicle_log.days_of(load_id) | lake.station_status.days_of(load_id)
    if lake.weather_log.has_load(load_id) or lake.weather_info.has_load(load_id):
        days |= _find_weather_days(lake, load_id)
    if lake.providers.has_load(load_id) or lake.station_loc.has_load(load_id):
        changed_providers = dim_provider(
            _find_values_unique_to_load(
                lake.providers, load_id, *schemas.DIM_PROVIDER.names
            )
        )
        changed_stations = _find_values_unique_to_load(
            lake.station_loc, load_id, "station_id", "name", "provider_id", "qnr"
        )
        provider_stations = lake.station_loc.read().join(
            changed_providers, "provider_id", "left_semi"
        )
        affected_stations = changed_stations.unionByName(
            provider_stations.select(changed_stations.columns)
        )
        days |= _find_days_with_keys(
            lake.vehicle_log, changed_providers.select("provider_id"), but=days
        )
        days |= _find_days_with_keys(
            lake.station_status, affected_stations.select("station_id"), but=days
        )
    return days


def _find_values_unique_to_load(
    table: LoadTable, load_id: str, *cols: str
) -> DataFrame:
    """Return the distinct combinations of `cols` that appear only in the given load."""
    is_unique_to_load = bool_and(col("load_id") == load_id).alias("is_own")
    return (
        table.read_loads()
        .groupBy(*cols)
        .agg(is_unique_to_load)
        .filter("is_own")
        .drop("is_own")
    )


def _find_weather_days(lake: Lake, load_id: str) -> set[dt.date]:
    new_descriptions = _find_values_unique_to_load(
        lake.weather_info, load_id, *schemas.WEATHER_INFO.names
    )
    matched_observations = lake.weather_log.read().join(
        new_descriptions, "weather_id", "left_semi"
    )
    observations = matched_observations.unionByName(lake.weather_log.read_load(load_id))
    return set(
        observations.select(collect_set(service_date("time_request"))).first()[0]
    )


def _find_days_with_keys(
    polls: LoadTable, keys: DataFrame, but: set[dt.date]
) -> set[dt.date]:
    """Return the days on which `polls` contains any of `keys`, excluding the days in `but`.

    The table is not scanned if `keys` is empty.
    """
    if not (candidate_days := polls.days() - but):
        return set()
    keys, metrics = materialize_with_metrics(keys.distinct(), count=count("*"))
    if not metrics["count"]:
        return set()
    daily_keys = polls.read(candidate_days).select(
        *keys.columns, service_date(polls.dated_by).alias("day")
    )
    matched = daily_keys.distinct().join(
        broadcast_if_small(keys), keys.columns, "left_semi"
    )
    return set(matched.select(collect_set("day")).first()[0])
