"""Warehouse load jobs. Every job overwrites its output, so reruns are idempotent."""

import datetime as dt
import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr

from kerbflow.functions.clock import service_date
from kerbflow.plans.lake.jobs import LakeLoader
from kerbflow.plans.lake.store import Lake, LakeInputs
from kerbflow.plans.warehouse import star
from kerbflow.plans.warehouse.changes import find_affected_days
from kerbflow.plans.warehouse.store import Warehouse
from kerbflow.session import run_concurrently
from kerbflow.sources.tables import Days

log = logging.getLogger(__name__)


def previous_day(run_date: dt.date) -> dt.date:
    """Return the service date loaded by a run on `run_date`."""
    return run_date - dt.timedelta(days=1)


def overwrite_days(
    rows: LakeInputs,
    warehouse: Warehouse,
    days: Days = None,
    summaries: DataFrame | None = None,
) -> None:
    """Overwrite `days` in the fact table and in the weather and time dimensions it references."""
    weather_inputs = (rows.weather_log, rows.weather_info)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.fact.replace(star.fact_availability(rows, summaries), days),
        lambda: warehouse.weather.replace(star.dim_weather(*weather_inputs), days),
        lambda: warehouse.time.replace(star.dim_time(*weather_inputs), days),
    )


def _reload_days(lake: Lake, warehouse: Warehouse, days: Days) -> None:
    summaries = lake.summaries(days) if lake.vehicle_hours.days() else None
    overwrite_days(lake.rows(days), warehouse, days, summaries)


def load_days(lake: Lake, warehouse: Warehouse, days: Days = None) -> None:
    """Overwrite `days` in the fact, weather and time tables, then mark them as loaded.

    If `days` is None, run a full refresh and mark no days, as the last one may be incomplete.
    """
    _reload_days(lake, warehouse, days)
    if days:
        warehouse.mark_loaded(days)
        log.info("Loaded %d day(s) from %s to %s", len(days), min(days), max(days))


def load_previous_day(lake: Lake, warehouse: Warehouse, run_date: dt.date) -> None:
    """Run the nightly load, reading only the previous day's lake partitions."""
    load_days(lake, warehouse, [previous_day(run_date)])


def load_providers(lake: Lake, warehouse: Warehouse) -> None:
    """Overwrite the provider dimension."""
    warehouse.provider.replace(star.dim_provider(lake.providers.read()))


def load_locations(features: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the location dimension."""
    warehouse.location.replace(star.dim_location(features))


def apply_load(lake: Lake, warehouse: Warehouse, load_id: str) -> set[dt.date]:
    """Apply one lake load to the warehouse incrementally and return the overwritten days."""
    if lake.providers.has_load(load_id):
        load_providers(lake, warehouse)
    if days := find_affected_days(lake, load_id):
        _reload_days(lake, warehouse, days)
    return days


def list_observed_days(lake: Lake) -> list[dt.date]:
    """Return the sorted service dates that have weather data. Other days cannot have facts."""
    dates = collect_set(service_date("time_request"))
    return sorted(lake.weather_log.read().select(dates).first()[0])


def catch_up(
    lake: Lake,
    warehouse: Warehouse,
    before: dt.date = dt.date.max,
    days_per_batch: int = 31,
) -> list[dt.date]:
    """Backfill and return the days earlier than `before` that are not marked as loaded.

    A day partially written by an interrupted run is unmarked, so it is overwritten. Days are
    loaded in batches, and an interruption loses at most the current batch.
    """
    warehouse.create()
    loaded = warehouse.loaded_days()
    missing = [
        day for day in list_observed_days(lake) if day < before and day not in loaded
    ]
    for start in range(0, len(missing), days_per_batch):
        load_days(lake, warehouse, missing[start : start + days_per_batch])
    return missing


def build_from_feeds(
    loader: LakeLoader, warehouse: Warehouse, load_id: str | None = None
) -> None:
    """Load every feed into the lake, rebuild the star schema and register its temp views."""
    loader.everything(load_id)
    run_concurrently(
        warehouse.spark,
        lambda: load_days(loader.lake, warehouse),
        lambda: load_providers(loader.lake, warehouse),
        lambda: load_locations(loader.landing.zone_features(), warehouse),
    )
    warehouse.register_views()


def load_late_polls(
    loader: LakeLoader, warehouse: Warehouse, load_id: str
) -> set[dt.date]:
    """Append late-arriving polls to the lake, then reload and return the affected days.

    The lake must have been loaded with on-time polls only. Rerunning with the same `load_id`
    overwrites that load's rows instead of duplicating them.
    """
    lake = loader.lake
    late_rules = replace(loader.rules, arrival="late")
    LakeLoader(loader.landing, lake, late_rules, loader.lookups).polls(load_id)
    days = lake.vehicle_log.days_of(load_id) | lake.station_status.days_of(load_id)
    _reload_days(lake, warehouse, days)
    return days


def daily_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the fact, weather and time row counts and the vehicle total per service date."""
    facts = warehouse.fact.read_dated().selectExpr(
        "service_date", "'fact' AS t", "no_of_vehicles"
    )
    weather = warehouse.weather.read_dated().selectExpr(
        "service_date", "'weather'", "0"
    )
    times = warehouse.time.read_dated().selectExpr("service_date", "'time'", "0")
    return (
        facts.union(weather)
        .union(times)
        .groupBy("service_date")
        .agg(
            expr("count_if(t = 'fact') AS fact_rows"),
            expr("sum(no_of_vehicles) AS vehicles"),
            expr("count_if(t = 'weather') AS weather_rows"),
            expr("count_if(t = 'time') AS time_rows"),
        )
    )


def hourly_totals(fact_df: DataFrame) -> DataFrame:
    """Return the fact row count (`rows`) and vehicle total (`vehicles`) per hour."""
    return fact_df.groupBy("nearest_hour").agg(
        count("*").alias("rows"), F.sum("no_of_vehicles").alias("vehicles")
    )


def compare_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join the hourly totals from before and after a reload. Missing prior totals default to 0."""
    joined = after.alias("after").join(before.alias("before"), "nearest_hour", "left")
    return joined.selectExpr(
        "nearest_hour",
        "coalesce(before.rows, 0) AS rows_before",
        "after.rows AS rows_after",
        "coalesce(before.vehicles, 0) AS vehicles_before",
        "after.vehicles AS vehicles_after",
    )
