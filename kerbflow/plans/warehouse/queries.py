"""Queries that run warehouse jobs on a data directory, using a scratch warehouse for output."""

import datetime as dt
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kerbflow.functions.clock import hour_start
from kerbflow.operators.checkpoints import materialize
from kerbflow.plans.lake.jobs import LakeLoader
from kerbflow.plans.lake.store import Lake, LakeInputs
from kerbflow.plans.lake.transforms import LoadRules
from kerbflow.plans.warehouse import jobs, star
from kerbflow.plans.warehouse.store import Warehouse
from kerbflow.session import run_concurrently, new_scratch_path
from kerbflow.sources.landing import Landing
from kerbflow.sources.namespace import Namespace
from kerbflow.sources.table_types import SchemaClash
from kerbflow.sources.tables import new_load_id


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark))


def fact_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return availability per provider, hour and neighbourhood for all days, with weather keys."""
    fact = _create_scratch_warehouse(spark).fact
    fact.replace(star.fact_availability(Lake(spark, data_dir).rows()))
    return fact.read()


def _with_nearest_hour(hourly: DataFrame) -> DataFrame:
    return hourly.withColumn("hour", hour_start("hour")).withColumnRenamed(
        "hour", "nearest_hour"
    )


def count_free_floating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly free-floating vehicle counts before the provider and weather joins."""
    return _with_nearest_hour(
        star.count_free_floating(Lake(spark, data_dir).vehicle_log.read())
    )


def sum_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly vehicle totals per station, for drilling down from zone-level facts."""
    return _with_nearest_hour(
        star.sum_station_hours(Lake(spark, data_dir).station_status.read())
    )


def join_station_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scooter and bike stations with their neighbourhoods and providers."""
    lake = Lake(spark, data_dir)
    return star.join_station_providers(lake.station_loc.read(), lake.providers.read())


def dim_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every weather observation with its description and numeric temperatures."""
    lake = Lake(spark, data_dir)
    table = _create_scratch_warehouse(spark).weather
    table.replace(star.dim_weather(lake.weather_log.read(), lake.weather_info.read()))
    return table.read()


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar attributes of every hour that has weather data."""
    lake = Lake(spark, data_dir)
    table = _create_scratch_warehouse(spark).time
    table.replace(star.dim_time(lake.weather_log.read(), lake.weather_info.read()))
    return table.read()


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city's neighbourhoods with their districts and polygons."""
    warehouse = _create_scratch_warehouse(spark)
    jobs.load_locations(Landing(spark, data_dir).zone_features(), warehouse)
    return warehouse.location.read()


def dim_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated scooter and bike providers."""
    warehouse = _create_scratch_warehouse(spark)
    jobs.load_providers(Lake(spark, data_dir), warehouse)
    return warehouse.provider.read()


def warehouse_daily_load(
    spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2024, 12, 31)
) -> DataFrame:
    """Run the nightly job twice for the same date and return the resulting facts."""
    lake = Lake(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    jobs.load_previous_day(lake, warehouse, run_date)
    jobs.load_previous_day(lake, warehouse, run_date)
    return warehouse.fact.read()


def warehouse_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts after resuming a backfill that left one day partially written."""
    lake = Lake(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    days = jobs.list_observed_days(lake)
    if days:
        failed_day = days[len(days) // 2]
        jobs.catch_up(lake, warehouse, before=failed_day)
        # Simulate a failure after writing this day's facts but before writing its dimensions.
        warehouse.fact.replace(
            star.fact_availability(lake.rows([failed_day])), [failed_day]
        )
    jobs.catch_up(lake, warehouse)
    return jobs.daily_row_counts(warehouse)


def feeds_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed feeds into an empty lake, build the warehouse and return its facts."""
    loader = LakeLoader(Landing(spark, data_dir), Lake(spark, new_scratch_path(spark)))
    warehouse = _create_scratch_warehouse(spark)
    jobs.build_from_feeds(loader, warehouse)
    return warehouse.fact.read()


def late_poll_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly fact totals before and after loading late-arriving polls."""
    lake = Lake(spark, new_scratch_path(spark))
    warehouse = _create_scratch_warehouse(spark)
    loader = LakeLoader(Landing(spark, data_dir), lake, LoadRules(arrival="punctual"))
    jobs.build_from_feeds(loader, warehouse)
    before = materialize(jobs.hourly_totals(warehouse.fact.read()))
    jobs.load_late_polls(loader, warehouse, "late-polls")
    return jobs.compare_totals(before, jobs.hourly_totals(warehouse.fact.read()))


def typed_table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each lake and warehouse column: its type when empty and completeness once loaded.

    Both layers are registered in the catalog while empty, then loaded by name. A load with a
    boolean column cast to string is also attempted and must be rejected.
    """
    source = Lake(spark, data_dir).tables()
    root = new_scratch_path(spark)
    run_id = new_load_id()
    lake = Lake(spark, f"{root}/lake")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    layers = {"lake": lake, "warehouse": warehouse}
    namespaces = {
        layer: Namespace(spark, f"{root}/{layer}", f"{layer}_{run_id}")
        for layer in layers
    }

    def register_empty_tables(layer: str) -> DataFrame:
        layers[layer].create()
        namespaces[layer].publish()
        return namespaces[layer].column_types(layers[layer].tables())

    def profile_columns(layer: str, types: DataFrame) -> DataFrame:
        completeness = namespaces[layer].column_fill(layers[layer].tables())
        profile = types.join(completeness, ["table_name", "column_name"])
        return profile.select(lit(layer).alias("layer"), "*")

    types = run_concurrently(
        spark, *(partial(register_empty_tables, layer) for layer in layers)
    )
    load = partial(namespaces["lake"].load, load_id="history")
    run_concurrently(
        spark, *(partial(load, name, table.read()) for name, table in source.items())
    )
    run_concurrently(
        spark,
        lambda: jobs.overwrite_days(
            LakeInputs(*map(namespaces["lake"].read, source)), warehouse
        ),
        lambda: jobs.load_providers(lake, warehouse),
        lambda: jobs.load_locations(
            Landing(spark, data_dir).zone_features(), warehouse
        ),
    )
    namespaces["warehouse"].publish()

    as_string = col("is_renting").cast("string")
    try:
        load(
            "station_status",
            source["station_status"].read().withColumn("is_renting", as_string),
        )
    except SchemaClash:
        lake_profile, warehouse_profile = map(profile_columns, layers, types)
        return lake_profile.union(warehouse_profile)
    raise RuntimeError("The lake took a load whose types clash with its table.")
