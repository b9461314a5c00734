"""Queries that run maintenance jobs from a data directory into scratch tables and read them back."""

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbflow.operators.containment import ZoneIndex
from kerbflow.plans.lake.store import Lake
from kerbflow.plans.upkeep import history, merges, retention, stations
from kerbflow.plans.warehouse import star
from kerbflow.plans.warehouse.store import Warehouse
from kerbflow.session import run_concurrently, new_scratch_path
from kerbflow.settings import LAKE_OFFSET_HOURS
from kerbflow.sources import feeds
from kerbflow.sources.landing import Landing


def _prepare_scratch_run(
    spark: SparkSession, data_dir: str
) -> tuple[Landing, Lake, str]:
    return Landing(spark, data_dir), Lake(spark, data_dir), new_scratch_path(spark)


def station_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest station list and return all stations with their merge actions."""
    return merges.merge_stations(*_prepare_scratch_run(spark, data_dir))


def vehicle_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's last known state after merging the history with the new polls."""
    return merges.merge_vehicle_states(*_prepare_scratch_run(spark, data_dir))


def weather_condition_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each condition code's most frequent description across the lake and new responses."""
    return merges.merge_conditions(*_prepare_scratch_run(spark, data_dir))


def station_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of each station's name, provider and position."""
    return merges.rebuild_station_history(
        Landing(spark, data_dir), new_scratch_path(spark)
    )


def status_asof_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each archived status record to the station listing in effect at that time."""
    landing = Landing(spark, data_dir)
    records = feeds.scan_records(
        landing.station_status(), feeds.STATION_STATUS, LAKE_OFFSET_HOURS
    )
    status = records.select(
        "doc_id", "record_idx", "station_id", "num_bikes_available", "last_updated"
    )
    return stations.join_listings_asof(status, merges.read_station_listings(landing))


def legacy_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate legacy sightings into a copy of the lake and count existing and inserted rows."""
    lake = Lake(spark, data_dir)
    scratch_log = Lake(spark, new_scratch_path(spark)).vehicle_log
    _, zones = run_concurrently(
        spark,
        lambda: scratch_log.append(lake.vehicle_log.read()),
        lambda: ZoneIndex.of_features(Landing(spark, data_dir).zone_features()),
    )
    history.migrate_legacy(lake.legacy_log.read(), zones, scratch_log)
    return history.count_migrated_rows(scratch_log)


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact both poll tables and return daily row counts before and after deduplication."""
    lake = Lake(spark, data_dir)
    compacted_lake = Lake(spark, new_scratch_path(spark))

    def compact_table(name: str) -> DataFrame:
        source = getattr(lake, name)
        target = getattr(compacted_lake, name)
        history.compact(source, target)
        return history.count_compacted_rows(source, target).select(
            lit(name).alias("source"), "*"
        )

    vehicle_counts, status_counts = run_concurrently(
        spark,
        lambda: compact_table("vehicle_log"),
        lambda: compact_table("station_status"),
    )
    return vehicle_counts.unionByName(status_counts)


def lake_retention(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[dt.date] = (
        dt.date(2024, 12, 16),
        dt.date(2024, 12, 23),
        dt.date(2024, 12, 23),
    ),
) -> DataFrame:
    """Apply retention to a copy of the lake and count daily sightings, summaries and rebuilt facts.

    `runs` holds the cutoff date (the first day to retain) for each run of the job.
    """
    source_tables = Lake(spark, data_dir).tables()
    lake = Lake(spark, new_scratch_path(spark))
    copy_tasks = (
        partial(table.append, source_tables[name].read())
        for name, table in lake.tables().items()
    )
    run_concurrently(spark, *copy_tasks)
    for cutoff_date in runs:
        retention.expire_sightings(lake, cutoff_date)
    fact = Warehouse(spark, new_scratch_path(spark)).fact
    fact.replace(star.fact_availability(lake.rows(), lake.summaries()))
    return retention.count_retained_rows(lake, fact.read())


def civil_time_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy log's hourly availability in local time, handling the end of DST."""
    return history.aggregate_by_local_hour(Lake(spark, data_dir).legacy_log.read())
