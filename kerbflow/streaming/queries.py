"""Queries that replay a data directory through each streaming job in batches and read the result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbflow import schemas
from kerbflow.plans.lake.jobs import Lookups
from kerbflow.plans.lake.store import Lake
from kerbflow.session import new_scratch_path
from kerbflow.sources.landing import Landing
from kerbflow.sources.tables import LoadTable
from kerbflow.streaming import availability, ingest
from kerbflow.streaming.alerts import EmptyStationAlerts
from kerbflow.streaming.closed_hours import ClosedHours
from kerbflow.streaming.live_lake import LiveLake
from kerbflow.streaming.replay import Replay, replay
from kerbflow.streaming.runner import start
from kerbflow.streaming.sightings import UniqueSightings


def _read_sightings(lake: Lake) -> DataFrame:
    return lake.vehicle_log.read().select(
        "provider_id", "qnr", "is_disabled", "last_updated"
    )


def _read_stock_reports(lake: Lake) -> DataFrame:
    return lake.station_status.read().drop("is_installed", "is_returning")


def stream_vehicle_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the vehicle feed into the lake and return the vehicle table."""
    landing = Landing(spark, data_dir)
    table = Lake(spark, new_scratch_path(spark)).vehicle_log
    replay(
        ingest.make_vehicle_ingest_job(table, Lookups(landing), refresh=False),
        landing.vehicles(),
    )
    return table.read()


def stream_station_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the status feed into the lake and return the station status table."""
    landing = Landing(spark, data_dir)
    table = Lake(spark, new_scratch_path(spark)).station_status
    replay(
        ingest.make_station_ingest_job(table, Lookups(landing), refresh=False),
        landing.station_status(),
    )
    return table.read()


def stream_live_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream polls and reference data, and return both poll tables' rows with snapshot times."""
    landing = Landing(spark, data_dir)
    job = LiveLake(spark, new_scratch_path(spark), Lookups(landing).zones)
    tables = (landing.vehicles(), landing.stations(), landing.providers())
    sources = Replay(*tables, in_order_of="fetched_at")
    sources.run(partial(start, job.combine(*sources.streams), job))
    vehicles = job.vehicle_log.read().selectExpr(
        "*", "'vehicles' AS source", "vehicle_id AS entity_id"
    )
    stations = job.station_status.read().selectExpr(
        "*", "'stations' AS source", "station_id AS entity_id"
    )
    return vehicles.unionByName(stations, allowMissingColumns=True).select(
        "source",
        "entity_id",
        "last_updated",
        "qnr",
        "number_vehicles_available",
        "providers_at",
        "stations_at",
    )


def stream_weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the weather feed and return the observations with their IDs and source `doc_id`."""
    lake = Lake(spark, new_scratch_path(spark))
    lineage_schema = schemas.columns(
        schemas.columns(doc_id=schemas.LONG), schemas.WEATHER_LOG
    )
    observations = LoadTable(spark, lake.weather_log.path, lineage_schema)
    job = ingest.make_weather_ingest_job(observations, lake.weather_info)
    replay(job, Landing(spark, data_dir).weather())
    return observations.read()


def stream_unique_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated sightings from the vehicle feed."""
    job = UniqueSightings(spark, new_scratch_path(spark))
    replay(job, Landing(spark, data_dir).vehicles())
    return job.table.read()


def stream_hourly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of free-floating vehicles per provider, hour and neighbourhood."""
    counts = availability.RunningCounts(spark, new_scratch_path(spark))
    source = Replay(_read_sightings(Lake(spark, data_dir)))
    source.run(partial(counts.start, source.streams[0]))
    return counts.read()


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly vehicle counts by `state`: published (after 72 later hours), late or open."""
    job = ClosedHours(spark, new_scratch_path(spark))
    replay(job, _read_sightings(Lake(spark, data_dir)))
    return job.all_counts()


def stream_station_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running vehicle totals at renting stations per provider, hour and neighbourhood."""
    lake = Lake(spark, data_dir)
    job = availability.StationAvailability(
        spark, new_scratch_path(spark), lake.station_loc.read(), lake.providers.read()
    )
    replay(job, _read_stock_reports(lake))
    return job.table.read()


def stream_daily_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running hourly counts, split by whether the poll landed before its nightly load."""
    job = availability.DailyCutoff(spark, new_scratch_path(spark))
    replay(job, Landing(spark, data_dir).vehicles())
    return job.table.read()


def stream_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the vehicle and weather streams and return running vehicle counts per observation."""
    lake = Lake(spark, data_dir)
    job = availability.WeatherJoin(spark, new_scratch_path(spark))
    sources = Replay(
        _read_sightings(lake), lake.weather_log.read().select("id", "time_request")
    )
    sources.run(partial(start, job.combine(*sources.streams), job))
    return job.table.read()


def stream_empty_station_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of three or more hours in which a renting station had no vehicles."""
    job = EmptyStationAlerts(spark, new_scratch_path(spark))
    replay(job, _read_stock_reports(Lake(spark, data_dir)))
    return job.table.read()
