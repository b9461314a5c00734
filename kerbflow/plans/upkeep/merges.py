"""Jobs that update a maintained table and return its rows.

The first run bootstraps the table from the lake. Every run then merges the landed API responses.
"""

from pyspark.sql import DataFrame

from kerbflow import schemas
from kerbflow.operators.checkpoints import materialize
from kerbflow.plans.lake.jobs import Lookups
from kerbflow.plans.lake.store import Lake
from kerbflow.plans.lake.transforms import build_station_locations
from kerbflow.plans.upkeep import stations
from kerbflow.plans.upkeep.conditions import ConditionCatalog
from kerbflow.plans.upkeep.vehicles import VehicleStateTable
from kerbflow.settings import LAKE_OFFSET_HOURS
from kerbflow.sources import feeds
from kerbflow.sources.landing import Landing
from kerbflow.sources.tables import SnapshotTable


def read_station_listings(landing: Landing) -> DataFrame:
    """Read the records of all station lists, with timestamps at the lake's UTC offset."""
    documents = landing.station_information()
    return feeds.scan_records(documents, feeds.STATION_INFORMATION, LAKE_OFFSET_HOURS)


def merge_stations(landing: Landing, lake: Lake, path: str) -> DataFrame:
    """Upsert the latest station list into the station registry."""
    registry = stations.StationRegistry(lake.spark, path)
    if not registry.table.is_written():
        registry.merge(lake.station_loc.read())
    latest_records = feeds.get_latest_poll_records(
        landing.station_information(), feeds.STATION_INFORMATION
    )
    registry.merge(
        build_station_locations(latest_records, *Lookups(landing).providers_and_zones())
    )
    return registry.table.read()


def merge_vehicle_states(landing: Landing, lake: Lake, path: str) -> DataFrame:
    """Upsert the landed vehicle polls into the vehicle state table."""
    states = VehicleStateTable(lake.spark, path)
    if not states.table.is_written():
        states.merge(lake.vehicle_log.read())
    sightings = feeds.scan_sightings(landing.vehicles(), LAKE_OFFSET_HOURS)
    states.merge(materialize(sightings.select(schemas.LEGACY_LOG.names)))
    return states.table.read()


def merge_conditions(landing: Landing, lake: Lake, path: str) -> DataFrame:
    """Merge the landed weather responses into the condition catalog."""
    catalog = ConditionCatalog(lake.spark, path)
    if not catalog.table.is_written():
        catalog.rebuild(lake.weather_info.read())
    catalog.merge(landing.weather())
    return catalog.table.read()


def rebuild_station_history(landing: Landing, path: str) -> DataFrame:
    """Rebuild station history from all lists, since a late-arriving list can change any period."""
    table = SnapshotTable(landing.spark, path, stations.HISTORY_SCHEMA)
    table.replace(stations.build_change_history(read_station_listings(landing)))
    return table.read()
