"""Exactly-once ingestion of newly landed documents into the lake.

The jobs reuse the batch loaders and write to the same tables. With `refresh`, each batch uses the
latest reference data and boundaries; otherwise it reuses those read by the first batch.
"""

from pyspark.sql import DataFrame

from kerbflow.plans.lake import jobs, transforms
from kerbflow.plans.lake.jobs import Lookups
from kerbflow.plans.lake.transforms import DEFAULT_RULES, LoadRules
from kerbflow.sources.tables import LoadTable
from kerbflow.streaming.runner import BatchJob


def make_vehicle_ingest_job(
    table: LoadTable,
    lookups: Lookups,
    rules: LoadRules = DEFAULT_RULES,
    refresh: bool = True,
) -> BatchJob:
    """Create a job that appends sightings from vehicle documents to `table`, with their zones."""
    table.create()

    def append_batch(documents: DataFrame, load_id: str) -> None:
        current_lookups = lookups.refreshed() if refresh else lookups
        jobs.load_vehicles(table, current_lookups, rules, documents, load_id)

    return append_batch


def make_station_ingest_job(
    table: LoadTable,
    lookups: Lookups,
    rules: LoadRules = DEFAULT_RULES,
    refresh: bool = True,
) -> BatchJob:
    """Create a job that appends reports from station status documents to `table`."""
    table.create()

    def append_batch(documents: DataFrame, load_id: str) -> None:
        current_lookups = lookups.refreshed() if refresh else lookups
        jobs.load_station_status(table, current_lookups, rules, documents, load_id)

    return append_batch


def make_weather_ingest_job(
    observations: LoadTable, conditions: LoadTable, rules: LoadRules = DEFAULT_RULES
) -> BatchJob:
    """Create a job that appends weather responses to both tables. IDs are stable once written."""
    observations.create()
    conditions.create()

    def append_batch(documents: DataFrame, load_id: str) -> None:
        conditions.append(transforms.extract_primary_conditions(documents), load_id)
        jobs.load_weather(observations, rules, documents, load_id)

    return append_batch
