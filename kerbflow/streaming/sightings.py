"""Deduplicate vehicle sightings across micro-batches, no matter how late duplicates arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr

from kerbflow.functions.clock import TimeZoneSpec, nearest_epoch_hour, service_date
from kerbflow.operators.checkpoints import materialize_with_metrics
from kerbflow.schemas import LEGACY_LOG
from kerbflow.settings import LAKE_OFFSET_HOURS
from kerbflow.sources.feeds import scan_sightings
from kerbflow.sources.tables import LoadTable


class UniqueSightings:
    """Batch job that appends sightings that have a vehicle ID and are not already in `table`.

    Duplicates share a poll time, so only the hours present in the batch need to be checked.
    """

    def __init__(
        self, spark: SparkSession, path: str, offset: TimeZoneSpec = LAKE_OFFSET_HOURS
    ):
        self.offset = offset
        self.table = LoadTable(spark, path, LEGACY_LOG, dated_by="last_updated")
        self.table.create()

    def __call__(self, documents: DataFrame, load_id: str) -> None:
        sightings_df = scan_sightings(documents, self.offset).filter(
            "vehicle_id IS NOT NULL"
        )
        incoming_df, metrics = materialize_with_metrics(
            sightings_df.select(LEGACY_LOG.names).distinct(),
            days=collect_set(service_date("last_updated")),
            hours=collect_set(nearest_epoch_hour("last_updated")),
        )
        in_batch_hours = nearest_epoch_hour("last_updated").isin(metrics["hours"])
        other_loads_df = self.table.read_loads(metrics["days"]).filter(
            col("load_id") != load_id
        )
        existing_df = other_loads_df.filter(in_batch_hours)
        join_condition = " AND ".join(
            f"arrived.{name} <=> stored.{name}" for name in LEGACY_LOG.names
        )
        new_df = incoming_df.alias("arrived").join(
            existing_df.alias("stored"), expr(join_condition), "left_anti"
        )
        self.table.append(new_df, load_id)
