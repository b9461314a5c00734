"""Track the last known state of every vehicle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from kerbflow import schemas
from kerbflow.functions.clock import interval_since_epoch
from kerbflow.functions.values import nulls_last_key
from kerbflow.operators.checkpoints import materialize, broadcast_if_small
from kerbflow.sources.tables import SnapshotTable

STATE_SCHEMA = schemas.columns(schemas.LEGACY_LOG, first_seen=schemas.TIMESTAMP_NTZ)


class VehicleStateTable:
    """A stored table with each vehicle's latest sighting and first-seen timestamp."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, path, STATE_SCHEMA)

    def merge(self, sightings: DataFrame) -> None:
        """Upsert sightings into the table.

        Existing and incoming rows go through the same `min` aggregation, so the merge is idempotent
        and order-independent, and a late-arriving sighting never overwrites a newer one.
        `sightings` is scanned twice.
        """
        valid_sightings = sightings.filter(
            "vehicle_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL"
        )
        candidates = _get_upsert_candidates(valid_sightings.to(schemas.LEGACY_LOG))
        sort_key = nulls_last_key(
            "age", "lat", "lon", "provider_id", "is_disabled", "is_reserved"
        )
        merged = (
            self.table.read()
            .unionByName(candidates)
            .withColumn("age", -interval_since_epoch("last_updated"))
            .groupBy("vehicle_id")
            .agg(
                F.min(sort_key).alias("latest"),
                F.max("last_updated").alias("last_updated"),
                F.min("first_seen").alias("first_seen"),
            )
        )
        self.table.replace(
            merged.select("vehicle_id", "latest.*", "last_updated", "first_seen")
        )


def _get_upsert_candidates(sightings: DataFrame) -> DataFrame:
    """Return each vehicle's latest sightings, plus a row with `first_seen` and a null position.

    Aggregating whole rows makes Spark sort each partition, whereas aggregating timestamps needs
    only one entry per vehicle. Older sightings that match through a hash collision are discarded
    later by the merge.
    """
    time_bounds = materialize(
        sightings.groupBy("vehicle_id").agg(
            F.max("last_updated").alias("last_updated"),
            F.min("last_updated").alias("first_seen"),
        )
    )
    key_hash = xxhash64("vehicle_id", "last_updated").alias("stamp")
    latest_hashes = broadcast_if_small(time_bounds.select(key_hash))
    latest = (
        sightings.select("*", key_hash)
        .join(latest_hashes, "stamp", "left_semi")
        .drop("stamp")
    )
    return latest.unionByName(time_bounds, allowMissingColumns=True)
