"""Historical data maintenance: legacy log migration and deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from kerbflow.functions import clock
from kerbflow.operators.containment import ZoneIndex
from kerbflow.operators.filters import drop_unzoned, filter_enabled
from kerbflow.operators.skew import repartition_by_row_count
from kerbflow.settings import LAKE_OFFSET_HOURS, LEGACY_OFFSET_HOURS
from kerbflow.sources.tables import Days, LoadTable, new_load_id

_MIGRATION_LOAD_PREFIX = "migrated-"


def migrate_legacy(
    legacy_log: DataFrame, zones: ZoneIndex, vehicle_log: LoadTable
) -> None:
    """Append legacy sightings to the lake, shifting them to its UTC offset and assigning zones.

    Sightings whose vehicle and hour already exist in the lake are skipped, so the migration is
    idempotent. Only date partitions covered by the legacy rows are read, and none are rewritten.
    """
    lake_timestamp = clock.add_hours(
        "last_updated", LAKE_OFFSET_HOURS - LEGACY_OFFSET_HOURS
    )
    sightings = legacy_log.filter("vehicle_id IS NOT NULL").withColumn(
        "last_updated", lake_timestamp
    )
    daily_counts = dict(
        sightings.groupBy(clock.service_date("last_updated")).count().collect()
    )
    hour = clock.nearest_epoch_hour("last_updated").alias("hour")
    join_keys = ["vehicle_id", "hour"]
    existing = vehicle_log.read(list(daily_counts)).select("vehicle_id", hour).dropna()
    row_count = sum(daily_counts.values()) + existing.count()

    def deduplicate(df: DataFrame) -> DataFrame:
        return repartition_by_row_count(df, row_count, *join_keys).distinct()

    missing = deduplicate(sightings.select("*", hour)).join(
        deduplicate(existing), join_keys, "left_anti"
    )
    zoned = drop_unzoned(zones.assign(missing))
    vehicle_log.append(zoned, _MIGRATION_LOAD_PREFIX + new_load_id(), rebalance=True)


def count_migrated_rows(vehicle_log: LoadTable) -> DataFrame:
    """Count existing and migrated rows per day, provider and zone name."""
    is_migrated = coalesce(
        col("load_id").startswith(_MIGRATION_LOAD_PREFIX), lit(False)
    )
    return (
        vehicle_log.read_loads()
        .groupBy(
            clock.service_date("last_updated").alias("service_date"),
            "provider_id",
            "qname",
        )
        .agg(
            count_if(~is_migrated).alias("kept_rows"),
            count_if(is_migrated).alias("inserted_rows"),
        )
    )


def compact(source: LoadTable, target: LoadTable, days: Days = None) -> None:
    """Deduplicate `days` of `source` and write them to `target` as a few files per day.

    `source` is not modified, and only those date partitions are overwritten in `target`.
    """
    if source.is_same_as(target):
        raise ValueError("Compaction needs a target other than its source.")
    deduplicated = source.read(days).distinct()
    target.append(deduplicated, "compacted", rebalance=True, days=days)


def count_compacted_rows(source: LoadTable, target: LoadTable) -> DataFrame:
    """Return daily row counts before and after compaction, and the number of polls written."""
    day = clock.service_date(source.dated_by).alias("service_date")
    before = source.read().groupBy(day).agg(count("*").alias("rows_before"))
    after = (
        target.read()
        .groupBy(day)
        .agg(
            count("*").alias("rows_after"),
            count_distinct(source.dated_by).alias("polls"),
        )
    )
    return before.join(after, "service_date")


def aggregate_by_local_hour(
    legacy_log: DataFrame, time_zone: str = "Europe/Zurich"
) -> DataFrame:
    """Count legacy sightings of enabled vehicles per provider and hour, in UTC and local time.

    Rows are grouped by UTC hour, so the two hours that share a local time when daylight saving
    time ends stay separate.
    """
    utc_hour = (clock.nearest_epoch_hour("last_updated") - LEGACY_OFFSET_HOURS).alias(
        "hour"
    )
    counts = filter_enabled(legacy_log).groupBy("provider_id", utc_hour).count()
    local_time = clock.to_local_time(clock.hour_start("hour"), time_zone)
    return counts.select(
        "provider_id",
        clock.hour_start("hour").alias("utc_hour"),
        local_time.alias("civil_hour"),
        (clock.nearest_epoch_hour(local_time) - col("hour"))
        .cast("int")
        .alias("offset_hours"),
        col("count").alias("no_of_vehicles"),
    )
