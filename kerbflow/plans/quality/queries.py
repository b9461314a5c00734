"""Entry points for running the data quality checks and audits against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.plans.lake.store import Lake
from kerbflow.plans.quality import audits, feed_checks
from kerbflow.plans.quality.quarantine import Quarantine
from kerbflow.plans.warehouse import star
from kerbflow.session import new_scratch_path
from kerbflow.sources.landing import Landing


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed documents that fail validation, with their rejection reasons."""
    quarantine = Quarantine(spark, new_scratch_path(spark))
    quarantine.sort(Landing(spark, data_dir))
    return quarantine.rejected.read().select("source", "doc_id", "fetched_at", "reason")


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's fields and types, and when they were first and last seen."""
    return feed_checks.profile_schema_drift(Landing(spark, data_dir))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the volume, arrival delay and duplicate count of each poll."""
    return feed_checks.measure_freshness(Landing(spark, data_dir))


def vehicle_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polled vehicle records by provider and load outcome."""
    return feed_checks.count_drop_reasons(Landing(spark, data_dir))


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours missing from the lake for a provider, a station or the weather."""
    lake = Lake(spark, data_dir)
    return audits.find_poll_gaps(
        lake.vehicle_log.read(), lake.station_status.read(), lake.weather_log.read()
    )


def lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers, stations and weather codes whose conflicting versions cause join fan-out."""
    lake = Lake(spark, data_dir)
    return audits.find_lookup_conflicts(
        lake.providers.read(), lake.station_loc.read(), lake.weather_info.read()
    )


def fact_overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly difference in vehicle counts between the fact table and the lake."""
    lake = Lake(spark, data_dir).rows()
    return audits.audit_fact_overcount(star.fact_availability(lake), lake)


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts that do and do not match exactly one row in each dimension."""
    lake = Lake(spark, data_dir).rows()
    dimensions = {
        "provider": star.dim_provider(lake.providers),
        "time": star.dim_time(lake.weather_log, lake.weather_info),
        "weather": star.dim_weather(lake.weather_log, lake.weather_info),
        "location": star.dim_location(Landing(spark, data_dir).zone_features()),
    }
    return audits.check_referential_integrity(star.fact_availability(lake), dimensions)
