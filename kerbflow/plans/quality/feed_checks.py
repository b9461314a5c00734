"""Data quality checks on landed documents, run before or alongside the loads."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, sha2, unhex, when

from kerbflow.functions.clock import epoch_seconds, epoch_to_timestamp
from kerbflow.operators.checkpoints import broadcast_if_small
from kerbflow.operators.containment import Grid, ZoneIndex
from kerbflow.operators.filters import in_box
from kerbflow.plans.lake.transforms import DEFAULT_RULES, LoadRules
from kerbflow.session import run_concurrently
from kerbflow.settings import LATE_AFTER_SECONDS
from kerbflow.sources import feeds
from kerbflow.sources.landing import Landing


def _scan_all_feeds(
    landing: Landing, scan: Callable[[DataFrame, feeds.Feed], DataFrame]
) -> DataFrame:
    """Apply an untyped scan to each mobility feed and union the results, labelled by `feed`."""
    scans = (
        scan(landing.vehicles().withColumn("feed", lit("vehicles")), feeds.VEHICLES),
        scan(landing.providers().withColumn("feed", lit("providers")), feeds.PROVIDERS),
        scan(landing.stations(), feeds.STATION_STATUS),
    )
    return reduce(DataFrame.unionByName, scans)


def profile_schema_drift(landing: Landing) -> DataFrame:
    """Return the record count and first and last poll time per feed, field and JSON type."""
    fields = _scan_all_feeds(landing, feeds.scan_field_types)
    return fields.groupBy("feed", "field", "json_type").agg(
        count("*").alias("records"),
        epoch_to_timestamp(F.min("polled")).alias("first_seen"),
        epoch_to_timestamp(F.max("polled")).alias("last_seen"),
    )


def measure_freshness(landing: Landing) -> DataFrame:
    """Return document, duplicate and record counts and arrival delays per feed and poll.

    Delays are in seconds. Bodies are compared by SHA-256 digest to avoid shuffling them.
    """
    documents = feeds.filter_valid_documents(
        _scan_all_feeds(landing, feeds.parse_envelopes)
    ).withColumns(
        {
            "delay": epoch_seconds("fetched_at") - col("polled"),
            "digest": unhex(sha2("body", 256)),
        }
    )
    return documents.groupBy(
        "feed", epoch_to_timestamp("polled").alias("last_updated")
    ).agg(
        expr("count(*) AS documents"),
        expr("count(*) - count(DISTINCT digest) AS repeats"),
        expr("sum(record_count) AS records"),
        expr("min(delay) AS min_delay"),
        expr("max(delay) AS max_delay"),
        expr(f"count_if(delay > {LATE_AFTER_SECONDS}) AS late_documents"),
    )


def count_drop_reasons(landing: Landing, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Count vehicle records by provider and the first load rule that drops them, if any."""
    latest_providers = feeds.get_latest_poll_records(
        landing.providers(), feeds.PROVIDERS
    )
    known_providers, zone_index = run_concurrently(
        landing.spark,
        lambda: broadcast_if_small(
            latest_providers.selectExpr("provider_id", "true AS is_known").distinct()
        ),
        lambda: ZoneIndex.of_features(landing.zone_features(), Grid(rules.box)),
    )
    records = feeds.scan_records(landing.vehicles(), feeds.VEHICLES)
    outcome = (
        when(isnull("is_known"), "unknown_provider")
        .when(isnull("lat") | isnull("lon"), "no_position")
        .when(~in_box(rules.box), "outside_box")
        .when(~col("provider_id").isin(list(rules.providers)), "other_provider")
        .when(isnull("qname"), "no_zone")
        .otherwise("loaded")
    )
    return (
        zone_index.assign(records.join(known_providers, "provider_id", "left"))
        .groupBy("provider_id", outcome.alias("outcome"))
        .agg(count("*").alias("records"))
    )
