"""Star schema reports that read from a stored warehouse instead of rebuilding from the lake."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbflow.plans.reports import facts
from kerbflow.plans.warehouse.store import Warehouse
from kerbflow.sources.tables import Days


def availability_by_weather(warehouse: Warehouse, days: Days = None) -> DataFrame:
    """Aggregate availability by vehicle type and weather condition."""
    dimensions = (warehouse.weather.read(days), warehouse.provider.read())
    return facts.aggregate_by_weather(warehouse.fact.read(days), *dimensions)


def availability_week_profile(warehouse: Warehouse, days: Days = None) -> DataFrame:
    """Return typical availability per neighbourhood and hour of the week."""
    return facts.build_weekly_profile(warehouse.fact.read(days))


def district_rollup(warehouse: Warehouse, days: Days = None) -> DataFrame:
    """Roll up daily vehicle hours at neighbourhood, district and city level.

    The location dimension does not preserve feature order, so a zone listed in two districts is
    assigned to the one with the higher district number (`knr`).
    """
    zones = warehouse.location.read().withColumn("feature_idx", col("knr"))
    return facts.roll_up_by_district(warehouse.fact.read(days), zones)


def provider_zone_share(warehouse: Warehouse, days: Days = None) -> DataFrame:
    """Compute each provider's weekly market share and rank per neighbourhood."""
    return facts.compute_provider_shares(warehouse.fact.read(days))


REPORTS: dict[str, Callable[[Warehouse, Days], DataFrame]] = {
    "availability_by_weather": availability_by_weather,
    "availability_week_profile": availability_week_profile,
    "district_rollup": district_rollup,
    "provider_zone_share": provider_zone_share,
}
