"""Entry points that fit the models on the lake in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from kerbflow.plans.lake.store import Lake
from kerbflow.plans.models import stations, supply
from kerbflow.plans.reports import series
from kerbflow.session import new_scratch_path
from kerbflow.sources.tables import SnapshotTable

log = logging.getLogger(__name__)


def _load_supply_and_weather(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ...]:
    lake = Lake(spark, data_dir)
    weather_log = lake.weather_log.read()
    return (
        series.zone_supply(lake.vehicle_log.read()),
        series.hourly_temperature(weather_log),
        series.hourly_wetness(weather_log, lake.weather_info.read()),
    )


def weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of temperature, wet weather and weekends on supply per neighbourhood."""
    return supply.estimate_weather_effects(*_load_supply_and_weather(spark, data_dir))


def availability_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last week's actual and forecast supply per neighbourhood, and record the errors."""
    evaluation = supply.forecast_supply(*_load_supply_and_weather(spark, data_dir))
    return evaluation.recorded("availability_forecast", data_dir)


def station_empty_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each station's probability of being empty, three hours ahead, for the last week."""
    evaluation = stations.predict_empty_risk(
        Lake(spark, data_dir).station_status.read()
    )
    return evaluation.recorded("station_empty_risk", data_dir)


def station_profile_clusters(
    spark: SparkSession, data_dir: str, summary_path: str | None = None
) -> DataFrame:
    """Group stations into four clusters by daily stock profile.

    Cluster sizes and mean profiles are written to `summary_path`, or to a scratch directory if unset.
    """
    profiles = stations.build_daily_profiles(
        Lake(spark, data_dir).station_status.read()
    )
    clustered_df = stations.cluster_profiles(profiles)
    summary_table = SnapshotTable(
        spark, summary_path or new_scratch_path(spark), stations.CLUSTER_SUMMARY_SCHEMA
    )
    summary_table.replace(stations.summarise_clusters(clustered_df))
    log.info("Stored the clusters' sizes and mean profiles in %s", summary_table.path)
    return clustered_df.drop("profile")
