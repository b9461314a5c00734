"""Entry points for running the reports against the lake in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.plans.lake.store import Lake
from kerbflow.plans.reports import facts, fleets, series, stations, supply, weather
from kerbflow.plans.warehouse import star
from kerbflow.session import new_scratch_path
from kerbflow.sources.landing import Landing
from kerbflow.sources.tables import DailyTable


def _build_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.fact_availability(Lake(spark, data_dir).rows())


def _load_zone_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.zone_supply(Lake(spark, data_dir).vehicle_log.read())


def availability_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vehicle availability by weather condition and vehicle type."""
    lake = Lake(spark, data_dir).rows()
    return facts.aggregate_by_weather(
        star.fact_availability(lake),
        star.dim_weather(lake.weather_log, lake.weather_info),
        star.dim_provider(lake.providers),
    )


def availability_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each neighbourhood's typical availability by hour of the week."""
    return facts.build_weekly_profile(_build_facts(spark, data_dir))


def district_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily vehicle hours by neighbourhood, district and city."""
    return facts.roll_up_by_district(
        _build_facts(spark, data_dir), Landing(spark, data_dir).zone_features()
    )


def provider_zone_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's weekly market share and rank per neighbourhood."""
    return facts.compute_provider_shares(_build_facts(spark, data_dir))


def top_zones_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbourhoods by supply for each hour."""
    return supply.get_top_zones(Lake(spark, data_dir).vehicle_log.read())


def availability_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly neighbourhood supply, its 24-hour moving average and week-over-week change."""
    return supply.compute_trend(_load_zone_supply(spark, data_dir))


def zone_shortage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least three hours with supply below 75% of the neighbourhood's mean."""
    return supply.find_shortage_periods(_load_zone_supply(spark, data_dir))


def availability_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a neighbourhood's supply is anomalous for the time of day."""
    return supply.detect_anomalies(_load_zone_supply(spark, data_dir))


def zone_density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute available vehicles per square kilometre in each neighbourhood."""
    features = Landing(spark, data_dir).zone_features()
    return supply.compute_density(Lake(spark, data_dir).vehicle_log.read(), features)


def availability_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each provider's deployed fleet by five-degree temperature bucket."""
    lake = Lake(spark, data_dir)
    return weather.aggregate_by_temperature(
        lake.vehicle_log.read(), lake.weather_log.read()
    )


def rain_effect_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each neighbourhood's supply in wet and dry hours."""
    lake = Lake(spark, data_dir)
    wetness = series.hourly_wetness(lake.weather_log.read(), lake.weather_info.read())
    return weather.compute_rain_effect(_load_zone_supply(spark, data_dir), wetness)


def availability_nearest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each hourly count to its nearest observation so weather polls cannot distort counts."""
    lake = Lake(spark, data_dir)
    return weather.with_nearest_weather(
        lake.vehicle_log.read(), lake.weather_log.read()
    )


def fleet_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each provider's daily fleet size, new IDs, and disabled and reserved sightings."""
    return fleets.compute_fleet_health(Lake(spark, data_dir).vehicle_log.read())


def approx_fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly distinct vehicles per neighbourhood from stored daily sketches."""
    table = DailyTable(
        spark, new_scratch_path(spark), fleets.DAILY_SKETCHES_SCHEMA, dated_by="day"
    )
    table.replace(fleets.build_daily_sketches(Lake(spark, data_dir).vehicle_log.read()))
    return fleets.estimate_fleet_size(table.read_dated())


def station_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how reliably each station has a vehicle available to rent."""
    return stations.compute_reliability(Lake(spark, data_dir).station_status.read())


def station_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily vehicle pickups and returns for each station."""
    return stations.compute_turnover(Lake(spark, data_dir).station_status.read())


def approx_station_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate station stock quantiles by neighbourhood and hour of the day."""
    lake = Lake(spark, data_dir)
    return stations.compute_stock_quantiles(
        lake.station_status.read(), lake.station_loc.read()
    )
