"""Reports on how free-floating supply varies with the weather."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, sequence, try_divide

from kerbflow.functions.clock import epoch_seconds, nearest_epoch_hour, hour_start
from kerbflow.plans.reports.series import hourly_supply, hourly_temperature
from kerbflow.plans.warehouse.star import count_free_floating


def aggregate_by_temperature(
    vehicle_log: DataFrame, weather_log: DataFrame, band_width: int = 5
) -> DataFrame:
    """Aggregate each provider's hourly supply by temperature bands of `band_width` degrees."""
    provider_supply = hourly_supply(vehicle_log, "provider_id")
    band_start = expr(
        f"try_cast(double(floor(temperature / {band_width})) * {band_width} AS int)"
    )
    return (
        provider_supply.join(hourly_temperature(weather_log), "hour")
        .groupBy("provider_id", band_start.alias("band_start"))
        .agg(
            count("*").alias("hours"),
            avg("supply").alias("mean_vehicles"),
            F.min("supply").alias("min_vehicles"),
            F.max("supply").alias("max_vehicles"),
        )
    )


def compute_rain_effect(supply: DataFrame, wetness: DataFrame) -> DataFrame:
    """Compare each zone's mean supply in wet and dry hours, ignoring hours with unknown weather."""
    return (
        supply.join(wetness, "hour", "left")
        .groupBy("qnr")
        .agg(
            expr("count_if(wet) AS wet_hours"),
            expr("count_if(NOT wet) AS dry_hours"),
            expr("avg(supply) FILTER (WHERE wet) AS mean_wet"),
            expr("avg(supply) FILTER (WHERE NOT wet) AS mean_dry"),
        )
        .withColumn("ratio", try_divide("mean_wet", "mean_dry"))
    )


def with_nearest_weather(
    vehicle_log: DataFrame, weather_log: DataFrame, max_hours: int = 3
) -> DataFrame:
    """Join hourly vehicle counts to the nearest weather observation within `max_hours`, if any.

    Each observation is exploded into its few candidate hours, turning a range join into an
    equi-join. Ties are broken by earliest observation time, then by smallest id.
    """
    observation_hour = nearest_epoch_hour("time_request")
    candidate_hours = sequence(
        observation_hour - max_hours, observation_hour + max_hours
    )
    candidates = (
        weather_log.withColumn("hour", explode(candidate_hours))
        .withColumn("apart", F.abs(col("time_request") - hour_start("hour")))
        .filter(f"apart <= INTERVAL {int(max_hours)} HOURS")
    )
    closest = candidates.groupBy("hour").agg(
        expr("min(struct(apart, time_request, id)) AS closest")
    )
    counts = count_free_floating(vehicle_log.filter("qnr IS NOT NULL"))
    return counts.join(closest, "hour", "left").select(
        "provider_id",
        hour_start("hour").alias("nearest_hour"),
        col("closest.id").alias("weather_id"),
        "location_id",
        "no_of_vehicles",
        (epoch_seconds("closest.time_request") - expr("hour * 3600")).alias(
            "offset_seconds"
        ),
    )
