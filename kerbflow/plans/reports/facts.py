"""Reports on the star schema. Each first removes duplicate facts caused by join fan-out."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    max_by,
    pmod,
    rank,
    when,
)

from kerbflow.functions.clock import (
    hour_date,
    nearest_epoch_hour,
    hour_of_day,
    weekday_name,
)
from kerbflow.operators.checkpoints import materialize

_HOURS_PER_WEEK = 168


def _get_distinct_zoned_facts(fact: DataFrame) -> DataFrame:
    return fact.filter("location_id IS NOT NULL").drop("weather_id").distinct()


def aggregate_by_weather(
    fact: DataFrame, dim_weather: DataFrame, dim_provider: DataFrame
) -> DataFrame:
    """Compute vehicle totals and per-observation means by weather condition and vehicle type."""
    provider_totals = (
        fact.distinct().groupBy("weather_id", "provider_id").sum("no_of_vehicles")
    )
    enriched = materialize(
        provider_totals.toDF("weather_id", "provider_id", "vehicles")
        .join(dim_weather.select("weather_id", "main").distinct(), "weather_id")
        .join(
            dim_provider.select("provider_id", "vehicle_type").distinct(),
            "provider_id",
            "left",
        )
        .fillna("unknown", ["main", "vehicle_type"])
    )
    observation_count = count_distinct("weather_id").alias("observations")
    observations = enriched.groupBy("main").agg(observation_count)
    vehicle_totals = enriched.groupBy("main", "vehicle_type").agg(
        F.sum("vehicles").alias("vehicles")
    )
    return vehicle_totals.join(observations, "main").selectExpr(
        "main",
        "vehicle_type",
        "observations",
        "vehicles",
        "vehicles / observations AS mean_vehicles",
    )


def build_weekly_profile(fact: DataFrame) -> DataFrame:
    """Compute each zone's mean, min and max vehicle count for every hour of the week with facts.

    A zone's count is treated as zero for hours in which only other zones have facts.
    """
    hourly_totals = materialize(
        _get_distinct_zoned_facts(fact)
        .groupBy("location_id", nearest_epoch_hour("nearest_hour").alias("hour"))
        .agg(F.sum("no_of_vehicles").alias("total"))
        .withColumn("slot", pmod("hour", _HOURS_PER_WEEK))
    )
    hours_per_slot = hourly_totals.groupBy("slot").agg(
        count_distinct("hour").alias("hours")
    )
    zone_stats = hourly_totals.groupBy("location_id", "slot").agg(
        expr("count(*) AS present"),
        expr("sum(total) AS vehicles"),
        expr("min(total) AS lowest"),
        expr("max(total) AS highest"),
    )
    zones = hourly_totals.select("location_id").distinct()
    zone_slots = zones.selectExpr(
        "*", f"explode(sequence(0L, {_HOURS_PER_WEEK - 1}L)) AS slot"
    )
    joined = zone_slots.join(hours_per_slot, "slot").join(
        zone_stats, ["location_id", "slot"], "left"
    )
    return joined.select(
        "location_id",
        weekday_name(hour_date("slot")).alias("weekday"),
        hour_of_day("slot").alias("hour"),
        "hours",
        expr("coalesce(vehicles, 0) / hours AS mean_vehicles"),
        expr("if(present = hours, lowest, least(lowest, 0)) AS min_vehicles"),
        expr("if(present = hours, highest, greatest(highest, 0)) AS max_vehicles"),
    )


def roll_up_by_district(fact: DataFrame, zone_features: DataFrame) -> DataFrame:
    """Roll up daily vehicle hours and distinct provider counts by zone, district and city."""
    districts = zone_features.groupBy("qnr").agg(
        max_by("knr", "feature_idx").alias("knr")
    )
    daily_totals = (
        _get_distinct_zoned_facts(fact)
        .groupBy(
            expr("date(nearest_hour) AS service_date"),
            expr("location_id AS qnr"),
            "provider_id",
        )
        .agg(F.sum("no_of_vehicles").alias("vehicle_hours"))
    )
    return (
        daily_totals.join(districts, "qnr", "left")
        .groupingSets(
            [["service_date", "knr", "qnr"], ["service_date", "knr"], ["service_date"]],
            "service_date",
            "knr",
            "qnr",
        )
        .agg(
            expr(
                "elt(1 + grouping(qnr) + grouping(knr), 'zone', 'district', 'city') AS level"
            ),
            F.sum("vehicle_hours").alias("vehicle_hours"),
            count_distinct("provider_id").alias("providers"),
        )
        .select("service_date", "level", "knr", "qnr", "vehicle_hours", "providers")
    )


def compute_provider_shares(fact: DataFrame) -> DataFrame:
    """Compute each provider's share and rank by vehicle hours per zone and ISO week."""
    week_start = expr(
        "date_sub(date(nearest_hour), weekday(date(nearest_hour))) AS week_start"
    )
    weekly_totals = (
        _get_distinct_zoned_facts(fact)
        .groupBy(week_start, "location_id", "provider_id")
        .agg(F.sum("no_of_vehicles").alias("vehicle_hours"))
    )
    zone_week_window = Window.partitionBy("week_start", "location_id")
    total = F.sum("vehicle_hours").over(zone_week_window)
    return weekly_totals.withColumns(
        {
            "share": when(total > 0, col("vehicle_hours") / total),
            "provider_rank": rank().over(
                zone_week_window.orderBy(desc("vehicle_hours"))
            ),
        }
    )
