"""Reports on the free-floating supply of each zone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    max_by,
    median,
    try_divide,
)

from kerbflow.functions.clock import hour_of_day, hour_start
from kerbflow.functions.geometry import planar_area
from kerbflow.functions.values import sum_or_zero
from kerbflow.operators.checkpoints import materialize
from kerbflow.operators.containment import city_zones
from kerbflow.operators.filters import filter_enabled
from kerbflow.operators.runs import find_consecutive_runs, run_columns
from kerbflow.plans.reports.series import hourly_supply

# Kilometres per degree of longitude and of latitude in the city.
KM_PER_DEGREE = (75.3, 111.2)


def get_top_zones(vehicle_log: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` zones by enabled vehicle count in each hour, with their supply shares."""
    valid_sightings = filter_enabled(vehicle_log).dropna(subset=["vehicle_id", "qnr"])
    ranked = hourly_supply(valid_sightings, "qnr").select(
        hour_start("hour").alias("nearest_hour"),
        expr(
            "row_number() OVER (PARTITION BY hour ORDER BY supply DESC, qnr) AS zone_rank"
        ),
        "qnr",
        col("supply").alias("vehicles"),
        expr("supply / sum(supply) OVER (PARTITION BY hour) AS share"),
    )
    return ranked.filter(col("zone_rank") <= top_n)


def compute_trend(supply: DataFrame) -> DataFrame:
    """Return hourly supply with its 24-hour rolling mean and its value exactly a week earlier."""
    zone_window = Window.partitionBy("qnr").orderBy("hour")
    return supply.select(
        "qnr",
        hour_start("hour").alias("nearest_hour"),
        "supply",
        avg("supply").over(zone_window.rangeBetween(-23, 0)).alias("mean_24h"),
        F.max("supply")
        .over(zone_window.rangeBetween(-168, -168))
        .alias("supply_week_before"),
    )


def find_shortage_periods(
    supply: DataFrame, threshold_ratio: float = 0.75, min_hours: int = 3
) -> DataFrame:
    """Find consecutive hours where a zone's supply is below `threshold_ratio` times its mean."""
    zone_window = Window.partitionBy("qnr")
    # Cross-multiply to avoid division rounding, so supply exactly at the threshold is not flagged.
    is_shortage = (
        col("supply") * count("*").over(zone_window)
        < F.sum("supply").over(zone_window) * threshold_ratio
    )
    shortage_hours = supply.withColumn("is_short", is_shortage).filter("is_short")
    periods = find_consecutive_runs(
        shortage_hours, ["qnr"], F.min("supply").alias("min_supply")
    )
    return periods.select("qnr", *run_columns(), "min_supply").filter(
        col("hours") >= min_hours
    )


def detect_anomalies(
    supply: DataFrame, mad_threshold: float = 3.0, min_mad: float = 0.5
) -> DataFrame:
    """Detect outliers in hourly supply using the median absolute deviation (MAD).

    An outlier is more than `mad_threshold` MADs from the median for its zone and hour of day.
    `min_mad` is a lower bound on the MAD used in this comparison.
    """
    zone_hour_window = Window.partitionBy("qnr", "time_of_day")
    scored = (
        supply.withColumn("time_of_day", hour_of_day("hour"))
        .withColumn("usual", median("supply").over(zone_hour_window))
        .withColumn("deviation", expr("abs(supply - usual)"))
        .withColumn("spread", median("deviation").over(zone_hour_window))
    )
    anomalies = scored.filter(
        col("deviation") > greatest("spread", lit(min_mad)) * mad_threshold
    )
    return anomalies.select(
        "qnr",
        hour_start("hour").alias("nearest_hour"),
        "supply",
        "usual",
        "spread",
        expr("if(supply > usual, 'high', 'low') AS direction"),
    )


def compute_density(
    vehicle_log: DataFrame,
    zone_features: DataFrame,
    km_per_degree: tuple[float, float] = KM_PER_DEGREE,
) -> DataFrame:
    """Compute each zone's area, mean supply over all polled hours, and vehicles per square km."""
    km2_per_square_degree = km_per_degree[0] * km_per_degree[1]
    areas = (
        city_zones(zone_features)
        .filter("qnr IS NOT NULL")
        .withColumn("area", planar_area("polygon") * km2_per_square_degree)
        .groupBy("qnr")
        .agg(
            max_by("qname", "feature_idx").alias("qname"),
            sum_or_zero("area").alias("area_km2"),
        )
    )
    counts = materialize(hourly_supply(vehicle_log, "qnr"))
    polled_hours = counts.select(count_distinct("hour")).scalar()
    totals = counts.groupBy("qnr").agg(F.sum("supply").alias("vehicle_hours"))
    mean_supply = coalesce(try_divide("vehicle_hours", polled_hours), lit(0))
    return (
        areas.join(totals, "qnr", "left")
        .withColumn("mean_vehicles", mean_supply)
        .withColumn("vehicles_per_km2", try_divide("mean_vehicles", "area_km2"))
        .drop("vehicle_hours")
    )
