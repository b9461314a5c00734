"""Size and health metrics for the free-floating fleets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, hll_sketch_agg, xxhash64
from pyspark.sql.types import BinaryType

from kerbflow.functions.clock import service_date
from kerbflow.operators.filters import filter_enabled
from kerbflow.schemas import LONG, columns

DAILY_SKETCHES_SCHEMA = columns(qnr=LONG, sightings=LONG, sketch=BinaryType())

# 2^14 registers: at most 16 kB per sketch, and a standard error of 0.8 percent.
_HLL_PRECISION = 14


def compute_fleet_health(vehicle_log: DataFrame) -> DataFrame:
    """Count vehicles (total, new) and sightings (total, disabled, reserved) per provider and day.

    Duplicate rows from repeated loads are dropped. Sightings are pre-aggregated, so the window
    that finds a vehicle's first-seen date processes only one row per day.
    """
    vehicle_days = (
        vehicle_log.distinct()
        .groupBy(
            "provider_id",
            "vehicle_id",
            service_date("last_updated").alias("service_date"),
        )
        .agg(
            count("*").alias("sightings"),
            count("is_disabled").alias("flagged"),
            count_if("is_disabled").alias("disabled"),
            count_if("is_reserved").alias("reserved"),
        )
        .selectExpr(
            "*",
            "min(service_date) OVER (PARTITION BY provider_id, vehicle_id) AS debut",
        )
    )
    return vehicle_days.groupBy("provider_id", "service_date").agg(
        expr("sum(sightings) AS sightings"),
        expr("count(vehicle_id) AS vehicles"),
        expr("count(vehicle_id) FILTER (WHERE service_date = debut) AS new_vehicles"),
        expr("sum(disabled) AS disabled"),
        expr("sum(reserved) AS reserved"),
        expr("try_divide(sum(disabled), sum(flagged)) AS disabled_share"),
    )


def build_daily_sketches(vehicle_log: DataFrame) -> DataFrame:
    """Build a sighting count and HyperLogLog sketch of enabled vehicle IDs per zone and `day`."""
    valid_sightings = filter_enabled(vehicle_log).dropna(subset=["vehicle_id", "qnr"])
    # Hash the IDs first because sketches ignore the empty string, which is a valid ID.
    sketch = hll_sketch_agg(xxhash64("vehicle_id"), _HLL_PRECISION)
    daily_sketches = valid_sightings.groupBy(
        "qnr", service_date("last_updated").alias("day")
    ).agg(count("*").alias("sightings"), sketch.alias("sketch"))
    return daily_sketches.withColumn("day", col("day").cast("timestamp_ntz"))


def estimate_fleet_size(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct vehicles per zone for each day and the trailing `window_days` days.

    Each stored sketch is first unioned with itself, so its estimate depends only on the set of IDs
    and not on their insertion order.
    """
    exploded_sketches = sketches.selectExpr(
        "qnr",
        "service_date",
        "sightings",
        "hll_union(sketch, sketch) AS sketch",
        f"explode(sequence(0, {int(window_days) - 1})) AS age",
    )
    return (
        exploded_sketches.groupBy(
            "qnr", expr("date_add(service_date, age) AS service_date")
        )
        .agg(
            expr("sum(sightings) FILTER (WHERE age = 0) AS sightings"),
            expr(
                "sum(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0) AS vehicles_day"
            ),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS vehicles_week"),
        )
        .filter("sightings IS NOT NULL")
    )
