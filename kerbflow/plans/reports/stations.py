"""Reports on station stock levels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from kerbflow.functions.clock import hour_date, nearest_epoch_hour, hour_of_day
from kerbflow.operators.filters import filter_renting
from kerbflow.operators.skew import reduce_hot_keys
from kerbflow.plans.reports.series import station_series


def compute_reliability(station_status: DataFrame) -> DataFrame:
    """Compute how often each station was renting, was empty, and had a vehicle available."""
    return (
        station_series(station_status)
        .groupBy("station_id")
        .agg(
            expr("count(*) AS reported_hours"),
            expr("count_if(was_renting) AS renting_hours"),
            expr("count_if(stock = 0) AS empty_hours"),
            expr("avg(stock) AS mean_stock"),
            expr("count_if(stock > 0) / count(*) AS service_level"),
        )
    )


def compute_turnover(station_status: DataFrame) -> DataFrame:
    """Estimate daily pickups and dropoffs per station from hour-over-hour stock changes."""
    over_clause = "OVER (PARTITION BY station_id ORDER BY hour)"
    changes = (
        station_series(station_status)
        .selectExpr(
            "*",
            f"stock - lag(stock) {over_clause} AS change",
            f"hour - lag(hour) {over_clause} AS apart",
        )
        .filter("apart = 1 AND change IS NOT NULL")
    )
    return changes.groupBy("station_id", hour_date("hour").alias("service_date")).agg(
        expr("count(*) AS compared_hours"),
        expr("sum(greatest(-change, 0)) AS pickups"),
        expr("sum(greatest(change, 0)) AS dropoffs"),
    )


def compute_stock_quantiles(
    station_status: DataFrame, station_loc: DataFrame
) -> DataFrame:
    """Compute the 10th, 50th and 90th percentiles of reported stock per zone and hour of day.

    Stock values are small integers, so a histogram is as compact and mergeable as a quantile
    sketch while giving exact results.
    """
    station_zones = (
        station_loc.filter("qnr IS NOT NULL").select("station_id", "qnr").distinct()
    )
    reports = filter_renting(station_status).select(
        "station_id",
        hour_of_day(nearest_epoch_hour("last_updated")).alias("hour"),
        col("number_vehicles_available").alias("stock"),
        expr("1L AS count"),
    )

    def build_histogram(df: DataFrame, key: str = "station_id") -> DataFrame:
        return df.groupBy(key, "hour", "stock").agg(F.sum("count").alias("count"))

    partial_counts = reduce_hot_keys(
        reports.filter("stock >= 0"), "station_id", build_histogram
    )
    histogram = build_histogram(
        partial_counts.join(station_zones, "station_id"), key="qnr"
    )
    cumulative = histogram.selectExpr(
        "*",
        "sum(count) OVER (PARTITION BY qnr, hour ORDER BY stock) AS at_most",
        "sum(count) OVER (PARTITION BY qnr, hour) AS total",
    )
    percentiles = (
        expr(
            f"min(stock) FILTER (WHERE 100 * at_most >= {percent} * total) AS p{percent}"
        )
        for percent in (10, 50, 90)
    )
    return cumulative.groupBy("qnr", "hour").agg(
        F.sum("count").alias("reports"), *percentiles
    )
