"""Vehicle movement patterns: zone-to-zone flows, usage rates and idle periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    max_by,
)

from kerbflow.functions.clock import nearest_epoch_hour, hour_of_day
from kerbflow.operators.checkpoints import materialize
from kerbflow.operators.stationary import compute_stationary_distribution
from kerbflow.plans.movement.steps import (
    OVER_SPAN_WINDOW,
    MIN_MOVE_METRES,
    compute_steps,
    get_zoned_moves,
)


def zone_flows(vehicle_log: DataFrame) -> DataFrame:
    """Compute the move count, distinct vehicles and mean distance per origin-destination zone pair."""
    return (
        get_zoned_moves(vehicle_log)
        .groupBy("from_qnr", "to_qnr")
        .agg(
            count("*").alias("moves"),
            count_distinct("vehicle_id").alias("vehicles"),
            avg("metres").alias("mean_metres"),
        )
    )


def compute_steady_state(vehicle_log: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the stationary distribution of vehicles across zones from the observed moves."""
    flows = get_zoned_moves(vehicle_log).groupBy("from_qnr", "to_qnr").count()
    edges = materialize(flows.toDF("source", "target", "weight"))
    zones = vehicle_log.selectExpr("qnr AS node").dropna().distinct()
    return compute_stationary_distribution(zones, edges, damping).toDF(
        "qnr", "moves_out", "share"
    )


def usage_by_weather(
    vehicle_log: DataFrame, weather_log: DataFrame, weather_info: DataFrame
) -> DataFrame:
    """Compute the fraction of steps that are moves, by weather category and hour of day."""
    hourly_counts_df = (
        compute_steps(vehicle_log)
        .groupBy(nearest_epoch_hour("last_updated").alias("hour"))
        .agg(
            count("metres").alias("pairs"),
            count_if(col("metres") >= MIN_MOVE_METRES).alias("moves"),
        )
        .filter("pairs > 0")
    )
    weather_codes_df = weather_log.groupBy(
        nearest_epoch_hour("time_request").alias("hour")
    ).agg(max_by("weather_id", "id").alias("weather_id"))
    categories_df = weather_info.groupBy("weather_id").agg(F.min("main").alias("main"))
    return (
        hourly_counts_df.join(weather_codes_df, "hour", "left")
        .join(categories_df, "weather_id", "left")
        .groupBy(
            expr("coalesce(main, 'unknown') AS main"), hour_of_day("hour").alias("hour")
        )
        .agg(F.sum("pairs").alias("pairs"), F.sum("moves").alias("moves"))
        .withColumn("move_rate", expr("moves / pairs"))
    )


def find_long_stays(vehicle_log: DataFrame, min_hours: int = 24) -> DataFrame:
    """Find stays of at least `min_hours`: consecutive sightings with no move or long gap.

    Sightings are first sessionised within each span. Only segments that are long enough or touch a
    span boundary are then merged, so each vehicle's window contains only a few rows per span.
    """
    duration_filter = f"last_seen - first_seen >= INTERVAL {int(min_hours)} HOURS"
    sessionised_df = (
        compute_steps(vehicle_log)
        .selectExpr("*", f"coalesce(metres >= {MIN_MOVE_METRES}, true) AS arrives")
        .selectExpr(
            "*",
            f"max(if(arrives, last_updated, NULL)) {OVER_SPAN_WINDOW} AS first_seen",
            f"lead(last_updated) {OVER_SPAN_WINDOW} IS NULL AS ends_span",
        )
    )
    location_cols = ("lat", "lon", "qnr")
    segments_df = sessionised_df.groupBy("vehicle_id", "span", "first_seen").agg(
        F.max("last_updated").alias("last_seen"),
        count("*").alias("sightings"),
        bool_or("ends_span").alias("ends_span"),
        *(
            expr(f"max({name}) FILTER (WHERE arrives) AS {name}")
            for name in location_cols
        ),
    )
    filled_first_seen = expr(
        "max(first_seen) OVER (PARTITION BY vehicle_id ORDER BY last_seen)"
    )
    return (
        segments_df.filter(f"first_seen IS NULL OR ends_span OR {duration_filter}")
        .withColumn("first_seen", filled_first_seen)
        .groupBy("vehicle_id", "first_seen")
        .agg(
            F.max("last_seen").alias("last_seen"),
            F.sum("sightings").alias("sightings"),
            *(F.max(name).alias(name) for name in location_cols),
        )
        .filter(duration_filter)
    )
