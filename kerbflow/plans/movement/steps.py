"""Pair each vehicle sighting with the previous one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from kerbflow.functions.clock import epoch_seconds
from kerbflow.functions.distance import distance_metres
from kerbflow.functions.values import struct_field_paths, nulls_last_key
from kerbflow.operators.skew import reduce_hot_keys

# Sightings further apart in time than this are not compared.
MAX_GAP_HOURS = 3
# Minimum distance that counts as a move, since parked vehicles' positions drift by a few metres.
MIN_MOVE_METRES = 100

# Partition each vehicle's history into spans of this length so that no single id overloads a task.
_SPAN_SECONDS = 2 * 86_400
_MAX_GAP_SECONDS = MAX_GAP_HOURS * 3600
_LOCATION_COLUMNS = ("lat", "lon", "qnr")

_SPAN_WINDOW_SPEC = "PARTITION BY vehicle_id, span ORDER BY last_updated"
OVER_SPAN_WINDOW = f"OVER ({_SPAN_WINDOW_SPEC})"


def compute_steps(vehicle_log: DataFrame) -> DataFrame:
    """Return one row per vehicle and poll, with `metres` and `from_qnr` from the previous sighting.

    `metres` is null if the previous sighting is missing or too old. Duplicates within a poll are
    resolved by keeping the position that sorts first. The last hours of each span are copied into
    the next, so no pair is lost at a boundary. The result is partitioned and sorted as required by
    `OVER_SPAN_WINDOW`.
    """
    projected_df = vehicle_log.select("vehicle_id", "last_updated", *_LOCATION_COLUMNS)
    valid_df = projected_df.filter("vehicle_id IS NOT NULL")
    sightings = reduce_hot_keys(valid_df, "vehicle_id", _deduplicate_per_poll)
    span_sql = f"floor(second / {_SPAN_SECONDS})"
    overlap_span_sql = f"floor((second + {_MAX_GAP_SECONDS}) / {_SPAN_SECONDS})"
    dedup_window = f"OVER ({_SPAN_WINDOW_SPEC}, lat, lon, qnr NULLS LAST)"
    lag_cols = ("second", "last_updated", *_LOCATION_COLUMNS)
    paired_df = (
        sightings.withColumn("second", epoch_seconds("last_updated"))
        .selectExpr("*", f"explode(sequence({span_sql}, {overlap_span_sql})) AS span")
        .selectExpr(
            "*", f"last_updated <=> lag(last_updated) {dedup_window} AS is_repeat"
        )
        .filter("NOT is_repeat")
        .selectExpr(
            "*",
            *(f"lag({name}) {OVER_SPAN_WINDOW} AS from_{name}" for name in lag_cols),
        )
        .filter(f"span = {span_sql}")
    )
    # Compare whole seconds first: this covers nearly every pair and is far cheaper than exact intervals.
    is_recent = expr(f"""second - from_second < {_MAX_GAP_SECONDS}
            OR last_updated - from_last_updated <= INTERVAL {MAX_GAP_HOURS} HOURS""")
    metres = when(is_recent, distance_metres("from_lat", "from_lon", "lat", "lon"))
    return paired_df.select(
        "vehicle_id",
        "span",
        "last_updated",
        *_LOCATION_COLUMNS,
        "from_qnr",
        metres.alias("metres"),
    )


def _deduplicate_per_poll(sightings: DataFrame) -> DataFrame:
    min_location = F.min(nulls_last_key(*_LOCATION_COLUMNS)).alias("place")
    deduplicated_df = sightings.groupBy("vehicle_id", "last_updated").agg(min_location)
    return deduplicated_df.select(
        "vehicle_id", "last_updated", *struct_field_paths("place", *_LOCATION_COLUMNS)
    )


def get_zoned_moves(vehicle_log: DataFrame) -> DataFrame:
    """Return steps of at least `MIN_MOVE_METRES` that start and end in a numbered zone."""
    moves = compute_steps(vehicle_log).filter(col("metres") >= MIN_MOVE_METRES)
    return moves.selectExpr(
        "vehicle_id", "from_qnr", "qnr AS to_qnr", "metres"
    ).dropna()
