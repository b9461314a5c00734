"""Classify vehicle events as customer rides or operator activity.

Feeds list only parked vehicles, and a vehicle may reappear under a new id. An event is the interval
between a vehicle's departure sighting (`left`) and its return sighting (`back`):

* `ride`: the vehicle moved, and no rule excludes a customer ride.
* `relocation`: it moved, but was disabled, exceeded the ride duration or speed limit, or was part of
  an unusually large group of arrivals.
* `service`: it left the feed and reappeared at the same location, e.g. after a battery swap.
* `collection`: it never reappeared under any id.
* `deployment`: it appeared without matching any vehicle that had left.

The classification is heuristic: `evidence` names the rule that matched. Absence is measured in the
provider's polled hours, so a feed outage does not disqualify a ride.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, xxhash64

from kerbflow.functions.clock import epoch_seconds, nearest_epoch_hour, service_date
from kerbflow.functions.distance import distance_metres
from kerbflow.operators.checkpoints import materialize
from kerbflow.operators.pairing import MatchTolerance, grid_cell, match_ends_to_starts
from kerbflow.operators.skew import (
    distinct_and_hot_keys,
    join_lookup,
    reduce_selected_keys,
)
from kerbflow.plans.movement.steps import MAX_GAP_HOURS, MIN_MOVE_METRES
from kerbflow.session import run_concurrently

_SIGHTING_COLUMNS = ("last_updated", "lat", "lon", "qnr", "is_disabled")


@dataclass(frozen=True)
class TripRules:
    """Ride thresholds, and time and distance tolerances for matching a vehicle to its new id."""

    ride_hours: int = MAX_GAP_HOURS
    ride_kmh: float = 25.0
    ride_metres: float = 10_000.0
    same_spot_hours: int = 12
    same_spot_metres: float = 30.0
    # A location where at least this many same-id moves end is treated as a rack used by customers.
    rack_arrivals: int = 5
    # Arrivals at one location in one hour count as a van drop-off if they exceed three times the
    # location's average in other hours by at least this many vehicles.
    van_load: int = 5


def detect_vehicle_events(
    vehicle_log: DataFrame, rules: TripRules = TripRules()
) -> DataFrame:
    """Return one row per ride, relocation, service, collection and deployment.

    The log is scanned twice: once for the polled hours and hot keys, and once to track each id.
    """
    sightings = vehicle_log.select(
        "provider_id",
        "vehicle_id",
        nearest_epoch_hour("last_updated").alias("hour"),
        *_SIGHTING_COLUMNS,
    )
    hours, hot_ids = distinct_and_hot_keys(
        sightings, ["provider_id", "hour"], "vehicle_id"
    )
    changes, polled_hours = run_concurrently(
        vehicle_log.sparkSession,
        lambda: materialize(_detect_changes(sightings, hot_ids, rules)),
        lambda: materialize(_number_polled_hours(hours)),
    )
    same_id_events = changes.filter("is_change").selectExpr(
        "provider_id", "before AS left", "seen AS back"
    )
    events = materialize(
        same_id_events.unionByName(_link_ids(changes, same_id_events, rules))
    )
    return _classify_events(
        _flag_bulk_arrivals(events, polled_hours, rules), polled_hours, rules
    )


def aggregate_zone_demand(events: DataFrame) -> DataFrame:
    """Count customer and operator pickups and drop-offs per day and zone."""
    endpoints_df = events.filter("kind != 'service'").selectExpr(
        "kind = 'ride' AS is_ride",
        "stack(2, true, left_at, from_qnr, false, back_at, to_qnr) AS (is_leaving, time, qnr)",
    )
    return (
        endpoints_df.filter("time IS NOT NULL")
        .groupBy(service_date("time").alias("service_date"), "qnr")
        .agg(
            expr("count_if(is_ride AND is_leaving) AS rides_started"),
            expr("count_if(is_ride AND NOT is_leaving) AS rides_ended"),
            expr("count_if(NOT is_ride AND is_leaving) AS taken_by_operators"),
            expr("count_if(NOT is_ride AND NOT is_leaving) AS placed_by_operators"),
        )
    )


def _detect_changes(
    sightings: DataFrame, hot_ids: DataFrame | None, rules: TripRules
) -> DataFrame:
    """Return each id's first and last sightings, and any that follow a move or a long absence.

    Uses the last sighting of each hour. An hour is skipped if its only poll reports the id at two
    locations, since choosing the wrong one would create a spurious round trip.
    """
    valid_df = sightings.filter("vehicle_id IS NOT NULL")
    order_by_sql = ", ".join(_SIGHTING_COLUMNS)
    vehicle_window = (
        f"OVER (PARTITION BY vehicle_id, provider_id ORDER BY hour, {order_by_sql})"
    )
    hour_window = (
        f"OVER (PARTITION BY vehicle_id, provider_id, hour ORDER BY {order_by_sql})"
    )
    lag_cols = ("hour", *_SIGHTING_COLUMNS)
    paired_df = (
        reduce_selected_keys(valid_df, hot_ids, _keep_first_and_last_per_hour)
        .selectExpr(
            "*",
            f"lead(hour) {hour_window} IS NULL AS ends_hour",
            *(
                f"first({name}) {hour_window} AS first_{name}"
                for name in _SIGHTING_COLUMNS[:3]
            ),
        )
        .filter("ends_hour")
        .filter(
            "last_updated > first_last_updated OR lat = first_lat AND lon = first_lon"
        )
        .selectExpr(
            "*",
            f"lead(hour) {vehicle_window} AS next_hour",
            *(f"lag({name}) {vehicle_window} AS from_{name}" for name in lag_cols),
        )
    )
    has_moved = distance_metres("from_lat", "from_lon", "lat", "lon") >= MIN_MOVE_METRES
    has_long_gap = expr(f"hour - from_hour > {rules.ride_hours}")
    previous_fields_sql = ", ".join(f"from_{name} AS {name}" for name in lag_cols)
    return (
        paired_df.withColumn("is_change", has_moved | has_long_gap)
        .filter("from_hour IS NULL OR next_hour IS NULL OR is_change")
        .selectExpr(
            "provider_id",
            f"struct(vehicle_id, {', '.join(lag_cols)}) AS seen",
            f"if(from_hour IS NULL, NULL, struct(vehicle_id, {previous_fields_sql})) AS before",
            "next_hour IS NULL AS is_last",
            "is_change",
        )
    )


def _keep_first_and_last_per_hour(sightings: DataFrame) -> DataFrame:
    """Keep each hour's first and last sighting, limiting a hot key's window to two rows per hour."""
    group_keys = ("provider_id", "vehicle_id", "hour")
    sighting_struct = struct(*_SIGHTING_COLUMNS)
    hourly_df = sightings.groupBy(*group_keys).agg(
        array(F.min(sighting_struct), F.max(sighting_struct)).alias("ends")
    )
    return hourly_df.select(*group_keys, inline("ends"))


def _number_polled_hours(hours: DataFrame) -> DataFrame:
    """Add the number of preceding and following polled hours for each provider and hour."""
    return hours.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY provider_id ORDER BY hour) - 1 AS polls_before",
        "row_number() OVER (PARTITION BY provider_id ORDER BY hour DESC) - 1 AS polls_after",
    )


def _location_key(sighting_col: str, rules: TripRules) -> Column:
    cell = grid_cell(
        f"{sighting_col}.lat", f"{sighting_col}.lon", rules.same_spot_metres
    )
    return xxhash64("provider_id", *cell.values())


def _has_moved() -> Column:
    return (
        distance_metres("left.lat", "left.lon", "back.lat", "back.lon")
        >= MIN_MOVE_METRES
    )


def _link_ids(
    changes: DataFrame, same_id_events: DataFrame, rules: TripRules
) -> DataFrame:
    """Match each id's last sighting (`left`) to its successor's first sighting (`back`).

    New ids at the same location as an old one are matched first, as they are the most reliable. The
    remaining ids are then matched as rides. The final stage matches new ids slightly further away
    or at high-turnover racks. Unmatched sightings are returned with the other side null.
    """
    ends_df = changes.filter("is_last").withColumn("is_start", lit(False))
    starts_df = changes.filter("before IS NULL").withColumn("is_start", lit(True))
    unmatched_df = ends_df.union(starts_df).select("provider_id", "is_start", "seen")
    arrival_counts_df = (
        same_id_events.filter(_has_moved())
        .groupBy(_location_key("back", rules).alias("spot"))
        .count()
    )
    racks_df = arrival_counts_df.filter(col("count") >= rules.rack_arrivals).selectExpr(
        "spot", "true AS rack"
    )
    keyed_df = unmatched_df.withColumn("spot", _location_key("seen", rules))
    unmatched_df = join_lookup(
        keyed_df, racks_df, ["spot"], ["seen"], "left"
    ).selectExpr(
        *unmatched_df.columns,
        "seen.hour",
        "seen.lat",
        "seen.lon",
        "rack IS NOT NULL AS at_rack",
    )

    radius = rules.same_spot_metres
    stages = (
        (
            MatchTolerance(rules.same_spot_hours, radius / 2, cell=radius / 4),
            "NOT at_rack",
        ),
        (
            MatchTolerance(
                rules.ride_hours, rules.ride_metres, cell=rules.ride_metres / 20
            ),
            "true",
        ),
        (MatchTolerance(rules.same_spot_hours, radius, cell=radius / 2), "true"),
    )
    endpoint_cols = [
        expr("if(is_start, NULL, seen) AS left"),
        expr("if(is_start, seen, NULL) AS back"),
    ]
    matched_dfs = []
    for tolerance, candidate_filter in stages:
        unmatched_df = materialize(unmatched_df)
        pairs_df, remaining_df = match_ends_to_starts(
            unmatched_df.filter(candidate_filter), "provider_id", "seen", tolerance
        )
        matched_dfs.append(pairs_df.toDF("provider_id", "left", "back"))
        unmatched_df = unmatched_df.filter(f"NOT ({candidate_filter})").unionByName(
            remaining_df
        )
    return reduce(
        lambda acc, df: acc.union(df),
        matched_dfs,
        unmatched_df.select("provider_id", *endpoint_cols),
    )


def _flag_bulk_arrivals(
    events: DataFrame, polled_hours: DataFrame, rules: TripRules
) -> DataFrame:
    """Set `by_van` on events where unusually many vehicles arrived at one location in one hour."""
    keyed_df = events.withColumns(
        {"spot": _location_key("back", rules), "hour": col("back.hour")}
    )
    arrivals_df = keyed_df.filter(col("left").isNull() | _has_moved())
    hourly_counts_df = arrivals_df.groupBy("provider_id", "spot", "hour").count()
    other_hour_arrivals = F.sum("count").over(Window.partitionBy("spot")) - col("count")
    baseline_rate = col("others") / expr("greatest(polls_before + polls_after, 1)")
    bulk_arrivals_df = (
        hourly_counts_df.withColumn("others", other_hour_arrivals)
        .filter(col("count") >= rules.van_load)
        .join(polled_hours, ["provider_id", "hour"])
        .filter(col("count") >= rules.van_load + 3 * baseline_rate)
        .selectExpr("spot", "hour", "true AS by_van")
    )
    return join_lookup(
        keyed_df, bulk_arrivals_df, ["spot", "hour"], ["left", "back"], "left"
    )


def _classify_events(
    events: DataFrame, polled_hours: DataFrame, rules: TripRules
) -> DataFrame:
    for endpoint in ("left", "back"):
        poll_counts_df = polled_hours.toDF(
            "provider_id", "hour", f"before_{endpoint}", f"after_{endpoint}"
        )
        events = events.withColumn("hour", col(f"{endpoint}.hour"))
        events = events.join(poll_counts_df, ["provider_id", "hour"], "left")
    enriched_df = events.withColumns(
        {
            "metres": distance_metres("left.lat", "left.lon", "back.lat", "back.lon"),
            "seconds": epoch_seconds("back.last_updated")
            - epoch_seconds("left.last_updated"),
            "missed_polls": expr("before_back - before_left - 1"),
        }
    )
    # An unmatched id that ends or starts within `ride_hours` of the data boundary is inconclusive.
    classification_sql = f"""CASE
        WHEN back IS NULL THEN
            if(after_left >= {rules.ride_hours}, array('collection', 'not_seen_again'), NULL)
        WHEN left IS NULL THEN
            if(before_back >= {rules.ride_hours}, array('deployment', 'not_seen_before'), NULL)
        WHEN metres < {MIN_MOVE_METRES} THEN
            if(missed_polls >= {rules.ride_hours} OR left.vehicle_id != back.vehicle_id,
                array('service', 'same_place'), NULL)
        WHEN left.is_disabled THEN array('relocation', 'was_disabled')
        WHEN missed_polls >= {rules.ride_hours} THEN array('relocation', 'away_too_long')
        WHEN metres * 3.6 > {rules.ride_kmh} * seconds THEN array('relocation', 'too_fast')
        WHEN by_van THEN array('relocation', 'arrived_in_group')
        ELSE array('ride', if(left.vehicle_id = back.vehicle_id, 'same_id', 'nearest_new_id'))
    END"""
    return (
        enriched_df.withColumn("verdict", expr(classification_sql))
        .filter("verdict IS NOT NULL")
        .selectExpr(
            "provider_id",
            "left.vehicle_id AS from_vehicle_id",
            "back.vehicle_id AS to_vehicle_id",
            "left.last_updated AS left_at",
            "back.last_updated AS back_at",
            "left.qnr AS from_qnr",
            "back.qnr AS to_qnr",
            "metres",
            "missed_polls",
            "verdict[0] AS kind",
            "verdict[1] AS evidence",
        )
    )
