import math
import random

import pytest

from kerbflow import schemas
from kerbflow.functions.distance import METRES_PER_DEGREE
from kerbflow.operators.pairing import MatchTolerance, match_ends_to_starts
from kerbflow.plans.movement import patterns, trips
from tests.compare import assert_rows_equal
from tests.samples import with_row_counter, make_df, hour, metres, sighting


def make_parked_sightings(vehicle_id, hours, lat, **kwargs):
    return [
        sighting(vehicle_id, hour(hour_offset), lat=lat, **kwargs)
        for hour_offset in hours
    ]


def test_stays_merge_across_days_and_split_on_gap_or_move(spark):
    rows = (
        make_parked_sightings("v", range(0, 301, 3), 47.37, qnr=None)
        + make_parked_sightings("v", range(304, 328), 47.37)
        + make_parked_sightings("v", range(328, 353), 47.38)
    )
    assert_rows_equal(
        patterns.find_long_stays(make_df(spark, schemas.VEHICLE_LOG, rows * 2)),
        [
            ("v", hour(0), hour(300), 101, 47.37, 8.53, None),
            ("v", hour(328), hour(352), 25, 47.38, 8.53, 1),
        ],
    )


def test_detects_each_event_kind(spark):
    poll_hours = [*range(30), *range(36, 50)]

    def make_history(
        old_id, new_id, departure_hour, arrival_hour, lat, lat_delta, **origin_kwargs
    ):
        origin_rows = make_parked_sightings(
            old_id, [n for n in poll_hours if n <= departure_hour], lat, **origin_kwargs
        )
        return origin_rows + make_parked_sightings(
            new_id, [n for n in poll_hours if n >= arrival_hour], lat + lat_delta, qnr=2
        )

    rows = (
        make_history("drifts", "drifts", 5, 6, 47.32, 0.0001)
        + make_history("listed twice", "listed twice", 5, 6, 47.325, 0)
        + make_parked_sightings("listed twice", [12], 47.42)
        + make_history("ridden", "ridden", 5, 6, 47.33, 0.005)
        + make_history("in an outage", "in an outage", 29, 36, 47.34, 0.005)
        + make_history("broken", "broken", 5, 6, 47.35, 0.005, disabled=True)
        + make_history("overnight", "overnight", 5, 15, 47.36, 0.005)
        + make_history("on a van", "on a van", 5, 6, 47.365, 0.5)
        + make_history("old 1", "new 1", 8, 9, 47.37, 0.005)
        + make_history("old 2", "new 2", 8, 16, 47.38, 0.0001)
        + make_history("retired", None, 20, 21, 47.39, 0)
        + make_history(None, "fresh", 40, 41, 47.40, 0)
    )
    events_df = trips.detect_vehicle_events(
        make_df(spark, schemas.VEHICLE_LOG, rows + rows[::7])
    )
    assert_rows_equal(
        events_df.select(
            "from_vehicle_id", "to_vehicle_id", "left_at", "kind", "evidence"
        ),
        [
            ("ridden", "ridden", hour(5), "ride", "same_id"),
            ("in an outage", "in an outage", hour(29), "ride", "same_id"),
            ("broken", "broken", hour(5), "relocation", "was_disabled"),
            ("overnight", "overnight", hour(5), "relocation", "away_too_long"),
            ("on a van", "on a van", hour(5), "relocation", "too_fast"),
            ("old 1", "new 1", hour(8), "ride", "nearest_new_id"),
            ("old 2", "new 2", hour(8), "service", "same_place"),
            ("retired", None, hour(20), "collection", "not_seen_again"),
            (None, "fresh", None, "deployment", "not_seen_before"),
        ],
    )
    monday, tuesday = hour(0).date(), hour(24).date()
    assert_rows_equal(
        trips.aggregate_zone_demand(events_df),
        [
            (monday, 1, 2, 0, 4, 0),
            (monday, 2, 0, 2, 0, 3),
            (tuesday, 1, 1, 0, 0, 0),
            (tuesday, 2, 0, 1, 0, 1),
        ],
    )


def test_links_colocated_id_changes_and_classifies_group_arrivals_as_relocations(spark):
    rows = make_parked_sightings("always", range(20), 47.42)
    for n in range(10):
        rows += make_parked_sightings(
            f"old {n}", range(6), 47.33
        ) + make_parked_sightings(f"new {n}", range(12, 20), 47.33)
    for n in range(20):
        rows += make_parked_sightings(
            f"{n}", range(6), 47.35 + n / 1000
        ) + make_parked_sightings(f"{n}", range(7, 20), 47.38)
    events_df = trips.detect_vehicle_events(make_df(spark, schemas.VEHICLE_LOG, rows))
    assert_rows_equal(
        events_df.groupBy("kind", "evidence").count(),
        [("service", "same_place", 10), ("relocation", "arrived_in_group", 20)],
    )


def test_event_detection_scans_vehicle_log_twice(spark):
    rows = make_parked_sightings("old", range(6), 47.33) + make_parked_sightings(
        "new", range(7, 20), 47.34
    )
    log_df, rows_read = with_row_counter(make_df(spark, schemas.VEHICLE_LOG, rows))
    assert_rows_equal(trips.detect_vehicle_events(log_df).select("kind"), [("ride",)])
    assert rows_read.value == 2 * len(rows)


def test_pairs_at_tolerance_limit_match_across_tile_boundaries(spark):
    def cell_to_degrees(cell):
        return (cell + 0.5) * 10 / METRES_PER_DEGREE

    moves = [(end_hour, 100, 0) for end_hour in range(-100, 100)]
    moves += [
        (end_hour, cell, step)
        for end_hour in (10, 94)
        for cell in range(-9, 270)
        for step in (-5, 5)
    ]
    rows = []
    for n, (end_hour, cell, step) in enumerate(moves):
        rows.append(
            (
                2 * n,
                f"{n}",
                False,
                end_hour,
                cell_to_degrees(cell),
                cell_to_degrees(100),
            )
        )
        rows.append(
            (
                2 * n + 1,
                f"{n}",
                True,
                end_hour + 3,
                cell_to_degrees(cell + step),
                cell_to_degrees(100),
            )
        )
    schema = (
        "id long, fleet string, is_start boolean, hour long, lat double, lon double"
    )
    pairs_df, unmatched_df = match_ends_to_starts(
        make_df(spark, schema, rows), "fleet", "id", MatchTolerance(3, 50, 10)
    )
    assert_rows_equal(pairs_df, [(f"{n}", 2 * n, 2 * n + 1) for n in range(len(moves))])
    assert_rows_equal(unmatched_df, [])


def test_matching_leaves_no_unmatched_pair_within_tolerance(spark):
    rng = random.Random(1)
    rack_locations = [
        (rng.uniform(47.3, 47.4), rng.uniform(8.5, 8.6)) for _ in range(3)
    ]
    street_locations = [(47.35 + step / 10_000, 8.53) for step in range(600)]
    rows = [
        (
            n,
            rng.choice("ab"),
            n % 2 == 0,
            rng.randrange(85, 105),
            *rng.choice(locations),
        )
        for n, locations in enumerate(
            [rack_locations] * 600 + [street_locations] * 2400
        )
    ]
    schema = (
        "id long, fleet string, is_start boolean, hour long, lat double, lon double"
    )
    result = match_ends_to_starts(
        make_df(spark, schema, rows), "fleet", "id", MatchTolerance(3, 50, 10)
    )
    pairs, unmatched = (df.collect() for df in result)

    def get_match_distance(end, start):
        is_candidate = (
            end[1] == start[1] and start[2] > end[2] and 1 <= start[3] - end[3] <= 3
        )
        return metres(*end[4:], *start[4:]) if is_candidate else math.inf

    output_ids = [n for pair in pairs for n in (pair.end, pair.start)] + [
        row.id for row in unmatched
    ]
    assert sorted(output_ids) == list(range(len(rows)))
    assert all(
        get_match_distance(rows[pair.end], rows[pair.start]) < 70 for pair in pairs
    )
    assert all(
        get_match_distance(end, start) > 35 for end in unmatched for start in unmatched
    )


@pytest.mark.parametrize(("fleet", "racks", "vans"), [(40, 0, 0), (2000, 30, 12)])
def test_ride_detection_precision_and_recall_on_simulated_fleet(
    spark, fleet, racks, vans
):
    rng = random.Random(1)

    def sample_location():
        return rng.uniform(47.35, 47.4), rng.uniform(8.5, 8.57)

    rack_locations = [sample_location() for _ in range(racks)]
    van_stops = {10 + 11 * van_idx: sample_location() for van_idx in range(vans)}
    rows, expected_rides = [], set()
    for vehicle_idx in range(fleet):
        current_hour, vehicle_id = 0, f"{vehicle_idx}"
        location = (47.33 + vehicle_idx % 40 / 500, 8.53 + vehicle_idx // 40 / 1000)
        while current_hour < 150:
            stay_hours = range(current_hour, current_hour + rng.randrange(1, 12))
            rows += make_parked_sightings(
                vehicle_id, stay_hours, location[0], lon=location[1]
            )
            if stay_hours[-1] in van_stops and rng.random() < 0.8:
                current_hour = stay_hours[-1] + 2
                location = van_stops[stay_hours[-1]]
                continue
            cause = rng.choices(["ride", "collected", "serviced"], [8, 1, 1])[0]
            gap_hours = (
                rng.choice([1, 1, 2]) if cause == "ride" else rng.randrange(5, 11)
            )
            current_hour = stay_hours[-1] + gap_hours
            if cause == "ride" and current_hour < 150:
                expected_rides.add((vehicle_id, hour(stay_hours[-1])))
            if cause != "serviced":
                is_at_rack = racks and rng.random() < 0.3
                location = (
                    rng.choice(rack_locations) if is_at_rack else sample_location()
                )
            if rng.random() < 0.25:
                vehicle_id = f"{vehicle_idx}-{current_hour}"
    events = trips.detect_vehicle_events(
        make_df(spark, schemas.VEHICLE_LOG, rows)
    ).collect()
    detected_rides = {
        (event.from_vehicle_id, event.left_at)
        for event in events
        if event.kind == "ride"
    }
    assert (
        len(detected_rides & expected_rides)
        / max(len(detected_rides), len(expected_rides))
        >= 0.95
    )
