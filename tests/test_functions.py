import datetime as dt
import json
import random

import pytest
from pyspark.sql.functions import lit

from kerbflow.functions import clock, distance, geometry
from kerbflow.functions.values import finite_number
from kerbflow.operators.filters import filter_bbox, filter_service_days
from kerbflow.settings import CITY_BBOX
from tests.compare import assert_rows_equal
from tests.samples import at, make_df, hour, metres, ring


def evaluate_expression(spark, data_type, values, expression):
    df = make_df(spark, f"v {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Zurich", "Asia/Kathmandu"])
def test_nearest_hour_rounds_half_up_in_any_session_time_zone(spark, settings, zone):
    settings("spark.sql.session.timeZone", zone)
    expected = {
        "2023-11-13 23:29:59.999999": "2023-11-13 23:00",
        "2023-11-13 23:30:00": "2023-11-14 00:00",
        "2024-03-31 02:10:00": "2024-03-31 02:00",
        "1969-12-31 22:29:59": "1969-12-31 22:00",
    }
    actual = evaluate_expression(
        spark, "timestamp_ntz", map(at, expected), clock.nearest_hour("v")
    )
    assert actual == list(map(at, expected.values()))


def test_dst_applies_to_named_time_zone_but_not_fixed_offset(spark):
    epoch_seconds = [1688212800, 1698539400, 1698543000]
    utc = clock.epoch_to_timestamp("v")
    assert evaluate_expression(
        spark, "long", epoch_seconds, clock.to_local_time(utc, 1)
    )[0] == at("2023-07-01 13:00")
    assert evaluate_expression(
        spark, "long", epoch_seconds, clock.to_local_time(utc, "Europe/Zurich")
    ) == [
        at("2023-07-01 14:00"),
        at("2023-10-29 02:30"),
        at("2023-10-29 02:30"),
    ]


def test_calendar_parts_use_iso_week_and_calendar_year(spark):
    df = make_df(
        spark, "v timestamp_ntz", [(at("2023-01-01"),), (at("2024-12-30 07:00"),)]
    )
    parts_df = df.withColumns(clock.calendar_parts("v")).drop("v")
    assert_rows_equal(
        parts_df, [("Sunday", 52, 0, 1, 1, 23), ("Monday", 1, 7, 30, 12, 24)]
    )


@pytest.mark.parametrize("offsets", [[], [1], [1, 2], [0, 3]])
def test_day_filter_matches_service_date(spark, offsets):
    timestamps = [
        hour(n / 2) - dt.timedelta(microseconds=m)
        for n in range(-4, 200)
        for m in (0, 1)
    ]
    days = [hour(24 * offset).date() for offset in offsets]
    df = make_df(spark, "v timestamp_ntz", [(ts,) for ts in timestamps])
    expected = [
        (ts,) for ts in timestamps if (ts + dt.timedelta(minutes=30)).date() in days
    ]
    assert_rows_equal(filter_service_days(df, "v", days), expected)


def test_bbox_filter_excludes_boundary_and_missing_coordinates(spark):
    south, north, west, east = CITY_BBOX
    excluded = [(south, 8.5), (north, 8.5), (47.4, west), (47.4, east), (None, 8.5)]
    df = make_df(
        spark, "lat double, lon double", [*excluded, (float("nan"), 8.5), (47.4, 8.5)]
    )
    assert_rows_equal(filter_bbox(df, CITY_BBOX), [(47.4, 8.5)])


def test_finite_number_parses_only_finite_decimal_strings(spark):
    valid_cases = {" 1.5 ": 1.5, "-.5": -0.5, "+3.": 3.0, "1e2": 100.0}
    invalid_inputs = [
        "NaN",
        "Infinity",
        "None",
        "",
        "1f",
        "0x1p2",
        "1e999",
        "1,5",
        None,
    ]
    actual = evaluate_expression(
        spark, "string", [*valid_cases, *invalid_inputs], finite_number("v")
    )
    assert actual == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_extent_distances_bound_point_distances(spark):
    rng = random.Random(1)

    def make_extent_and_point(lat):
        (south, y, north), (west, x, east) = (
            sorted(rng.uniform(centre - 0.02, centre + 0.02) for _ in range(3))
            for centre in (lat, 0)
        )
        return south, north, west, east, y, x

    rows = [
        make_extent_and_point(lat) + make_extent_and_point(lat)
        for lat in [-60, 0, 47, 80] * 100
    ]
    a = distance.Extent.named("a")
    b = distance.Extent.named("b")
    column_names = [*a, "ay", "ax", *b, "by", "bx"]
    distances_df = make_df(
        spark, ", ".join(f"{name} double" for name in column_names), rows
    ).select(
        distance.min_distance_metres(a, b),
        distance.distance_metres("ay", "ax", "by", "bx"),
        distance.max_distance_metres(a, b),
    )
    for row, (lower_bound, exact, upper_bound) in zip(rows, distances_df.collect()):
        assert lower_bound <= exact <= upper_bound
        assert exact == pytest.approx(metres(*row[4:6], *row[10:12]))


def test_parse_polygon_returns_null_for_invalid_geometry(spark):
    square = ring(0.0, 0.0, 1.0, 1.0)
    geometries = [
        {"coordinates": [square], "type": "Polygon"},
        {"type": "MultiPolygon", "coordinates": [square]},
        {"type": "Polygon", "coordinates": [[[0, 0], [1], [0, 0]]]},
        {"type": "Polygon", "coordinates": [[[0, 0], [1, None], [0, 0]]]},
        {"type": "Point", "coordinates": [0, 0]},
    ]
    inputs = [*map(json.dumps, geometries), "{", None]
    assert evaluate_expression(
        spark, "string", inputs, geometry.parse_polygon("v")
    ) == [[[square]], *[None] * 6]


def test_planar_area_excludes_holes_regardless_of_winding_order(spark):
    polygons = [
        [ring(0.0, 0.0, 4.0, 4.0)[::-1], ring(1.0, 1.0, 2.0, 3.0)],
        [ring(8.0, 8.0, 9.0, 9.0)],
    ]
    data_type = "array<array<array<array<double>>>>"
    assert evaluate_expression(
        spark, data_type, [polygons, None], geometry.planar_area("v")
    ) == [15.0, None]


def test_swiss_grid_origin_reprojects_to_old_bern_observatory(spark):
    origin_df = spark.range(1).select(lit([[[[2.6e6, 1.2e6]]]]).alias("v"))
    reprojected_df = origin_df.select(
        geometry.to_lon_lat("v", "2056"), geometry.to_lon_lat("v", "3857")
    )
    swiss_result, unsupported_result = reprojected_df.first()
    assert swiss_result[0][0][0] == pytest.approx([7.43863, 46.95108], abs=1e-5)
    assert unsupported_result is None
