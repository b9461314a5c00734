"""Tests for feed response parsing. All response bodies, including malformed ones, are synthetic."""

import json
import random

import pytest

from kerbflow import schemas
from kerbflow.plans.explore import queries as scans
from kerbflow.sources import feeds, landing, weather
from tests.compare import assert_rows_equal
from tests.samples import (
    START,
    at,
    documents,
    make_df,
    hour,
    poll,
    weather_response,
    write_tables,
)

VEHICLE = {
    "bike_id": "v1",
    "provider_id": "p",
    "lat": 47.5,
    "lon": 8,
    "is_disabled": False,
}


def vehicles(spark, *bodies, **options):
    records_df = feeds.scan_records(
        documents(spark, *bodies), feeds.VEHICLES, **options
    )
    return records_df.select("doc_id", "record_idx", "bike_id", "lat", "is_disabled")


def test_type_mismatch_nulls_only_the_affected_field(spark):
    records = [
        VEHICLE | {"bike_id": 12},
        VEHICLE | {"bike_id": "12", "lat": "47.5"},
        VEHICLE | {"lat": {"lat": 1}, "is_disabled": 0},
        VEHICLE | {"bike_id": ["v1"], "lat": "NaN", "is_disabled": "true"},
    ]
    expected = [
        (None, 47.5, False),
        ("12", None, False),
        ("v1", None, None),
        (None, None, None),
    ]
    expected_with_non_objects = expected + [(None, None, None)] * 3
    assert_rows_equal(
        vehicles(
            spark,
            poll("bikes", records),
            poll("bikes", [*records, 5, None, '{"lat": 1}']),
        ),
        [(0, record_idx, *row) for record_idx, row in enumerate(expected)]
        + [
            (1, record_idx, *row)
            for record_idx, row in enumerate(expected_with_non_objects)
        ],
    )


def test_duplicate_json_keys_do_not_drop_records_in_any_scan(spark):
    records = [
        '{"bike_id": "v", "lat": "n/a", "x": 1, "x": 2}',
        '{"bike_id": {"a": {"x": 1, "x": 2}}, "lat": 2}',
        '5, {"bike_id": "old", "bike_id": "~new", "lat": 3}',
    ]
    bodies = [
        poll("bikes", ["?", VEHICLE]).replace('"?"', record) for record in records
    ]
    injected_rows = [(0, "v", None), (1, None, 2.0), (2, None, None), (2, "~new", 3.0)]
    actual_df = vehicles(spark, *bodies).select("doc_id", "bike_id", "lat")
    assert_rows_equal(
        actual_df, injected_rows + [(doc_id, "v1", 47.5) for doc_id in range(3)]
    )
    envelopes_df = feeds.parse_envelopes(documents(spark, *bodies), feeds.VEHICLES)
    assert_rows_equal(
        envelopes_df.select("defect", "record_count"), [(None, 2), (None, 2), (None, 3)]
    )
    fields_df = feeds.scan_field_types(documents(spark, *bodies), feeds.VEHICLES)
    assert fields_df.filter("field = 'lon' AND json_type = 'number'").count() == 3


def test_invalid_responses_are_classified_by_defect(spark):
    valid_body = poll("bikes", [])
    expected_defects = {
        f"\n {valid_body}\n": None,
        None: "empty",
        " \t\r\n": "empty",
        valid_body[:-1]: "not_json",
        valid_body + " trailing": "not_json",
        f"[{valid_body}]": "not_json",
        valid_body.replace('"', "'"): "not_json",
        '{"last_updated": "1", "data": {"bikes": []}}': "no_time",
        '{"last_updated": 1.0, "data": {"bikes": []}}': "no_time",
        '{"last_updated": 9000000000000000000, "data": {"bikes": []}}': "unstorable_time",
        '{"last_updated": -99999999999999999999, "data": {"bikes": []}}': "unstorable_time",
        valid_body + '],"x":[1': "not_json",
        valid_body + '],"complete":true}': "not_json",
        f"{valid_body},{valid_body}": "not_json",
        '{"last_updated": 1, "data": {"bikes": {}}}': "no_records",
        '{"last_updated": 1, "data": []}': "no_records",
    }
    parsed_df = feeds.parse_envelopes(
        documents(spark, *expected_defects), feeds.VEHICLES
    )
    assert_rows_equal(parsed_df.select("body", "defect"), expected_defects.items())


def test_validation_of_fuzzed_responses_matches_strict_json_parser(spark):
    rng = random.Random(1)
    records = [VEHICLE | {"extra": {"a": [1, "é"]}}, VEHICLE | {"lat": "n/a"}, VEHICLE]
    valid_body = poll("bikes", records)

    def make_fuzzed_body():
        start = rng.randrange(len(valid_body) + 1)
        replacement = rng.choice(["", *'{}[]",:\\\n 1x.-', "null", ',"a":1'])
        return (
            valid_body[:start]
            + replacement
            + valid_body[start + rng.choice([0, 1, 1, 2, 9]) :]
        )

    def is_json_object(body):
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    bodies = [make_fuzzed_body() for _ in range(5000)]
    parsed = feeds.parse_envelopes(documents(spark, *bodies), feeds.VEHICLES).collect()
    assert [
        row.body
        for row in parsed
        if (row.defect == "not_json") == is_json_object(row.body)
    ] == []
    valid_responses = {
        row.doc_id: json.loads(row.body) for row in parsed if not row.defect
    }
    assert_rows_equal(
        vehicles(spark, *bodies).groupBy("doc_id").count(),
        [
            (doc_id, len(response["data"]["bikes"]))
            for doc_id, response in valid_responses.items()
        ],
    )


def test_strict_mode_raises_with_doc_id_on_invalid_response(spark):
    valid_body = poll("bikes", [VEHICLE])
    assert vehicles(spark, valid_body, strict=True).count() == 1
    assert vehicles(spark, valid_body, "<html>").count() == 1
    for invalid_body, defect in (
        ("<html>", "not_json"),
        ('{"last_updated": 1}', "no_records"),
    ):
        with pytest.raises(Exception, match=f"Document 1 is invalid: {defect}"):
            vehicles(spark, valid_body, invalid_body, strict=True).collect()


def test_latest_poll_records_include_all_pages_of_latest_valid_poll(spark):
    def make_page(provider_id, timestamp):
        return poll("providers", [{"provider_id": provider_id}], timestamp)

    invalid_body = '{"last_updated": 4000000000, "data": {}}'
    bodies = [
        make_page("a", hour(2)),
        make_page("old", hour(1)),
        make_page("b", hour(2)),
        invalid_body,
    ]
    latest_df = feeds.get_latest_poll_records(
        documents(spark, *bodies), feeds.PROVIDERS
    )
    assert_rows_equal(latest_df.select("provider_id"), [("a",), ("b",)])
    with_empty_poll_df = documents(spark, *bodies, poll("providers", [], hour(3)))
    assert feeds.get_latest_poll_records(with_empty_poll_df, feeds.PROVIDERS).isEmpty()


def test_feed_supports_custom_key_mapping(spark):
    feed = feeds.VEHICLES.with_keys({"bikes": "vehicles", "bike_id": "vehicle-id"})
    record = {"vehicle-id": "v", "bike_id": "ignored", "lat": 1}
    bodies = [poll("vehicles", [record]), poll("vehicles", [record, 5])]
    records_df = feeds.scan_records(documents(spark, *bodies), feed)
    assert_rows_equal(
        records_df.select("bike_id", "lat"), [("v", 1.0), ("v", 1.0), (None, None)]
    )


def test_weather_measurements_preserve_raw_number_format(spark):
    body = """{"dt": 0,
        "weather": [{"id": 500, "description": "\\"temp\\": 9"}, {"id": 1, "id": 2}],
        "main": {"t\\u0065mp" : 1.50, "feels_like": -0}, "coord": {"lat": 4.7E1, "lon": 8.0}}"""
    assert_rows_equal(
        weather.observations_of(
            weather.parse_weather(documents(spark, body)), offset=1
        ),
        [(0, "1.50", "500", "4.7E1", "8.0", "-0", at("1970-01-01 01:00"))],
    )


def test_weather_observation_requires_timestamp_code_and_all_measurements(spark):
    expected_defects = {
        weather_response(): None,
        weather_response(dt=None): "no_time",
        weather_response(weather=[]): "no_records",
        weather_response(weather=[{"id": "800"}, {"id": 800}]): "no_records",
        weather_response(main={"temp": "4.5", "feels_like": 2}): "no_measure",
        weather_response(coord=None): "no_measure",
    }
    parsed_df = weather.parse_weather(documents(spark, *expected_defects))
    assert_rows_equal(parsed_df.select("body", "defect"), expected_defects.items())


def test_response_archive_round_trip(spark, tmp_path):
    rows = [
        (1, at("2025-01-06 01:02:03.000004"), 'a\n"b"\r\\ é'),
        (2, START, None),
        (3, START, ""),
    ]
    landing.write_response_archive(
        make_df(spark, schemas.DOCUMENTS, rows), str(tmp_path)
    )
    assert_rows_equal(landing.read_response_archive(spark, str(tmp_path)), rows)


def test_scans_raw_response_directory_recursively(spark, tmp_path):
    (tmp_path / "monday").mkdir()
    (tmp_path / "monday" / "first.json").write_text(poll("bikes", [VEHICLE, VEHICLE]))
    (tmp_path / "second.json").write_text("<html>")
    responses_df = landing.read_response_files(spark, str(tmp_path))
    assert responses_df.select("doc_id").distinct().count() == 2
    assert feeds.scan_records(responses_df, feeds.VEHICLES).count() == 2


def test_fetch_time_filter_uses_half_open_interval(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, vehicle_feed=[(n, hour(n), "{}") for n in range(4)]
    )
    filtered_landing = landing.Landing(spark, data_dir, hour(1), hour(3))
    assert_rows_equal(filtered_landing.vehicles().select("doc_id"), [(1,), (2,)])
    assert filtered_landing.with_earlier_replies().vehicles().count() == 3


def test_scans_keep_records_with_out_of_range_timestamps(spark, tmp_path):
    timestamps = (1_733_702_400_000, -(10**20))
    polls = [
        json.dumps({"last_updated": ts, "data": {"bikes": [VEHICLE]}})
        for ts in timestamps
    ]
    data_dir = write_tables(
        tmp_path,
        vehicle_feed=[(n, START, body) for n, body in enumerate(polls)],
        weather_feed=[
            (n, START, weather_response(dt=ts)) for n, ts in enumerate(timestamps)
        ],
    )
    vehicles_df = scans.scan_vehicles(spark, data_dir, strict=True)
    assert_rows_equal(vehicles_df.select("bike_id", "last_updated"), [("v1", None)] * 2)
    assert_rows_equal(
        scans.scan_weather(spark, data_dir).select("temp", "observed_at"),
        [(4.5, None)] * 2,
    )
