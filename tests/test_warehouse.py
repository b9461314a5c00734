"""Tests for the warehouse load jobs, with hand-computed expected results for one day."""

import datetime as dt

import pytest

from kerbflow.plans.lake.jobs import LakeLoader
from kerbflow.plans.lake.store import Lake
from kerbflow.plans.lake.transforms import LoadRules
from kerbflow.plans.warehouse import jobs, star
from kerbflow.plans.warehouse.store import Warehouse
from kerbflow.sources.landing import Landing
from tests.compare import assert_matches_reference_sql, assert_rows_equal
from tests.samples import at, station_report, sighting, write_tables

RUN_DATE = dt.date(2023, 11, 15)


def on_day(time):
    return at(f"2023-11-14 {time}")


LAKE = {
    "providers": [
        ("glyvo", "Glyvo", "E-Scooter", "A"),
        ("glyvo", "Glyvo", "E-Scooter", "B"),
        ("pedal", "Pedal", "Bike", "B"),
        ("cars", "Cars", "Car", None),
    ],
    "station_loc": [
        ("s1", "Place d'Or", "pedal", 47.375, 8.53, "Centre", 1),
        ("s1", "Place d'Or", "pedal", 47.376, 8.53, "Centre", 1),
        ("s2", "Lakeside", "pedal", 47.36, 8.54, "Centre", 1),
        ("garage", "Garage", "cars", 47.38, 8.57, "East", 2),
    ],
    "station_status": [
        station_report("s1", on_day("08:05"), 3),
        station_report("s2", on_day("08:05"), 4),
        station_report("garage", on_day("08:05"), 9),
        station_report("unlisted", on_day("08:05"), 5),
        station_report("s1", on_day("09:05"), 7, renting=False),
        station_report("s2", on_day("09:05"), None),
    ],
    "vehicle_log": [
        sighting("first of the day", at("2023-11-13 23:30:00")),
        sighting("day before", at("2023-11-13 23:29:59")),
        sighting("seen twice", on_day("08:05")),
        sighting("seen twice", on_day("08:20")),
        sighting(None, on_day("08:05")),
        sighting("disabled", on_day("08:05"), disabled=True),
        sighting("state unknown", on_day("08:05"), disabled=None),
        sighting("unlisted provider", on_day("08:05"), qnr=2, provider="newcomer"),
        sighting("hour without weather", on_day("10:05")),
        sighting("day after", on_day("23:30")),
    ],
    "weather_log": [
        (1, "4.5", "800", "47.37", "8.55", "2.5", at("2023-11-13 23:55")),
        (2, "7.5", "500", "47.37", "8.55", "5.25", on_day("08:02")),
        (3, "8.25", "500", "47.37", "8.55", "None", on_day("08:58")),
        (4, "8.5", "999", "47.37", "8.55", "6.75", on_day("09:10")),
        (5, "3.5", "800", "47.37", "8.55", "1.5", on_day("23:40")),
    ],
    "weather_info": [("800", "open sky", "Clear")] * 2 + [("500", "thin rain", "Rain")],
}
EXPECTED_FACTS = [
    ("glyvo", on_day("00:00"), 1, 1, 1),
    ("glyvo", on_day("08:00"), 2, 1, 3),
    ("newcomer", on_day("08:00"), 2, 2, 1),
    ("pedal", on_day("08:00"), 2, 1, 7),
    ("pedal", on_day("09:00"), 3, 1, 0),
    ("pedal", on_day("09:00"), 4, 1, 0),
]


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, write_tables(tmp_path / "lake", **LAKE))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_nightly_job_loads_only_previous_day(lake, warehouse):
    jobs.load_previous_day(lake, warehouse, RUN_DATE)
    assert_rows_equal(warehouse.fact.read(), EXPECTED_FACTS)
    assert_rows_equal(
        warehouse.weather.read(),
        [
            (1, "open sky", "Clear", 4.5, 2.5),
            (2, "thin rain", "Rain", 7.5, 5.25),
            (3, "thin rain", "Rain", 8.25, None),
            (4, None, None, 8.5, 6.75),
        ],
    )
    hours = [
        (on_day(f"{hour:02}:00"), "Tuesday", 46, hour, 14, 11, 23)
        for hour in (0, 8, 9, 9)
    ]
    assert_rows_equal(warehouse.time.read(), hours)


def test_provider_with_two_names_doubles_station_fact_rows_and_sums(spark, tmp_path):
    providers = [*LAKE["providers"], ("pedal", "Pedal Ltd", "Bike", "B")]
    lake = Lake(spark, write_tables(tmp_path, **(LAKE | {"providers": providers})))
    fact_df = star.fact_availability(lake.rows()).filter(
        "provider_id = 'pedal' AND weather_id = 2"
    )
    assert_rows_equal(fact_df.select("no_of_vehicles"), [(14,), (14,)])


def test_catch_up_reloads_failed_day_and_skips_loaded_days(
    lake, warehouse, monkeypatch
):
    jobs.catch_up(lake, warehouse, before=RUN_DATE)
    loaded_files = warehouse.fact.read().inputFiles()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(star, "dim_time", lambda *_: 1 / 0)
        jobs.catch_up(lake, warehouse)
    assert warehouse.fact.read([RUN_DATE]).count() == 1
    assert RUN_DATE not in warehouse.loaded_days()

    assert jobs.catch_up(lake, warehouse) == [RUN_DATE]
    assert jobs.catch_up(lake, warehouse) == []
    assert set(loaded_files) < set(warehouse.fact.read().inputFiles())
    expected_counts = [(dt.date(2023, 11, 14), 6, 12, 4, 4), (RUN_DATE, 1, 1, 1, 1)]
    assert_rows_equal(jobs.daily_row_counts(warehouse), expected_counts)


def test_late_arriving_polls_backfill_facts_idempotently(
    spark, tmp_path, warehouse, awkward_data
):
    lake = Lake(spark, str(tmp_path / "lake"))
    loader = LakeLoader(
        Landing(spark, awkward_data), lake, LoadRules(arrival="punctual")
    )
    jobs.build_from_feeds(loader, warehouse)
    star_join_sql = """SELECT * FROM fact JOIN weather USING (weather_id) JOIN time USING (nearest_hour)
        JOIN provider USING (provider_id) JOIN location ON qnr = location_id"""
    assert not spark.sql(star_join_sql).isEmpty()
    for _ in range(2):
        assert jobs.load_late_polls(loader, warehouse, "late")
        assert_matches_reference_sql(
            warehouse.fact.read(), "feeds_to_star", awkward_data
        )
