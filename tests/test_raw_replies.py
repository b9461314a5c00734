"""Tests for batch and streaming ingestion of raw response files.

All responses, including the malformed ones, are synthetic.
"""

import logging
import os

import pytest
from pyspark.errors import StreamingQueryException

from kerbflow.plans.lake import jobs
from kerbflow.plans.lake.store import Lake
from kerbflow.plans.lake.transforms import DEFAULT_RULES
from kerbflow.plans.warehouse import jobs as warehouse_jobs
from kerbflow.plans.warehouse import star
from kerbflow.sources import landing
from kerbflow.sources.landing import Landing, RawLanding
from kerbflow.streaming import runner
from kerbflow.streaming.availability import RunningCounts
from kerbflow.streaming.live_star import LiveStar
from tests.compare import assert_rows_equal
from tests.samples import (
    documents,
    to_epoch_seconds,
    hour,
    poll,
    weather_response,
    write_tables,
)
from tests.site import LOCATION, PROVIDERS, STATION, VEHICLE, expected_facts_at

MILLISECOND_TIMESTAMP_POLL = poll("bikes", [VEHICLE]).replace(",", "000,", 1)


def land_file(path, body, modified_at):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(body)
    os.utime(path, (to_epoch_seconds(modified_at), to_epoch_seconds(modified_at)))


def make_live_star(spark, site):
    output_dirs = map(site.folder, ("lake", "warehouse"))
    return LiveStar(RawLanding(spark, site.folder("landing")), *output_dirs)


def test_load_reads_each_response_once_and_logs_skipped_counts(spark, site, caplog):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    responses_df = documents(spark, poll("bikes", [VEHICLE]), "<html>", "{}", None, "")
    responses_df = responses_df.mapInArrow(count_rows, responses_df.schema)
    table = Lake(spark, site.folder("lake")).vehicle_log
    lookups = jobs.Lookups(Landing(spark, site.folder("landing")))
    with caplog.at_level(logging.INFO, "kerbflow"):
        jobs.load_vehicles(table, lookups, DEFAULT_RULES, responses_df, "a")
    assert (rows_read.value, table.read().count()) == (5, 1)
    assert "{'empty': 2, 'not_json': 1, 'no_time': 1}" in caplog.text


def test_unstorable_timestamps_are_recorded_until_corrected_even_if_no_rows_load(
    spark, tmp_path
):
    table = Lake(spark, str(tmp_path / "lake")).vehicle_log
    lookups_without_providers = jobs.Lookups(Landing(spark, write_tables(tmp_path)))
    for body, expected in (
        (MILLISECOND_TIMESTAMP_POLL, [(0, hour(0))]),
        (poll("bikes", [VEHICLE]), []),
    ):
        jobs.load_vehicles(
            table, lookups_without_providers, DEFAULT_RULES, documents(spark, body), "a"
        )
        assert_rows_equal(jobs.get_unstorable_documents_table(table).read(), expected)


def test_hourly_load_prunes_older_days_and_assigns_each_file_to_one_hour(
    spark, tmp_path
):
    file_hours = {
        "2024-12-09/a": 5,
        "2024-12-09/b": 24.1,
        "2024-12-10/c": 24.5,
        "2024-12-10/d": 26,
    }
    for name, offset in (file_hours | {"e": 24.2, "f": 3, ".g": 24.3}).items():
        land_file(tmp_path / "vehicles" / name, name[-1], hour(offset))
    hourly_df = RawLanding(spark, str(tmp_path), hour(24), hour(25)).vehicles()
    assert_rows_equal(hourly_df.select("body"), zip("ce"))
    assert not any("2024-12-09" in file for file in hourly_df.inputFiles())
    previous_hour = RawLanding(spark, str(tmp_path), hour(23), hour(24))
    assert_rows_equal(previous_hour.vehicles().select("body"), zip("b"))
    assert_rows_equal(
        previous_hour.with_earlier_replies().vehicles().select("body"), zip("abf")
    )


def test_load_files_skips_old_days_without_all_days_flag(spark, site, monkeypatch):
    listed_entries = []
    original_entries_from = landing._entries_from

    def entries_from_spy(*args):
        listed_entries.extend(entries := original_entries_from(*args))
        return entries

    site.run("load-files", "landing lake")
    for day in ("2024-12-09", "9999-01-01"):
        land_file(
            site.root / f"landing/vehicles/{day}/1.json",
            poll("bikes", [VEHICLE]),
            hour(1),
        )
    monkeypatch.setattr(landing, "_entries_from", entries_from_spy)
    table = Lake(spark, site.folder("lake")).vehicle_log
    site.run("load-files", "landing lake")
    assert table.read().count() == 2
    assert not any(
        entry.endswith(("vehicles", "2024-12-09")) for entry in listed_entries
    )
    site.run("load-files --all-days", "landing lake")
    assert table.read().count() == 3


def test_raw_file_stream_matches_table_stream_without_duplicates(spark, site):
    def run_stream(name, command):
        site.run(
            f"{command} {site.folder(name)} --checkpoint {site.folder(name)}-at",
            "landing",
        )

    for time in (hour(8), hour(7.25)):
        site.land(
            "vehicle_feed", time, poll("bikes", [VEHICLE], time).replace(" ", "\n")
        )
        os.utime(
            site.root / f"landing/vehicles/{site.landed}.json",
            (to_epoch_seconds(time), to_epoch_seconds(time)),
        )
        site.land("vehicle_feed", time, "<html>")
        run_stream("files", "stream-ingest vehicles --raw --lake")
        run_stream("counts", "follow-feed hourly-availability --raw --output")
    run_stream("tables", "stream-ingest vehicles --lake")
    from_files, from_tables = (
        Lake(spark, site.folder(name)) for name in ("files", "tables")
    )
    assert_rows_equal(from_files.vehicle_log.read(), from_tables.vehicle_log.read())
    counts = RunningCounts(spark, site.folder("counts"))
    assert_rows_equal(
        counts.read(), [("glyvo", hour(8), 1, 2), ("glyvo", hour(9), 1, 1)]
    )
    assert counts.changes.read().count() == 3


def test_stream_skips_earlier_days_and_resumes_with_any_first_day(spark, tmp_path):
    def run_stream(first_day, *new_files):
        def collect_bodies(batch_df, _):
            bodies.extend(row.body for row in batch_df.collect())

        for name in new_files:
            land_file(tmp_path / "area [1]" / "vehicles" / name, name, hour(0))
        bodies = []
        raw_landing = RawLanding(
            spark, str(tmp_path / "area [1]"), first_day=first_day.date()
        )
        responses_df = runner.read_raw_stream(raw_landing, ["vehicles", "weather"])
        runner.start(
            responses_df, collect_bodies, str(tmp_path / "checkpoint")
        ).awaitTermination()
        return sorted(bodies)

    earlier = ["1999-12-31/a", "2024-11-30/a", "2024-12-08/07/a"]
    in_range = ["2024-12-09/a", "2024-12-10/07/a", "2025-01-01/a"]
    undated = [
        "17.json",
        "2023/a",
        "2023-01/a",
        "2023-01-01.json",
        "20230101/a",
        "more/a",
    ]
    hidden = [".18.json", "_staged/a", "2024-12-09/.b"]
    assert run_stream(hour(0), *earlier, *in_range, *undated, *hidden) == sorted(
        in_range + undated
    )
    assert run_stream(hour(24), "2024-12-09/late", "2024-12-11/a") == ["2024-12-11/a"]
    assert run_stream(hour(0).min) == [*earlier, "2024-12-09/late"]


def test_star_stream_skips_days_before_first_day(spark, site):
    extra_poll = poll("bikes", [VEHICLE], hour(7))
    land_file(site.root / "landing/vehicles/2024-12-08/1.json", extra_poll, hour(0))
    site.run("stream-star --first-day 2024-12-09", "landing lake warehouse checkpoint")
    assert_rows_equal(
        make_live_star(spark, site).warehouse.fact.read(), expected_facts_at(hour(8), 1)
    )
    with pytest.raises(ValueError, match="needs --raw"):
        site.run(
            "stream-ingest vehicles --first-day 2024-12-09", "landing lake checkpoint"
        )


def test_late_responses_rewrite_only_affected_partitions(spark, site):
    job = make_live_star(spark, site)
    fact = job.warehouse.fact

    def run_and_get_rewritten_days():
        files_before = set(fact.read().inputFiles())
        job.start(site.folder("checkpoint")).awaitTermination()
        assert_rows_equal(fact.read(), star.fact_availability(job.lake.rows()))
        return {
            int(file.split("/")[-2][-2:])
            for file in set(fact.read().inputFiles()) - files_before
        }

    site.land("vehicle_feed", hour(31), poll("bikes", [VEHICLE], hour(31)))
    assert run_and_get_rewritten_days() == {9}
    assert_rows_equal(fact.read(), expected_facts_at(hour(8), 1))

    site.land("weather_feed", hour(40), weather_response(hour(31), code=500))
    site.land("provider_feed", hour(40), poll("providers", PROVIDERS, hour(40)))
    assert run_and_get_rewritten_days() == {10}

    updated_conditions = [{"id": 500, "main": "Rain", "description": "drizzle"}]
    site.land(
        "weather_feed", hour(60), weather_response(dt=None, weather=updated_conditions)
    )
    assert run_and_get_rewritten_days() == {10}
    assert (
        job.warehouse.weather.read().count() == job.warehouse.time.read().count() == 3
    )

    renamed_station_poll = poll(
        "stations", [STATION | LOCATION | {"name": "Quay"}], hour(70)
    )
    site.land("station_feed", hour(70), renamed_station_poll, "information")
    assert run_and_get_rewritten_days() == {9}
    assert (
        job.warehouse.provider.read().count(),
        job.warehouse.location.read().count(),
    ) == (2, 1)


def test_failure_between_lake_and_warehouse_does_not_duplicate_files_or_ids(
    spark, site, monkeypatch
):
    job = make_live_star(spark, site)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(warehouse_jobs, "apply_load", lambda *_: 1 / 0)
        job.start(site.folder("checkpoint")).awaitTermination()
    site.poll(hour(2))
    site.run("stream-star", "landing lake warehouse checkpoint")
    assert_rows_equal(
        job.warehouse.fact.read(),
        expected_facts_at(hour(8), 1) + expected_facts_at(hour(3), 2),
    )
