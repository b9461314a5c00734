"""Tests for streams whose provider and station lists change at runtime. All responses are synthetic."""

import random
import re

from kerbflow import schemas
from kerbflow.plans.lake.jobs import Lookups
from kerbflow.plans.lake.store import Lake
from kerbflow.schemas import TIMESTAMP_NTZ, columns
from kerbflow.sources.landing import Landing
from kerbflow.sources.tables import LoadTable, Table
from kerbflow.streaming.availability import LiveStationAvailability
from kerbflow.streaming.live_lake import LiveLake
from kerbflow.streaming.validity import ValidityIndex
from tests.compare import assert_rows_equal
from tests.samples import make_df, hour, poll, station_report
from tests.site import PROVIDERS, VEHICLE

TIMES_SCHEMA = columns(last_updated=TIMESTAMP_NTZ)


def test_validity_index_returns_effective_snapshot_regardless_of_arrival_order(
    spark, tmp_path
):
    snapshots = LoadTable(spark, str(tmp_path / "lists"), TIMES_SCHEMA, "last_updated")
    index, snapshot_times = ValidityIndex(snapshots, str(tmp_path / "index")), []
    lookup_times = [hour(i / 2) for i in range(48 * 9 - 1)]
    days = {hour(24 * day).date() for day in range(9)}
    hours_by_load = {
        "a": [100, 110],
        "b": [190, 119.5, 110],
        "c": [30],
        "d": [95, 95.5],
    }
    for load_id, hours in hours_by_load.items():
        batch_times = list(map(hour, hours))
        snapshot_times += batch_times
        snapshots.append(make_df(spark, TIMES_SCHEMA, list(zip(batch_times))), load_id)
        required_days = (
            days if load_id == "a" else random.Random(1).sample(sorted(days), 2)
        )
        affected_days = index.update(load_id, required_days)
        expected = {
            ts: max((t for t in snapshot_times if t <= ts), default=min(snapshot_times))
            for ts in lookup_times
        }
        actual_df = index.look_up(
            make_df(spark, TIMES_SCHEMA, list(zip(lookup_times))), days, "list", load_id
        )
        assert_rows_equal(
            actual_df,
            [
                (ts, snapshot_ts, snapshot_ts in batch_times)
                for ts, snapshot_ts in expected.items()
            ],
        )
    assert affected_days == {hour(24 * day).date() for day in (3, 4, 5)}


def test_batch_prunes_date_partitions_and_corrects_all_loads_in_one_write(
    spark, site, monkeypatch
):
    zones = Lookups(Landing(spark, site.folder("landing"))).zones
    job = LiveLake(spark, site.folder("lake"), zones)

    def run_batch(load_id, poll_hours, providers_by_hour):
        responses = [
            ("vehicles", poll("bikes", [VEHICLE], hour(h))) for h in poll_hours
        ]
        responses += [
            ("providers", poll("providers", providers, hour(h)))
            for h, providers in providers_by_hour.items()
        ]
        rows = [
            (doc_id, feed, hour(0), body)
            for doc_id, (feed, body) in enumerate(responses)
        ]
        job(make_df(spark, schemas.STATION_DOCUMENTS, rows), load_id)

    def spy_scan(table, schema, paths):
        scanned_paths.extend(paths)
        return original_scan(table, schema, paths)

    def spy_overwrite(table, *args, **kwargs):
        written_tables.append(table)
        original_overwrite(table, *args, **kwargs)

    run_batch("before-any-list", range(8, 144, 24), {})
    run_batch("lists", [81], dict.fromkeys(range(2, 144, 24), PROVIDERS))
    scanned_paths = []
    written_tables = []
    original_scan = Table._scan
    original_overwrite = Table._overwrite
    monkeypatch.setattr(Table, "_scan", spy_scan)
    monkeypatch.setattr(Table, "_overwrite", spy_overwrite)
    run_batch("emptied", [], {76: []})
    scanned_days = {
        re.search(r"service_date=2024-12-(\d+)", path)[1] for path in scanned_paths
    }
    assert (
        scanned_days == {"11", "12", "13"}
        and written_tables.count(job.vehicle_log) == 1
    )
    expected = [(hour(h + 1), hour(h - 5)) for h in range(8, 144, 24) if h != 80]
    assert_rows_equal(
        job.vehicle_log.read().select("last_updated", "providers_at"), expected
    )


def test_new_station_is_counted_without_stream_restart(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.create()

    def load_stations(load_id, **zone_by_station):
        rows = [
            (station_id, "", "pedal", 47.37, 8.53, "Zone", qnr)
            for station_id, qnr in zone_by_station.items()
        ]
        lake.station_loc.append(make_df(spark, schemas.STATION_LOC, rows), load_id)

    load_stations("first", old=1)
    lake.providers.append(
        make_df(spark, schemas.PROVIDERS, [("pedal", "", "Bike", "")])
    )
    status_rows = [
        station_report("old", hour(8), 3),
        station_report("old", hour(32), 4),
        station_report("new", hour(32), 5),
    ]
    lake.station_status.append(make_df(spark, schemas.STATION_STATUS, status_rows))
    job = LiveStationAvailability(lake, str(tmp_path / "sums"))
    query = job.start(str(tmp_path / "checkpoint"), "1 second")
    monday = [hour(8).date()]

    def assert_tuesday_totals(*zone_totals):
        query.processAllAvailable()
        assert_rows_equal(
            job.table.read([hour(32).date()]),
            [("pedal", hour(32), *z) for z in zone_totals],
        )

    try:
        assert_tuesday_totals((1, 1, 4))
        monday_files = job.table.read(monday).inputFiles()
        load_stations("second", old=1, new=1)
        assert_tuesday_totals((1, 2, 9))
        load_stations("second", new=2)
        assert_tuesday_totals((1, 1, 4), (2, 1, 5))
        assert job.table.read(monday).inputFiles() == monday_files
    finally:
        query.stop()
