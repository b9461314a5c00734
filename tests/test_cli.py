"""End-to-end CLI tests covering several days of data lake operations."""

import pytest

from kerbflow import schemas
from kerbflow.cli import main
from kerbflow.plans.lake.jobs import Lookups, get_unstorable_documents_table
from kerbflow.plans.lake.store import Lake
from kerbflow.plans.quality.quarantine import Quarantine
from kerbflow.plans.warehouse.store import Warehouse
from kerbflow.sources import feeds
from kerbflow.sources.landing import Landing
from kerbflow.streaming import ingest
from kerbflow.streaming.availability import HourlyAvailability
from tests.compare import assert_rows_equal
from tests.samples import make_df, hour, poll, weather_response
from tests.site import LOCATION, STATION, VEHICLE, expected_facts_at


def test_incremental_loads_extend_existing_warehouse(spark, site):
    site.run("build", "landing lake warehouse")
    site.poll(hour(31))
    for _ in range(2):
        site.run(
            "load everything --fetched-from 2024-12-10 --load-id tuesday",
            "landing lake",
        )
    site.run("load-warehouse --run-date 2024-12-11", "lake warehouse")
    fact_table = Warehouse(spark, site.folder("warehouse")).fact
    assert_rows_equal(
        fact_table.read(),
        expected_facts_at(hour(8), 1) + expected_facts_at(hour(32), 2),
    )

    site.run(f"query station_reliability --data {site.folder('lake')}", "output")
    assert_rows_equal(
        spark.read.parquet(site.folder("output")), [("s", 2, 2, 0, 4.0, 1.0)]
    )


def test_load_rules_are_configurable(spark, site):
    site.run("load vehicles --providers pedal --offset Asia/Tokyo", "landing lake")
    site.run("load vehicles --json-keys bike_id=vehicle_type", "landing lake")
    site.run("load vehicles --box 47.38 47.4 8.5 8.6", "landing lake")
    loaded_df = Lake(spark, site.folder("lake")).vehicle_log.read()
    assert_rows_equal(
        loaded_df.select("vehicle_id", "provider_id", "last_updated"),
        [(None, "pedal", hour(16)), ("E-Scooter", "glyvo", hour(8))],
    )


def test_streaming_ingest_feeds_downstream_aggregation(spark, site):
    for time in (hour(8), hour(7.25)):
        site.poll(time)
        site.run(
            f"stream-ingest vehicles --checkpoint {site.folder('ingest')}",
            "landing lake",
        )
        site.run("follow-lake hourly-availability", "lake output checkpoint")
    counts_df = HourlyAvailability(spark, site.folder("output")).table.read()
    assert_rows_equal(counts_df, [("glyvo", hour(8), 1, 2), ("glyvo", hour(9), 1, 1)])


def test_maintenance_commands_run_on_populated_lake(spark, site):
    site.run("load everything --arrival punctual", "landing lake")
    site.land(
        "vehicle_feed",
        hour(12),
        poll("bikes", [VEHICLE | {"bike_id": "late"}], hour(7)),
    )
    site.run("load-dimensions", "landing lake warehouse")
    site.run("catch-up --before 2024-12-10", "lake warehouse")
    site.run("late-polls --load-id late", "landing lake warehouse")
    fact_df = Warehouse(spark, site.folder("warehouse")).fact.read()
    assert_rows_equal(
        fact_df.select("provider_id", "no_of_vehicles"), [("glyvo", 2), ("pedal", 4)]
    )

    site.land(
        "vehicle_feed",
        hour(20),
        poll("bikes", [VEHICLE | {"bike_id": "old"}], hour(20)),
    )
    site.run("load unzoned-vehicles", "landing lake")
    site.run("migrate", "landing lake")
    site.run("compact --all-days", "lake output")
    compacted_df = Lake(spark, site.folder("output")).vehicle_log.read()
    assert_rows_equal(compacted_df.select("vehicle_id"), [(None,), ("late",), ("old",)])


def test_commands_populate_their_output_tables(spark, site):
    site.run("load everything", "landing lake")
    cases = {
        "quarantine": ("landing", "accepted", 5),
        "station-history": ("landing", "copy-1", 1),
        "merge stations": ("landing lake", "copy-0", 1),
        "follow-feed daily-cutoff": ("landing", "totals", 2),
        "follow-lake station-availability": ("lake", "totals", 1),
        "follow-lake weather-join": ("lake", "matched", 1),
    }
    for i, (command, (path_options, table, expected_count)) in enumerate(cases.items()):
        output_dir = site.folder(f"output-{i}")
        checkpoint_arg = (
            f"--checkpoint {output_dir}-checkpoint"
            if command.startswith("follow")
            else ""
        )
        site.run(f"{command} --output {output_dir} {checkpoint_arg}", path_options)
        assert (
            spark.read.parquet(f"{output_dir}/{table}").count() == expected_count
        ), command


def test_compacting_one_day_preserves_other_partitions(spark, site):
    site.poll(hour(31))
    site.run("load everything", "landing lake")
    for day in ("2024-12-09", "2024-12-10", "2024-12-09"):
        site.run(f"compact --days {day}", "lake output")
    compacted_df = Lake(spark, site.folder("output")).vehicle_log.read()
    assert_rows_equal(compacted_df.select("last_updated"), [(hour(8),), (hour(32),)])


def test_rerunning_earlier_weather_load_preserves_ids(spark, site):
    monday_command = "load everything --arrival punctual --fetched-before 2024-12-10 --load-id monday"
    site.run(monday_command, "landing lake")
    site.poll(hour(31))
    site.run(
        "load everything --fetched-from 2024-12-10 --load-id tuesday", "landing lake"
    )
    site.run("load-warehouse --all-days", "lake warehouse")
    site.land("weather_feed", hour(3), weather_response(hour(3)))
    site.land("vehicle_feed", hour(12), poll("bikes", [VEHICLE], hour(3)))
    site.run(monday_command, "landing lake")
    weather_df = Lake(spark, site.folder("lake")).weather_log.read()
    assert_rows_equal(
        weather_df.select("id", "time_request"),
        [(1, hour(8)), (2, hour(32)), (3, hour(4))],
    )

    site.run("late-polls --load-id late", "landing lake warehouse")
    warehouse = Warehouse(spark, site.folder("warehouse"))
    assert (
        warehouse.fact.read().join(warehouse.weather.read(), "weather_id").count() == 5
    )
    site.run("report provider_zone_share --days 2024-12-10", "warehouse output")
    shares_df = spark.read.parquet(site.folder("output"))
    assert_rows_equal(
        shares_df.select("provider_id", "share"), [("glyvo", 0.2), ("pedal", 0.8)]
    )


def test_millisecond_timestamp_passes_quarantine_once_and_is_reported_on_load(
    spark, site, caplog
):
    site.land("vehicle_feed", hour(9), "<html>")
    site.land("vehicle_feed", hour(9), poll("bikes", [VEHICLE]).replace(",", "000,", 1))
    for _ in range(2):
        site.run("quarantine", "landing output")
    quarantine = Quarantine(spark, site.folder("output"))
    assert_rows_equal(quarantine.rejected.read().select("reason"), [("not_json",)])
    assert quarantine.accepted.read().count() == site.landed - 1

    site.run("load vehicles", "landing lake")
    table = Lake(spark, site.folder("lake")).vehicle_log
    assert_rows_equal(
        get_unstorable_documents_table(table).read(), [(site.landed, hour(9))]
    )
    assert "cannot be stored" in caplog.text and table.read().count() == 1


def test_downstream_counts_reflect_latest_version_of_overwritten_load(spark, site):
    for options, expected in (("", [(1,)]), ("", [(1,)]), ("--providers nobody", [])):
        site.run(f"load vehicles --load-id first {options}", "landing lake")
        site.run("follow-lake hourly-availability", "lake output checkpoint")
        counts_df = HourlyAvailability(spark, site.folder("output")).table.read()
        assert_rows_equal(counts_df.select("no_of_vehicles"), expected)


def test_running_stream_picks_up_new_stations_without_rereading_old_snapshots(
    spark, site, monkeypatch
):
    scanned_counts = []
    original_newest_poll = feeds.newest_poll

    def spy_newest_poll(documents, feed):
        if feed == feeds.STATION_INFORMATION:
            scanned_counts.append(documents.count())
        return original_newest_poll(documents, feed)

    monkeypatch.setattr(feeds, "newest_poll", spy_newest_poll)
    lake = Lake(spark, site.folder("lake"))
    lookups = Lookups(Landing(spark, site.folder("landing")), lake=lake)
    job = ingest.make_station_ingest_job(lake.station_status, lookups)
    for i in (1, 2, 3):
        body = poll("stations", [STATION | LOCATION | {"station_id": f"{i}"}], hour(i))
        site.land("station_feed", hour(i), body, "information")
        job(make_df(spark, schemas.DOCUMENTS, [(i, hour(i), body)]), f"batch-{i}")
    assert_rows_equal(
        lake.station_status.read().select("station_id"), [("1",), ("2",), ("3",)]
    )
    assert scanned_counts == [2, 2, 2]


def test_raw_files_load_exactly_once_and_match_table_loads(spark, site):
    site.run("load-files", "landing lake")
    site.poll(hour(8))
    site.run("load-files", "landing lake")
    site.run(f"load vehicles --lake {site.folder('from-tables')}", "landing")
    site.run(f"load vehicles --raw --lake {site.folder('from-files')}", "landing")
    expected_df, *actual_dfs = (
        Lake(spark, site.folder(name)).vehicle_log.read()
        for name in ("from-tables", "from-files", "lake")
    )
    for actual_df in actual_dfs:
        assert_rows_equal(actual_df, expected_df)
    loaded_files_df = spark.read.parquet(site.folder("lake/loaded_files.parquet"))
    assert_rows_equal(
        loaded_files_df.select("doc_id", "rows_loaded"),
        enumerate([2, 1, 1, 1, 2, 1, 1, 2], 1),
    )


def test_new_zones_apply_to_later_loads_and_failed_import_preserves_existing_zones(
    spark, site
):
    site.run("load everything", "landing lake")
    site.import_zone(2)
    for invalid_geojson in ('{"features": [', "{}"):
        (site.root / "zones").write_text(invalid_geojson)
        with pytest.raises(Exception, match="MALFORMED|no polygon"):
            site.run(f"import-zones {site.folder('zones')}", "landing")
    site.run("load vehicles", "landing lake")
    for _ in range(2):
        site.run("rezone --all-days", "landing lake output")
    for lake_name, expected_zones in (("lake", [(1,), (2,)]), ("output", [(2,), (2,)])):
        assert_rows_equal(
            Lake(spark, site.folder(lake_name)).vehicle_log.read().select("qnr"),
            expected_zones,
        )


def test_sql_resolves_tables_by_name_and_facts_survive_source_row_expiry(spark, site):
    def run_sql(statement):
        output_dir = site.folder(f"answer-{len(list(site.root.glob('answer-*')))}")
        path_args = [f"--{name}={site.folder(name)}" for name in ("lake", "warehouse")]
        main(["sql", statement, "--output", output_dir, *path_args])
        return spark.read.parquet(output_dir)

    fact_query = "SELECT * EXCEPT (service_date) FROM warehouse.fact"
    site.run("create-tables", "lake warehouse")
    assert run_sql(fact_query).schema == schemas.FACT
    site.run("load everything", "landing lake")
    site.run("expire --keep-from 2024-12-10", "lake")
    site.run("load-warehouse --days 2024-12-09", "lake warehouse")
    assert_rows_equal(run_sql(fact_query), expected_facts_at(hour(8), 1))
    assert_rows_equal(run_sql("SELECT count(*) AS n FROM lake.vehicle_log"), [(0,)])
