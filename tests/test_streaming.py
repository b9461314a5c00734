"""Tests for streaming jobs with out-of-order data, replayed batches and crashes."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from kerbflow import schemas
from kerbflow.functions.clock import nearest_epoch_hour
from kerbflow.plans.lake.jobs import Lookups
from kerbflow.plans.lake.store import Lake
from kerbflow.plans.warehouse import star
from kerbflow.sources.landing import Landing
from kerbflow.streaming import availability, ingest, queries, runner
from kerbflow.streaming.alerts import EmptyStationAlerts
from kerbflow.streaming.closed_hours import ClosedHours
from kerbflow.streaming.live_lake import LiveLake
from kerbflow.streaming.replay import replay
from kerbflow.streaming.sightings import UniqueSightings
from tests.compare import (
    assert_matches_reference_sql,
    assert_rows_equal,
    get_reference_rows,
)
from tests.samples import (
    documents,
    make_df,
    hour,
    station_report,
    sighting,
    weather_response,
    write_parquet,
)


def feed_out_of_order(job, df):
    """Run `job` on two hash-split batches that overlap in event time, replaying the second."""
    bucket = pmod(xxhash64(*df.columns), 2)
    for batch_id in (0, 1, 1):
        job(df.filter(bucket == batch_id), f"batch-{batch_id}")


@pytest.fixture
def lake(spark, awkward_data):
    return Lake(spark, awkward_data).rows()


@pytest.fixture
def landing(spark, awkward_data):
    return Landing(spark, awkward_data)


def test_hourly_counts_handle_out_of_order_batches(spark, tmp_path, lake, awkward_data):
    job = availability.HourlyAvailability(spark, str(tmp_path))
    feed_out_of_order(job, lake.vehicle_log)
    assert_matches_reference_sql(
        job.table.read(), "stream_hourly_availability", awkward_data
    )


def test_sighting_deduplication_handles_out_of_order_batches(
    spark, tmp_path, landing, awkward_data
):
    job = UniqueSightings(spark, str(tmp_path))
    feed_out_of_order(job, landing.vehicles())
    assert_matches_reference_sql(
        job.table.read(), "stream_unique_sightings", awkward_data
    )


def test_vehicle_ingest_handles_out_of_order_batches(
    spark, tmp_path, landing, awkward_data
):
    table = Lake(spark, str(tmp_path)).vehicle_log
    feed_out_of_order(
        ingest.make_vehicle_ingest_job(table, Lookups(landing)), landing.vehicles()
    )
    assert_matches_reference_sql(table.read(), "lake_free_floating", awkward_data)


def test_late_documents_are_quarantined_exactly_once(
    spark, tmp_path, landing, awkward_data
):
    job = availability.DailyCutoff(spark, str(tmp_path))
    feed_out_of_order(job, landing.vehicles())
    assert_matches_reference_sql(job.table.read(), "stream_daily_cutoff", awkward_data)
    recount_job = availability.DailyCutoff(spark, str(tmp_path / "recount"))
    recount_job(job.late_documents.read(), "all")
    late_df = (
        job.table.read()
        .filter("late_vehicles > 0")
        .withColumn("no_of_vehicles", lit(0))
    )
    assert not late_df.isEmpty()
    assert_rows_equal(recount_job.table.read(), late_df)


@pytest.mark.parametrize("weather_first", [True, False])
def test_weather_join_is_independent_of_stream_order(
    spark, tmp_path, lake, awkward_data, weather_first
):
    job = availability.WeatherJoin(spark, str(tmp_path))
    combined_df = job.combine(lake.vehicle_log, lake.weather_log)
    job(combined_df.filter(col("is_weather") == weather_first), "first")
    job(combined_df.filter(col("is_weather") != weather_first), "second")
    assert_matches_reference_sql(job.table.read(), "stream_weather_join", awkward_data)


def test_late_reports_merge_split_and_retract_alerts_across_days(spark, tmp_path):
    job = EmptyStationAlerts(spark, str(tmp_path))

    def run_and_check(load_id, hours, vehicles_available, expected_intervals):
        reports = [
            station_report("s", hour(offset), vehicles_available) for offset in hours
        ]
        job(make_df(spark, schemas.STATION_STATUS, reports), load_id)
        assert_rows_equal(
            job.table.read(),
            [("s", hour(a), hour(b), b - a + 1) for a, b in expected_intervals],
        )

    run_and_check("raise", [21, 22, 23, *range(25, 48)], 0, [(21, 23), (25, 47)])
    run_and_check("extend", [48, 49], 0, [(21, 23), (25, 49)])
    run_and_check("join", [24], 0, [(21, 49)])
    run_and_check("split-and-withdraw", [23, 30], 4, [(24, 29), (31, 49)])


def test_late_report_rewrites_only_partitions_with_changed_alerts(spark, tmp_path):
    job = EmptyStationAlerts(spark, str(tmp_path))
    morning_reports = [
        station_report("daily", hour(24 * day + offset), 0)
        for day in range(8)
        for offset in (5, 6, 7)
    ]
    long_run_reports = [
        station_report("long", hour(offset), 0) for offset in range(10, 130)
    ]
    job(
        make_df(spark, schemas.STATION_STATUS, morning_reports + long_run_reports),
        "history",
    )
    files_before = set(job.table.read().inputFiles())

    job(
        make_df(spark, schemas.STATION_STATUS, [station_report("other", hour(3), 0)]),
        "unrelated",
    )
    assert set(job.table.read().inputFiles()) == files_before
    job(
        make_df(spark, schemas.STATION_STATUS, [station_report("long", hour(9), 0)]),
        "earlier-start",
    )
    (rewritten_file,) = files_before - set(job.table.read().inputFiles())
    assert str(hour(130).date()) in rewritten_file
    assert_rows_equal(
        job.table.read().filter("hours > 3"), [("long", hour(9), hour(129), 121)]
    )
    assert job.table.read().count() == 9


def test_late_lookup_snapshots_correct_affected_polls(
    spark, tmp_path, landing, awkward_data
):
    job = LiveLake(spark, str(tmp_path), Lookups(landing).zones)
    feed_out_of_order(
        job, job.combine(landing.vehicles(), landing.stations(), landing.providers())
    )
    expected = get_reference_rows("stream_live_lake", awkward_data)
    vehicles_df = job.vehicle_log.read().select(
        "vehicle_id", "last_updated", "qnr", "providers_at"
    )
    assert_rows_equal(
        vehicles_df, [(*row[1:4], row[5]) for row in expected if row[0] == "vehicles"]
    )
    timestamp_columns = ("last_updated", "providers_at", "stations_at")
    reports_df = job.station_status.read().select("station_id", *timestamp_columns)
    assert_rows_equal(
        reports_df, [row[1:3] + row[5:] for row in expected if row[0] == "stations"]
    )


def test_weather_ids_are_sequential_across_batches_and_stable_on_replay(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    job = ingest.make_weather_ingest_job(lake.weather_log, lake.weather_info)
    job(
        documents(spark, weather_response(hour(8)), "{", weather_response(hour(7))),
        "first",
    )
    for _ in range(2):
        job(documents(spark, weather_response(hour(1))), "second")
    numbered_df = lake.weather_log.read().select("id", "time_request")
    assert_rows_equal(numbered_df, [(1, hour(8)), (2, hour(9)), (3, hour(2))])
    assert lake.weather_info.read().count() == 3


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_weather_stream_stores_all_observations_with_contiguous_ids(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    stored_df = queries.stream_weather_ingest(spark, data_dir)
    expected = get_reference_rows("weather_observations", data_dir)
    assert_rows_equal(stored_df.drop("id"), expected)
    assert_rows_equal(stored_df.select("id"), [(i + 1,) for i in range(len(expected))])


def test_query_that_crashes_after_write_resumes_without_double_counting(
    spark, tmp_path
):
    job = availability.HourlyAvailability(spark, str(tmp_path / "counts"))
    for i in range(2):
        file = tmp_path / "inbox" / f"{i}.parquet"
        write_parquet(file, schemas.VEHICLE_LOG, [sighting("v", hour(8))])
    stream_df = runner.read_stream(
        spark, str(tmp_path / "inbox"), schemas.VEHICLE_LOG, max_files=1
    )

    def write_and_crash(batch_df, load_id):
        job(batch_df, load_id)
        raise RuntimeError("crash")

    with pytest.raises(StreamingQueryException):
        runner.start(
            stream_df, write_and_crash, str(tmp_path / "checkpoint")
        ).awaitTermination()
    assert_rows_equal(job.table.read(), [("glyvo", hour(8), 1, 1)])
    runner.start(stream_df, job, str(tmp_path / "checkpoint")).awaitTermination()
    assert_rows_equal(job.table.read(), [("glyvo", hour(8), 1, 2)])


def test_replay_delivers_each_row_once_in_batches_with_unique_load_ids(spark):
    batches = {}

    def record_batch(batch_df, load_id):
        batches[load_id] = [row.id for row in batch_df.collect()]

    for _ in range(2):
        replay(record_batch, spark.range(10, numPartitions=1))
    assert len(batches) == 6
    assert sorted(sum(batches.values(), [])) == sorted([*range(10)] * 2)


def test_closed_hour_is_published_once_and_clock_skew_does_not_close_hours(
    spark, tmp_path
):
    job = ClosedHours(spark, str(tmp_path), wait_hours=2)

    def run_batch_twice(*hours):
        batch_df = make_df(
            spark,
            schemas.VEHICLE_LOG,
            [sighting("v", hour(offset)) for offset in hours],
        )
        for _ in range(2):
            job(batch_df, f"batch-{hours[0]}")
        return job.all_counts().select("nearest_hour", "no_of_vehicles", "state")

    future_row = (hour(9000), 1, "open")
    assert_rows_equal(run_batch_twice(7.5, 9000), [(hour(8), 1, "open"), future_row])
    expected_after_close = [
        (hour(8), 2, "published"),
        (hour(11), 1, "open"),
        future_row,
    ]
    assert_rows_equal(run_batch_twice(8.4, 10.5), expected_after_close)
    assert_rows_equal(run_batch_twice(8), [*expected_after_close, (hour(8), 1, "late")])


def test_no_sightings_are_lost_to_late_arrival_or_clock_skew(
    spark, tmp_path, small_data
):
    arrivals_df = spark.read.parquet(f"{small_data}/vehicle_arrivals.parquet")
    job = ClosedHours(spark, str(tmp_path), wait_hours=24)
    replay(job, arrivals_df, in_order_of="arrived_at")
    counts_df = job.all_counts()
    assert counts_df.select("state").distinct().count() == 3
    grouped = counts_df.groupBy(
        "provider_id", nearest_epoch_hour("nearest_hour"), "location_id"
    )
    assert_rows_equal(
        grouped.agg(F.sum("no_of_vehicles")), star.count_free_floating(arrivals_df)
    )


def test_closed_hour_totals_match_batch_counts(spark, awkward_data):
    counts_df = queries.stream_closed_hours(spark, awkward_data)
    totals_df = counts_df.groupBy(availability.ZONE_HOUR_SCHEMA.names).agg(
        F.sum("no_of_vehicles")
    )
    assert_rows_equal(
        totals_df, get_reference_rows("count_free_floating", awkward_data)
    )
