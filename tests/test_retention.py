"""Test that expiring sightings preserves counts across failures, late data and replayed loads."""

import pytest

from kerbflow import schemas
from kerbflow.plans.lake.store import Lake
from kerbflow.plans.upkeep.retention import expire_sightings
from kerbflow.plans.warehouse import star
from kerbflow.sources.tables import LoadTable
from tests.compare import assert_rows_equal
from tests.samples import make_df, hour, sighting

DAYS = [hour(24 * day).date() for day in range(4)]
SIGHTINGS = [
    sighting(vehicle, hour(24 * day + 23.4), qnr=qnr, disabled=disabled)
    for day in range(4)
    for vehicle, qnr, disabled in (("a", 1, False), (None, 1, True), ("b", None, None))
]


@pytest.fixture
def lake(spark, tmp_path):
    seeded_lake = Lake(spark, str(tmp_path))
    seeded_lake.vehicle_log.append(
        make_df(spark, schemas.VEHICLE_LOG, SIGHTINGS), "history"
    )
    return seeded_lake


def assert_counts_preserved(lake, sightings):
    retained_df = lake.vehicle_log.read()
    summaries_df = lake.summaries()
    assert retained_df.count() + sum(
        row.sightings for row in summaries_df.collect()
    ) == len(sightings)
    expected_df = star.count_free_floating(
        make_df(lake.spark, schemas.VEHICLE_LOG, sightings)
    )
    assert_rows_equal(
        star.add_expired_counts(star.count_free_floating(retained_df), summaries_df),
        expected_df,
    )


def test_expiry_summarises_old_days_and_leaves_later_days_unchanged(spark, lake):
    retained_files = set(lake.vehicle_log.read(DAYS[2:]).inputFiles())
    assert expire_sightings(lake, DAYS[1]) == DAYS[:1]
    initial_summary_files = set(lake.summaries().inputFiles())
    assert [expire_sightings(lake, DAYS[2]) for _ in range(2)] == [DAYS[1:2], []]

    assert set(lake.vehicle_log.read(DAYS).inputFiles()) == retained_files
    assert set(lake.summaries().inputFiles()) > initial_summary_files
    expected = [("glyvo", hour(23), 1, 2, 1), ("glyvo", hour(23), None, 1, 0)]
    assert_rows_equal(lake.summaries(DAYS[:1]), expected)
    assert_counts_preserved(lake, SIGHTINGS)
    archived_df = spark.read.parquet(f"{lake.root}/expired", recursiveFileLookup=True)
    assert_rows_equal(archived_df, SIGHTINGS[:6])


@pytest.mark.parametrize("stopped_on", DAYS[:2])
def test_interrupted_expiry_preserves_counts(lake, monkeypatch, stopped_on):
    original_detach = LoadTable.detach

    def failing_detach(table, day, target):
        if day == stopped_on:
            raise OSError("stopped")
        original_detach(table, day, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(LoadTable, "detach", failing_detach)
        expire_sightings(lake, DAYS[3])
    assert_counts_preserved(lake, SIGHTINGS)
    expire_sightings(lake, DAYS[3])
    assert_counts_preserved(lake, SIGHTINGS)
    assert lake.vehicle_log.days() == {DAYS[3]}


def test_late_and_replayed_loads_of_expired_day_are_counted_once(spark, lake):
    expire_sightings(lake, DAYS[2])
    lake.vehicle_log.append(make_df(spark, schemas.VEHICLE_LOG, SIGHTINGS[:1]), "late")
    assert_counts_preserved(lake, SIGHTINGS + SIGHTINGS[:1])
    lake.vehicle_log.append(make_df(spark, schemas.VEHICLE_LOG, SIGHTINGS), "history")
    assert_counts_preserved(lake, SIGHTINGS + SIGHTINGS[:1])
    expire_sightings(lake, DAYS[2])
    assert_counts_preserved(lake, SIGHTINGS + SIGHTINGS[:1])
    assert lake.summaries().count() == 4


def test_expiry_rejects_plain_file_lake(spark, awkward_data):
    with pytest.raises(ValueError, match="plain files"):
        expire_sightings(Lake(spark, awkward_data), DAYS[2])
