import pytest

from kerbflow import schemas
from kerbflow.operators import skew
from kerbflow.operators.containment import ZoneIndex
from kerbflow.plans.lake.store import Lake
from kerbflow.plans.quality import quarantine
from kerbflow.plans.upkeep import history, merges, vehicles
from kerbflow.plans.upkeep.stations import StationRegistry
from kerbflow.plans.upkeep.vehicles import VehicleStateTable
from kerbflow.sources.landing import Landing
from tests.compare import assert_matches_reference_sql, assert_rows_equal
from tests.samples import make_df, hour, sighting


@pytest.mark.parametrize(
    "merge",
    [merges.merge_stations, merges.merge_vehicle_states, merges.merge_conditions],
)
def test_merge_is_idempotent(spark, tmp_path, awkward_data, merge):
    inputs = (Landing(spark, awkward_data), Lake(spark, awkward_data), str(tmp_path))
    first_run_rows = merge(*inputs).drop("action").collect()
    assert first_run_rows
    assert_rows_equal(merge(*inputs).drop("action"), first_run_rows)


def test_registry_records_merge_action_per_station(spark, tmp_path):
    def make_stations_df(**names_by_id):
        rows = [
            (key, name, "p", 47.4, 8.5, "Zone", None)
            for key, name in names_by_id.items()
        ]
        return make_df(spark, schemas.STATION_LOC, rows)

    registry = StationRegistry(spark, str(tmp_path))
    registry.merge(make_stations_df(same=None, renamed="Old", gone="Gone"))
    registry.merge(make_stations_df(same=None, renamed=None, opened="New"))
    assert_rows_equal(
        registry.table.read().select("station_id", "name", "action"),
        [
            ("same", None, "unchanged"),
            ("renamed", None, "updated"),
            ("gone", "Gone", "absent"),
            ("opened", "New", "inserted"),
        ],
    )


def test_late_arriving_sighting_updates_first_seen_but_not_position(spark, tmp_path):
    states = VehicleStateTable(spark, str(tmp_path))
    for row in (sighting("v", hour(5), lat=47.4), sighting("v", hour(1), lat=47.35)):
        states.merge(make_df(spark, schemas.VEHICLE_LOG, [row]))
    state_df = states.table.read().select("lat", "last_updated", "first_seen")
    assert_rows_equal(state_df, [(47.4, hour(5), hour(1))])


def test_upsert_sorts_only_latest_sightings_per_vehicle(spark, tmp_path):
    rows = [sighting("v", hour(offset), lat=47.3) for offset in range(200)]
    rows += [sighting("v", hour(200), lon=lon) for lon in (8.54, 8.52)]
    log_df = make_df(spark, schemas.VEHICLE_LOG, rows)
    assert_rows_equal(
        vehicles._get_upsert_candidates(log_df).select("lon"),
        [(8.52,), (8.54,), (None,)],
    )
    states = VehicleStateTable(spark, str(tmp_path))
    states.merge(log_df)
    state_df = states.table.read().select("lat", "lon", "last_updated", "first_seen")
    assert_rows_equal(state_df, [(47.37, 8.52, hour(200), hour(0))])


def test_migration_partition_count_scales_with_input_size(
    spark, tmp_path, awkward_data, monkeypatch
):
    source = Lake(spark, awkward_data)
    table = Lake(spark, str(tmp_path)).vehicle_log
    zones = ZoneIndex.of_features(Landing(spark, awkward_data).zone_features())
    table.append(source.vehicle_log.read())
    legacy_df = source.legacy_log.read().filter("vehicle_id IS NOT NULL")
    partition_counts = []
    original_assign = ZoneIndex.assign

    def spy_on_assign(index, missing_df):
        partition_counts.append(missing_df.rdd.getNumPartitions())
        return original_assign(index, missing_df)

    monkeypatch.setattr(skew, "TASK_ROWS", legacy_df.count() // 20)
    monkeypatch.setattr(ZoneIndex, "assign", spy_on_assign)
    history.migrate_legacy(legacy_df, zones, table)
    assert partition_counts[0] >= 20
    assert_matches_reference_sql(
        history.count_migrated_rows(table), "legacy_migration", awkward_data
    )


def test_migration_is_idempotent_and_preserves_existing_files(
    spark, tmp_path, awkward_data
):
    source = Lake(spark, awkward_data)
    table = Lake(spark, str(tmp_path)).vehicle_log
    zones = ZoneIndex.of_features(Landing(spark, awkward_data).zone_features())
    table.append(source.vehicle_log.read())
    existing_files = set(table.read().inputFiles())
    for _ in range(2):
        history.migrate_legacy(source.legacy_log.read(), zones, table)
    assert existing_files < set(table.read().inputFiles())
    assert_matches_reference_sql(
        history.count_migrated_rows(table), "legacy_migration", awkward_data
    )


def test_compaction_deduplicates_and_is_idempotent(spark, tmp_path, awkward_data):
    source, compacted, recompacted = (
        Lake(spark, str(root)).station_status
        for root in (awkward_data, tmp_path / "once", tmp_path / "twice")
    )
    history.compact(source, compacted)
    history.compact(compacted, recompacted)
    assert_rows_equal(recompacted.read(), set(source.read().collect()))
    data_files = [
        file for file in recompacted.read().inputFiles() if file.endswith(".parquet")
    ]
    assert len(data_files) == len(recompacted.days())
    with pytest.raises(ValueError):
        history.compact(compacted, compacted)


def test_quarantine_routes_each_document_to_exactly_one_table(
    spark, tmp_path, awkward_data
):
    landing = Landing(spark, awkward_data)
    tables = quarantine.Quarantine(spark, str(tmp_path))
    tables.sort(landing)
    landed_df = quarantine.read_landed_documents(landing).to(quarantine.ACCEPTED_SCHEMA)
    assert_rows_equal(
        tables.accepted.read().union(tables.rejected.read().drop("reason")), landed_df
    )
    with pytest.raises(RuntimeError, match="exactly one"):
        quarantine.check_exactly_once(landed_df, tables.accepted.read())
