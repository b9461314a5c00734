import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr

from kerbflow import session
from kerbflow.schemas import LONG, TEXT, TIMESTAMP_NTZ, columns
from kerbflow.sources.tables import DailyTable, LoadTable, SnapshotTable
from tests.compare import assert_rows_equal
from tests.samples import make_df, hour

SCHEMA = columns(name=TEXT, nearest_hour=TIMESTAMP_NTZ, n=LONG)
MONDAY, TUESDAY = hour(0).date(), hour(24).date()
ROWS = [("d'Or", hour(1), 1), (None, hour(23.49), None), ("", hour(23.5), 3)]


@pytest.fixture
def rows(spark):
    return make_df(spark, SCHEMA, ROWS)


def inject_failure(df):
    return df.repartition(2).withColumn(
        "n", expr("if(n = 3, raise_error('broken'), n)")
    )


def test_append_is_idempotent_per_load_id(spark, tmp_path, rows):
    table = LoadTable(spark, str(tmp_path / "t"), SCHEMA, "nearest_hour")
    table.append(rows, "007")
    table.append(rows, "007")
    assert_rows_equal(table.read_loads(), [(*row, "007") for row in ROWS])
    load_id = table.append(
        rows.filter("n = 3").selectExpr("int(n) AS n", "nearest_hour", "name")
    )
    assert_rows_equal(table.read(), ROWS + ROWS[2:])
    assert table.days_of(load_id) == {TUESDAY}


@pytest.mark.parametrize("dated_by", ["nearest_hour", None])
def test_rerunning_load_overwrites_all_its_previous_rows(
    spark, tmp_path, rows, dated_by
):
    table = LoadTable(spark, str(tmp_path / "t"), SCHEMA, dated_by)
    table.append(rows, "kept")
    table.append(rows, "corrected")
    table.append(rows.filter("n = 1"), "corrected")
    assert_rows_equal(table.read(), ROWS + ROWS[:1])
    table.append(rows.filter("n = 9"), "corrected")
    assert_rows_equal(table.read(), ROWS)


def test_unpartitioned_parquet_is_readable_but_rejects_append(spark, tmp_path, rows):
    table = LoadTable(spark, str(tmp_path / "t"), SCHEMA, "nearest_hour")
    rows.write.parquet(table.path)
    assert_rows_equal(table.read([MONDAY]), ROWS[:2])
    with pytest.raises(ValueError, match="plain files"):
        table.append(rows)


def test_append_rejects_path_traversal_in_load_id(spark, tmp_path, rows):
    with pytest.raises(ValueError):
        LoadTable(spark, str(tmp_path), SCHEMA).append(rows, "../elsewhere")


def test_read_by_date_prunes_partitions(spark, tmp_path, rows):
    table = LoadTable(spark, str(tmp_path / "t"), SCHEMA, "nearest_hour")
    table.append(rows)
    assert_rows_equal(table.read([MONDAY]), ROWS[:2])
    assert all(
        f"service_date={MONDAY}" in file for file in table.read([MONDAY]).inputFiles()
    )
    assert table.read([hour(99).date()]).inputFiles() == []


def test_replace_overwrites_or_clears_only_target_partitions(spark, tmp_path, rows):
    table = DailyTable(spark, str(tmp_path / "t"), SCHEMA)
    table.replace(rows)
    tuesday_files = table.read([TUESDAY]).inputFiles()
    table.replace(rows.filter("n = 1"), [MONDAY])
    assert_rows_equal(table.read(), [ROWS[0], ROWS[2]])
    table.replace(rows.filter("n = 9"), [MONDAY])
    assert_rows_equal(table.read(), [ROWS[2]])
    assert table.read([TUESDAY]).inputFiles() == tuesday_files
    table.replace(rows.filter("n = 1"))
    assert_rows_equal(table.read(), [ROWS[0]])


def test_snapshot_can_be_overwritten_from_its_own_data(spark, tmp_path, rows):
    table = SnapshotTable(spark, str(tmp_path / "t"), SCHEMA)
    assert not table.is_written()
    for _ in range(3):
        table.replace(table.read().unionByName(rows))
    assert_rows_equal(table.read(), ROWS * 3)


@pytest.mark.parametrize("kind", [LoadTable, DailyTable, SnapshotTable])
def test_failed_write_raises_and_preserves_existing_rows(spark, tmp_path, rows, kind):
    table = kind(spark, str(tmp_path / "a [b] c"), SCHEMA)
    write = (
        (lambda df: table.append(df, "load")) if kind is LoadTable else table.replace
    )
    write(rows)
    with pytest.raises(Exception, match="broken"):
        write(inject_failure(rows))
    assert_rows_equal(table.read(), ROWS)


def test_task_retry_does_not_duplicate_rows(spark, tmp_path, rows):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    table = LoadTable(spark, str(tmp_path / "t"), SCHEMA, "nearest_hour")
    table.append(rows.mapInArrow(fail_on_first_attempt, SCHEMA))
    assert_rows_equal(table.read(), ROWS)


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    assert session.new_scratch_path(spark).startswith(session.get_shared_dir(spark))
    assert session.new_scratch_path(spark) != session.new_scratch_path(spark)


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(spark)
