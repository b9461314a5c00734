"""Tests for schema enforcement, catalog registration and partially written loads."""

import os
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from kerbflow.schemas import INT, LONG, TEXT, TIMESTAMP_NTZ, columns
from kerbflow.sources.namespace import Namespace
from kerbflow.sources.table_types import SchemaClash
from kerbflow.sources.tables import (
    DailyTable,
    LoadTable,
    SnapshotTable,
    Table,
    new_load_id,
    open_table,
)
from kerbflow.streaming.following import start_change_stream
from tests.compare import assert_rows_equal
from tests.samples import make_df, hour

SCHEMA = columns(name=TEXT, nearest_hour=TIMESTAMP_NTZ, n=LONG)
MONDAY = ("a", hour(1), 1)
TUESDAY = (None, hour(25), 2)
PARAMETRIZE_TABLE_TYPES = pytest.mark.parametrize(
    "kind", [LoadTable, DailyTable, SnapshotTable]
)


@pytest.fixture
def rows(spark):
    return make_df(spark, SCHEMA, [MONDAY, TUESDAY])


@pytest.fixture
def table(spark, tmp_path):
    log_table = LoadTable(
        spark, str(tmp_path / "it's here" / "log.parquet"), SCHEMA, "nearest_hour"
    )
    log_table.create()
    return log_table


def published(table):
    """Publish the table's parent directory as a new database, simulating a fresh session."""
    namespace = Namespace(
        table.spark, os.path.dirname(table.path), f"db_{new_load_id()}"
    )
    namespace.publish()
    return namespace


def write(table, df):
    return (
        table.append(df, "load") if isinstance(table, LoadTable) else table.replace(df)
    )


def fail_append_after_first_day(
    table, df, load_id, monkeypatch, before_failure=lambda: None
):
    original_overwrite = Table._overwrite

    def write_first_day_then_fail(self, typed_df, *_):
        original_overwrite(self, typed_df.filter("n = 1"), (), False)
        before_failure()
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "_overwrite", write_first_day_then_fail)
        table.append(df, load_id)


def test_empty_table_schema_is_readable_by_spark_and_pyarrow(spark, table):
    assert spark.read.parquet(table.path).schema == SCHEMA
    arrow_schema = pq.read_schema(f"{table.path}/_common_metadata")
    assert list(map(str, arrow_schema.types)) == ["string", "timestamp[us]", "int64"]


@PARAMETRIZE_TABLE_TYPES
def test_table_is_discovered_from_path_and_queryable_by_name(
    spark, tmp_path, rows, kind
):
    table = kind(spark, str(tmp_path / "time"), SCHEMA)
    table.create()
    assert open_table(spark, table.path) == table
    namespace = published(table)
    assert namespace.read("time").schema == SCHEMA
    for df in (None, rows, rows.filter("n = 2"), rows):
        if df:
            write(table, df)
            assert namespace.publish() == ["time"]
        assert_rows_equal(
            spark.sql(f"SELECT name, nearest_hour, n FROM {namespace.name}.time"),
            df or [],
        )


def test_sql_date_filter_prunes_partitions(spark, table, rows):
    namespace = published(table)
    namespace.load("log", rows)
    for file in Path(table.path).glob("service_date=2024-12-10/*/*.parquet"):
        file.write_text("Damaged on purpose: reading this file would fail.")
    query = f"SELECT name, nearest_hour, n FROM {namespace.name}.log WHERE service_date = '2024-12-09'"
    assert_rows_equal(spark.sql(query), [MONDAY])


@PARAMETRIZE_TABLE_TYPES
def test_write_and_create_reject_schema_mismatch(spark, tmp_path, rows, kind):
    table = kind(spark, str(tmp_path / "t"), SCHEMA)
    write(table, rows)
    casts = {"n": "double", "name": "binary", "nearest_hour": "timestamp"}
    mistyped_dfs = [
        rows.withColumn(name, col(name).cast(dtype)) for name, dtype in casts.items()
    ]
    for invalid_df in (*mistyped_dfs, rows.drop("name"), rows.drop("nearest_hour")):
        with pytest.raises(SchemaClash):
            write(table, invalid_df)
    for mismatched_schema in (columns(n=INT), columns(SCHEMA, more=TEXT)):
        with pytest.raises(SchemaClash):
            replace(table, schema=mismatched_schema).create()
    with pytest.raises(SchemaClash, match=kind.__name__):
        LoadTable(spark, table.path, SCHEMA, "nearest_hour").create()
    assert_rows_equal(table.read(), rows)


def test_namespace_load_is_idempotent_and_rejects_unknown_columns(table, rows):
    namespace = published(table)
    for _ in range(2):
        namespace.load("log", rows, "first")
    with pytest.raises(SchemaClash, match="no column more"):
        namespace.load("log", rows.withColumn("more", lit(1)))
    expected = [
        ("log", "name", 2, 1),
        ("log", "nearest_hour", 2, 0),
        ("log", "n", 2, 0),
    ]
    assert_rows_equal(namespace.column_fill(["log"]), expected)


def test_publish_rejects_name_conflict_and_drop_database_preserves_data(
    spark, table, rows
):
    namespace = published(table)
    namespace.load("log", rows)
    conflicting_table = replace(table, path=f"{namespace.root}/other/log.parquet")
    conflicting_table.create()
    with pytest.raises(ValueError, match="belongs to a table other than"):
        Namespace(spark, f"{namespace.root}/other", namespace.name).publish()
    spark.sql(f"DROP DATABASE {namespace.name} CASCADE")
    assert_rows_equal(table.read(), rows)


@pytest.mark.parametrize("is_repeat", [False, True])
def test_partial_load_is_not_visible_to_readers(table, rows, monkeypatch, is_repeat):
    table.append(rows, "other")
    if is_repeat:
        table.append(rows, "stopped")
    namespace = published(table)
    for _ in range(2):
        fail_append_after_first_day(table, rows, "stopped", monkeypatch)
    namespace.publish()
    assert table.unfinished_loads() == {"stopped"}
    assert_rows_equal(table.read(), rows)
    assert_rows_equal(table.read([hour(0).date()]), [MONDAY])
    assert_rows_equal(table.read_load("stopped"), [])
    assert_rows_equal(namespace.read("log"), rows)

    namespace.load("log", rows, "stopped")
    assert table.unfinished_loads() == set()
    for result_df in (table.read(), namespace.read("log")):
        assert_rows_equal(result_df, [MONDAY, TUESDAY] * 2)


def test_change_stream_emits_load_only_after_commit(table, rows, tmp_path, monkeypatch):
    batch_counts = {}
    original_overwrite = Table._overwrite

    def run_stream():
        def record_batch_count(batch_df, batch_name):
            batch_counts[batch_name] = batch_df.count()

        start_change_stream(
            [table], record_batch_count, str(tmp_path / "checkpoint")
        ).awaitTermination()
        return sum(batch_counts.values())

    def overwrite_and_stream_before_commit(*args):
        original_overwrite(*args)
        assert run_stream() == 0 and batch_counts

    monkeypatch.setattr(Table, "_overwrite", overwrite_and_stream_before_commit)
    table.append(rows)
    assert run_stream() == 2


def test_rewrite_replaces_partitions_across_multiple_loads(table, rows):
    for load_id in "abc":
        table.append(rows, load_id)
    partitions = table.parts_holding(
        table.read_loads().filter("n = 1 AND load_id < 'c'")
    )
    table.rewrite(
        table.read_parts(partitions).filter("load_id = 'a'").withColumn("n", lit(9)),
        partitions,
    )
    expected = [("a", 9), ("a", 2), ("b", 2), ("c", 1), ("c", 2)]
    assert_rows_equal(table.read_loads().select("load_id", "n"), expected)
