"""Tests that partitioned writes stream rows to files without buffering them for a sort."""

import time

import pytest

from kerbflow.schemas import LONG, TIMESTAMP_NTZ, columns
from kerbflow.sources.namespace import Namespace
from kerbflow.sources.open_files import MAX_WRITERS_CONFIG_KEY, file_per_folder
from kerbflow.sources.routing import append_routed
from kerbflow.sources.tables import LoadTable

READINGS_SCHEMA = columns(number=LONG, taken_at=TIMESTAMP_NTZ)
ROW_COUNT = 100_000


def make_readings_df(spark, output_dir):
    """Return rows interleaving three days, from a task that blocks until each day has a file."""

    def wait_for_files(batches):
        yield from batches
        deadline = time.monotonic() + 30
        while (
            len(
                {file.parts[-3] for file in output_dir.rglob("service_date=*/*/part-*")}
            )
            < 3
        ):
            if time.monotonic() > deadline:
                raise TimeoutError("The rows were held back.")
            time.sleep(0.05)

    taken_at_expr = (
        "timestampadd(DAY, id % 3, TIMESTAMP_NTZ '2024-12-09 08:00:00') AS taken_at"
    )
    df = spark.range(ROW_COUNT, numPartitions=1).selectExpr(
        "id AS number", taken_at_expr
    )
    return df.mapInArrow(wait_for_files, READINGS_SCHEMA)


def make_load_table(spark, path):
    return LoadTable(spark, str(path), READINGS_SCHEMA, "taken_at")


def test_routed_append_writes_without_buffering(spark, tmp_path):
    df = make_readings_df(spark, tmp_path)
    tables = {
        route_key: make_load_table(spark, tmp_path / str(route_key))
        for route_key in (0, 1)
    }
    append_routed(df, df["number"] % 2, tables)
    assert [table.read().count() for table in tables.values()] == [ROW_COUNT / 2] * 2


def test_max_writers_config_resets_after_last_write_and_respects_session_override(
    spark, settings
):
    with pytest.raises(ZeroDivisionError), file_per_folder(spark):
        with file_per_folder(spark):
            pass
        assert int(spark.conf.get(MAX_WRITERS_CONFIG_KEY)) > 0
        raise ZeroDivisionError
    assert spark.conf.get(MAX_WRITERS_CONFIG_KEY, None) is None
    settings(MAX_WRITERS_CONFIG_KEY, "0")
    with file_per_folder(spark):
        assert spark.conf.get(MAX_WRITERS_CONFIG_KEY) == "0"
    assert spark.conf.get(MAX_WRITERS_CONFIG_KEY, None) == "0"


def test_table_append_writes_without_buffering(spark, tmp_path):
    table = make_load_table(spark, tmp_path)
    table.append(make_readings_df(spark, tmp_path))
    assert (table.read().count(), len(table.days())) == (ROW_COUNT, 3)


def test_namespace_load_writes_without_buffering(spark, tmp_path):
    make_load_table(spark, tmp_path / "readings.parquet").create()
    namespace = Namespace(spark, str(tmp_path), "unsorted")
    namespace.publish()
    namespace.load("readings", make_readings_df(spark, tmp_path))
    assert namespace.read("readings").count() == ROW_COUNT
