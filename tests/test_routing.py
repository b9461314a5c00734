"""Tests for routing rows to multiple tables in a single write."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from kerbflow.schemas import LONG, TEXT, TIMESTAMP_NTZ, columns
from kerbflow.sources import storage
from kerbflow.sources.routing import append_routed
from kerbflow.sources.table_types import SchemaClash
from kerbflow.sources.tables import LoadTable
from tests.samples import make_df, hour

READINGS_SCHEMA = columns(number=LONG, kind=TEXT, taken_at=TIMESTAMP_NTZ)
TWO_DAY_ROWS = [
    (1, "good", hour(8)),
    (2, "good", hour(32)),
    (3, "bad", hour(32)),
    (4, None, hour(8)),
]


@pytest.fixture
def tables(spark, tmp_path):
    return {
        kind: LoadTable(
            spark, str(tmp_path / f"{kind} [1]"), READINGS_SCHEMA, "taken_at"
        )
        for kind in ("good", "bad", None)
    }


def load(spark, tables, rows, load_id="first", days=None):
    append_routed(
        make_df(spark, READINGS_SCHEMA, rows), col("kind"), tables, load_id, days
    )


def numbers(tables):
    return [
        sorted(row.number for row in table.read().collect())
        for table in tables.values()
    ]


def test_each_row_is_computed_once_and_routed_to_its_table(spark, tables, tmp_path):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    df = make_df(spark, READINGS_SCHEMA, TWO_DAY_ROWS * 2).mapInArrow(
        count_rows, READINGS_SCHEMA
    )
    append_routed(df, col("kind"), tables)
    assert rows_computed.value == 8 and numbers(tables) == [
        [1, 1, 2, 2],
        [3, 3],
        [4, 4],
    ]
    assert not list(tmp_path.rglob("_staged-*"))


def test_rerun_overwrites_only_rows_with_same_load_id_and_days(spark, tables):
    load(spark, tables, TWO_DAY_ROWS)
    load(spark, tables, [(5, "bad", hour(32))], "second")
    load(spark, tables, [(3, "good", hour(32))], days=[hour(32).date()])
    assert numbers(tables) == [[1, 3], [5], [4]]
    load(spark, tables, [])
    assert numbers(tables) == [[], [5], []]


def test_load_that_fails_between_partitions_is_invisible_until_retried(
    spark, tables, monkeypatch
):
    def failing_publish(session, staged, target, original_publish=storage.publish):
        if f"good [1]/service_date={hour(32).date()}" in target:
            raise OSError("stopped")
        original_publish(session, staged, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(storage, "publish", failing_publish)
        load(spark, tables, TWO_DAY_ROWS)
    assert tables["good"].read().isEmpty()
    load(spark, tables, TWO_DAY_ROWS)
    assert numbers(tables) == [[1, 2], [3], [4]]


def test_rejects_unknown_routes_and_incompatible_tables_before_any_change(
    spark, tables, tmp_path
):
    with pytest.raises(Exception, match="No table for the route odd"):
        load(spark, tables, [*TWO_DAY_ROWS, (5, "odd", hour(8))])
    with pytest.raises(SchemaClash, match="unlike"):
        load(
            spark,
            {**tables, "bad": replace(tables["bad"], dated_by=None)},
            TWO_DAY_ROWS,
        )
    assert numbers(tables) == [[], [], []]
