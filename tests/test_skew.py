"""Test that the code paths for hot keys and large lookups preserve results."""

from functools import partial

import pytest
from kerbflow.operators.skew import (
    SALT_COLUMN,
    distinct_and_hot_keys,
    repartition_by_row_count,
    reduce_hot_keys,
    salt_hot_keys,
)
from kerbflow.plans.movement import queries, trips
from kerbflow.plans.reports import stations
from tests.compare import assert_rows_equal
from tests.samples import make_df

# About half of the vehicles and stations in `awkward_data` exceed this row threshold.
LOW_THRESHOLD_REDUCER = partial(reduce_hot_keys, hot_rows=220)


@pytest.mark.parametrize(
    ("millions", "tasks"), [(35, 140), (210, 200), (400, 200), (401, 1604)]
)
def test_repartition_prefers_bypass_merge_shuffle_while_task_size_is_bounded(
    spark, millions, tasks
):
    df = repartition_by_row_count(
        spark.range(3, numPartitions=1), millions * 1_000_000, "id"
    )
    assert df.rdd.getNumPartitions() == max(
        tasks, spark.sparkContext.defaultParallelism
    )


def test_only_hot_keys_are_reduced(spark):
    df = make_df(
        spark, "key string", [("hot",)] * 900 + [("cold",)] * 3 + [(None,)] * 2
    )
    reduced_df = reduce_hot_keys(
        df, "key", lambda hot_df: hot_df.distinct(), hot_rows=300
    )
    assert_rows_equal(
        reduced_df.groupBy("key").count(), [("hot", 1), ("cold", 3), (None, 2)]
    )


def test_hot_key_detection_is_deterministic(spark):
    # Every key is exactly at the threshold, so sampling alone determines which keys are hot.
    df = spark.range(60 * 300).selectExpr("id % 60 AS key")
    run_reducer = partial(
        reduce_hot_keys, df, "key", lambda hot_df: hot_df.distinct(), hot_rows=300
    )
    assert_rows_equal(
        run_reducer().groupBy("key").count(), run_reducer().groupBy("key").count()
    )


def test_single_pass_returns_all_distinct_values_and_only_hot_keys(spark):
    rows = [("hot", 1)] * 900 + [("cold", 2), ("cold", None)] + [(None, 3)] * 900
    df = make_df(spark, "key string, value long", rows)
    values_df, hot_keys_df = distinct_and_hot_keys(df, ["value"], "key", hot_rows=300)
    assert_rows_equal(values_df, [(1,), (2,), (3,), (None,)])
    assert_rows_equal(hot_keys_df, [("hot",)])
    assert distinct_and_hot_keys(df, ["value"], "key")[1] is None


def test_salting_splits_only_hot_keys_and_preserves_join_result(spark):
    df = spark.range(1000).selectExpr("id", "if(id < 900, 0, id % 3 + 1) AS key")
    lookup_df = spark.range(3).selectExpr("id AS key", "id * 10 AS value")
    salted_df, replicated_df = salt_hot_keys(
        df, lookup_df, ["key"], ["id"], hot_rows=100
    )
    assert (
        max(
            row["count"]
            for row in salted_df.groupBy("key", SALT_COLUMN).count().collect()
        )
        < 150
    )
    assert replicated_df.count() == 9 + 2
    joined_df = salted_df.join(replicated_df, ["key", SALT_COLUMN], "left").drop(
        SALT_COLUMN
    )
    assert_rows_equal(joined_df, df.join(lookup_df, "key", "left"))


def test_hot_key_handling_preserves_vehicle_events(spark, awkward_data, monkeypatch):
    def detect_with_low_threshold(*args):
        hours_df, hot_ids_df = distinct_and_hot_keys(
            *args, **LOW_THRESHOLD_REDUCER.keywords
        )
        assert hot_ids_df is not None
        return hours_df, hot_ids_df

    expected = queries.ride_or_relocation(spark, awkward_data).collect()
    monkeypatch.setattr(trips, "distinct_and_hot_keys", detect_with_low_threshold)
    assert_rows_equal(queries.ride_or_relocation(spark, awkward_data), expected)
