"""Test that per-station operations keep partition sizes bounded as the station count grows."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id
from kerbflow.functions.clock import hour_start
from kerbflow.operators import skew
from kerbflow.plans.lake.store import Lake
from kerbflow.plans.models.stations import _build_risk_examples
from kerbflow.plans.reports.stations import compute_turnover
from kerbflow.plans.warehouse import star
from tests.compare import assert_rows_equal, get_physical_plan

MANY_TASKS = 20


@pytest.fixture
def outgrown_lake(spark, settings, monkeypatch, awkward_data):
    """Return a lake whose station reports span `MANY_TASKS` tasks, with auto-broadcast disabled."""
    lake = Lake(spark, awkward_data)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(
        skew, "TASK_ROWS", lake.station_status.read().count() // MANY_TASKS
    )
    return lake


def make_reports_df(spark, num_stations, num_hours):
    return spark.range(num_stations * num_hours).select(
        expr(f"string(id div {num_hours}) AS station_id"),
        expr("true AS is_renting"),
        expr("int(id % 2) AS number_vehicles_available"),
        hour_start(col("id") % num_hours).alias("last_updated"),
    )


def aggregate_per_partition(df, agg_expr):
    return [row[1] for row in df.groupBy(spark_partition_id()).agg(agg_expr).collect()]


def get_station_shuffle_task_counts(df):
    """Return the partition count of each shuffle keyed only on `station_id`."""
    partition_counts = re.findall(
        r"hashpartitioning\(station_id#\d+, (\d+)\)", get_physical_plan(df)
    )
    return list(map(int, partition_counts))


def test_risk_examples_have_bounded_partition_sizes(spark):
    sizes = aggregate_per_partition(
        _build_risk_examples(make_reports_df(spark, 30_000, 100), 3), count("*")
    )
    assert sum(sizes) == 30_000 * 100 and max(sizes) < 300_000


def test_turnover_has_bounded_partition_sizes(spark):
    sizes = aggregate_per_partition(
        compute_turnover(make_reports_df(spark, 30_000, 100)), F.sum("compared_hours")
    )
    assert sum(sizes) == 30_000 * 99 and max(sizes) < 300_000


def test_station_hour_aggregation_and_join_have_bounded_partition_sizes(
    spark, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    stations_df = spark.range(30_000).selectExpr("string(id) AS station_id")
    joined_df = star.sum_station_hours(make_reports_df(spark, 30_000, 100)).join(
        stations_df, "station_id"
    )
    sizes = aggregate_per_partition(joined_df, F.sum("reports"))
    assert sum(sizes) == 30_000 * 100 and max(sizes) < 300_000


def test_station_hour_totals_are_correct_for_skewed_station(spark):
    skewed_df = make_reports_df(spark, 150_000, 2).withColumn(
        "station_id", lit("flood")
    )
    totals_df = star.sum_station_hours(skewed_df.union(make_reports_df(spark, 1, 2)))
    expected_skewed = [("flood", 0, 150_000, 0), ("flood", 1, 150_000, 150_000)]
    assert_rows_equal(totals_df, [*expected_skewed, ("0", 0, 1, 0), ("0", 1, 1, 1)])
