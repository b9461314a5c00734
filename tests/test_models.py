"""Tests that check estimates and fitted models against exact results and holdout data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from kerbflow import schemas
from kerbflow.definitions import build_sql
from kerbflow.functions.clock import timestamp_literal
from kerbflow.plans.lake.store import Lake
from kerbflow.plans.models import queries, stations, supply
from kerbflow.plans.models.evaluation import ERROR_LOG_SETTING, get_error_log_table
from kerbflow.plans.reports import fleets
from kerbflow.plans.reports.queries import approx_fleet_size
from tests.compare import assert_rows_equal, get_reference_rows, run_sql
from tests.samples import at, make_df, hour, station_report


def load_reference_table(name, data_dir):
    column_names, rows = run_sql(build_sql(name), data_dir)
    return pd.DataFrame(rows, columns=column_names)


def get_training_mask(pdf):
    return pdf.nearest_hour < pdf.nearest_hour.max().normalize() - pd.Timedelta(days=6)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_fleet_size_estimates_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    estimates = sorted(map(tuple, approx_fleet_size(spark, data_dir).collect()))
    expected_rows = sorted(get_reference_rows("exact_fleet_size", data_dir))
    for estimate, expected in zip(estimates, expected_rows, strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_large_fleet_estimates_are_accurate_and_ignore_duplicates_and_order(spark):
    log_df = spark.range(200_000).selectExpr(
        "string(id) AS vehicle_id",
        "1L AS qnr",
        "false AS is_disabled",
        "timestampadd(DAY, id % 2, TIMESTAMP_NTZ '2024-12-09 12:00:00') AS last_updated",
    )

    def compute_estimates(df):
        sketches_df = fleets.build_daily_sketches(df).withColumn(
            "service_date", F.expr("date(day)")
        )
        return [
            row[3:] for row in sorted(fleets.estimate_fleet_size(sketches_df).collect())
        ]

    estimates = compute_estimates(log_df.coalesce(1))
    assert np.allclose(estimates, [(100_000, 100_000), (100_000, 200_000)], rtol=0.05)
    assert compute_estimates(log_df.union(log_df).repartition(5)) == estimates


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_weather_effects_match_ordinary_least_squares(spark, request, data):
    data_dir = request.getfixturevalue(data)
    hourly_pdf = load_reference_table("zone_supply", data_dir).merge(
        load_reference_table("hourly_temperature", data_dir)
    )
    hourly_pdf = hourly_pdf.merge(
        load_reference_table("hourly_wetness", data_dir), how="left"
    )
    expected = []
    for qnr, zone_pdf in hourly_pdf.groupby("qnr"):
        is_weekend = zone_pdf.nearest_hour.dt.weekday >= 5
        design_matrix = np.column_stack(
            [
                np.ones(len(zone_pdf)),
                zone_pdf.degrees,
                zone_pdf.wet.eq(True),
                is_weekend,
            ]
        )
        assert np.linalg.matrix_rank(design_matrix) == 4
        expected.append(
            (
                qnr,
                len(zone_pdf),
                *np.linalg.lstsq(design_matrix, zone_pdf.supply)[0].tolist(),
            )
        )
    assert_rows_equal(queries.weather_regression(spark, data_dir), expected)


@pytest.mark.parametrize("wet", ["false", "hour % 2 = 0"])
def test_weather_effects_are_null_for_collinear_features(spark, wet):
    hours_df = spark.range(200).toDF("hour")
    effects_df = supply.estimate_weather_effects(
        hours_df.selectExpr("1L AS qnr", "hour", "hour % 7 AS supply"),
        hours_df.selectExpr("hour", "0.1D + 0.7D * (hour % 2) AS temperature"),
        hours_df.selectExpr("hour", f"{wet} AS wet"),
    )
    assert_rows_equal(effects_df, [(1, 200, None, None, None, None)])


@pytest.mark.parametrize(
    ("data", "allowed"),
    [("small_data", 1.05), ("medium_data", 1.05), ("large_data", 0.95)],
)
def test_forecast_error_is_within_allowed_ratio_of_zone_mean_baseline(
    spark, request, data, allowed
):
    data_dir = request.getfixturevalue(data)
    supply_pdf = load_reference_table("zone_supply", data_dir)
    forecast_pdf = queries.availability_forecast(spark, data_dir).toPandas()
    holdout_pdf = supply_pdf[~get_training_mask(supply_pdf)]
    assert len(forecast_pdf.merge(holdout_pdf)) == len(forecast_pdf) == len(holdout_pdf)
    baseline = forecast_pdf.qnr.map(
        supply_pdf[get_training_mask(supply_pdf)].groupby("qnr").supply.mean()
    )
    errors = [
        ((y_pred - forecast_pdf.supply) ** 2).sum()
        for y_pred in (forecast_pdf.predicted, baseline)
    ]
    assert (forecast_pdf.predicted >= 0).all()
    assert errors[0] <= allowed * errors[1]


def test_forecast_handles_missing_weather_and_has_no_holdout_leakage(spark):
    hours_df = spark.range(14 * 24).toDF("hour")
    empty_df = hours_df.where("false")
    weather_dfs = [
        empty_df.selectExpr("hour", expr)
        for expr in ("0D AS temperature", "true AS wet")
    ]

    def run_forecast(holdout_expr):
        supply_expr = f"if(hour < 168, abs(hour % 24 - 12), {holdout_expr}) AS supply"
        return supply.forecast_supply(
            hours_df.selectExpr("1L AS qnr", "hour", supply_expr), *weather_dfs
        )

    original = run_forecast("abs(hour % 24 - 12)")
    perturbed = run_forecast("999")
    assert original.model_error < original.baseline_error / 5
    assert_rows_equal(
        perturbed.predictions.drop("supply"), original.predictions.drop("supply")
    )


def test_empty_risk_uses_only_data_at_least_three_hours_old(spark, awkward_data):
    status_df = Lake(spark, awkward_data).station_status.read()
    is_recent = col("last_updated") >= timestamp_literal(at("2024-12-31 11:30"))
    vehicle_count = col("number_vehicles_available")
    perturbed_count = when(is_recent & (vehicle_count >= 0), 50).otherwise(
        vehicle_count
    )
    is_before_cutoff = col("nearest_hour") < timestamp_literal(at("2024-12-31 15:00"))
    original_df, perturbed_df = (
        stations.predict_empty_risk(df)
        .predictions.where(is_before_cutoff)
        .drop("is_empty")
        for df in (
            status_df,
            status_df.withColumn("number_vehicles_available", perturbed_count),
        )
    )
    assert_rows_equal(perturbed_df, original_df)


def test_empty_risk_handles_history_shorter_than_holdout_week(spark):
    status_df = make_df(
        spark, schemas.STATION_STATUS, [station_report("s", hour(1), 0)]
    )
    assert_rows_equal(
        stations.predict_empty_risk(status_df).predictions, [("s", hour(1), True, 0.5)]
    )


@pytest.mark.parametrize("shapes", [1, 2, 4])
def test_cluster_count_matches_distinct_profile_count(spark, shapes):
    peak_hours = [0] * 40 + list(range(1, shapes))
    rows = [
        station_report(f"s{station}", hour(n), int(n == peak_hour))
        for station, peak_hour in enumerate(peak_hours)
        for n in range(24)
    ]
    constant_rows = [station_report("flat", hour(n), 3) for n in range(24)]
    profiles_df = stations.build_daily_profiles(
        make_df(spark, schemas.STATION_STATUS, rows + constant_rows)
    )
    assignments = stations.cluster_profiles(profiles_df).collect()
    assert len(assignments) == len(peak_hours)
    assert {row.cluster_id for row in assignments} == set(range(shapes))


@pytest.mark.parametrize("name", ["availability_forecast", "station_empty_risk"])
def test_query_logs_model_and_baseline_errors(
    spark, settings, tmp_path, small_data, name
):
    settings(ERROR_LOG_SETTING, str(tmp_path))
    *_, y_true, y_pred = getattr(queries, name)(spark, small_data).toPandas().T.values
    (log_entry,) = get_error_log_table(spark).read().collect()
    assert (log_entry.model, log_entry.data) == (name, small_data)
    assert log_entry.model_error == pytest.approx(((y_pred - y_true) ** 2).mean())
    assert log_entry.baseline_error > 0
