"""Models of each zone's hourly free-floating supply."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from kerbflow.functions.clock import hour_start, is_weekend
from kerbflow.operators.checkpoints import materialize, materialize_with_metrics
from kerbflow.operators.regression import dot, fit_per_group
from kerbflow.plans.models.evaluation import Evaluation, evaluate, first_test_hour

_HOUR_ANGLE_SQL = "2 * pi() * pmod(hour, 24) / 24"
_SEASONALITY_FEATURES = (
    f"sin({_HOUR_ANGLE_SQL})",
    f"cos({_HOUR_ANGLE_SQL})",
    f"sin(2 * {_HOUR_ANGLE_SQL})",
    f"cos(2 * {_HOUR_ANGLE_SQL})",
)
_CONDITION_FEATURES = (
    "double(weekend)",
    "coalesce(double(wet), usual.wet, 0D)",
    "coalesce(least(greatest(coalesce(temperature, usual.mild), usual.cold), usual.warm), 0D)",
)
# Ridge penalties for the grid search. Daily seasonality repeats on every training day, while weather
# and weekends change slowly. A few weeks contain few independent samples of them, so their
# coefficients are regularised more strongly.
_PENALTY_GRID = [
    [seasonality_penalty] * len(_SEASONALITY_FEATURES)
    + [condition_penalty] * len(_CONDITION_FEATURES)
    for seasonality_penalty, condition_penalty in combinations(
        (0.1, 1.0, 10.0, 100.0), 2
    )
]


def _join_weather_to_polled_hours(
    supply: DataFrame, temperature: DataFrame, wetness: DataFrame
) -> DataFrame:
    hours = supply.select("hour").distinct().withColumn("weekend", is_weekend("hour"))
    return hours.join(temperature, "hour", "left").join(wetness, "hour", "left")


def estimate_weather_effects(
    supply: DataFrame, temperature: DataFrame, wetness: DataFrame
) -> DataFrame:
    """Fit least-squares coefficients per zone for temperature, wet weather and weekends.

    Hours with no temperature are excluded. The coefficients are null if they are not identifiable,
    for example if it never rained.
    """
    conditions_df = _join_weather_to_polled_hours(supply, temperature, wetness).filter(
        "temperature IS NOT NULL"
    )
    features_sql = (
        "array(temperature, double(wet IS TRUE), double(weekend)) AS features"
    )
    features_df = materialize(conditions_df.selectExpr("hour", features_sql))
    return fit_per_group(supply, features_df, "qnr", "supply", [0, 0, 0]).selectExpr(
        "qnr",
        "rows AS hours",
        "intercept",
        "slopes[0] AS per_degree",
        "slopes[1] AS wet_effect",
        "slopes[2] AS weekend_effect",
    )


def forecast_supply(
    supply: DataFrame, temperature: DataFrame, wetness: DataFrame
) -> Evaluation:
    """Fit a ridge regression per zone on all but the last week, and forecast that week.

    Penalties are selected by grid search, using the last training week as the validation set. The
    baseline is each zone's mean training supply.
    """
    supply = materialize(supply)
    conditions_df, metrics = materialize_with_metrics(
        _join_weather_to_polled_hours(supply, temperature, wetness), last=F.max("hour")
    )
    test_start = first_test_hour(metrics["last"])
    train_df = supply.filter(col("hour") < test_start)
    validation_df = _predict(
        train_df, conditions_df, first_test_hour(test_start - 1), _PENALTY_GRID
    )
    errors_df = validation_df.groupBy("setting").agg(
        expr("sum(pow(predicted - supply, 2)) AS error")
    )
    _, best_index = min(
        errors_df.select("error", "setting").collect(), default=(None, 0)
    )
    scored_df = _predict(
        supply, conditions_df, test_start, [_PENALTY_GRID[best_index]]
    ).drop("setting")
    return evaluate("Supply forecast", scored_df, "supply", "predicted")


def _predict(
    supply: DataFrame, conditions_df: DataFrame, split_hour: int, penalty_grid: list
) -> DataFrame:
    """Train on the hours before `split_hour` and forecast the rest, for each penalty setting.

    Missing weather values are imputed with the training mean, and temperatures are clipped to the
    training range.
    """
    is_training = col("hour") < split_hour
    weather_stats_df = conditions_df.filter(is_training).selectExpr(
        """struct(avg(double(wet)) AS wet, min(temperature) AS cold, avg(temperature) AS mild,
            max(temperature) AS warm)"""
    )
    features_df = conditions_df.withColumn(
        "usual", weather_stats_df.scalar()
    ).selectExpr(
        "hour",
        f"array({', '.join(_SEASONALITY_FEATURES + _CONDITION_FEATURES)}) AS features",
    )
    features_df = materialize(features_df)
    train_df = supply.filter(is_training)
    models_df = fit_per_group(
        train_df, features_df.filter(is_training), "qnr", "supply", *penalty_grid
    )
    prediction = greatest(col("intercept") + dot("slopes", "features"), lit(0.0))
    return (
        supply.filter(~is_training)
        .join(models_df, "qnr", "left")
        .join(features_df, "hour")
        .select(
            expr("coalesce(setting, 0) AS setting"),
            "qnr",
            hour_start("hour").alias("nearest_hour"),
            "supply",
            prediction.alias("predicted"),
            expr("coalesce(level, 0D) AS baseline"),
        )
    )
