"""Models of station stock."""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, median
from pyspark.sql.types import ArrayType

from kerbflow.functions.clock import hour_of_day, hour_start
from kerbflow.operators.checkpoints import materialize_with_metrics
from kerbflow.plans.models.evaluation import Evaluation, evaluate, first_test_hour
from kerbflow.plans.reports.series import station_series
from kerbflow.schemas import DOUBLE, INT, LONG, columns
from kerbflow.session import run_concurrently

CLUSTER_SUMMARY_SCHEMA = columns(
    cluster_id=INT, stations=LONG, mean_profile=ArrayType(DOUBLE)
)

# Features are rounded to the nearest 1/8 so that identical examples collapse into one weighted row.
# The optimizer then iterates over a table that does not grow with the number of stations.
_RISK_FEATURES = {
    "is_unknown": "double(recent IS NULL)",
    "was_empty": "double(recent <=> 0)",
    "had_one": "double(recent <=> 1)",
    "log_stock": "log1p(coalesce(recent, 0))",
    "log_expected": "log1p(greatest(coalesce(recent + usual_change, recent), 0D))",
    "usual_log_odds": "ln((times_empty + 0.25D) / (times_seen - times_empty + 1.75D))",
}

# k-means can converge to a poor local optimum, so keep the best of several initialisations.
_KMEANS_STARTS = 3


def _build_risk_examples(station_status: DataFrame, lead_hours: int) -> DataFrame:
    """Build one example per station and hour, with features available `lead_hours` earlier.

    Features come from the latest known stock and the same hour on previous days. Each station's
    windows contain one row per hour, and both windows share a single shuffle.
    """
    history_frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {int(lead_hours)} PRECEDING"
    history_window = f"OVER (PARTITION BY station_id ORDER BY hour {history_frame})"
    same_hour_window = (
        f"OVER (PARTITION BY station_id, pmod(hour, 24) ORDER BY hour {history_frame})"
    )
    return (
        station_series(station_status)
        .selectExpr("*", f"last(stock, true) {history_window} AS recent")
        .selectExpr(
            "*",
            f"count(stock) {same_hour_window} AS times_seen",
            f"count_if(stock = 0) {same_hour_window} AS times_empty",
            f"avg(stock - recent) {same_hour_window} AS usual_change",
        )
        .selectExpr(
            "station_id",
            "hour",
            "double(stock = 0) AS label",
            *(
                f"rint(({expr}) * 8) / 8 AS {name}"
                for name, expr in _RISK_FEATURES.items()
            ),
        )
    )


def _fit_risk_model(train_df: DataFrame) -> Column:
    """Fit a logistic regression on count-weighted examples and return it as a column expression."""
    examples = train_df.withColumn("features", array_to_vector(array(*_RISK_FEATURES)))
    model = LogisticRegression(
        weightCol="count", regParam=1e-4, maxIter=30, tol=1e-4
    ).fit(examples)
    weights = zip(_RISK_FEATURES, model.coefficients.toArray().tolist())
    log_odds = " + ".join(f"{weight!r}D * {name}" for name, weight in weights)
    return F.expr(f"1 / (1 + exp(-({model.intercept!r}D + {log_odds})))")


def predict_empty_risk(station_status: DataFrame, lead_hours: int = 3) -> Evaluation:
    """Fit a logistic regression on all but the last week, and predict that week's empty-station risk.

    The baseline is the fraction of empty hours in the training set, or 0.5 with no training data.
    It is also used as the prediction if the training set contains only one class.
    """
    examples, metrics = materialize_with_metrics(
        _build_risk_examples(station_status, lead_hours), last=F.max("hour")
    )
    labelled_df = examples.filter("label IS NOT NULL")
    is_training = col("hour") < first_test_hour(metrics["last"])
    train_df, metrics = materialize_with_metrics(
        labelled_df.filter(is_training).groupBy("label", *_RISK_FEATURES).count(),
        share=F.expr("sum(label * count) / sum(count)"),
    )
    baseline = lit(0.5 if metrics["share"] is None else metrics["share"])
    risk = baseline if metrics["share"] in (None, 0, 1) else _fit_risk_model(train_df)
    scored_df = labelled_df.filter(~is_training).select(
        "station_id",
        hour_start("hour").alias("nearest_hour"),
        F.expr("label = 1 AS is_empty"),
        risk.alias("risk"),
        baseline.alias("baseline"),
    )
    return evaluate("Empty station risk", scored_df, "is_empty", "risk")


def build_daily_profiles(station_status: DataFrame) -> DataFrame:
    """Compute each station's standardised median stock by hour of day, and its peak hour.

    Stations with a missing hour or constant medians are excluded, as their profile is undefined.
    """
    medians_df = (
        station_series(station_status)
        .filter("stock IS NOT NULL")
        .groupBy("station_id", hour_of_day("hour").alias("time_of_day"))
        .agg(median("stock").alias("usual"))
        .groupBy("station_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(time_of_day, usual))).usual AS medians"
            ),
            F.expr("sum(usual) AS total"),
            F.expr("sum(usual * usual) AS squares"),
        )
    )
    valid_df = medians_df.filter(
        "size(medians) = 24 AND array_min(medians) < array_max(medians)"
    )
    return valid_df.selectExpr(
        "station_id",
        "int(array_position(medians, array_max(medians)) - 1) AS peak_hour",
        "transform(medians, m -> (24 * m - total) / sqrt(24 * squares - total * total)) AS profile",
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Assign a `cluster_id` to each profile using k-means."""
    profiles, metrics = materialize_with_metrics(profiles, stations=count("*"))
    if not metrics["stations"]:
        return profiles.withColumn("cluster_id", lit(0))
    features_df = profiles.withColumn("features", array_to_vector("profile"))

    def fit_kmeans(seed_offset: int):
        kmeans = KMeans(
            k=num_clusters, seed=seed + seed_offset, initSteps=3, maxIter=100
        )
        return kmeans.setPredictionCol("cluster_id").fit(features_df)

    fit_tasks = (
        partial(fit_kmeans, seed_offset) for seed_offset in range(_KMEANS_STARTS)
    )
    models = run_concurrently(profiles.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def summarise_clusters(clustered_df: DataFrame) -> DataFrame:
    """Compute the size and mean profile of each cluster."""
    hourly_means_sql = ", ".join(f"avg(profile[{hour}])" for hour in range(24))
    return clustered_df.groupBy("cluster_id").agg(
        count("*").alias("stations"),
        F.expr(f"array({hourly_means_sql}) AS mean_profile"),
    )
