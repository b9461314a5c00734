"""Model evaluation against a simple baseline, using the last week as the holdout set."""

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from kerbflow.functions.clock import timestamp_literal
from kerbflow.operators.checkpoints import materialize_with_metrics
from kerbflow.schemas import DOUBLE, TEXT, TIMESTAMP_NTZ, columns
from kerbflow.session import get_shared_dir
from kerbflow.sources.tables import LoadTable

log = logging.getLogger(__name__)

TEST_DAYS = 7

ERROR_LOG_SCHEMA = columns(
    model=TEXT,
    data=TEXT,
    evaluated_at=TIMESTAMP_NTZ,
    model_error=DOUBLE,
    baseline_error=DOUBLE,
)
ERROR_LOG_SETTING = "spark.kerbflow.modelErrorLog"


def get_error_log_table(spark: SparkSession) -> LoadTable:
    """Return the model error log table at the configured path, or in the shared directory if unset."""
    path = (
        spark.conf.get(ERROR_LOG_SETTING, None)
        or f"{get_shared_dir(spark)}/model_errors"
    )
    return LoadTable(spark, path, ERROR_LOG_SCHEMA)


@dataclass(frozen=True)
class Evaluation:
    """Holdout predictions and mean squared errors. The errors are None if there are no predictions."""

    predictions: DataFrame
    model_error: float | None
    baseline_error: float | None

    def recorded(self, model_name: str, dataset_name: str) -> DataFrame:
        """Append both errors to the error log under the given names and return the predictions."""
        spark = self.predictions.sparkSession
        now = timestamp_literal(dt.datetime.now(dt.UTC).replace(tzinfo=None))
        values = (model_name, dataset_name, now, self.model_error, self.baseline_error)
        literal_cols = (
            lit(value).cast(field.dataType)
            for value, field in zip(values, ERROR_LOG_SCHEMA)
        )
        get_error_log_table(spark).append(
            spark.range(1, numPartitions=1)
            .select(*literal_cols)
            .toDF(*ERROR_LOG_SCHEMA.names)
        )
        return self.predictions


def first_test_hour(last_hour: int | None, test_days: int = TEST_DAYS) -> int:
    """Return the epoch hour of the midnight that starts the last `test_days` days of the data."""
    return ((last_hour or 0) // 24 - test_days + 1) * 24


def evaluate(
    model_name: str, scored_df: DataFrame, label_col: str, prediction_col: str
) -> Evaluation:
    """Compute and log the MSE of `prediction_col` and the `baseline` column against `label_col`."""
    predictions, metrics = materialize_with_metrics(
        scored_df,
        model=expr(f"avg(pow({prediction_col} - double({label_col}), 2))"),
        baseline=expr(f"avg(pow(baseline - double({label_col}), 2))"),
    )
    log.info(
        "%s: mean squared error %s, baseline %s",
        model_name,
        metrics["model"],
        metrics["baseline"],
    )
    return Evaluation(
        predictions.drop("baseline"), metrics["model"], metrics["baseline"]
    )
