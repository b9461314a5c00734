"""Checkpoint DataFrames to the shared directory so that results survive executor loss."""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kerbflow.session import get_shared_dir

BROADCAST_LIMIT_SETTING = "spark.kerbflow.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_MAX_SIZE_ESTIMATE = 2**256


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df`. Use this for results that are reused or built iteratively.

    A checkpoint inherits the optimizer's size estimate, and each join multiplies these estimates.
    In a loop the number of digits doubles until planning hangs, so oversized estimates are dropped.
    """
    spark = df.sparkSession
    get_shared_dir(spark)
    checkpointed = df.checkpoint()
    if (
        checkpointed._jdf.queryExecution().analyzed().stats().sizeInBytes()
        < _MAX_SIZE_ESTIMATE
    ):
        return checkpointed
    rdd = checkpointed._jdf.rdd()
    schema = checkpointed._jdf.schema()
    return DataFrame(spark._jsparkSession.createDataFrame(rdd, schema), spark)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and return it with the named aggregates, computed in the same pass."""
    observation = Observation()
    observed = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed), observation.get


def materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the checkpointed `df` and whether it is small enough to broadcast."""
    row_bytes = expr("octet_length(to_json(struct(*))) + 16")
    checkpointed, metrics = materialize_with_metrics(df, bytes=F.sum(row_bytes))
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return checkpointed, (metrics["bytes"] or 0) <= limit


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and add a broadcast hint if its measured size is within the limit.

    The optimizer can size a plain scan, but its estimates are unreliable after exploding documents
    or polygons. Above the limit, a sort-merge join is used. If the join key may be skewed, use
    `skew.join_lookup` instead.
    """
    checkpointed, is_small = materialize_and_check_size(df)
    return checkpointed.hint("broadcast" if is_small else "merge")
