"""Deterministic fixed-size sampling per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from kerbflow.operators.checkpoints import broadcast_if_small


def sample_distinct(
    df: DataFrame, group_cols: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Uniformly sample `size` distinct rows per group, or all of them if the group has fewer.

    The rows with the smallest seeded hashes are selected, so the result is independent of row
    order. To avoid a full shuffle, a first pass takes the minimum hash in each of a few buckets.
    These come from different rows, so the `size`-th smallest is an upper bound on sampled hashes.
    """
    row_hash = xxhash64(lit(seed), *df.columns)
    hashed_df = df.withColumn("ticket", row_hash)
    thresholds_df = (
        hashed_df.groupBy(*group_cols, pmod("ticket", 4 * size))
        .agg(F.min("ticket").alias("ticket"))
        .groupBy(*group_cols)
        .agg(get(sort_array(collect_list("ticket")), size - 1).alias("ceiling"))
    )
    candidates_df = (
        hashed_df.join(broadcast_if_small(thresholds_df), list(group_cols), "left")
        .filter("ceiling IS NULL OR ticket <= ceiling")
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy("ticket", *df.columns)
    )
    return (
        candidates_df.withColumn("place", row_number)
        .filter(col("place") <= size)
        .select(df.columns)
    )
