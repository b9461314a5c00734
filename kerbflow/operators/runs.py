"""Consecutive runs, gaps and distinct counts over hourly series.

Window functions here process at most one row per key and hour, so partition size is bounded by the
time range regardless of how many raw rows a key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag

from kerbflow.functions.clock import hour_start


def find_consecutive_runs(
    hourly_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key and maximal run of consecutive `hour` values, from `first` to `last`.

    `hourly_df` must have at most one row per key and hour.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("hour"))
    return (
        hourly_df.withColumn("run", col("hour") - row_number)
        .groupBy(*keys, "run")
        .agg(F.min("hour").alias("first"), F.max("hour").alias("last"), *aggregates)
        .drop("run")
    )


def _build_presence_bitmaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a `present` bitmap of the hours that have rows, per key and 64-hour `block`."""
    return df.groupBy(*keys, expr("shiftright(hour, 6) AS block")).agg(
        expr("bit_or(shiftleft(1L, int(hour & 63))) AS present")
    )


def count_distinct_per_hour(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the exact `count` of distinct non-null `value_col` values per key and `hour` in `df`.

    A value that appears under one key for many hours is shuffled once, with one bit per hour.
    """
    return (
        _build_presence_bitmaps(df, [*keys, value_col])
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(present, bit) = 1")
        .groupBy(*keys, expr("block * 64 + bit AS hour"))
        .agg(count(value_col).alias("count"))
    )


def find_gaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `first` and `last` missing hour of each gap between a key's observed hours.

    The input may contain duplicate hours. Presence is shuffled as one bit per hour, and only the
    hours at the boundaries of each observed run are unpacked and sorted.
    """
    boundaries_df = (
        _build_presence_bitmaps(df, keys)
        .selectExpr(
            "*",
            "present & ~shiftleft(present, 1) AS opening",
            "present & ~shiftrightunsigned(present, 1) AS closing",
            "explode(sequence(0, 63)) AS bit",
        )
        .filter("getbit(opening | closing, bit) = 1")
        .selectExpr(
            *keys, "block * 64 + bit AS hour", "getbit(opening, bit) = 1 AS opens"
        )
    )
    previous_hour = lag("hour").over(Window.partitionBy(*keys).orderBy("hour"))
    return (
        boundaries_df.withColumn("before", previous_hour)
        .filter("opens AND hour > before + 1")
        .selectExpr(*keys, "before + 1 AS first", "hour - 1 AS last")
    )


def run_columns() -> list[Column]:
    """Return the report columns `first_hour`, `last_hour` and `hours` from `first` and `last`."""
    return [
        hour_start("first").alias("first_hour"),
        hour_start("last").alias("last_hour"),
        expr("last - first + 1 AS hours"),
    ]
