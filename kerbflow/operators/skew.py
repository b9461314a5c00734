"""Skew mitigation: pre-aggregate or salt hot keys before a window or join shuffles by key."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    grouping,
    lit,
    pmod,
    rand,
    sequence,
    when,
    xxhash64,
)

from kerbflow.functions import ColumnOrName
from kerbflow.operators.checkpoints import (
    materialize_with_metrics,
    materialize_and_check_size,
    broadcast_if_small,
)

# Approximate row count above which a key is considered hot.
HOT_KEY_ROW_THRESHOLD = 50_000
# Expected sample count for a key at the threshold; enough to reliably detect one twice as large.
_SAMPLED_HOT_ROWS = 100
# Target row count for a task that sorts or groups.
TASK_ROWS = 250_000
# Tasks may exceed the target by up to this factor to stay within the bypass merge threshold.
_STRETCH = 8
# Config key for the maximum partition count at which Spark writes rows directly to shuffle files.
_BYPASS_MERGE_THRESHOLD_KEY = "spark.shuffle.sort.bypassMergeThreshold"

SALT_COLUMN = "kerbflow_salt"
_NUM_SALTS_COLUMN = "kerbflow_ways"


def repartition_by_row_count(
    rows: DataFrame, count: int, *keys: ColumnOrName
) -> DataFrame:
    """Repartition `rows` by `keys` into tasks of bounded size, given the approximate row `count`.

    Spark sizes partitions by compressed bytes and never exceeds the session's partition count, so
    a task could otherwise receive millions of narrow, highly compressible rows.

    Too many partitions also cost memory: above the bypass merge threshold, each map task buffers
    its entire split uncompressed. Moderately larger partitions use far less memory than that.
    """
    if count <= TASK_ROWS:
        return rows.repartition(*keys)
    sc = rows.sparkSession.sparkContext
    num_partitions = math.ceil(count / TASK_ROWS)
    bypass_threshold = int(sc.getConf().get(_BYPASS_MERGE_THRESHOLD_KEY, "200"))
    if num_partitions <= bypass_threshold * _STRETCH:
        num_partitions = min(num_partitions, bypass_threshold)
    return rows.repartition(max(sc.defaultParallelism, num_partitions), *keys)


def reduce_hot_keys(
    rows: DataFrame,
    key: str,
    reduce: Callable[[DataFrame], DataFrame],
    hot_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Pre-aggregate the rows of hot keys with `reduce`, leaving other rows unchanged.

    Pre-aggregating all rows would cost a second full shuffle with little benefit for other keys.
    `reduce` must not change the caller's final result, so that the sample used to detect hot keys
    only affects performance.
    """
    # PySpark ignores the `seed` keyword unless `fraction` is also passed by keyword.
    sample_df = rows.select(key).sample(
        fraction=min(1.0, _SAMPLED_HOT_ROWS / hot_rows), seed=1
    )
    counts_df = sample_df.groupBy(key).count()
    frequent_keys_df = counts_df.filter(col("count") >= _SAMPLED_HOT_ROWS).select(key)
    hot_keys_df, metrics = materialize_with_metrics(frequent_keys_df, keys=F.count("*"))
    return reduce_selected_keys(rows, hot_keys_df if metrics["keys"] else None, reduce)


def reduce_by_key(
    rows: DataFrame, count: int, key: str, reduce: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `reduce` to roughly `count` rows, partitioned by `key` into tasks of bounded size.

    A subsequent window or join on that key reuses the partitioning. `reduce` must accept its own
    output, since it is applied to hot keys twice.
    """
    if count > TASK_ROWS:
        rows = reduce_hot_keys(rows, key, reduce)
    return reduce(repartition_by_row_count(rows, count, key))


def distinct_and_hot_keys(
    rows: DataFrame,
    columns: Sequence[str],
    key: str,
    hot_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the distinct values of `columns` and the hot keys (or None) in a single pass."""
    is_sampled = rand(seed=1) < _SAMPLED_HOT_ROWS / hot_rows
    sampled_df = rows.select(*columns, when(is_sampled, col(key)).alias(key))
    counts_df = sampled_df.groupingSets([columns, [key]], *columns, key).agg(
        F.count("*").alias("count"), (grouping(key) == 1).alias("is_value")
    )
    is_hot = col(key).isNotNull() & (col("count") >= _SAMPLED_HOT_ROWS)
    combined_df, metrics = materialize_with_metrics(
        counts_df.filter(col("is_value") | is_hot), keys=F.count(key)
    )
    hot_keys_df = combined_df.filter(is_hot).select(key) if metrics["keys"] else None
    return combined_df.filter("is_value").select(*columns), hot_keys_df


def reduce_selected_keys(
    rows: DataFrame, keys: DataFrame | None, reduce: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `reduce` to the rows that match `keys`, leaving other rows unchanged."""
    if keys is None:
        return rows
    keys_df = broadcast_if_small(keys)
    key_cols = keys.columns
    reduced_df = reduce(rows.join(keys_df, key_cols, "left_semi"))
    return rows.join(keys_df, key_cols, "left_anti").unionByName(reduced_df)


def salt_hot_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread: Sequence[str],
    hot_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT_COLUMN` to both sides as an extra join key that splits the hot keys of `rows`.

    A hot key's rows are hashed on the `spread` columns into buckets of about `hot_rows`, and its
    lookup rows are replicated for each salt. Other keys get a single salt and are not replicated.
    """
    salt_counts_df = rows.groupBy(*keys).agg(
        ceil(F.count("*") / hot_rows).alias(_NUM_SALTS_COLUMN)
    )
    hot_keys_df = broadcast_if_small(salt_counts_df.filter(col(_NUM_SALTS_COLUMN) > 1))
    num_salts = coalesce(_NUM_SALTS_COLUMN, lit(1))
    salted_df = rows.join(hot_keys_df, list(keys), "left").withColumn(
        SALT_COLUMN, pmod(xxhash64(*spread), num_salts)
    )
    all_salts = explode(sequence(lit(0), num_salts - 1))
    replicated_df = lookup_df.join(hot_keys_df, list(keys), "left").withColumn(
        SALT_COLUMN, all_salts
    )
    return salted_df.drop(_NUM_SALTS_COLUMN), replicated_df.drop(_NUM_SALTS_COLUMN)


class LookupTable:
    """A lookup table that is materialized and size-checked once for reuse across joins."""

    def __init__(self, df: DataFrame):
        self._stored, self._is_small = materialize_and_check_size(df)

    def join(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        spread: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join `rows` to the lookup table, broadcasting it if small and salting hot keys if not."""
        if self._is_small:
            return rows.join(broadcast(self._stored), list(keys), how)
        salted_df, replicated_df = salt_hot_keys(rows, self._stored, keys, spread)
        return salted_df.join(replicated_df, [*keys, SALT_COLUMN], how).drop(
            SALT_COLUMN
        )


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to `lookup_df` through a single-use `LookupTable`."""
    return LookupTable(lookup_df).join(rows, keys, spread, how)
