"""Assign consecutive row numbers without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, spark_partition_id

from kerbflow.operators.checkpoints import materialize


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Number rows from `after + 1` in `output_col`, sorted by `order_by`, which must be unique.

    Rows are range-partitioned and numbered within each partition. Only one row per partition is
    collected, to compute the offsets that close the gaps. Range boundaries are chosen by sampling,
    so a checkpoint keeps them stable.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {"range": spark_partition_id(), "place": monotonically_increasing_id()}
    with_ids = materialize(sorted_df.withColumns(id_cols))
    partition_stats = sorted(
        with_ids.groupBy("range").agg(F.min("place"), F.count("*")).collect()
    )
    starts = accumulate((count for _, _, count in partition_stats), initial=after + 1)
    offsets = {
        part_id: start - min_id
        for (part_id, min_id, _), start in zip(partition_stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(part_id, 0)}L" for part_id in range(max(offsets, default=0) + 1)
    )
    return with_ids.select(
        *df.columns, expr(f"place + array({offsets_sql})[range]").alias(output_col)
    )
