"""Replay stored tables through a streaming job for backfills or test runs."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    percentile_approx,
)
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions.clock import epoch_seconds
from kerbflow.session import run_concurrently, new_scratch_path
from kerbflow.sources import storage
from kerbflow.streaming.runner import BatchJob, read_stream, start

NUM_BATCHES = 3


class Replay:
    """Expose tables, unchanged, as file-based `streams` that receive one directory per batch.

    Rows are batched in storage order, or by the timestamp column `in_order_of` if given. Each table
    is copied once, so select only the columns that the job reads.
    """

    def __init__(
        self,
        *tables: DataFrame,
        num_batches: int = NUM_BATCHES,
        in_order_of: str | None = None,
    ):
        self._spark = tables[0].sparkSession
        self._root = new_scratch_path(self._spark)
        self._deliveries = num_batches
        order_col = (
            epoch_seconds(in_order_of) if in_order_of else monotonically_increasing_id()
        )
        staging_tasks = (
            partial(self._stage, order_col, *source) for source in enumerate(tables)
        )
        run_concurrently(self._spark, *staging_tasks)
        self.streams = [
            read_stream(self._spark, f"{self._root}/inbox-{source_id}", df.schema)
            for source_id, df in enumerate(tables)
        ]

    def run(self, start_query: Callable[[str], StreamingQuery]) -> None:
        """Publish each batch and process it with the query returned by `start_query`.

        `start_query` receives the checkpoint location. The query terminates after each batch and
        resumes from the checkpoint for the next one, as it would when run on a schedule.
        """
        for batch_id in range(self._deliveries):
            for source_id in range(len(self.streams)):
                staged_path = f"{self._root}/waiting-{source_id}/delivery={batch_id}"
                if storage.exists(self._spark, staged_path):
                    storage.publish(
                        self._spark,
                        staged_path,
                        f"{self._root}/inbox-{source_id}/{batch_id}",
                    )
            start_query(f"{self._root}/checkpoint").awaitTermination()

    def _stage(self, order_col: Column, source_id: int, df: DataFrame) -> None:
        """Stage a table as batches of roughly equal size, without a shuffle."""
        keyed_df = df.withColumn("delivery", order_col)
        quantiles = [i / self._deliveries for i in range(1, self._deliveries + 1)]
        bounds = (
            keyed_df.agg(percentile_approx("delivery", quantiles, 100)).first()[0] or []
        )
        exceeds_bound = ((col("delivery") > bound).cast("int") for bound in bounds[:-1])
        batched_df = keyed_df.withColumn("delivery", sum(exceeds_bound, lit(0)))
        batched_df.write.partitionBy("delivery").parquet(
            f"{self._root}/waiting-{source_id}"
        )
        storage.make_folder(self._spark, f"{self._root}/inbox-{source_id}")


def replay(job: BatchJob, df: DataFrame, in_order_of: str | None = None) -> None:
    """Replay a single table through a batch job."""
    source = Replay(df, in_order_of=in_order_of)
    source.run(partial(start, source.streams[0], job))
