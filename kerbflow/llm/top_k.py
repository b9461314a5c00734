"""Run a set of queries against all rows of a table, block by block, and merge the top-k hits.

Queries that fit in one block are broadcast, so the rows are not shuffled. Otherwise, queries are
hash-partitioned into blocks and rows into shards, and each (block, shard) pair is searched in its
own task. Neither side is then collected on a single machine.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    xxhash64,
)

from kerbflow.operators.checkpoints import materialize_with_metrics

HITS_SCHEMA = "query long, id long, score long"

# Takes a block of queries and batches of rows, and must yield at least one batch of results.
Search = Callable[[pa.Table, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Per-row overhead in bytes, in addition to the payload.
_ROW_BYTES = 64
# Number of tasks whose hits are merged in one step.
_MERGE_FAN_IN = 1024


@dataclass(frozen=True)
class BlockSizes:
    """Per-task byte budgets for queries and for shuffled rows."""

    query_bytes: int = 16 << 20
    shard_bytes: int = 32 << 20

    def search(
        self,
        queries: DataFrame,
        query_size: Column,
        rows: DataFrame,
        row_size: Column,
        search_fn: Search,
        schema: str = HITS_SCHEMA,
    ) -> DataFrame:
        """Apply `search_fn`, covering each (query, row) pair exactly once. Sizes are in bytes."""
        queries, metrics = materialize_with_metrics(
            queries, bytes=F.sum(query_size + _ROW_BYTES)
        )
        n_blocks = math.ceil((metrics["bytes"] or 1) / self.query_bytes)
        if n_blocks == 1:
            block = queries.sparkSession.sparkContext.broadcast(queries.toArrow())
            return rows.mapInArrow(
                lambda batches: search_fn(block.value, batches), schema
            )

        def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
            return pa.Table.from_batches(search_fn(block, shard.to_batches()))

        row_bytes = rows.agg(F.sum(row_size + _ROW_BYTES)).first()[0]
        n_shards = math.ceil((row_bytes or 1) / self.shard_bytes)
        grouped_queries = _group_by_tile(queries, "block", n_blocks, "shard", n_shards)
        grouped_rows = _group_by_tile(rows, "shard", n_shards, "block", n_blocks)
        return grouped_queries.cogroup(grouped_rows).applyInArrow(search_tile, schema)


def _group_by_tile(
    df: DataFrame, bucket_col: str, n_buckets: int, replica_col: str, n_replicas: int
):
    """Hash `df` into buckets, replicate it for each bucket of the other side, and group by tile."""
    bucketed = df.withColumn(
        bucket_col, pmod(xxhash64(*df.columns), n_buckets).cast("int")
    )
    replicated = bucketed.withColumn(
        replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
    )
    return replicated.groupBy("block", "shard")


class TopKAccumulator:
    """Tracks the top `k` rows per query within a task. Ties go to the smaller id."""

    def __init__(self, queries: pa.ChunkedArray, k: int):
        self._queries, self._k = queries.to_numpy(), k
        self._ids = [np.empty(0, np.int64)] * len(queries)
        self._scores = list(self._ids)

    def kth_score(self, query_index: int) -> int | None:
        """Return the query's k-th best score, or None if it has fewer than `k` hits."""
        scores = self._scores[query_index]
        return int(scores[-1]) if len(scores) == self._k else None

    def offer(self, query_index: int, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored rows into the top `k`. Prefilter with `np.partition` to avoid a full sort."""
        if len(scores) > self._k:
            candidates = np.flatnonzero(
                scores >= np.partition(scores, -self._k)[-self._k]
            )
            ids, scores = ids[candidates], scores[candidates]
        ids = np.concatenate([self._ids[query_index], ids])
        scores = np.concatenate([self._scores[query_index], scores])
        top_indices = np.lexsort((ids, ~scores))[: self._k]
        self._ids[query_index], self._scores[query_index] = (
            ids[top_indices],
            scores[top_indices],
        )

    def hits(self) -> pa.RecordBatch:
        """Return the current top hits for all queries as a `HITS_SCHEMA` batch."""
        empty = np.empty(0, np.int64)
        columns = {
            "query": np.repeat(
                self._queries, np.array([len(ids) for ids in self._ids], np.int64)
            ),
            "id": np.concatenate([empty, *self._ids]),
            "score": np.concatenate([empty, *self._scores]),
        }
        return pa.record_batch(columns)


def merge_hits(hits: DataFrame, k: int) -> DataFrame:
    """Merge per-task `HITS_SCHEMA` rows into the top `k` per query, with a 1-based `rank`.

    The merge runs in two stages so that no single task receives the hits from all other tasks.
    """
    if k < 1:
        raise ValueError(f"At least one hit per query must be wanted, not {k}.")

    def keep_top_k(df: DataFrame, *group_cols: str) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy(desc("score"), "id")
        return df.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)

    bucketed = hits.withColumn("bundle", floor(spark_partition_id() / _MERGE_FAN_IN))
    return keep_top_k(keep_top_k(bucketed, "query", "bundle"), "query").drop("bundle")
