"""Exact top-k inner product search with term-at-a-time scoring.

Each task builds posting lists for its rows, one shard at a time. For each query term, the posting
list is scaled by the query weight and added to a dense score array, and a partial sort selects the
top k. There is no pruning or approximation, so zero and negative scores are ranked normally.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    floor,
    forall,
    inline,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    when,
)

from kerbflow.llm.top_k import BlockSizes, TopKAccumulator, merge_hits
from kerbflow.llm.words import sizes_to_offsets, offsets_to_segment_ids, chunk_bounds
from kerbflow.operators.checkpoints import materialize

_LONG = np.iinfo(np.int64)
# Posting lists covering at least this fraction of a shard's rows are stored and added as dense arrays.
_DENSITY_THRESHOLD = 1 / 8


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`. Return null unless all are finite numbers."""

    def quantize_component(component: Column) -> Column:
        return floor(component.cast("double") * scale)

    is_finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    return when(is_finite, transform(vector, quantize_component))


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    skip_own: bool = False,
    blocks: BlockSizes = BlockSizes(),
    shard_postings: int = 1 << 20,
) -> DataFrame:
    """Return each query's top `k` rows by inner product as `query_id`, `rank`, `id` and `score`.

    Both inputs have an integer `id` and integer `weights`. Sparse inputs also have the matching
    integer `terms`; dense inputs implicitly use terms 0, 1, 2 and so on. Missing terms have zero
    weight, so vectors may be empty or of any length, and duplicate terms are summed. Ties are
    broken by ascending id. `skip_own` excludes rows with the same id as the query.

    Rows are dropped if their id, terms or weights contain a null, or if terms and weights differ in
    length. Duplicate corpus rows are separate hits. Identical queries are deduplicated, while
    distinct queries sharing an id are ranked independently. Scores are exact but clamped to the
    int64 range. An empty input gives no hits, and other columns are ignored.
    """
    indexed_queries = (
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("query", monotonically_increasing_id())
    )
    materialized_queries = materialize(indexed_queries)
    row_bytes = size("weights").cast("long") * 16
    search_fn = partial(_search, k, skip_own, shard_postings)
    hits = merge_hits(
        blocks.search(
            materialized_queries,
            row_bytes,
            _filter_valid_vectors(corpus),
            row_bytes,
            search_fn,
        ),
        k,
    )
    query_ids = materialized_queries.selectExpr("query", "id AS query_id")
    return hits.join(query_ids, "query").select("query_id", "rank", "id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    array_cols = [name for name in ("weights", "terms") if name in vectors.columns]
    cast_cols = [
        col("id").cast("long"),
        *(col(name).cast("array<long>") for name in array_cols),
    ]
    # The generator blocks pushdown of the filters below, which would recompute the arrays.
    df = vectors.select(inline(array(struct(*cast_cols))).alias("id", *array_cols))
    for name in array_cols:
        df = df.where(size(array_compact(name)) == size("weights"))
    return df.dropna().where(size(array_cols[-1]) == size("weights"))


def _nonzero_entries(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, terms and weights of all nonzero entries, in row order."""
    weights = vectors["weights"].combine_chunks()
    offsets = sizes_to_offsets(weights.value_lengths().to_numpy())
    rows = offsets_to_segment_ids(offsets)
    weights = weights.flatten().to_numpy()
    if "terms" in vectors.column_names:
        terms = vectors["terms"].combine_chunks().flatten().to_numpy()
    else:
        terms = np.arange(len(rows)) - offsets[rows]
    is_nonzero = weights != 0
    return rows[is_nonzero], terms[is_nonzero], weights[is_nonzero]


def _search(
    k: int,
    skip_own: bool,
    shard_postings: int,
    block: pa.Table,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    query_indices, terms, weights = _nonzero_entries(block)
    term_ids, vocabulary = pd.factorize(terms)
    offsets = np.searchsorted(query_indices, np.arange(len(block) + 1)).tolist()
    max_query_norm = np.bincount(query_indices, np.abs(weights.astype(float))).max(
        initial=1
    )
    query_ids = block["id"].to_numpy()
    top_k = TopKAccumulator(block["query"], k)
    for batch in batches:
        sizes = batch["weights"].value_lengths().to_numpy() + 1
        for shard_start, shard_end in chunk_bounds(sizes, shard_postings):
            shard = _Shard(
                pa.table(batch[shard_start:shard_end]),
                pd.Index(vocabulary),
                max_query_norm,
            )
            for query_index, (start, end) in enumerate(pairwise(offsets)):
                scores = shard.accumulate(term_ids[start:end], weights[start:end])
                candidates = (
                    shard.ids != query_ids[query_index] if skip_own else slice(None)
                )
                top_k.offer(query_index, shard.ids[candidates], scores[candidates])
    yield top_k.hits()


class _Shard:
    """An inverted index over a batch of vectors, restricted to the terms in `vocabulary`.

    Weights use the narrowest dtype that fits any score for a query of L1 norm `max_query_norm`.
    """

    def __init__(self, vectors: pa.Table, vocabulary: pd.Index, max_query_norm: float):
        self.ids = vectors["id"].to_numpy()
        rows, terms, weights = _nonzero_entries(vectors)
        score_bound = max_query_norm * np.abs(weights.astype(float))
        score_bound = np.bincount(rows, score_bound).max(initial=max_query_norm)
        self._type = (
            np.int32
            if score_bound < 2**31
            else np.int64 if score_bound < 2**62 else object
        )

        self._lists = {}
        term_ids = vocabulary.get_indexer(terms)
        term_order = np.argsort(term_ids, kind="stable")[
            np.count_nonzero(term_ids < 0) :
        ]
        term_ids = term_ids[term_order]
        rows = rows[term_order]
        weights = weights[term_order]
        posting_starts = np.flatnonzero(
            np.diff(term_ids * len(self.ids) + rows, prepend=-1)
        )
        weights = np.add.reduceat(
            weights.astype(self._type), posting_starts, dtype=self._type
        )
        term_ids = term_ids[posting_starts]
        rows = rows[posting_starts]
        term_starts = np.flatnonzero(np.diff(term_ids, prepend=-1)).tolist()
        for start, end in pairwise([*term_starts, len(term_ids)]):
            self._lists[int(term_ids[start])] = self._packed(
                rows[start:end], weights[start:end]
            )

    def _packed(self, rows: np.ndarray, weights: np.ndarray) -> tuple:
        if len(rows) < _DENSITY_THRESHOLD * len(self.ids):
            return rows, weights
        dense_weights = np.zeros(len(self.ids), self._type)
        dense_weights[rows] = weights
        return slice(None), dense_weights

    def accumulate(self, term_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Score every row in the shard against one query."""
        scores = np.zeros(len(self.ids), self._type)
        for term_id, weight in zip(term_ids.tolist(), weights.tolist()):
            if term_id in self._lists:
                rows, posting_weights = self._lists[term_id]
                scores[rows] += weight * posting_weights
        if self._type is object:
            return scores.clip(_LONG.min, _LONG.max).astype(np.int64)
        return scores
