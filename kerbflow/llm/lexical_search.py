"""BM25 top-k document retrieval using the Best Position Algorithm.

The first pass computes corpus statistics. In the second, each task builds impact-ordered posting
lists for the query terms, one shard at a time, and scans them with early termination (Akbarinia,
Pacitti and Valduriez, 2007). Scores are integers, so sharding and summation order don't affect them.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from kerbflow.llm.documents import or_empty
from kerbflow.llm.shingles import split_words
from kerbflow.llm.top_k import BlockSizes, TopKAccumulator, merge_hits
from kerbflow.llm.words import (
    Words,
    sizes_to_offsets,
    distinct,
    offsets_to_segment_ids,
    concat_ranges,
    iter_text_slices,
)
from kerbflow.operators.checkpoints import materialize, materialize_with_metrics
from kerbflow.operators.skew import join_lookup

# The empty string is never a real term, so it serves as the key for corpus-wide totals.
_ALL_TERMS_KEY = ""
_TERM_COUNTS_SCHEMA = "term string, documents long, occurrences long"


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring, with `k1` scaled by 10 and `b` by 100."""

    k1: int = 12
    b: int = 25

    @staticmethod
    def term_weight(doc_freq: Column, n_docs: int) -> Column:
        """Return the inverse document frequency, scaled by 1000."""
        return floor(1000 * ln(float(2 * n_docs + 2) / (2 * doc_freq + 1)))

    def length_norms(
        self, lengths: np.ndarray, n_docs: int, n_words: int
    ) -> np.ndarray:
        """Return each document's length as a percentage of the average, damped by `b`."""
        damped = lengths.astype(object) * (self.b * n_docs) // max(n_words, 1)
        return 100 - self.b + damped.astype(np.int64)

    def impacts(self, frequencies: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, scaled by one million."""
        return 10**9 * frequencies // (1000 * frequencies + self.k1 * norms)


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    scoring: Bm25 = Bm25(),
    blocks: BlockSizes = BlockSizes(),
    shard_postings: int = 1 << 20,
) -> DataFrame:
    """Return the top `k` documents per query as `query_id`, `rank`, `doc_id` and `score`.

    Each query has a `query_id` of any type and a `text`. Texts are split into words without
    truncation, and a repeated query term counts once per occurrence. Only positive scores are
    ranked, with ties broken by ascending id.

    Null and empty texts have no terms: such queries return no hits, and such documents are excluded
    from the statistics, as are rows with a null `doc_id`. Duplicate documents are counted and
    ranked separately. Queries are deduplicated, but different texts with the same id (even null)
    are ranked independently. Empty input gives no hits, and other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), or_empty().alias("text")).dropna()
    text_size = octet_length("text").cast("long")
    distinct_queries = queries.select("query_id", "text").distinct()
    keyed_queries = materialize(
        distinct_queries.withColumn("query", monotonically_increasing_id())
    )
    term_col = explode(split_words("text")).alias("term")
    terms = keyed_queries.select("query", term_col).groupBy("query", "term").count()

    totals_key = docs.sparkSession.range(1, numPartitions=1).select(lit(_ALL_TERMS_KEY))
    vocabulary = terms.select("term").union(totals_key).distinct()
    partial_counts = blocks.search(
        vocabulary, octet_length("term"), texts, text_size, _count, _TERM_COUNTS_SCHEMA
    )
    count_cols = ("documents", "occurrences")
    term_counts, corpus_stats = materialize_with_metrics(
        partial_counts.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in count_cols)
        ),
        **{
            name: F.sum(when(col("term") == _ALL_TERMS_KEY, col(name)))
            for name in count_cols
        },
    )
    totals = [corpus_stats[name] or 0 for name in count_cols]

    weight = col("count") * scoring.term_weight(col("documents"), totals[0])
    weighted_queries = (
        join_lookup(terms, term_counts, ["term"], ["query"])
        .withColumn("weight", weight)
        .filter("weight > 0")
        .groupBy("query")
        .agg(
            collect_list(struct("term", "weight")).alias("terms"),
            F.sum(octet_length("term") + 16).alias("size"),
        )
    )
    search = partial(_search, k, scoring, totals, shard_postings)
    hits = merge_hits(
        blocks.search(weighted_queries, col("size"), texts, text_size, search), k
    )
    results = hits.join(keyed_queries.drop("text"), "query")
    return results.selectExpr("query_id", "rank", "id AS doc_id", "score")


class ImpactOrderedIndex:
    """Inverted index over one shard, with each posting list sorted by descending impact.

    Input postings are grouped by document. They are also kept as a forward index that records each
    posting's list position, so one document lookup gives its position in every posting list.
    """

    def __init__(
        self, ids: np.ndarray, postings: "Postings", impacts: np.ndarray, n_terms: int
    ):
        self._ids = ids
        self._terms = postings.terms
        self._impacts = impacts
        self._by_document = sizes_to_offsets(postings.sizes)
        self._by_term = sizes_to_offsets(np.bincount(postings.terms, minlength=n_terms))
        order = np.argsort(postings.terms * (impacts.max(initial=0) + 1) - impacts)
        self._listed_documents = offsets_to_segment_ids(self._by_document)[order]
        self._listed_impacts = impacts[order]
        self._positions = np.empty_like(order)
        self._positions[order] = np.arange(len(order))
        # Each position stores the last query that saw it, which avoids a reset between queries.
        self._seen_by = np.full(len(order), -1, np.int32)
        self._weights = np.zeros(n_terms, np.int64)

    def search(
        self, query: int, terms: np.ndarray, weights: np.ndarray, top_k: TopKAccumulator
    ) -> int:
        """Offer `top_k` every document that could qualify, and return the number scored.

        A list's best position is the end of its contiguous prefix of positions seen via any list.
        Each iteration reads the unseen positions right after it, doubling the stride. The impacts
        at the best positions give an upper bound on the score of any unseen document. The search
        stops once that bound is strictly below the k-th score, since a tie could still win on id.
        """
        self._weights[terms] = weights
        best = self._by_term[terms] - 1
        last = self._by_term[terms + 1] - 1
        stride, n_scored, upper_bound = 1, 0, np.inf
        while upper_bound >= (top_k.kth_score(query) or 1):
            positions = concat_ranges(best + 1, np.minimum(stride, last - best))
            unseen = positions[self._seen_by[positions] != query]
            doc_idx = distinct(self._listed_documents[unseen])
            scores = self._score(query, doc_idx)
            top_k.offer(query, self._ids[doc_idx[scores > 0]], scores[scores > 0])
            self._advance(query, best, last, 2 * stride)
            has_more = best < last
            upper_bound = int(weights[has_more] @ self._listed_impacts[best[has_more]])
            stride = 2 * stride
            n_scored = n_scored + len(doc_idx)
        self._weights[terms] = 0
        return n_scored

    def _score(self, query: int, doc_idx: np.ndarray) -> np.ndarray:
        """Compute full document scores and mark their positions in the query's lists as seen."""
        sizes = self._by_document[doc_idx + 1] - self._by_document[doc_idx]
        postings = concat_ranges(self._by_document[doc_idx], sizes)
        weights = self._weights[self._terms[postings]]
        matched = np.flatnonzero(weights)
        self._seen_by[self._positions[postings[matched]]] = query
        prefix_sums = sizes_to_offsets(
            weights[matched] * self._impacts[postings[matched]]
        )
        return np.diff(prefix_sums[np.searchsorted(matched, sizes_to_offsets(sizes))])

    def _advance(
        self, query: int, best: np.ndarray, last: np.ndarray, lookahead: int
    ) -> None:
        """Advance each best position in place over the consecutive seen positions after it."""
        active = np.flatnonzero(best < last)
        while len(active):
            positions = best[active, None] + np.arange(1, lookahead + 1)
            is_seen = self._seen_by.take(positions, mode="clip") == query
            is_seen &= positions <= last[active, None]
            run_lengths = np.where(
                is_seen.all(axis=1), lookahead, is_seen.argmin(axis=1)
            )
            best[active] += run_lengths
            active = active[run_lengths == lookahead]
            lookahead = 2 * lookahead


class Postings(NamedTuple):
    """Postings for the terms of a vocabulary, grouped by document."""

    # Word count and posting count of each document.
    lengths: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array) -> "Postings":
        words = Words.of(texts)
        vocab_size = max(len(vocabulary), 1)
        vocab_idx = pc.index_in(words.spelling, vocabulary.cast(pa.large_binary()))
        term_ids = vocab_idx.fill_null(-1).to_numpy()
        cells = (offsets_to_segment_ids(words.bounds) * vocab_size + term_ids)[
            term_ids >= 0
        ]
        cells, frequencies = np.unique(cells, return_counts=True)
        doc_idx, terms = np.divmod(cells, vocab_size)
        sizes = np.bincount(doc_idx, minlength=len(texts))
        return cls(np.diff(words.bounds), sizes, terms, frequencies)


def _count(
    block: pa.Table, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = block["term"].combine_chunks()
    is_totals_key = pc.equal(vocabulary, _ALL_TERMS_KEY).to_numpy(zero_copy_only=False)
    doc_freqs, occurrences = np.zeros((2, len(vocabulary)), np.int64)
    for texts in iter_text_slices(batch["text"] for batch in batches):
        postings = Postings.of(texts, vocabulary)
        np.add.at(doc_freqs, postings.terms, 1)
        np.add.at(occurrences, postings.terms, postings.frequencies)
        doc_freqs[is_totals_key] += np.count_nonzero(postings.lengths)
        occurrences[is_totals_key] += postings.lengths.sum()
    counts = {"term": vocabulary, "documents": doc_freqs, "occurrences": occurrences}
    yield pa.record_batch(counts).filter(doc_freqs > 0)


def _iter_shards(
    batches: Iterable[pa.RecordBatch], vocabulary: pa.Array, shard_postings: int
) -> Iterator[tuple[np.ndarray, Postings]]:
    """Yield ids and postings per shard, without splitting documents or retaining their text."""

    def flush(buffer: list[tuple]) -> tuple[np.ndarray, Postings]:
        ids, *postings = map(np.concatenate, zip(*buffer))
        buffer.clear()
        return ids, Postings(*postings)

    buffer, size = [], 0
    for batch in batches:
        ids = batch["doc_id"].to_numpy().copy()
        for texts in iter_text_slices([batch["text"]]):
            postings = Postings.of(texts, vocabulary)
            buffer.append((ids[: len(texts)], *postings))
            ids, size = ids[len(texts) :], size + len(texts) + len(postings.terms)
            if size >= shard_postings:
                yield flush(buffer)
                size = 0
    if buffer:
        yield flush(buffer)


def _search(
    k: int,
    scoring: Bm25,
    totals: list[int],
    shard_postings: int,
    block: pa.Table,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the task's top-k hits. They accumulate across shards, so later shards stop earlier."""
    query_terms = block["terms"].combine_chunks()
    offsets = sizes_to_offsets(query_terms.value_lengths().to_numpy())
    term_strings, weights = query_terms.flatten().flatten()
    encoded = term_strings.dictionary_encode()
    weights = weights.to_numpy()
    term_ids = encoded.indices.to_numpy()
    top_k = TopKAccumulator(block["query"], k)
    for ids, postings in _iter_shards(batches, encoded.dictionary, shard_postings):
        norms = np.repeat(
            scoring.length_norms(postings.lengths, *totals), postings.sizes
        )
        impacts = scoring.impacts(postings.frequencies, norms)
        index = ImpactOrderedIndex(ids, postings, impacts, len(encoded.dictionary))
        for query, term_slice in enumerate(map(slice, offsets, offsets[1:])):
            index.search(query, term_ids[term_slice], weights[term_slice], top_k)
    yield top_k.hits()
