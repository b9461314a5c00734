import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbflow.llm.lexical_search import ImpactOrderedIndex, Postings, rank_documents
from kerbflow.llm.queries import benchmark_search
from kerbflow.llm.top_k import BlockSizes, TopKAccumulator
from tests.compare import assert_matches_reference_sql, assert_rows_equal
from tests.llm.corpus import documents, prose, word_matches


def brute_force_top_k(docs, queries, k):
    doc_terms = [
        (doc_id, Counter(word[0] for word in word_matches(text)))
        for doc_id, text in docs
    ]
    doc_terms = [
        (doc_id, term_freqs)
        for doc_id, term_freqs in doc_terms
        if term_freqs and doc_id is not None
    ]
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_terms)

    def bm25_score(term_freqs, terms):
        length_norm = 75 + 25 * term_freqs.total() * len(doc_terms) // total_terms
        return sum(
            math.floor(
                1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + 12 * length_norm))
            for term in terms
        )

    for query_id, text in queries:
        terms = [word[0] for word in word_matches(text)]
        ranked = sorted(
            (-bm25_score(term_freqs, terms), doc_id) for doc_id, term_freqs in doc_terms
        )
        for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1):
            if neg_score:
                yield query_id, rank, doc_id, -neg_score


def make_queries_df(spark, queries):
    return documents(spark, queries, "query", "term").withColumnRenamed(
        "doc_id", "query_id"
    )


def search(impact_matrix, weights, k):
    """Return the top-k hits in a document-term impact matrix and the number of documents scored."""
    rows, terms = impact_matrix.nonzero()
    sizes = np.count_nonzero(impact_matrix, axis=1)
    postings = Postings(sizes, sizes, terms, np.ones_like(terms))
    index = ImpactOrderedIndex(
        -np.arange(len(impact_matrix)),
        postings,
        impact_matrix[rows, terms],
        impact_matrix.shape[1],
    )
    top_k = TopKAccumulator(pa.chunked_array([[0]]), k)
    n_scored = index.search(0, np.arange(len(weights)), np.array(weights), top_k)
    return [(hit["id"], hit["score"]) for hit in top_k.hits().to_pylist()], n_scored


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(*[st.integers(0, 3)] * 4), min_size=1, max_size=60),
    st.integers(1, 5),
)
def test_early_termination_preserves_hits_and_ties(impacts, k):
    impact_matrix = np.array(impacts)
    weights = [1, 2, 1]
    ranked = sorted(
        (-score, -row)
        for row, score in enumerate(impact_matrix[:, :3] @ weights)
        if score
    )
    assert search(impact_matrix, weights, k)[0] == [
        (doc_id, -neg_score) for neg_score, doc_id in ranked[:k]
    ]


def test_positions_seen_in_other_posting_lists_tighten_threshold():
    # The first document in each posting list is second in the other. The threshold would be 200
    # using the last positions read, but is 140 using the best positions.
    impact_matrix = np.array(
        [(100, 60), (80, 100), *((50 - n, 10 + n) for n in range(40))]
    )
    assert search(impact_matrix, [1, 1], 1) == ([(-1, 180)], 2)


@pytest.mark.parametrize(
    "blocks", [BlockSizes(), BlockSizes(query_bytes=3000, shard_bytes=40_000)]
)
def test_ranking_matches_brute_force(spark, blocks):
    rng = random.Random(1)
    texts = [prose(n, rng.randrange(1, 90)) for n in range(200)] + [prose(7, 30)] * 100
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    queries = [
        *((n, prose(n, 1 + n)) for n in range(25)),
        (30, "THE the Of"),
        (31, "unheard"),
    ]
    input_dfs = documents(spark, docs), make_queries_df(spark, queries)
    actual = rank_documents(*input_dfs, k=8, blocks=blocks, shard_postings=500)
    assert_rows_equal(actual, brute_force_top_k(docs, queries, 8))


def test_benchmark_search_matches_reference_sql(spark, medium_data):
    assert_matches_reference_sql(
        benchmark_search(spark, medium_data), "benchmark_search", medium_data
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 200_000)
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Été ÉTÉ a_b"),
        (4, "Été ÉTÉ a_b"),
        (4, "b"),
    ]
    docs += [(None, "a b"), (5, long_text), (6, "\U0001f6f4 été")]
    queries = [
        (1, None),
        (2, ""),
        (3, "Été b"),
        (3, "\U0001f6f4"),
        (None, "A"),
        (4, long_text[:20_000]),
    ]
    docs_df = documents(spark, docs, "id", "score", "block")
    queries_df = make_queries_df(spark, queries * 2)
    assert_rows_equal(
        rank_documents(docs_df, queries_df), brute_force_top_k(docs, queries, 20)
    )
    assert rank_documents(docs_df.limit(0), queries_df).collect() == []
    assert rank_documents(docs_df, queries_df.limit(0)).collect() == []
