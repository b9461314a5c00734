import random
from collections import Counter

import pytest

from kerbflow.llm.exact_search import quantize, top_inner_products
from kerbflow.llm.queries import embedding_neighbours
from kerbflow.llm.top_k import BlockSizes
from tests.compare import (
    assert_matches_reference_sql,
    assert_rows_equal,
    get_physical_plan,
)

SPARSE_SCHEMA = "id long, terms array<long>, weights array<long>"
SMALL_BLOCKS = BlockSizes(query_bytes=1000, shard_bytes=20_000)


def brute_force_top_k(queries, rows, k, exclude_self):
    for query_id, query_terms, query_weights in queries:
        query_vector = Counter()
        for term, weight in zip(query_terms, query_weights):
            query_vector[term] += weight
        ranked = sorted(
            (
                -sum(
                    query_vector[term] * weight for term, weight in zip(terms, weights)
                ),
                row_id,
            )
            for row_id, terms, weights in rows
            if not (exclude_self and row_id == query_id)
        )
        for rank, (negated_score, row_id) in enumerate(ranked[:k], 1):
            yield query_id, rank, row_id, -negated_score


@pytest.mark.parametrize(
    "blocks, skip_own", [(BlockSizes(), True), (SMALL_BLOCKS, False)]
)
def test_sparse_top_k_matches_brute_force(spark, blocks, skip_own):
    rng, rows = random.Random(1), []
    for row_id in rng.sample(range(-500, 500), 400):
        terms = [int(rng.paretovariate(0.4)) % 10**12 for _ in range(rng.randrange(9))]
        rows.append((row_id, terms, [rng.randint(-3, 3) for _ in terms]))
    rows += [(row_id, *rows[0][1:]) for row_id in range(1000, 1200)]
    input_dfs = (
        spark.createDataFrame(data, SPARSE_SCHEMA).coalesce(3)
        for data in (rows[:30], rows)
    )
    result_df = top_inner_products(*input_dfs, 7, skip_own, blocks, shard_postings=300)
    assert ("FlatMapCoGroupsInArrow" in get_physical_plan(result_df)) == (
        blocks is SMALL_BLOCKS
    )
    assert_rows_equal(result_df, brute_force_top_k(rows[:30], rows, 7, skip_own))


def test_embedding_neighbours_match_reference_sql(spark, large_data):
    assert_matches_reference_sql(
        embedding_neighbours(spark, large_data), "embedding_neighbours", large_data
    )


def test_only_finite_vectors_are_quantized(spark):
    invalid_vectors = [None, [1.0, None], [float("nan")], [0.5, float("-inf")]]
    df = spark.createDataFrame(
        zip([[0.5, -0.0001, 0.9999], [], *invalid_vectors]), "v array<float>"
    )
    quantized = [row[0] for row in df.select(quantize("v", 1024)).collect()]
    assert quantized == [[512, -1, 1023], [], None, None, None, None]


def test_large_scores_are_exact_and_saturate_at_int64_bounds(spark):
    rows = [(1, [2**31 + 1]), (2, [2**30 + 1]), (3, [2**62]), (4, [-(2**63)])]
    df = spark.createDataFrame(rows, "id long, weights array<long>").coalesce(1)
    result_df = top_inner_products(df.filter("id = 1"), df, shard_postings=1)
    scores = [
        (3, 2**63 - 1),
        (1, (2**31 + 1) ** 2),
        (2, (2**31 + 1) * (2**30 + 1)),
        (4, -(2**63)),
    ]
    assert_rows_equal(
        result_df, [(1, rank, *hit) for rank, hit in enumerate(scores, 1)]
    )


def test_top_inner_products_handles_edge_case_rows(spark):
    long_row = (5, list(range(50_000)), [1] * 50_000)
    valid_rows = [
        (1, [0, 0], [2, 1]),
        (1, [0, 0], [2, 1]),
        (1, [7], [-1]),
        (2, [], []),
        long_row,
    ]
    invalid_rows = [
        (None, [0], [9]),
        (6, None, [9]),
        (7, [0], None),
        (8, [0, None], [9, 9]),
    ]
    invalid_rows += [(9, [0], [None]), (10, [0, 1], [9]), (11, [0, None], [9])]
    df = spark.createDataFrame(valid_rows + invalid_rows, SPARSE_SCHEMA).coalesce(2)
    df = df.selectExpr("*", "'mine' AS query", "'mine' AS score", "'mine' AS block")
    assert_rows_equal(
        top_inner_products(df, df),
        brute_force_top_k(valid_rows[1:], valid_rows, 10, False),
    )
    assert top_inner_products(df.limit(0), df).collect() == []
    assert (
        top_inner_products(df, df.limit(0), blocks=BlockSizes(400_000)).collect() == []
    )
