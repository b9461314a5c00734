import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from kerbflow.llm import linking
from kerbflow.llm.components import connected_components
from kerbflow.llm.jaccard_join import (
    LshForestConfig,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from kerbflow.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    reference_connected_components,
    prose,
    replace_words,
    read_table_rows,
    windows,
)


def assert_matches_brute_force(actual, texts):
    shingles = {
        doc_id: set(map(hash, windows(text, 5))) for doc_id, text in texts.items()
    }

    def is_near_duplicate(a, b):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        overlap = 5 * min_size >= 4 * max_size and len(shingles[a] & shingles[b])
        return (
            texts[a] == texts[b]
            or 0 < 4 * (min_size + max_size - overlap) <= 5 * overlap
        )

    links = [pair for pair in combinations(texts, 2) if is_near_duplicate(*pair)]
    clusters = reference_connected_components(texts, links)
    degrees = Counter(node for pair in links for node in pair)
    expected = {doc_id: (clusters[doc_id], degrees[doc_id]) for doc_id in texts}
    assert {
        doc_id: (row.class_id, row.n_links)
        for doc_id, row in collect_by_doc_id(actual).items()
    } == expected


def test_corpus_clusters_and_link_counts_match_brute_force(spark, medium_data):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(medium_data, "documents")
    }
    assert_matches_brute_force(near_duplicate_classes(spark, medium_data), texts)


@pytest.mark.usefixtures("no_broadcasts")
def test_finds_all_links_in_dense_clusters_and_chains_across_blocks(spark):
    rng = random.Random(1)
    edits = (rng.sample(range(120), rng.randint(1, 3)) for _ in range(150))
    dense_cluster = [replace_words(prose(1), *positions) for positions in edits]
    chain = [replace_words(prose(2, 200), *range(0, 18 * n, 6)) for n in range(11)]
    with_shared_prefix = [f"{prose(3, 60)} {prose(100 + n, n)}" for n in range(60)]
    at_threshold = [prose(4, 54), prose(4, 44), prose(5, 54), prose(5, 43)]
    texts = (
        dense_cluster
        + dense_cluster[:20] * 3
        + chain
        + with_shared_prefix
        + at_threshold
    )
    rng.shuffle(texts)
    actual = cluster_by_jaccard(documents(spark, texts), block_bytes=60_000)
    assert_matches_brute_force(actual, dict(enumerate(texts)))
    without_counts = cluster_by_jaccard(
        documents(spark, texts), count_links=False, block_bytes=60_000
    )
    assert collect_by_doc_id(without_counts) == collect_by_doc_id(
        actual.drop("n_links")
    )


def test_dense_cluster_texts_are_shuffled_once_and_all_links_are_counted(
    spark, monkeypatch
):
    shuffled_counts = []
    original_verify = linking._verify

    def verify_spy(assignments, compare):
        shuffled_counts.append(assignments.selectExpr("explode(meets)").count())
        return original_verify(assignments, compare)

    monkeypatch.setattr(linking, "_verify", verify_spy)
    dense_cluster = [replace_words(prose(1, 400), pos) for pos in range(300)]
    texts = dense_cluster + dense_cluster[:10]
    actual = cluster_by_jaccard(documents(spark, texts), block_bytes=100_000)
    assert_matches_brute_force(actual, dict(enumerate(texts)))
    assert sum(shuffled_counts) < 1.1 * len(dense_cluster)


def test_candidate_block_lookup_spreads_skewed_bucket_across_tasks(spark):
    rows = [(1, block, block) for block in range(600)] + [
        (1, 0, -1),
        (2, 7, 7),
        (2, 7, 8),
    ]
    assignments = spark.createDataFrame(rows * 2, "bucket long, party long, block long")
    actual = (
        linking._other_group_blocks(assignments)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted((row.bucket, row.party) for row in actual) == [
        (1, n) for n in range(600)
    ]
    for row in actual:
        expected_blocks = [
            block
            for bucket, group_id, block in rows
            if bucket == 1 and group_id != row.party
        ]
        assert sorted(row.rivals) == sorted(expected_blocks)
    assert max(Counter(row.task for row in actual).values()) < 300


@pytest.mark.parametrize("target", [0.7, 0.9, 0.99])
def test_selects_longest_prefix_that_meets_target_recall_at_threshold(target):
    forest = LshForestConfig(target_recall=target, trees=8, sparse_leaves=0)
    texts = [prose(n, length) for n in range(1000) for length in (54, 44)]
    leaves = sorted(
        (paths[offset : offset + forest.path_bytes], text_index // 2)
        for text_index, paths in enumerate(forest.sign(pa.array(texts)).to_pylist())
        for offset in range(0, len(paths), forest.path_bytes)
    )
    tries = pa.record_batch(list(zip(*leaves)), names=["path", "pair"])
    batches = (tries[start : start + 99] for start in range(0, len(tries), 99))
    leaves_with_prefix = [
        leaf for batch in batches for leaf in forest.ascend(batch).to_pylist()
    ]
    node_counts = Counter(
        (leaf["pair"], leaf["path"][: 1 + 2 * leaf["prefix"]])
        for leaf in leaves_with_prefix
    )
    recall = (
        len({pair for (pair, _), count in node_counts.items() if count == 2}) / 1000
    )
    (prefix_len,) = {leaf["prefix"] for leaf in leaves_with_prefix}
    assert recall >= target and recall == pytest.approx(
        forest.recall(prefix_len), abs=0.04
    )
    assert prefix_len == forest.depth or forest.recall(prefix_len + 1) < target


def test_unreachable_target_recall_raises():
    with pytest.raises(ValueError, match="enough trees"):
        LshForestConfig(trees=1)


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [*pairwise(chain), *((99, leaf) for leaf in range(50, 90))]
    actual = connected_components(spark.createDataFrame(edges, "node long, other long"))
    assert dict(actual.collect()) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_keeps_minimum_text_for_duplicate_doc_id(spark):
    docs = documents(
        spark, [(1, "b"), (1, "a"), (1, "c"), (2, "x"), (2, "y"), (3, "z")], "row"
    )
    clusters = spark.createDataFrame(
        [(1, 1), (2, 1), (3, 3)], "doc_id long, class_id long"
    )
    deduplicated = drop_near_duplicates(docs, clusters).collect()
    assert sorted(map(tuple, deduplicated)) == [(1, "a", "mine"), (3, "z", "mine")]


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?"),
        (4, "Two words"),
        (4, "Two words"),
        (5, "two, WORDS!"),
    ]
    rows += [
        (-6, long_text),
        (7, replace_words(long_text, 99_999)),
        (8, long_text[:300_000]),
        (None, long_text),
    ]
    docs = documents(spark, rows, "digest", "class_id", "block")
    clusters = cluster_by_jaccard(docs)
    actual = {
        doc_id: (row.class_id, row.n_links)
        for doc_id, row in collect_by_doc_id(clusters).items()
    }
    expected_linked = {
        1: (1, 1),
        2: (1, 1),
        4: (4, 1),
        5: (4, 1),
        -6: (-6, 1),
        7: (-6, 1),
    }
    assert actual == {**expected_linked, 3: (3, 0), 8: (8, 0)}
    deduplicated = drop_near_duplicates(docs, clusters)
    assert deduplicated.columns == docs.columns
    assert [row.doc_id for row in deduplicated.orderBy("doc_id").collect()] == [
        None,
        -6,
        1,
        3,
        4,
        8,
    ]
    assert cluster_by_jaccard(docs.limit(0)).collect() == []
