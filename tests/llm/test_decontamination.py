import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbflow.llm.decontamination import (
    remove_overlap_spans,
    drop_contaminated,
    find_overlaps,
)
from kerbflow.llm.fm_index import FmIndex
from kerbflow.llm.queries import benchmark_overlap
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    prose,
    read_table_rows,
    windows,
    word_matches,
)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def make_reference_matcher(items, ngram_size=10):
    """Build a function that returns a text's word count, matched word positions and item IDs."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        for ngram in windows(text, ngram_size):
            item_ids_by_ngram.setdefault(ngram, set()).add(str(item_id))
    lengths = set(map(len, item_ids_by_ngram))

    def search(text):
        words = [match[0] for match in word_matches(text)]
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        return len(words), hit_positions, sorted(matched_ids)

    return search


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 5), min_size=1, max_size=200), st.integers(1, 9), st.data()
)
def test_fm_index_matches_brute_force_search(text, step, data):
    phrase = data.draw(st.lists(st.integers(1, max(text)), min_size=1, max_size=4))
    index = FmIndex(np.array(text), step)
    low, high = index.search(np.array(phrase), np.array([0]), np.array([len(phrase)]))
    expected = [i for i in range(len(text)) if text[i : i + len(phrase)] == phrase]
    assert sorted(index.locate(low, high - low)) == expected


@pytest.mark.parametrize(
    "sizes",
    [
        {},
        {"shard_bytes": 500, "block_bytes": 600},
        {"block_bytes": 300, "blocks_per_pass": 2},
    ],
    ids=["one block", "one pass", "several passes"],
)
def test_overlaps_match_reference_across_shard_and_block_sizes(spark, sizes):
    rng = random.Random(1)

    def generate_text(min_words, max_words):
        words = rng.choices("aAbÉé\U0001f6f47", k=rng.randint(min_words, max_words))
        return "".join(rng.choice([" ", ", ", "\n", "_"]) + word for word in words)[1:]

    items = [(n, generate_text(2, 7)) for n in range(25)]
    texts = [generate_text(0, 40) for _ in range(200)]
    actual = collect_by_doc_id(
        find_overlaps(
            documents(spark, texts), make_benchmark_df(spark, items), 4, **sizes
        )
    )
    search = make_reference_matcher(items, 4)
    for doc_id, text in enumerate(texts):
        row, (n_words, hit_positions, item_ids) = actual[doc_id], search(text)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        words = word_matches(text)
        starts = [
            words[i].start()
            for i in sorted(hit_positions)
            if i - 1 not in hit_positions
        ]
        ends = [
            words[i].end() for i in sorted(hit_positions) if i + 1 not in hit_positions
        ]
        assert [(span.start, span.end) for span in row.spans] == list(zip(starts, ends))


def test_benchmark_overlap_matches_reference(spark, medium_data):
    search = make_reference_matcher(
        (row["item_id"], row["text"])
        for row in read_table_rows(medium_data, "benchmark")
    )
    actual = collect_by_doc_id(benchmark_overlap(spark, medium_data))
    assert any(row.contaminated for row in actual.values())
    for doc in read_table_rows(medium_data, "documents"):
        n_words, hit_positions, item_ids = search(doc["text"])
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert actual[doc["doc_id"]][1:6] == (
            n_words,
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        )


def test_decontamination_handles_edge_case_rows(spark):
    leaked_text = prose(1, 25)
    long_text = prose(2, 100_000)
    rows = [
        (1, f"é {leaked_text}!"),
        (1, f"é {leaked_text}!"),
        (1, "clean"),
        (None, "No id"),
        (None, None),
    ]
    rows += [(2, ""), (3, f"{long_text} {leaked_text}"), (4, "again " * 50_000)]
    docs_df = documents(spark, rows, "found", "doc_key", "spans")
    benchmark_df = make_benchmark_df(
        spark,
        [(7, leaked_text), (7, leaked_text), (None, "no id"), (8, None), (9, "?!")],
    )
    overlaps_df = find_overlaps(docs_df, benchmark_df)
    contaminated_df = (
        overlaps_df.filter("n_hit > 0")
        .orderBy("doc_id")
        .select("doc_id", "n_hit", "item_ids")
    )
    assert contaminated_df.collect() == [(None, 2, []), (1, 25, ["7"]), (3, 25, ["7"])]

    def collect_texts(df):
        return sorted(
            (row.text for row in df.filter("spans = 'mine'").collect()), key=repr
        )

    clean_texts = ["clean", None, "", "again " * 50_000]
    assert collect_texts(drop_contaminated(docs_df, overlaps_df)) == sorted(
        clean_texts, key=repr
    )
    redacted_texts = [*clean_texts, "é !", "é !", "", f"{long_text} "]
    assert collect_texts(remove_overlap_spans(docs_df, overlaps_df)) == sorted(
        redacted_texts, key=repr
    )
    assert (
        find_overlaps(docs_df, benchmark_df.limit(0)).filter("n_hit = 0").count() == 7
    )
    assert find_overlaps(documents(spark, [None]), benchmark_df).first().n_words == 0
    assert find_overlaps(docs_df.limit(0), benchmark_df).collect() == []
