import random
from itertools import combinations, permutations
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, expr, levenshtein, lit

from kerbflow.llm.edit_distance import EditDistanceComparer
from kerbflow.llm.fingerprints import (
    AnchoredWalks,
    EditEmbedding,
    as_hex,
    compare_revisions,
    cluster_by_edit_distance,
    fingerprint,
    fingerprint_similarity,
    fingerprint_revisions,
)
from kerbflow.llm.words import mix64
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    reference_connected_components,
    prose,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def add_typos(text, edits, rng):
    for _ in range(edits):
        pos, (inserted, n_deleted) = rng.randrange(len(text)), rng.choice(
            [("q", 0), ("q", 1), ("", 1)]
        )
        text = text[:pos] + inserted + text[pos + n_deleted :]
    return text


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab\U0001f6f4", max_size=9), min_size=2, max_size=4),
    st.integers(0, 150),
)
def test_edit_distance_threshold_check_matches_reference(texts, padding):
    cases = [
        (*pair, limit)
        for pair in permutations(range(len(texts)), 2)
        for limit in range(11)
    ]
    expected = [edit_distance(texts[i], texts[j]) <= limit for i, j, limit in cases]
    comparer = EditDistanceComparer(
        ["ab" * padding + text + "c" * padding for text in texts]
    )
    assert comparer.within(*np.array(cases).T).tolist() == expected
    assert [comparer.within(*np.array([case]).T)[0] for case in cases[:11]] == expected[
        :11
    ]


def test_edit_distance_is_exact_with_long_common_prefix_and_suffix():
    middles = ["", *(prose(n, 4 * n) for n in range(1, 12))]
    comparer = EditDistanceComparer(
        [f"{prose(20)}{middle}{'on and ' * 500}" for middle in middles]
    )
    pairs = permutations(range(len(middles)), 2)
    cases = [(i, j, edit_distance(middles[i], middles[j])) for i, j in pairs]
    left_indices, right_indices, distances = np.array(cases).T
    assert comparer.within(left_indices, right_indices, distances).all()
    assert not comparer.within(left_indices, right_indices, distances - 1).any()


@pytest.mark.parametrize("length, edits", [(300, 30), (900, 200), (4000, 1900)])
def test_banded_edit_distance_of_single_pair_matches_spark_levenshtein(
    spark, length, edits
):
    text = prose(1, 1000)[:length]
    variants = [
        add_typos(text, edits, random.Random(1)),
        text[edits // 2 :] + prose(2, edits // 20),
    ]
    for variant in variants:
        ((distance,),) = (
            spark.range(1).select(levenshtein(lit(text), lit(variant))).collect()
        )
        cases = np.array(
            [
                (0, 1, distance),
                (1, 0, distance),
                (0, 1, distance - 1),
                (1, 0, distance - 1),
            ]
        )
        assert EditDistanceComparer([text, variant]).within(*cases.T).tolist() == [
            True,
            True,
            False,
            False,
        ]


def test_fingerprints_match_reference_random_walks():
    texts = ["", "a", *(prose(n, 9 * n) for n in range(1, 8)), "\x00é\U0001f6f4" * 99]
    embedding = EditEmbedding()
    rng = np.random.default_rng([1, 1])
    masks = np.concatenate(
        [rng.integers(256, size=(128, 8), dtype=np.uint8) for _ in range(9)]
    )
    for text, bands in zip(texts, embedding.bands(pa.array(texts)).to_pylist()):
        symbols, walks = [ord(char) % 255 + 1 for char in text] + [0], [
            [] for _ in range(8)
        ]
        for walk, walk_masks in zip(walks, masks.T.tolist()):
            pos = 0
            for mask in walk_masks:
                walk.append(symbols[pos])
                pos += (symbols[pos] & mask).bit_count() % 2
        length = 2 * len(text) + 2 * int((2 * len(text)) ** 0.5) + 1
        steps = embedding._sampled_steps(np.array([length]))[:, 0].tolist()
        keys = [
            (step * 256 + walks[i // 24][step]) * 192 + i
            for i, step in enumerate(steps)
        ]
        expected = mix64(mix64(np.array(keys, np.uint64))) >> 60
        assert [
            band >> 4 * i & 15 for band in bands for i in range(12)
        ] == expected.tolist()


def test_fingerprints_are_independent_of_batching():
    texts = ["", "a", prose(1, 500), prose(2, 7), "\x00é\U0001f6f4" * 99]
    embedding = EditEmbedding()
    unbatched = [embedding.bands(pa.array([text]))[0].as_py() for text in texts]
    assert embedding.bands(pa.array(texts)).to_pylist() == unbatched
    assert len(np.unique(unbatched)) == np.size(unbatched)


@pytest.mark.parametrize("copies", [1, 40])
def test_sharing_walks_across_revisions_preserves_fingerprints(copies):
    text, other = prose(1, 300), prose(2, 300)
    pairs = [
        (text, text[:prefix_len] + other[:500])
        for prefix_len in (0, 1, 127, 128, 129, 700, len(text))
    ]
    pairs += [(text, text[:prefix_len]) for prefix_len in range(0, 1300, 100)]
    pairs += [
        (text, text),
        ("", text),
        ("", ""),
        ("a" * 900, "a" * 3000),
        ("é" * 900, "é" * 400),
    ]
    pairs += [(prose(3, 3000), prose(3, 3000)[:9000] + other)]
    embedding = EditEmbedding()
    versions = list(map(pa.array, zip(*pairs * copies)))
    assert embedding.bands_by_version(*versions) == list(map(embedding.bands, versions))


def test_similarity_decreases_with_edit_count_regardless_of_position(spark):
    rng, pairs = random.Random(1), []
    for n in range(40):
        text, other = prose(n, 400), prose(-n - 1, 400)
        pairs += [
            (f"{edits} edits", text, add_typos(text, edits, rng))
            for edits in (0, 2, 20)
        ]
        pairs += [("shifted", text, f"x{text}"), ("unrelated", text, other)]
        pairs.append(("new ending", text[:1800], text[:1200] + other[:600]))
    pairs_df = spark.createDataFrame(pairs, "kind string, a string, b string").coalesce(
        1
    )
    fingerprints = pairs_df.select(
        "kind", fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    similarity = dict(
        fingerprints.groupBy("kind")
        .agg(avg(fingerprint_similarity("a", "b")))
        .collect()
    )
    assert (
        similarity["0 edits"]
        == 1
        > similarity["2 edits"]
        > 0.9
        > similarity["20 edits"]
        > 0.4
    )
    assert similarity["shifted"] > 0.9 and similarity["unrelated"] < 0.15
    assert similarity["new ending"] == pytest.approx(0.7, abs=0.05)


def test_lsh_finds_near_duplicates_and_verification_rejects_false_positives(spark):
    rng = random.Random(1)
    texts = [prose(n, 150) for n in range(100)]
    texts += [add_typos(text, 10, rng) for text in texts]
    texts += [text[:-150] + "z" * 150 for text in texts[:100]]
    texts += [add_typos(texts[0], 3, rng) for _ in range(80)]
    actual = collect_by_doc_id(
        cluster_by_edit_distance(documents(spark, texts), block_bytes=60_000)
    )
    assert mean(actual[n].class_id == n - 100 for n in range(100, 200)) >= 0.9
    assert all(actual[n].class_id == n for n in [*range(100), *range(200, 300)])
    assert all(actual[n].class_id == 0 for n in range(300, 380))


def test_finds_near_duplicates_at_edit_threshold_across_text_lengths(spark):
    rng = random.Random(1)
    lengths = [40, 300, 1500, 6000]
    texts = [prose(n, 1200)[: lengths[n // 30]] for n in range(120)]
    texts += [add_typos(text, len(text) // 10, rng) for text in texts]
    actual = collect_by_doc_id(cluster_by_edit_distance(documents(spark, texts)))
    assert all(actual[n].class_id == n for n in range(120))
    for start in range(0, 120, 30):
        assert (
            mean(actual[n + 120].class_id == n for n in range(start, start + 30)) >= 0.9
        )


def test_clusters_match_brute_force(spark):
    rng, texts = random.Random(1), []
    for n in range(12):
        texts.append(prose(n, 6 + 2 * n))
        for edit_rate in (0.03, 0.08, 0.2, 0.05):
            texts.append(add_typos(texts[-1], round(edit_rate * len(texts[-1])), rng))
    pairs = combinations(enumerate(texts), 2)
    links = [
        (m, n)
        for (m, a), (n, b) in pairs
        if 10 * edit_distance(a, b) <= max(len(a), len(b))
    ]
    actual = collect_by_doc_id(cluster_by_edit_distance(documents(spark, texts)))
    assert {
        n: row.class_id for n, row in actual.items()
    } == reference_connected_components(range(60), links)


def test_compares_document_with_its_revision_and_successor(spark):
    docs = documents(spark, [prose(1), prose(2), None], "next", "fingerprint")
    versions = expr("struct(text, text || '!' AS edited)")
    fingerprints = fingerprint_revisions(docs.withColumn("versions", versions))
    successors = spark.createDataFrame([(0, 1), (1, 1)], "doc_id long, next_id long")
    actual = collect_by_doc_id(compare_revisions(fingerprints, successors))
    assert (
        actual[0].near_next
        < 0.2
        < 0.9
        < actual[0].near_edited
        <= actual[1].near_next
        == 1
    )
    assert (actual[2].n_chars, actual[2].edited_sha256, actual[2].near_next) == (
        0,
        None,
        None,
    )


def test_anchored_bands_are_independent_of_batching():
    texts = ["", "a", prose(1, 500), prose(2, 7), prose(3, 20), "\x00é\U0001f6f4" * 99]
    unbatched = [AnchoredWalks().bands(pa.array([text]))[0].as_py() for text in texts]
    assert AnchoredWalks().bands(pa.array(texts)).to_pylist() == unbatched


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 20_000)
    rows = [(1, None), (2, ""), (3, "0123456789"), (3, "0123456789"), (4, "012345678x")]
    rows += [(5, long_text), (6, f"{long_text}!"), (None, "x")]
    docs = documents(spark, rows, "fingerprint", "digest")
    actual = {
        doc_id: row.class_id
        for doc_id, row in collect_by_doc_id(cluster_by_edit_distance(docs)).items()
    }
    assert actual == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 5}
    blank_fingerprints = (
        docs.filter("doc_id < 3")
        .select(as_hex(fingerprint("text")))
        .distinct()
        .collect()
    )
    assert [len(row[0]) for row in blank_fingerprints] == [192]
    assert cluster_by_edit_distance(docs.limit(0)).collect() == []
