import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbflow.llm.spelling import count_words, group_variants, word_occurrences
from kerbflow.llm.variable_grams import GramDictionary, marked
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents


def is_near(word, other):
    shorter, longer = sorted((word, other), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(word, other)) == 1
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return longer[:prefix_len] + longer[prefix_len + 1 :] == shorter


def brute_force_corrections(counts):
    neighbours = {
        word: [other for other in counts if is_near(word, other)] for word in counts
    }
    corrections = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        if candidates and counts[best] >= 5 * counts[word]:
            corrections[word] = best
    for word, count in counts.items():
        root = word
        while root in corrections:
            root = corrections[root]
        yield word, corrections.get(word), root, count, len(
            neighbours[word]
        ), counts.get(corrections.get(word))


def table(spark, rows):
    return spark.createDataFrame(list(rows), "word string, n long").coalesce(3)


@pytest.fixture(scope="module")
def vocabulary():
    """Synthetic word counts. The small alphabet puts many words one edit apart; a third share a long prefix."""
    rng = random.Random(1)
    alphabet = "aaabbé\U0001f6f4"
    words = ["".join(rng.choices(alphabet, k=rng.randrange(11))) for _ in range(900)]
    words += [f"international{word[:5]}" for word in words]
    return {word: rng.choice([1, 1, 2, 5, 25, 125, 700]) for word in words}


@settings(deadline=None, max_examples=300)
@given(st.text("abc", max_size=12), st.lists(st.text("abc", max_size=5), max_size=6))
def test_grams_affected_by_single_edit_stay_within_bound(word, stems):
    stems = [marked(stem) for stem in stems]
    substrings = {
        stem[a:b] for stem in stems for b in range(len(stem) + 1) for a in range(b)
    }
    dictionary = GramDictionary(frozenset(substrings), longest=5)
    grams, max_affected = dictionary.decompose(marked(word), len(word) + 2)
    assert max_affected < len(grams)
    edit_spans = [
        (pos, pos + width) for width in (0, 1) for pos in range(len(word) + 1 - width)
    ]
    for edited in (
        word[:start] + char + word[end:] for start, end in edit_spans for char in "abc"
    ):
        edited_grams, _ = dictionary.decompose(marked(edited), len(word) + 2)
        shift = len(edited) - len(word)
        lost_grams = [
            gram
            for pos, gram in grams
            if not {(pos, gram), (pos + shift, gram)} & set(edited_grams)
        ]
        assert len(lost_grams) <= max_affected


def test_fit_extends_frequent_grams_and_respects_max_grams(spark, vocabulary):
    words_df = table(spark, vocabulary.items())
    grams, _ = GramDictionary.fit(words_df, frequency=20).decompose(
        marked("nationalxyz"), 13
    )
    assert [gram for _, gram in grams[1:-1]] == [
        "nation",
        "ationa",
        "tional",
        "ionalx",
        "y",
        "z",
    ]
    assert (
        0
        < len(GramDictionary.fit(words_df, frequency=1, max_grams=300).frequent)
        <= 300
    )


@pytest.mark.parametrize("frequency, block_words", [(10, 16_384), (200, 60)])
def test_variant_groups_match_brute_force(spark, vocabulary, frequency, block_words):
    words_df = table(spark, vocabulary.items())
    dictionary = GramDictionary.fit(words_df, frequency=frequency)
    expected = list(brute_force_corrections(vocabulary))
    assert any(correction not in (None, root) for _, correction, root, *_ in expected)
    assert_rows_equal(group_variants(words_df, 5, dictionary, block_words), expected)


def test_counts_words_across_full_document_text(spark):
    rows = [
        (1, "Kerbside, KERBSIDE kerb ÉCLAIRé2éclairé"),
        (None, "kerbside"),
        (2, None),
        (3, ""),
    ]
    rows += [rows[0], (4, "parking " * 100_000 + "seldom")]
    counts_df = count_words(
        word_occurrences(documents(spark, rows, "word", "run")), 6, 2
    )
    assert_rows_equal(
        counts_df,
        [("kerbside", 5), ("Éclairé", 2), ("éclairé", 2), ("parking", 100_000)],
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_handles_edge_case_rows(spark):
    long_word = "ab" * 10_000
    rows = [
        ("kerb", 3),
        ("kerb", 2),
        ("curb", 5),
        ("karb", 1),
        ("kurb", 1),
        ("", 1),
        ("a", 9),
    ]
    rows += [(long_word, 50), (long_word[1:], 10), (long_word[1:] + "c", 2)]
    counts = sum((Counter(dict([row])) for row in rows), Counter())
    words_df = table(spark, [*rows, (None, 4), ("herb", None), ("verb", 0)])
    words_df = words_df.selectExpr("*", "'mine' AS form", "'mine' AS shard")
    assert_rows_equal(group_variants(words_df), brute_force_corrections(counts))
    assert group_variants(words_df.limit(0)).collect() == []
