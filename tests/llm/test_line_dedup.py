import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import xxhash64

from kerbflow.llm.line_dedup import drop_recurring_lines, find_recurring_lines
from kerbflow.llm.queries import documents_without_boilerplate
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    prose,
    replace_words,
    read_table_rows,
)

BANNER = "We use cookies on this site"
# The names and log lines are made up for the tests.
NAMES = ["ada", "ada", "ada", "ada", "ada", "bo", "cy", "dee"]


@pytest.mark.usefixtures("no_broadcasts")
def test_replaces_variable_fields_with_wildcards(spark):
    def make_page(n, name):
        lines = [
            f"2025-01-0{n} 10:0{n} worker{n} started in {n}ms",
            prose(n),
            f"  Posted by\t{name} in  the forum\r",
            f"Posted by {prose(n, 4)}",
            f"{prose(99, 70)} {name} {prose(98, 30)}",
        ]
        return "\n".join(lines)

    actual = find_recurring_lines(
        documents(spark, map(make_page, range(8), NAMES))
    ).collect()
    assert Counter((row.line_no, row.template, row.n_texts) for row in actual) == {
        (0, "<*> <*> <*> started in <*>", 8): 8,
        (2, "Posted by <*> in the forum", 8): 8,
        (4, f"{prose(99, 70)} <*> {prose(98, 30)}", 8): 8,
    }
    assert {row.doc_key.doc_id for row in actual if row.is_first} == {0}


@pytest.mark.parametrize("keep_first", [False, True])
def test_drops_only_templates_meeting_distinct_text_threshold(spark, keep_first):
    bodies = [f"{prose(n)}\n\nYes." for n in range(5)]
    unchanged = [prose(10)] * 9 + [
        f"In four texts only\n{prose(20 + n)}" for n in range(4)
    ]
    unchanged.append("\n".join(f"Step {n} of one document" for n in range(50)))
    texts = [f"{BANNER}\n{body}\n{BANNER}" for body in bodies] + unchanged
    actual = collect_by_doc_id(
        drop_recurring_lines(documents(spark, texts), keep_first=keep_first)
    )
    expected = [texts[0] if keep_first else bodies[0], *bodies[1:], *unchanged]
    assert [actual[n].text for n in range(len(texts))] == expected
    assert actual[1].dropped_lines == [0, 4]


def test_detects_long_lines_repeated_in_two_distinct_texts(spark):
    numeric_line, other_numeric_line = (
        " ".join(map(str, range(n, n + 60))) for n in (0, 1)
    )
    passages = [prose(50, 60), prose(51, 20), numeric_line]
    lines = [
        replace_words(passages[0], 30),
        *passages,
        *passages,
        other_numeric_line,
        *[prose(52, 19)] * 2,
    ]
    texts = [f"{prose(n)}\n{line}" for n, line in enumerate(lines)]
    actual = find_recurring_lines(documents(spark, texts)).collect()
    assert sorted(
        (row.doc_key.doc_id, row.line_no, row.is_first) for row in actual
    ) == [(n, 1, n < 4) for n in range(1, 7)]


def test_drops_recurring_lines_of_one_or_two_tokens(spark):
    # The URLs and the Japanese lines are made up for the test.
    def make_page(n):
        boilerplate = ["Advertisement", "Read more", f"Page {n}"]
        boilerplate += [
            "https://news.example/subscribe",
            "このサイトはクッキーを使用します",
        ] * (n < 5)
        boilerplate += ["長い文章です。" * 12] * (n < 2)
        content = [prose(n), "", " ", str(n), f"https://{'abcdefghij'[n]}.example/2025"]
        return boilerplate, content + ["Yes."] * (n < 9)

    pages = [make_page(n) for n in range(10)]
    texts = ["\n".join(boilerplate + content) for boilerplate, content in pages]
    actual = collect_by_doc_id(drop_recurring_lines(documents(spark, texts)))
    assert [actual[n].text.split("\n") for n in range(10)] == [
        content for _, content in pages
    ]


def test_tree_leaf_can_form_template_but_numbers_alone_cannot(spark):
    def make_page(n):
        name = "".join(chr(ord("a") + int(digit)) for digit in str(n))
        content = [
            f"{n} {n + 40} {n * 7}",
            f"{n} {n} {n} {name}",
            *[f"Seldom by {name}"] * (n < 9),
        ]
        return [f"Posted by {name}", f"{n}kg {n}cm {n}ml"], content

    pages = [make_page(n) for n in range(30)]
    texts = ["\n".join(boilerplate + content) for boilerplate, content in pages]
    actual = collect_by_doc_id(drop_recurring_lines(documents(spark, texts)))
    assert [actual[n].text.split("\n") for n in range(30)] == [
        content for _, content in pages
    ]


def test_matches_reference_template_tree_on_random_lines(spark):
    rng = random.Random(1)

    def make_random_line():
        suffix = rng.choices(["up", "on", "by", "at", "x1", "22"], k=rng.randint(1, 5))
        return " ".join([*rng.choices("abcde", k=2), *suffix])

    texts = [[make_random_line() for _ in range(8)] for _ in range(150)]
    occurrences = defaultdict(set)
    for doc_id, lines in enumerate(texts):
        for line_no, line in enumerate(lines):
            occurrences[tuple(re.sub(r"\S*\d\S*", "<*>", line).split())].add(
                (doc_id, line_no)
            )
    hashes = (
        documents(spark, map(" ".join, occurrences))
        .select("text", xxhash64("text"))
        .collect()
    )
    tie_breaks = {tuple(text.split()): line_hash for text, line_hash in hashes}

    def count_texts(*lines):
        return len({doc_id for line in lines for doc_id, _ in occurrences[line]})

    groups = defaultdict(set)
    for tokens in occurrences:
        leaf = [
            other
            for other in occurrences
            if (len(other), other[:2]) == (len(tokens), tokens[:2])
        ]
        for pos in range(2, len(tokens)):
            candidates = [
                other for other in leaf if len(tokens) == 3 or other[pos] == tokens[pos]
            ]
            seed = max(
                candidates, key=lambda other: (count_texts(other), tie_breaks[other])
            )
            if sum(a == b for a, b in zip(tokens, seed)) / len(tokens) >= 0.6:
                groups[seed] |= {tokens, seed}
    frequent_groups = [
        group
        for seed, group in groups.items()
        if count_texts(*group) >= (10, 5)[len(seed) > 3]
    ]
    recurring = {line for line in occurrences if count_texts(line) >= 5}.union(
        *frequent_groups
    )
    assert 0.1 < len(recurring) / len(occurrences) < 0.9

    actual = find_recurring_lines(documents(spark, map("\n".join, texts))).collect()
    expected = set().union(*(occurrences[line] for line in recurring))
    assert {(row.doc_key.doc_id, row.line_no) for row in actual} == expected


def test_drops_repeated_corpus_lines_and_keeps_nearly_all_unique_lines(
    spark, medium_data
):
    docs = read_table_rows(medium_data, "documents")
    distinct_texts = {doc["text"] for doc in docs}
    doc_freqs = Counter(
        line for text in distinct_texts for line in set(text.split("\n"))
    )
    actual = collect_by_doc_id(documents_without_boilerplate(spark, medium_data))
    n_unique_dropped = 0
    for doc in docs:
        row, lines = actual[doc["doc_id"]], doc["text"].split("\n")
        retained_lines = [
            line
            for line_no, line in enumerate(lines)
            if line_no not in row.dropped_lines
        ]
        assert (row.text, row.n_chars) == (
            "\n".join(retained_lines),
            len("\n".join(retained_lines)),
        )
        assert not any(
            doc_freqs[line] >= 5 and len(line.split()) >= 3 for line in retained_lines
        )
        assert not any(
            doc_freqs[line] >= 2 and len(line.split()) >= 20 for line in retained_lines
        )
        assert not any(
            doc_freqs[line] >= 10 and line.strip() for line in retained_lines
        )
        n_unique_dropped += sum(
            doc_freqs[lines[line_no]] == 1 for line_no in row.dropped_lines
        )
    assert n_unique_dropped < 0.01 * len(doc_freqs)


def test_preserves_edge_case_rows(spark):
    long_text = "\n".join(prose(n, 12) for n in range(5000))
    bodies = [(None, "a"), (1, "b"), (1, "b"), (1, "c"), (2, long_text)]
    rows = [(doc_id, f"{text}\n{BANNER}") for doc_id, text in bodies]
    rows += [(3, BANNER), (4, None), (5, "")]
    docs = documents(spark, rows, "line", "doc_key", "dropped_lines")
    cleaned = drop_recurring_lines(docs, report=None)
    assert cleaned.columns == docs.columns
    expected = [
        (*row, "mine", "mine", "mine") for row in [*bodies, (3, ""), (4, None), (5, "")]
    ]
    assert Counter(map(tuple, cleaned.collect())) == Counter(expected)
    assert drop_recurring_lines(docs.limit(0)).collect() == []
