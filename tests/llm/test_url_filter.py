import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from kerbflow.llm.url_filter import ALLOW, BLOCK, ListedRule, classify_urls, mine_rules

LABELS_SCHEMA = "url string, is_blocked boolean"
RULES_SCHEMA = "items array<string>, support long, confidence double"
WORDS = "free win news bet shop blog cash help".split()


def generate_urls(count, seed):
    """Yield synthetic (url, tokens, is_blocked) rows, blocking host "bet" and paths with both "free" and "cash"."""
    rng = random.Random(seed)
    for i in range(count):
        host, *path = rng.choices(WORDS, k=4)
        tokens = {f"host:{host}", "host:example", *(f"path:{word}" for word in path)}
        is_blocked = host == "bet" or {"free", "cash"} <= set(path)
        yield f"https://{host}.example/{'-'.join(path)}/{seed}{i}", tokens, is_blocked


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def mine_and_verify_rules(spark, labelled_rows, **options):
    """Mine rules from (url, tokens, label) rows and verify them against brute-force itemset counts."""
    total_counts = Counter()
    blocked_counts = Counter()
    for _, tokens, is_blocked in labelled_rows:
        sizes = range(1, len(tokens) + 1)
        itemsets = [
            frozenset(items) for size in sizes for items in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets if is_blocked else [])
    candidates = {
        items
        for items, count in blocked_counts.items()
        if count >= 8 and count / total_counts[items] >= 0.9
    }
    expected = {
        items: (blocked_counts[items], blocked_counts[items] / total_counts[items])
        for items in candidates
        if not any(other < items for other in candidates)
    }
    labels_df = spark.createDataFrame(
        [(url, is_blocked) for url, _, is_blocked in labelled_rows], LABELS_SCHEMA
    )
    rules_df = mine_rules(labels_df, min_confidence=0.9, **options)
    actual = [(frozenset(row["items"]), row[1:]) for row in rules_df.collect()]
    assert Counter(actual) == Counter(expected.items())
    return rules_df


def noisy_labels():
    ground_truth = enumerate(generate_urls(800, 1))
    return [
        (url, tokens, is_blocked != (n % 50 == 0))
        for n, (url, tokens, is_blocked) in ground_truth
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_mined_rules_match_brute_force_and_generalize_to_unseen_urls(spark):
    rules_df = mine_and_verify_rules(spark, noisy_labels(), min_support=0.01)
    expected = {
        url: BLOCK if is_blocked else ALLOW
        for url, _, is_blocked in generate_urls(300, 2)
    }
    assert (
        dict(
            classify_urls(make_pages_df(spark, expected), rules_df)
            .select("url", "verdict")
            .collect()
        )
        == expected
    )


def test_rules_with_support_across_short_and_long_urls_are_mined_once(spark):
    mine_and_verify_rules(spark, noisy_labels(), min_support=0.01, max_tokens=4)


def test_mines_rule_despite_many_uninformative_tokens(spark):
    query = "&".join("".join(letters) for letters in combinations("abcdefghij", 2))
    path_labels = {"free-cash": True, "free": False, "cash": False}
    labelled_rows = [
        (f"http://a/{path}/{n}?{query}", is_blocked or n == 0)
        for path, is_blocked in path_labels.items()
        for n in range(9)
    ]
    rules = mine_rules(spark.createDataFrame(labelled_rows, LABELS_SCHEMA)).collect()
    assert [(set(row["items"]), row.support) for row in rules] == [
        ({"path:free", "path:cash"}, 9)
    ]


def test_longest_listed_rule_takes_precedence_over_mined_rules(spark):
    listed_rules = [
        ListedRule(BLOCK, "a.example", "/en/"),
        ListedRule(ALLOW, "example", "/"),
    ]
    expected = {
        "http://WWW.A.example/en/x?y": (
            "www.a.example",
            "/en/x",
            "a.example/en/",
            BLOCK,
        ),
        "http://ba.example/en/bet": ("ba.example", "/en/bet", "example/", ALLOW),
        "http://a.example/EN/#/en/": ("a.example", "/EN/", "example/", ALLOW),
        "http://a.example?u=http://b/en/": ("a.example", "", None, ALLOW),
        "x://É.test:80/bet\n": ("É.test:80", "/bet\n", None, BLOCK),
        "a.example/en/bet": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rules_df = spark.createDataFrame([(["path:bet"], 9, 1.0)], RULES_SCHEMA)
    actual = classify_urls(
        make_pages_df(spark, expected), rules_df, listed_rules
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in actual
    } == expected


def test_handles_edge_case_rows(spark):
    long_url = "http://a/" + "/".join(
        "".join(letters) for letters in combinations("abcdefghijklmnop", 4)
    )
    labelled_rows = [(f"{long_url}/{n}", True) for n in range(5)] + [
        ("http://b/", True)
    ] * 9
    labels_df = spark.createDataFrame(
        [*labelled_rows, (None, True), ("http://c/", None), ("", False)], LABELS_SCHEMA
    )
    rules_df = mine_rules(labels_df.withColumn("tokens", lit(1)), max_tokens=4)
    assert [(len(row["items"]), row.support) for row in rules_df.collect()] == [
        (1, 5)
    ] * 1821

    rows = [(1, long_url), (1, long_url), (None, "http://b/")]
    pages_df = spark.createDataFrame(rows, "page_id long, url string")
    pages_df = pages_df.withColumns(
        {name: lit(1) for name in ("verdict", "confidence", "tokens")}
    )
    verdicts = (
        classify_urls(pages_df, rules_df)
        .orderBy("page_id")
        .select("verdict", "tokens")
        .collect()
    )
    assert verdicts == [(ALLOW, 1), (BLOCK, 1), (BLOCK, 1)]
    assert (
        classify_urls(pages_df.limit(0), mine_rules(labels_df.limit(0))).collect() == []
    )
