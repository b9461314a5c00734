"""Filter URLs using a short list of static rules and association rules mined from labels.

FP-growth finds frequent itemsets of URL tokens among blocked URLs. Itemsets that rarely occur in
allowed URLs become rules, which are matched with an inverted index.
"""

import math
import string
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from kerbflow.llm.documents import or_empty
from kerbflow.operators.checkpoints import materialize, materialize_with_metrics
from kerbflow.operators.skew import join_lookup

ALLOW, BLOCK = "allow", "block"

_RULES_SCHEMA = "items array<string>, support long, confidence double"
_COUNT_COLUMNS = ("labelled", "blocked")


class ListedRule(NamedTuple):
    """A static verdict for a host and its subdomains, applied to paths that start with `path`."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lowercasing only A-Z.

    Return an empty string if there is no `://`.
    """
    host = regexp_extract(or_empty(url), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path after the host, up to `?` or `#`. Empty if there is no `://`."""
    return regexp_extract(or_empty(url), "://[^/?#]*([^?#]*)", 1)


def tokenize_url(url: Column | str) -> Column:
    """Return the distinct alphabetic tokens in the host, path and query, such as `host:casino`."""
    query = regexp_extract(or_empty(url), r"://[^?#]*\??([^#]*)", 1)

    def tokenize_part(prefix: str, part: Column) -> Column:
        tokens = regexp_extract_all(lower(part), lit(r"\p{L}+"), 0)
        return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))

    parts = {"host": extract_host(url), "path": extract_path(url), "query": query}
    return array_distinct(concat(*(tokenize_part(*part) for part in parts.items())))


def mine_rules(
    labels: DataFrame,
    min_support: float = 0.001,
    min_count: int = 5,
    min_confidence: float = 0.95,
    max_tokens: int = 10,
) -> DataFrame:
    """Mine blocking rules (`items`, `support`, `confidence`) from `url` and `is_blocked` rows.

    `support` is the number of blocked URLs that contain all of a rule's tokens. It must be at least
    `min_count` and at least the fraction `min_support` of all labelled URLs. `confidence` is the
    fraction of labelled URLs containing those tokens that are blocked. Rules that are strict
    supersets of another rule are pruned.

    FP-growth enumerates all `2 ** n` subsets of a frequent itemset of `n` tokens. URLs with more
    than `max_tokens` frequent tokens therefore use a level-wise search instead, which finds the
    same rules. Labels are deduplicated and those with a null are dropped. Empty input produces no
    rules.
    """
    valid_labels = labels.select("url", "is_blocked").dropna().distinct()
    label_counts = valid_labels.selectExpr(
        "url", "1L AS labelled", "bigint(is_blocked) AS blocked"
    )
    examples, label_metrics = materialize_with_metrics(
        label_counts.withColumn("tokens", tokenize_url("url")), labelled=count("*")
    )
    min_support_count = max(
        min_count, math.ceil(min_support * label_metrics["labelled"]), 1
    )
    is_short = size("items") <= max_tokens
    baskets, basket_metrics = materialize_with_metrics(
        _build_baskets(examples, min_support_count),
        rows=count("*"),
        short=count_if(is_short),
    )
    if basket_metrics["rows"] < min_support_count:
        return labels.sparkSession.createDataFrame([], _RULES_SCHEMA)

    token_sets = examples.groupBy("tokens").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    scored = []
    if basket_metrics["short"] >= min_support_count:
        fp_growth = FPGrowth(
            itemsCol="items",
            minSupport=(min_support_count - 0.5) / basket_metrics["short"],
        )
        itemsets = fp_growth.fit(baskets.filter(is_short)).freqItemsets.select("items")
        scored.append(
            _match_rules(token_sets, itemsets)
            .groupBy("items")
            .agg(*_support_and_confidence())
        )
    if basket_metrics["short"] < basket_metrics["rows"]:
        scored.extend(
            _grow_itemsets(
                baskets.filter(~is_short),
                materialize(token_sets),
                min_support_count,
                min_confidence,
            )
        )
    confident_rules = reduce(lambda a, b: a.union(b), scored).filter(
        col("confidence") >= min_confidence
    )
    by_itemset = confident_rules.groupBy(sort_array("items"), "support", "confidence")
    rules = materialize(
        by_itemset.agg(F.min("items").alias("items")).select(
            "items", "support", "confidence"
        )
    )

    subsets = _match_rules(
        rules.select(col("items").alias("tokens")), rules.select("items")
    )
    redundant = subsets.filter("size(items) < size(tokens)").select(
        col("tokens").alias("items")
    )
    return rules.join(redundant, "items", "left_anti")


def classify_urls(
    pages: DataFrame, rules: DataFrame, listed_rules: Sequence[ListedRule] = ()
) -> DataFrame:
    """Add `host`, `path`, `rule`, `mined_rule`, `confidence` and `verdict` to each row of `pages`.

    `pages` must have `page_id` and `url`. `rule` is the longest match in `listed_rules`, with ties
    going to the first, and its verdict takes precedence. Otherwise a URL is blocked if it contains
    all tokens of a mined rule. `mined_rule` is the best such rule by confidence, then support, then
    lexicographic order.

    A null URL, or one without `://`, has an empty host and path and is allowed. URLs are never
    truncated. Duplicate rows are preserved. Existing columns with the output names are overwritten.
    """
    urls = pages.select("url").distinct().withColumn("tokens", tokenize_url("url"))
    best_rule = F.max(
        struct("confidence", "support", sort_array("items").alias("mined_rule"))
    )
    matched_urls = _match_rules(urls, rules).groupBy("url").agg(best_rule.alias("best"))
    matched_urls = matched_urls.select("url", "best.mined_rule", "best.confidence")
    base_pages = pages.drop("mined_rule", "confidence")
    annotated = join_lookup(base_pages, matched_urls, ["url"], ["page_id"], "left")

    host, path = col("host"), col("path")
    rule_name = lit(None).cast("string")
    verdict = when(col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    for rule in sorted(
        reversed(listed_rules), key=lambda rule: len(rule.host + rule.path)
    ):
        matches_host = (host == rule.host) | host.endswith(f".{rule.host}")
        matches_rule = matches_host & path.startswith(rule.path)
        rule_name = when(matches_rule, rule.host + rule.path).otherwise(rule_name)
        verdict = when(matches_rule, rule.verdict).otherwise(verdict)
    parsed = annotated.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    return parsed.withColumns({"rule": rule_name, "verdict": verdict})


def _support_and_confidence() -> tuple[Column, Column]:
    support = F.sum("blocked")
    return support.alias("support"), (support / F.sum("labelled")).alias("confidence")


def _build_baskets(examples: DataFrame, min_support_count: int) -> DataFrame:
    """Collect each blocked URL's frequent tokens into `items`, rarest first."""
    tokens = examples.select("url", *_COUNT_COLUMNS, explode("tokens").alias("token"))
    frequent = (
        tokens.groupBy("token")
        .agg(*_support_and_confidence())
        .filter(col("support") >= min_support_count)
    )
    scored = join_lookup(tokens.filter("blocked = 1"), frequent, ["token"], ["url"])
    rarest_first = sort_array(collect_list(struct("support", "token")))
    return scored.groupBy("url").agg(rarest_first["token"].alias("items"))


def _grow_itemsets(
    baskets: DataFrame,
    token_sets: DataFrame,
    min_support_count: int,
    min_confidence: float,
) -> Iterator[DataFrame]:
    """Yield scored frequent itemsets from `baskets`, including every rule contained in a basket.

    Each iteration appends one token. An itemset stops growing once it is infrequent or reaches
    `min_confidence`, or if its last token excluded no URL. It is also pruned within a basket if the
    allowed URLs containing the whole basket, which no further token can exclude, already keep it
    below `min_confidence`.
    """
    allowed = F.sum(col("labelled") - col("blocked")).alias("allowed")
    basket_counts = (
        _match_rules(token_sets, baskets.select("items").distinct())
        .groupBy("items")
        .agg(allowed)
    )
    basket_tokens = materialize(basket_counts.withColumnRenamed("items", "tokens"))
    seed_tokens = basket_tokens.select(explode("tokens").alias("next"))
    candidates = seed_tokens.selectExpr(
        "array(next) AS items", "bigint(NULL) AS seen_before"
    )
    is_low_confidence = col("confidence") < min_confidence
    remaining_tokens = (
        "slice(tokens, array_position(tokens, element_at(items, -1)) + 1, size(tokens))"
    )
    while True:
        by_itemset = _match_rules(token_sets, candidates.distinct()).groupBy(
            "items", "seen_before"
        )
        scored = by_itemset.agg(
            *_support_and_confidence(), F.sum("labelled").alias("seen")
        )
        frequent, metrics = materialize_with_metrics(
            scored.filter(col("support") >= min_support_count).filter(
                "NOT seen <=> seen_before"
            ),
            unsure=count_if(is_low_confidence),
        )
        yield frequent.select("items", "support", "confidence")
        if not metrics["unsure"]:
            return
        candidates = (
            _match_rules(basket_tokens, frequent.filter(is_low_confidence))
            .filter(expr("support / (support + allowed)") >= min_confidence)
            .selectExpr("items", "seen", f"explode({remaining_tokens}) AS next")
            .selectExpr("array_append(items, next) AS items", "seen AS seen_before")
        )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose `items` are a subset of the row's `tokens`.

    Each rule is indexed only by its first item, which mining ensures is the rarest. A row therefore
    joins to a rule at most once, and common tokens such as `host:com` have short posting lists.
    """
    postings = rules.withColumn("token", get("items", 0))
    probes = df.withColumn("token", explode("tokens"))
    candidates = join_lookup(probes, postings, ["token"], ["tokens"])
    return candidates.filter(size(array_except("items", "tokens")) == 0)
