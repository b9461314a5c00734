"""Remove lines whose template recurs across documents: banners, footers, bylines and logs.

Templates are mined as in log parsing, using a fixed-depth tree. The first level is the token count
and the following levels are the leading tokens. Within a leaf, lines are clustered with similar,
more frequent lines, and the positions where they differ become the template's variable fields.
The tree is a sequence of aggregations, so results do not depend on row order and no task holds an
entire leaf. All steps use built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    exists,
    explode,
    explode_outer,
    get,
    inline,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from kerbflow.functions.values import let
from kerbflow.llm.documents import join_annotations, doc_key, with_text
from kerbflow.operators.checkpoints import materialize, broadcast_if_small
from kerbflow.operators.skew import join_lookup

WILDCARD = "<*>"

_TOKEN_WITH_DIGIT = r"(?<![^ ])[^ \d]*+\d[^ ]*+"
_PLAIN_WORD = r"(?<![^ ])[^ \d\p{L}]*+\p{L}[^ \d]*+(?![^ ])"
_VARIANT_KEYS = ["leaf", "line_id"]
_DROPPED_LINES_COLUMN = "kerbflow_dropped_lines"


@dataclass(frozen=True)
class TemplateTree:
    """Line parsing settings and thresholds for treating a template as recurring.

    Tokens are split on whitespace, and any token containing a digit is a variable field. A template
    must keep some literal text, so only the digits are masked if masking whole tokens would leave
    no letters or the line has at most `short_tokens` tokens. Lines without letters are not masked.
    """

    # Number of leading tokens that, together with the token count, determine the leaf.
    depth: int = 2
    # Minimum fraction of tokens that must match a more frequent line to share its template.
    similarity: float = 0.6
    # Number of parts to split the remaining tokens into. Lines that match on any part are candidate
    # pairs. With fewer variable fields than parts, at least one part always matches.
    parts: int = 8
    # Minimum number of distinct texts containing a template. Exact duplicate documents count once.
    min_texts: int = 5
    # A passage is a line with at least this many tokens or bytes (for scripts without spaces). It
    # cannot recur by chance, so fewer texts suffice if it appears verbatim apart from its numbers.
    passage_tokens: int = 20
    passage_bytes: int = 200
    min_passage_texts: int = 2
    # Lines within both of these limits recur by chance in any prose, so they need more texts.
    # The same threshold applies to lines that share only their leading tokens.
    short_tokens: int = 2
    short_bytes: int = 24
    min_short_texts: int = 10


def find_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return `doc_key`, zero-based `line_no`, `template` and `n_texts` for each recurring line.

    `first` is the key of the lowest-id document containing the template, and `is_first` flags rows
    from that document's text. A line matching several templates gets one row per template. Among
    equally frequent lines, the one with the highest hash is the seed, regardless of row order.
    """
    lines = _parse_lines(docs, tree)
    n_texts = count_distinct("doc_key.text_hash").alias("n_texts")
    min_texts = F.min("needed").alias("needed")
    first_doc = F.min("doc_key").alias("first")
    is_recurring = col("n_texts") >= col("needed")
    frequent_leaves = (
        lines.groupBy("leaf")
        .agg(n_texts, min_texts)
        .filter(is_recurring)
        .select("leaf")
    )
    lines = _mask_fields(
        join_lookup(lines, frequent_leaves, ["leaf"], ["doc_key"]), tree
    )
    lines = materialize(lines.withColumn("line_id", xxhash64("line")))

    variant_stats = lines.groupBy(_VARIANT_KEYS).agg(n_texts, min_texts, first_doc)
    distinct_lines = lines.select(*_VARIANT_KEYS, "line").dropDuplicates(_VARIANT_KEYS)
    variants = materialize(distinct_lines.join(variant_stats, _VARIANT_KEYS))
    seed_matches = materialize(_match_seeds(variants, tree))
    standalone = variants.filter(is_recurring).withColumnsRenamed(
        {"line_id": "seed_id", "line": "seed"}
    )
    templates = materialize(
        _derive_templates(
            seed_matches.unionByName(standalone, allowMissingColumns=True)
        )
    )
    members = seed_matches.select("leaf", "line_id", "seed_id").union(
        templates.select("leaf", "seed_id", "seed_id")
    )

    occurrences = join_lookup(lines.drop("line"), members, _VARIANT_KEYS, ["doc_key"])
    seed_stats = occurrences.groupBy("leaf", "seed_id").agg(n_texts, first_doc)
    candidates = seed_stats.filter(col("n_texts") >= tree.min_texts).join(
        templates, ["leaf", "seed_id"]
    )
    is_whole_leaf = col("varies") & _is_prefix_sufficient(
        _n_tokens(col("template")), tree
    )
    frequent_templates = materialize(
        candidates.filter(
            ~is_whole_leaf | (col("n_texts") >= tree.min_short_texts)
        ).drop("varies")
    )
    # If a recurring passage's template is infrequent, report only the passage, not similar lines.
    passages = standalone.join(
        frequent_templates, ["leaf", "seed_id"], "left_anti"
    ).selectExpr(
        "leaf", "seed_id", "n_texts", "first", "seed AS template", "true AS is_alone"
    )
    recurring = frequent_templates.withColumn("is_alone", lit(False)).unionByName(
        passages
    )
    is_first = (col("first.text_hash") == col("doc_key.text_hash")).alias("is_first")
    matches = join_lookup(occurrences, recurring, ["leaf", "seed_id"], ["doc_key"])
    matches = matches.filter("line_id = seed_id OR NOT is_alone")
    return matches.select(
        "doc_key", "line_no", "template", "n_texts", "first", is_first
    )


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = False,
    report: str | None = "dropped_lines",
) -> DataFrame:
    """Remove recurring lines from `docs` and record their line numbers in the `report` column.

    With `keep_first`, the first text containing a template keeps its matching lines, so content
    shared by a group of near duplicates is not lost entirely.

    No rows are dropped: a text with only recurring lines becomes empty, and a null text stays null.
    All other lines are preserved regardless of length. Duplicate rows and null ids are handled like
    any other duplicate or document. `n_chars` is recomputed, and other columns pass through
    unchanged. Empty input gives empty output.
    """
    matches = find_recurring_lines(docs, tree)
    return remove_lines(
        docs, matches.filter("NOT is_first") if keep_first else matches, report
    )


def remove_lines(
    docs: DataFrame, lines_to_drop: DataFrame, report: str | None = None
) -> DataFrame:
    """Remove `lines_to_drop`, identified by `doc_key` and `line_no`, from the texts in `docs`."""
    line_numbers = sort_array(collect_set("line_no")).alias(_DROPPED_LINES_COLUMN)
    dropped_by_doc = lines_to_drop.groupBy("doc_key").agg(line_numbers)

    def filter_lines(lines: Column) -> Column:
        keep_indices = array_except(
            sequence(lit(0), size(lines) - 1), _DROPPED_LINES_COLUMN
        )
        return transform(keep_indices, lambda i: get(lines, i))

    lines = let(split("text", "\n"), filter_lines)
    text = when(col(_DROPPED_LINES_COLUMN).isNull(), col("text")).otherwise(
        array_join(lines, "\n")
    )
    cleaned = with_text(join_annotations(docs, dropped_by_doc), text)
    if report:
        cleaned = cleaned.withColumn(report, coalesce(_DROPPED_LINES_COLUMN, array()))
    return cleaned.drop(_DROPPED_LINES_COLUMN)


def _mask_numeric_tokens(line: Column | str) -> Column:
    return regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD)


def _n_tokens(line: Column) -> Column:
    return octet_length(line) - octet_length(replace(line, lit(" "))) + 1


def _is_short_line(line: Column, tree: TemplateTree) -> Column:
    return substring_index(line, " ", tree.short_tokens) == line


def _is_prefix_sufficient(n_tokens: Column, tree: TemplateTree) -> Column:
    """Check whether the leading tokens alone meet the similarity threshold at this line length."""
    return n_tokens * tree.similarity <= tree.depth


def _is_passage(line: Column, tree: TemplateTree) -> Column:
    return (octet_length(line) >= tree.passage_bytes) | (
        _n_tokens(line) >= tree.passage_tokens
    )


def _parse_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each whitespace-normalized `line`, its `leaf` and minimum text count (`needed`)."""
    text = col("text")
    needs_cleanup = text.contains("\t") | text.contains("\r") | text.contains("  ")
    normalized = when(needs_cleanup, regexp_replace(text, r"[ \t\r]+", " ")).otherwise(
        text
    )
    lines = docs.select(doc_key(), "text").select(
        "doc_key", posexplode(split(normalized, "\n")).alias("line_no", "line")
    )
    line = trim("line")
    leaf = xxhash64(
        _n_tokens(line), _mask_numeric_tokens(substring_index(line, " ", tree.depth))
    )
    is_short = (octet_length(line) <= tree.short_bytes) & _is_short_line(line, tree)
    min_texts = (
        when(_is_passage(line, tree), min(tree.min_passage_texts, tree.min_texts))
        .when(is_short, max(tree.min_short_texts, tree.min_texts))
        .otherwise(tree.min_texts)
    )
    return lines.filter(line != "").withColumns(
        {"line": line, "leaf": leaf, "needed": min_texts}
    )


def _mask_fields(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Replace the numeric fields in `lines` with wildcards.

    A mostly numeric passage may no longer qualify as a passage without its numbers. It is then
    emitted twice: masked as a regular line, and verbatim in a leaf of its own.
    """
    line = col("line")
    masked = col("masked")
    min_texts = col("needed")
    literal_text = rtrim(replace(concat(masked, lit(" ")), lit(f"{WILDCARD} ")))
    is_numeric_passage = _is_passage(line, tree) & ~_is_passage(literal_text, tree)

    def make_variant(leaf: Column, line: Column, min_texts: Column) -> Column:
        return struct(leaf.alias("leaf"), line.alias("line"), min_texts.alias("needed"))

    regular_variant = make_variant(col("leaf"), masked, lit(tree.min_texts))
    both_variants = array(
        regular_variant, make_variant(xxhash64(line), line, min_texts)
    )
    variants = when(is_numeric_passage, both_variants).otherwise(
        array(make_variant(col("leaf"), masked, min_texts))
    )
    mask_expr = (
        when(
            ~_is_short_line(line, tree) & line.rlike(_PLAIN_WORD),
            _mask_numeric_tokens(line),
        )
        .when(line.rlike(r"\p{L}"), regexp_replace(line, r"\d+", WILDCARD))
        .otherwise(line)
    )
    return lines.withColumn("masked", mask_expr).select(
        "doc_key", "line_no", inline(variants)
    )


def _match_seeds(variants: DataFrame, tree: TemplateTree) -> DataFrame:
    """Match each distinct line to similar seeds, listing the differing positions in `fields`.

    A seed is the most frequent line with a given part, or in the whole leaf if the leading tokens
    alone meet the similarity threshold. Each line is therefore compared with at most `tree.parts`
    others, regardless of leaf size.
    """
    tokenized = (
        variants.withColumn("tokens", split("line", " "))
        .filter(size("tokens") > tree.depth)
        .withColumn(
            "width", ceil((size("tokens") - tree.depth) / tree.parts).cast("int")
        )
    )
    starts = sequence(lit(tree.depth + 1), size("tokens"), "width")
    hashes = transform(
        starts, lambda start: xxhash64(start, F.slice("tokens", start, "width"))
    )
    blocking_keys = when(
        _is_prefix_sufficient(size("tokens"), tree), array("leaf")
    ).otherwise(hashes)
    parts = tokenized.select(
        "leaf", "line_id", "n_texts", explode(blocking_keys).alias("part")
    )

    seed_id = F.max(struct("n_texts", "line_id"))["line_id"].alias("seed_id")
    blocks = parts.groupBy("leaf", "part").agg(seed_id, count("*").alias("holders"))
    shared_blocks = blocks.filter("holders > 1").drop("holders")
    candidates = join_lookup(
        parts, shared_blocks, ["leaf", "part"], ["line_id"]
    ).filter("seed_id != line_id")
    candidates = materialize(candidates.select("leaf", "line_id", "seed_id").distinct())

    seeds = variants.selectExpr("leaf", "line_id AS seed_id", "line AS seed")
    seeds = seeds.join(
        broadcast_if_small(candidates.select("seed_id").distinct()), "seed_id"
    )
    lines = variants.join(
        broadcast_if_small(candidates.select("line_id").distinct()), "line_id"
    )
    pairs = join_lookup(candidates, seeds, ["leaf", "seed_id"], ["line_id"])
    pairs = pairs.join(lines, _VARIANT_KEYS).withColumn(
        "differs", zip_with(split("line", " "), split("seed", " "), lambda a, b: a != b)
    )
    fields = array_compact(transform("differs", lambda differs, i: when(differs, i)))
    similarity = size(array_remove("differs", True)) / size("differs")
    return pairs.filter(similarity >= tree.similarity).select(
        "leaf", "line_id", "seed_id", "seed", fields.alias("fields")
    )


def _derive_templates(members: DataFrame) -> DataFrame:
    """Build each seed's `template` by masking the positions where any member line differs.

    Templates consisting only of wildcards are discarded.
    """
    exploded = members.select(
        "leaf", "seed_id", "seed", explode_outer("fields").alias("field")
    )
    seeds = exploded.groupBy("leaf", "seed_id", "seed").agg(
        collect_set("field").alias("fields")
    )
    tokens = transform(
        split("seed", " "),
        lambda token, i: when(array_contains("fields", i), WILDCARD).otherwise(token),
    )
    valid_seeds = seeds.filter(exists(tokens, lambda token: token != WILDCARD))
    template = array_join(tokens, " ")
    has_fields = size("fields") > 0
    return valid_seeds.select(
        "leaf", "seed_id", template.alias("template"), has_fields.alias("varies")
    )
