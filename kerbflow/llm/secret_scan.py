"""Detect credentials in text and link the components that only grant access together.

A username, host or random-looking string is harmless on its own and far too common to report. Near
a complementary component, it is part of a working credential. Uses only built-in Spark functions.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    floor,
    inline,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from kerbflow.llm.documents import join_annotations, doc_key
from kerbflow.operators.checkpoints import materialize

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


class Detector(NamedTuple):
    """A credential component detector. Group 1 of `pattern` is the value and must end the match."""

    kind: str
    role: str
    pattern: str
    min_length: int = 1
    is_weak: bool = False


_ASSIGNMENT_OPERATOR = r"""["']? *[:=] *["']?"""
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_MIXED_CHARACTERS = "".join(
    f"(?={_KEY_CHARACTER}*[{kind}])" for kind in ("A-Z", "a-z", "0-9")
)
_SCHEMES = (
    r"https?|s?ftp|ssh|s3|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|ldaps?"
)
_ACCOUNT_KEYS = "user(?:_?name)?|login|account(?:_?name)?|(?:client|app|key|tenant)_?id"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)",
        min_length=6,
    ),
    Detector("access", IDENTIFIER, "(AKIA[A-Z0-9]{16,})"),
    Detector("hex", SECRET, "([0-9a-f]{24,})"),
    Detector(
        "opaque",
        SECRET,
        rf"(?<!{_KEY_CHARACTER})(?={_KEY_CHARACTER}{{20}}){_MIXED_CHARACTERS}({_KEY_CHARACTER}+=*)",
        is_weak=True,
    ),
    Detector(
        "pass",
        SECRET,
        rf"""(?i)(?:pwd|pass|_key){_ASSIGNMENT_OPERATOR}([^\s"';]+)""",
        4,
        True,
    ),
    Detector(
        "url_pass", SECRET, r"""://[^\s"'<>/:@]*+:([^\s"'<>/@]++)(?=@)""", 4, True
    ),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i)(?:{_ACCOUNT_KEYS}){_ASSIGNMENT_OPERATOR}([\w.@-]+)",
        2,
        True,
    ),
    Detector("url", ENDPOINT, rf"""(?i)((?:{_SCHEMES})://[^\s"'<>]+)""", is_weak=True),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i)(?:host(?:name)?|server){_ASSIGNMENT_OPERATOR}([\w.:-]+)",
        3,
        True,
    ),
)

# A blank line or a config section header ends a scope.
_SCOPE_END = Detector("scope_end", "scope_end", r"(\n)(?=[ \t\r]*[\n\[])", is_weak=True)
# A URL's host and path identify a location, even if they look like a random secret.
_ADDRESS = Detector(
    "address", "address", r"""://(?:[^\s"'<>/@]*+@)?([^\s"'<>?#;=]+)""", is_weak=True
)


def scan_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, reach: int = 300
) -> DataFrame:
    """Add `secrets` and `credentials` columns to every row of `docs`.

    `secrets` lists (`kind`, `start`, `end`) spans in code points, end exclusive, sorted by start
    and then by the order of `detectors`. Each kind is matched independently, using leftmost
    non-overlapping matches. A credential is a `secret` with the nearest `identifier` and nearest
    `endpoint` in the same scope and at most `reach` characters away. At least one of the two is
    required, and ties go to the earlier match. Weak matches are reported if they have a
    complementary component in scope and within `reach`, even if they are not the nearest.
    A match in a URL's host or path is never the secret of a credential, but a password before the
    host or a value in the query string can be.

    A span covers only the value. Its `match_start` is the start of the full match, which for an
    assignment is the keyword.

    Null and empty texts get empty lists, and texts are never truncated. Duplicate rows and rows
    with null ids are preserved, each with the findings for its own text. Existing columns with the
    output names are overwritten. Empty input produces empty output.
    """
    candidates = materialize(_find_candidates(docs, detectors))
    credentials = materialize(_link_credential_parts(candidates, reach))
    member_span = explode(array_append("partners", col(SECRET)))
    linked_spans = credentials.select("doc_key", member_span.alias("span"))
    reported_spans = (
        candidates.filter("NOT is_weak").select("doc_key", "span").union(linked_spans)
    )

    def format_span(span: Column) -> Column:
        fields = (
            span[name].alias(name) for name in ("kind", "start", "end", "match_start")
        )
        return when(span.isNotNull(), struct(*fields))

    def format_credential(credential: Column) -> Column:
        roles = (SECRET, IDENTIFIER, ENDPOINT)
        return struct(*(format_span(credential[role]).alias(role) for role in roles))

    spans = transform(sort_array(collect_set("span")), format_span)
    triples = sort_array(collect_list(struct(SECRET, IDENTIFIER, ENDPOINT)))
    secrets_by_doc = reported_spans.groupBy("doc_key").agg(spans.alias("secrets"))
    credentials_by_doc = credentials.groupBy("doc_key").agg(
        transform(triples, format_credential).alias("credentials")
    )
    annotated = join_annotations(
        docs, secrets_by_doc.join(credentials_by_doc, "doc_key", "left")
    )
    return annotated.withColumns(
        {name: coalesce(name, array()) for name in ("secrets", "credentials")}
    )


def _find_candidates(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per candidate match, with its `role`, `span` and `scope`.

    Spark's regex extraction returns no offsets, so they are computed as a running sum of gap and
    match lengths. A prefilter skips texts that cannot produce a finding, which is nearly all texts.
    """
    triggers = [d for d in detectors if d.role == SECRET or not d.is_weak]
    has_trigger = reduce(or_, (col("text").rlike(d.pattern) for d in triggers))
    indexed_detectors = enumerate([*detectors, _SCOPE_END, _ADDRESS])
    matches = concat(
        *(_find_matches(index, detector) for index, detector in indexed_detectors)
    )
    candidate_docs = docs.filter(has_trigger).select(doc_key(), "text")
    match_rows = candidate_docs.select("doc_key", inline(matches)).distinct()

    end = F.sum("advance").over(
        Window.partitionBy("doc_key", "number").orderBy("place")
    )
    with_offsets = match_rows.withColumn("end", end).withColumn(
        "start", col("end") - col("length")
    )
    start_window = Window.partitionBy("doc_key").orderBy("start")
    scope = count_if(col("role") == _SCOPE_END.role).over(start_window)
    is_address = col("role") == _ADDRESS.role
    sort_offset = when(is_address, col("start")).otherwise(col("end") - 1)
    address_window = Window.partitionBy("doc_key").orderBy(sort_offset)
    ends_in_address = F.max(when(is_address, col("end"))).over(address_window) >= col(
        "end"
    )
    is_secret_in_address = (col("role") == SECRET) & ends_in_address
    role = when(is_secret_in_address, _ADDRESS.role).otherwise(col("role"))
    match_start = (col("end") - col("match_length")).alias("match_start")
    span = struct("start", "number", "end", "kind", match_start)
    return with_offsets.filter("is_long_enough").select(
        "doc_key",
        role.alias("role"),
        "is_weak",
        span.alias("span"),
        scope.alias("scope"),
    )


def _find_matches(detector_index: int, detector: Detector) -> Column:
    """Return a detector's matches in order, each with its end relative to the previous end."""
    pattern = lit(detector.pattern)
    segments = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, 1).alias("part"),
    )

    def build_match(segment: Column, match_index: Column) -> Column:
        length = F.length(segment["part"])
        return struct(
            lit(detector_index).alias("number"),
            lit(detector.kind).alias("kind"),
            lit(detector.role).alias("role"),
            lit(detector.is_weak).alias("is_weak"),
            match_index.alias("place"),
            (F.length(segment["gap"]) + F.length(segment["match"])).alias("advance"),
            length.alias("length"),
            F.length(segment["match"]).alias("match_length"),
            (length >= detector.min_length).alias("is_long_enough"),
        )

    return transform(
        F.filter(segments, lambda segment: segment["match"].isNotNull()), build_match
    )


def _link_credential_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Return each secret that has `partners`, with all of them and the nearest one per role.

    The interval join is implemented as an equi-join on bins of `reach` characters. Each bin holds
    a bounded number of parts, so the cost stays linear even if a text contains only credentials.
    """

    def explode_bins(df: DataFrame, span_alias: str, margin: int) -> DataFrame:
        first_bin = floor((col("span.start") - margin) / reach)
        last_bin = floor((col("span.end") + margin) / reach)
        bin_id = explode(sequence(first_bin, last_bin)).alias("cell")
        return df.select(
            "doc_key", "scope", "role", col("span").alias(span_alias), bin_id
        )

    secrets = explode_bins(parts.filter(col("role") == SECRET), SECRET, reach).drop(
        "role"
    )
    partners = explode_bins(
        parts.filter(col("role").isin(IDENTIFIER, ENDPOINT)), "partner", 0
    )
    distance = expr(
        "greatest(secret.start - partner.end, partner.start - secret.end, 0)"
    )
    pairs = secrets.join(partners, ["doc_key", "scope", "cell"]).filter(
        distance <= reach
    )

    def find_nearest(role: str) -> Column:
        return F.min(when(col("role") == role, struct(distance, "partner")))[
            "partner"
        ].alias(role)

    all_partners = collect_set("partner").alias("partners")
    return pairs.groupBy("doc_key", SECRET).agg(
        find_nearest(IDENTIFIER), find_nearest(ENDPOINT), all_partners
    )
