"""Restore the content of "not modified" revisit records in web archives.

A crawler that receives an HTTP 304 stores only its headers. If the validators match, the content
comes from the latest earlier full response for the same URL, with headers updated as a cache would.

Records have `record_id`, `warc_type`, `target_uri`, `warc_date`, `profile`, `payload_digest`,
`truncated` (a reason, or null), `http_head` (status line and header lines) and `payload`, as
returned by `warc.read_warc`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    get,
    instr,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    unix_micros,
    when,
)

from kerbflow.functions.values import let
from kerbflow.operators.checkpoints import materialize
from kerbflow.operators.skew import SALT_COLUMN, salt_hot_keys

# Connection-specific headers, which are never stored (RFC 9111, section 3.1).
CONNECTION_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "upgrade",
)
# Headers that describe how to interpret the stored payload, which a 304 response cannot change.
PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "trailer",
    "transfer-encoding",
)

_TRACKING_PARAMETER = r"(?i)^(utm_[^=]*|gclid|fbclid)(=|$)"
_URL = r"(?s)^\s*<?(?:([A-Za-z][A-Za-z0-9+.-]*+://)(?:[^/?#]*@)?([^/?#>]*))?([^?#>]*)\??([^#>]*)"
_MICROSECONDS_PER_MINUTE = 60_000_000


def canonical_url(url: Column | str) -> Column:
    """Normalize `url` so that all captures of a resource match. Return null if it is blank.

    Lowercases the scheme and host, removes user info, the default port, the fragment and tracking
    parameters, and sorts the remaining query parameters.
    """
    scheme, host, path, query = (
        regexp_extract(trim(url), _URL, group) for group in (1, 2, 3, 4)
    )
    origin = lower(concat(scheme, host))
    origin = regexp_replace(origin, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
    )
    sorted_query = nullif(array_join(sort_array(params), "&"), lit(""))
    resource = concat(origin, regexp_replace(path, r"\A\z", "/"))
    return when(trim(url) != "", concat_ws("?", resource, sorted_query))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for each revisit with the server-not-modified profile.

    Its response is the latest strictly earlier one for the same canonical `url` that has status 200
    and is not truncated; of several at one instant, that with the greatest id. `outcome` is:

    - `confirmed`: payload digest, entity tag or modification time agree. The first of these that
      both records have decides.
    - `unverified`: they have none in common, so nothing speaks against the response.
    - `mismatch`: the page changed in between, and that version is not in the archive.
    - `missing`: there is no such response, or the revisit has no URL or date.

    `response_id` and `response_date` name the response. For the first two outcomes, `headers` lists
    the merged (`name`, `value`) pairs and `payload` is the whole content, however long or empty.
    Responses without id, URL or date are unusable. A repeated response counts once and a repeated
    revisit is returned again. Other columns are ignored, and no records give no rows.
    """
    is_revisit = (col("warc_type") == "revisit") & col("profile").contains(
        "not-modified"
    )
    is_full_response = (
        (col("warc_type") == "response")
        & col("http_head").rlike(r"\AHTTP/\S+ +200\b")
        & col("truncated").isNull()
        & col("record_id").isNotNull()
    )
    captures = materialize(
        records.filter(is_revisit | is_full_response).select(
            canonical_url("target_uri").alias("url"),
            col("warc_date").cast("timestamp").alias("warc_date"),
            (col("warc_type") == "response").alias("is_response"),
            struct("record_id", "payload_digest", "http_head").alias("record"),
        )
    )
    classified = materialize(_classify_revisits(_with_earlier_response(captures)))
    payloads = records.filter(is_full_response).select(
        col("record_id").alias("payload_id"), "payload"
    )
    salted, replicated = salt_hot_keys(
        classified, payloads, ["payload_id"], ["record_id"]
    )
    join_keys = ["payload_id", SALT_COLUMN]
    resolved = salted.filter("payload_id IS NOT NULL").join(
        replicated.dropDuplicates(join_keys), join_keys
    )
    unresolved = classified.filter("payload_id IS NULL")
    return resolved.unionByName(unresolved, allowMissingColumns=True).drop(*join_keys)


def _with_earlier_response(captures: DataFrame) -> DataFrame:
    """As-of join each revisit to the latest earlier `response` for its URL.

    Captures are sorted within each URL and minute, and only one aggregate per minute is sorted
    across minutes. This avoids skew by spreading a frequently fetched URL over many tasks.
    """
    has_url_and_date = col("url").isNotNull() & col("warc_date").isNotNull()
    bucketed = captures.filter(has_url_and_date).withColumns(
        {
            "minute": floor(unix_micros("warc_date") / _MICROSECONDS_PER_MINUTE),
            "offer": when(col("is_response"), struct("warc_date", "record")),
        }
    )
    url_window = Window.partitionBy("url").orderBy("minute")
    per_minute = bucketed.groupBy("url", "minute").agg(F.max("offer").alias("offer"))
    prior_response = F.max("offer").over(
        url_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    per_minute = per_minute.select("url", "minute", prior_response.alias("carried"))

    # Revisits sort first on timestamp ties, so that they only match strictly earlier responses.
    minute_window = Window.partitionBy("url", "minute").orderBy(
        "warc_date", "is_response"
    )
    latest = coalesce(F.max("offer").over(minute_window), "carried")
    matched = bucketed.join(per_minute, ["url", "minute"]).withColumn(
        "response", latest
    )
    all_captures = matched.unionByName(
        captures.filter(~has_url_and_date), allowMissingColumns=True
    )
    return all_captures.filter("NOT is_response").select(
        "url", "warc_date", "record", "response"
    )


def _classify_revisits(matched: DataFrame) -> DataFrame:
    """Compute each revisit's outcome, merged headers and the `payload_id` to fetch, if any."""
    parsed = matched.withColumns(
        {
            "fresh": _parse_headers("record.http_head"),
            "stored": _parse_headers("response.record.http_head"),
        }
    )
    new_etag = _first_header_value("fresh", "etag")
    old_etag = _first_header_value("stored", "etag")
    # A weak ETag also matches its strong form, but not the reverse (RFC 9111, section 4.3.4).
    etags_match = (new_etag == old_etag) | (new_etag == concat(lit("W/"), old_etag))
    validators_match = coalesce(
        col("record.payload_digest") == col("response.record.payload_digest"),
        etags_match,
        _first_header_value("fresh", "last-modified")
        == _first_header_value("stored", "last-modified"),
    )
    outcome = (
        when(col("response").isNull(), "missing")
        .when(col("agrees"), "confirmed")
        .when(~col("agrees"), "mismatch")
        .otherwise("unverified")
    )
    is_resolved = outcome.isin("confirmed", "unverified")
    return parsed.withColumn("agrees", validators_match).select(
        "record.record_id",
        "url",
        "warc_date",
        outcome.alias("outcome"),
        col("response.record.record_id").alias("response_id"),
        col("response.warc_date").alias("response_date"),
        when(is_resolved, _merged_headers()).alias("headers"),
        when(is_resolved, col("response.record.record_id")).alias("payload_id"),
    )


def _parse_headers(head: str) -> Column:
    """Parse an HTTP head into ordered headers, unfolding lines and lowercasing names."""
    unfolded = regexp_replace(coalesce(head, lit("")), r"\r?\n[ \t]+", " ")
    lines = regexp_extract_all(unfolded, lit(r"\n([^\s:]+:[^\r\n]*)"), 1)

    def parse_field(line: Column) -> Column:
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        name = lower(substring_index(line, ":", 1))
        return struct(name.alias("name"), value.alias("value"))

    return transform(lines, parse_field)


def _header_values(headers: str, name: str) -> Column:
    return F.filter(headers, lambda field: field["name"] == name)["value"]


def _first_header_value(headers: str, name: str) -> Column:
    return get(array_remove(_header_values(headers, name), ""), 0)


def _merged_headers() -> Column:
    """Upsert the revisit's updatable headers, replacing all stored lines with the same name."""

    def drop_connection_headers(headers: str) -> Column:
        options = split(
            lower(array_join(_header_values(headers, "connection"), ",")), r"\s*,\s*"
        )
        return _drop_headers(
            col(headers), concat(lit(list(CONNECTION_HEADERS)), options)
        )

    updates = _drop_headers(
        drop_connection_headers("fresh"), lit(list(PAYLOAD_HEADERS))
    )
    return concat(
        _drop_headers(drop_connection_headers("stored"), updates["name"]), updates
    )


def _drop_headers(headers: Column, names: Column) -> Column:
    """Drop the `headers` whose name is in `names`."""

    def filter_headers(excluded_names: Column) -> Column:
        return F.filter(
            headers, lambda field: ~array_contains(excluded_names, field["name"])
        )

    return let(names, filter_headers)
