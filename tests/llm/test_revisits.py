import datetime as dt
import gzip
import random

import pytest
from pyspark.sql.functions import lit

from kerbflow.llm.revisits import canonical_url, resolve_revisits
from kerbflow.llm.warc import read_warc

SCHEMA = (
    "record_id string, warc_type string, target_uri string, warc_date timestamp, profile string,"
    " payload_digest string, truncated string, http_head string, payload binary"
)
NOT_MODIFIED = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
START = dt.datetime(2025, 1, 1, tzinfo=dt.UTC)


def when(minute):
    return None if minute is None else START + dt.timedelta(minutes=minute)


# All WARC records in this file are synthetic.
def response(
    name, url, minute, *headers, status=200, digest=None, truncated=None, payload=None
):
    http_head = "\r\n".join([f"HTTP/1.1 {status} Reason", *headers])
    body = f"page {name}".encode() if payload is None else payload
    return name, "response", url, when(minute), None, digest, truncated, http_head, body


def revisit(name, url, minute, *headers, digest=None, profile=NOT_MODIFIED):
    http_head = "\r\n".join(["HTTP/1.1 304 Not Modified", *headers])
    return name, "revisit", url, when(minute), profile, digest, None, http_head, None


def resolve_by_record_id(spark, records):
    rows = resolve_revisits(spark.createDataFrame(records, SCHEMA)).collect()
    return {row.record_id: row for row in rows}


def test_canonical_url_normalizes_variants(spark):
    expected = {
        "HTTP://Me@Site.Example:80?b=2&utm_source=x&a=1#top": "http://site.example/?a=1&b=2",
        "<https://site.example:443/Path>": "https://site.example/Path",
        "https://site.example:80/?gclid=1": "https://site.example:80/",
        "dns:site.example": "dns:site.example",
        " ": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(urls_df.select("url", canonical_url("url")).collect()) == expected


@pytest.mark.usefixtures("no_broadcasts")
def test_revisit_resolves_to_latest_strictly_earlier_full_response(spark):
    rng = random.Random(1)

    def random_url_and_minute():
        return f"http://{rng.choice('aaabcdefg')}.example/", rng.randrange(150) / 4

    variants = [{}, {}, {"status": 206}, {"status": 404}, {"truncated": "length"}]
    responses = [
        response(f"r{n}", *random_url_and_minute(), **rng.choice(variants))
        for n in range(300)
    ]
    revisits = [revisit(f"v{n}", *random_url_and_minute()) for n in range(600)]
    resolved = resolve_by_record_id(spark, responses + revisits + responses[:50])

    full_responses = [
        record for record in responses if " 200 " in record[7] and not record[6]
    ]
    assert len(resolved) == len(revisits)
    for record_id, _, url, date, *_ in revisits:
        earlier = [
            (record[3], record[0])
            for record in full_responses
            if record[2] == url and record[3] < date
        ]
        latest_id = max(earlier)[1] if earlier else None
        assert resolved[record_id].response_id == latest_id
        assert resolved[record_id].payload == (
            latest_id and f"page {latest_id}".encode()
        )


def test_validators_determine_outcome_and_only_allowed_headers_are_merged(spark):
    stored_headers = (
        'ETag: "a"',
        "Last-Modified: Monday",
        "Content-Length: 6",
        "Set-Cookie: old=1",
        "X-Kept: one\r\n two",
        "Keep-Alive: 5",
    )
    revisit_headers = (
        "content-length: 0",
        "Set-Cookie: a=1",
        "SET-COOKIE: b=2",
        "Connection: Hop",
        "Hop: 1",
    )
    url = "http://site.example/"
    weak_etag_url = "http://weak.example/"
    resolved = resolve_by_record_id(
        spark,
        [
            response("r", url, 0, *stored_headers, digest="sha1:A"),
            response("w", weak_etag_url, 0, 'ETag: W/"a"'),
            revisit("confirmed tag", url, 1, 'etag:"a"', "Last-Modified: Friday"),
            revisit("confirmed weak", url, 1, 'ETag: W/"a"'),
            revisit("confirmed time", url, 1, "Last-Modified: Monday"),
            revisit("mismatch strong", weak_etag_url, 1, 'ETag: "a"'),
            revisit("mismatch tag", url, 1, 'ETag: "b"', "Last-Modified: Monday"),
            revisit("mismatch digest", url, 1, 'ETag: "a"', digest="sha1:B"),
            revisit("unverified", url, 1, *revisit_headers),
            revisit("missing", url, 0),
            revisit("ignored", url, 1, profile="identical-payload-digest"),
        ],
    )
    assert len(resolved) == 8
    for record_id, row in resolved.items():
        assert row.outcome == record_id.split()[0]
        assert (
            (row.payload is None)
            == (row.headers is None)
            == record_id.startswith("mis")
        )
    assert [": ".join(header) for header in resolved["unverified"].headers] == [
        'etag: "a"',
        "last-modified: Monday",
        "content-length: 6",
        "x-kept: one two",
        "set-cookie: a=1",
        "set-cookie: b=2",
    ]


def test_reads_plain_and_gzipped_warc_files(spark, tmp_path):
    def serialize_record(record_id, warc_type, day, block):
        header = (
            f"WARC/1.1\r\nWARC-Record-ID: {record_id}\r\nWARC-Type: {warc_type}\r\n"
            f"WARC-Target-URI: http://a/\r\nWARC-Date: 2025-01-0{day}T00:00:00Z\r\n"
            f"WARC-Profile: {NOT_MODIFIED}\r\nContent-Length: {len(block)}\r\n\r\n"
        )
        return header.encode() + block + b"\r\n\r\n"

    payload = b"\xff\r\n\r\nWARC/1.1\r\nnot a record"
    full_response = b'HTTP/1.1 200 OK\r\nETag: "a"\r\n\r\n' + payload
    members = [
        serialize_record("info", "warcinfo", 1, b""),
        serialize_record("r", "response", 1, full_response),
    ]
    (tmp_path / "first.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    revisit_record = serialize_record(
        "v", "revisit", 3, b'HTTP/1.1 304 Not Modified\r\nETag: "a"'
    )
    (tmp_path / "second.warc").write_bytes(
        revisit_record + serialize_record("cut", "response", 2, full_response)[:-9]
    )

    records_df = read_warc(spark, str(tmp_path))
    resolved_df = resolve_revisits(records_df).select(
        "record_id", "outcome", "response_id", "payload"
    )
    assert (records_df.count(), resolved_df.collect()) == (
        4,
        [("v", "confirmed", "r", payload)],
    )


def test_handles_edge_case_records(spark):
    large_payload = b"x" * 3_000_000
    records = [
        response("empty", "http://a/", 0, payload=b""),
        response("long", "http://b/", 0, payload=large_payload),
        response(None, "http://b/", 1),
        response("nowhere", None, 0),
        *[revisit("a", "http://a/", 2)] * 2,
        (*revisit(None, "http://b/", 2)[:7], None, None),
        revisit("no url", None, 2),
        revisit("no date", "http://a/", None),
        (None,) * 9,
    ]
    conflicting_columns = {
        name: lit(1) for name in ("url", "minute", "outcome", "response")
    }
    records_df = spark.createDataFrame(records, SCHEMA).withColumns(conflicting_columns)
    actual = (
        resolve_revisits(records_df)
        .orderBy("record_id")
        .select("outcome", "payload")
        .collect()
    )
    assert actual == [
        ("unverified", large_payload),
        *[("unverified", b"")] * 2,
        *[("missing", None)] * 2,
    ]
    assert resolve_revisits(records_df.limit(0)).collect() == []
