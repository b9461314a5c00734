import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from kerbflow.llm.queries import document_secrets
from kerbflow.llm.secret_scan import (
    DETECTORS,
    ENDPOINT,
    IDENTIFIER,
    SECRET,
    scan_secrets,
)
from tests.llm.corpus import collect_by_doc_id, documents, prose, read_table_rows

# All credentials in this file are fake.
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_OPAQUE_TOKEN = "madeUpKey1/NotReal2+xyzXYZ3"
URL = "https://storage.example/bucket"

PATTERNS = (
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
)


def find_high_confidence_spans(text):
    matches = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    return [span for *_, span in matches]


def parts(row):
    return [(span.kind, row.text[span.start : span.end]) for span in row.secrets]


def test_high_confidence_spans_match_regex_reference(spark, medium_data, tmp_path):
    fragments = ["token", "PassWord", "api_key", "ſecret", ": ", *'=" \n\U0001f6f4é']
    fragments += [
        "AKIA",
        "ABCD1234",
        "0123456789ab",
        "xyz",
        FAKE_ACCESS_KEY,
        FAKE_OPAQUE_TOKEN,
        URL,
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    texts += [None, "", "token=token: abcdefgh"]
    texts += [row["text"] for row in read_table_rows(medium_data, "documents")]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")

    rows_by_id = collect_by_doc_id(document_secrets(spark, str(tmp_path)))
    assert len(rows_by_id) == len(texts)
    for doc_id, row in rows_by_id.items():
        expected_spans = find_high_confidence_spans(texts[doc_id])
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
        expected_counts = [
            sum(span.startswith(kind) for span in expected_spans)
            for kind, *_ in PATTERNS
        ]
        assert [row.n_assign, row.n_access, row.n_hex] == expected_counts


def test_assignment_span_starts_at_keyword_and_sorts_by_that_offset(spark, tmp_path):
    texts = [
        "\U0001f6f4 Token = 'abcdef'",
        f"{FAKE_ACCESS_KEY}TOKEN:{'0a' * 12}",
        "user=token:abcdef",
    ]
    pq.write_table(
        pa.table({"doc_id": range(3), "text": texts}), tmp_path / "documents.parquet"
    )
    rows_by_id = collect_by_doc_id(document_secrets(spark, str(tmp_path)))
    assert [rows_by_id[doc_id].spans for doc_id in range(3)] == [
        "assign:2:17",
        "access:0:25,assign:20:50,hex:26:50",
        "assign:5:17,account:5:10",
    ]
    assert rows_by_id[0].base_sha256 == hashlib.sha256(b"assign:2:17").hexdigest()


def test_low_confidence_spans_require_nearby_complementary_span_in_same_scope(spark):
    key_and_token = [("access", FAKE_ACCESS_KEY), ("opaque", FAKE_OPAQUE_TOKEN)]
    expected = {
        f"alone {FAKE_OPAQUE_TOKEN}": [],
        f"user = robin at {URL}": [],
        f"{FAKE_ACCESS_KEY} with {FAKE_OPAQUE_TOKEN} at {URL}": [
            *key_and_token,
            ("url", URL),
        ],
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_OPAQUE_TOKEN}": key_and_token[:1],
        f"{FAKE_ACCESS_KEY}\n[other]\n{FAKE_OPAQUE_TOKEN}": key_and_token[:1],
        FAKE_ACCESS_KEY + " " * 300 + FAKE_OPAQUE_TOKEN: key_and_token,
        FAKE_ACCESS_KEY + " " * 301 + FAKE_OPAQUE_TOKEN: key_and_token[:1],
        "Server=db.example;User=robin;Pwd=s3!x": [
            ("host", "db.example"),
            ("account", "robin"),
            ("pass", "s3!x"),
        ],
        f"ftp://a {FAKE_OPAQUE_TOKEN} ftp://b": [
            ("url", "ftp://a"),
            ("opaque", FAKE_OPAQUE_TOKEN),
            ("url", "ftp://b"),
        ],
    }
    rows_by_id = collect_by_doc_id(scan_secrets(documents(spark, expected)))
    assert {row.text: parts(row) for row in rows_by_id.values()} == expected
    assert [
        [span.kind for span in credential] for credential in rows_by_id[2].credentials
    ] == [["opaque", "access", "url"]]
    assert [credential.endpoint.start for credential in rows_by_id[8].credentials] == [
        0
    ]


def test_reports_all_related_spans_and_builds_credential_from_nearest(spark):
    text = "host=a.db server=b.db login=al user=bob password=hunter22"
    (row,) = scan_secrets(documents(spark, [text])).collect()
    assert [value for _, value in parts(row)] == [
        "a.db",
        "b.db",
        "al",
        "bob",
        "hunter22",
    ]
    assert [
        [text[span.start : span.end] for span in credential]
        for credential in row.credentials
    ] == [["hunter22", "bob", "b.db"]]


def test_url_yields_credential_only_if_it_contains_a_secret(spark):
    image_url = "https://cdn.example.org/images/2024/Summer-Holiday.jpg"
    expected = {
        image_url: [],
        f"{image_url} and {image_url} by user=robin": [],
        f"https://git.example/commit/{'0123abcd' * 5}": [],
        "postgres://robin:s3!x@db.example/Sales/2024/Summer-Report": ["s3!x"],
        f"{URL}?sig={FAKE_OPAQUE_TOKEN}": [FAKE_OPAQUE_TOKEN],
    }
    rows = scan_secrets(documents(spark, expected)).collect()
    spans = {
        row.text: [credential.secret for credential in row.credentials] for row in rows
    }
    assert {
        text: [text[span.start : span.end] for span in spans[text]] for text in spans
    } == expected


def test_interval_join_matches_nested_loop_reference(spark):
    fragments = [
        FAKE_ACCESS_KEY,
        FAKE_OPAQUE_TOKEN,
        "pwd=s3!x",
        "user=robin",
        "host=a.db",
        "ftp://a",
        "\n\n",
        "é" * 25,
    ]
    rng = random.Random(1)
    texts = [" ".join(rng.choices(fragments, k=15)) for _ in range(200)]

    def brute_force_credentials(text):
        findings = [
            (detector.role, text.count("\n\n", 0, match.start()), match.span(1))
            for detector in DETECTORS
            for match in re.finditer(detector.pattern, text)
        ]
        for _, scope, (start, end) in sorted(
            finding for finding in findings if finding[0] == SECRET
        ):
            candidates = [
                (max(start - b, a - end, 0), (a, b), role, s)
                for role, s, (a, b) in findings
            ]
            nearby = sorted(
                candidate
                for candidate in candidates
                if candidate[0] <= 40 and candidate[3] == scope
            )
            roles = (IDENTIFIER, ENDPOINT)
            nearest = [
                next(
                    (candidate[1] for candidate in nearby if candidate[2] == role), None
                )
                for role in roles
            ]
            if any(nearest):
                yield [(start, end), *nearest]

    for row in scan_secrets(documents(spark, texts), reach=40).collect():
        spans = [
            [span and (span.start, span.end) for span in credential]
            for credential in row.credentials
        ]
        assert spans == list(brute_force_credentials(row.text))


def test_edge_case_rows_are_scanned_independently(spark):
    dense_text = f"user=robin {FAKE_OPAQUE_TOKEN} " * 3000
    rows = [
        (1, FAKE_ACCESS_KEY),
        (1, FAKE_ACCESS_KEY),
        (1, "clean"),
        (None, FAKE_ACCESS_KEY),
        (None, None),
        (2, ""),
    ]
    rows += [(3, f"{prose(1, 60_000)} {FAKE_ACCESS_KEY}"), (4, dense_text)]
    docs_df = documents(spark, rows, "secrets", "doc_key", "span", "kind")
    actual = scan_secrets(docs_df).collect()
    assert sorted(len(row.secrets) for row in actual) == [0, 0, 0, 1, 1, 1, 1, 6000]
    assert all(
        parts(row) == [("access", FAKE_ACCESS_KEY)]
        for row in actual
        if FAKE_ACCESS_KEY in (row.text or "")
    )
    assert {(row.doc_key, row.span) for row in actual} == {("mine", "mine")}
    assert scan_secrets(docs_df.limit(0)).collect() == []
