import hashlib
import os

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbflow.llm.queries import token_round_trip
from kerbflow.llm.tokenizer import (
    RANK_FILE,
    SPLIT_PATTERN,
    Codec,
    Tokenizer,
    read_ranks,
)
from tests.compare import get_physical_plan
from tests.llm.corpus import collect_by_doc_id, documents, prose, read_table_rows


def make_encoders(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens) if token}
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return Codec(tokens), reference.encode_ordinary


@pytest.fixture(scope="module")
def encoders():
    return make_encoders(
        read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    )


# Exclude unassigned code points because libraries use different Unicode versions.
ANY_TEXT = st.text(st.characters(exclude_categories=["Cs", "Cn"]))
TRICKY_TEXT = st.text(
    "ab'sl 1\n\r\t\x00\x1c\x85\xa0\u2028\u3000\u0301é\U0001f6f4!", max_size=60
)
REPEATED_TEXT = st.builds(
    lambda unit, repeats: unit * repeats,
    st.text("ae= 0", max_size=3),
    st.integers(0, 90),
)


@settings(deadline=None, max_examples=150)
@given(st.lists(ANY_TEXT | TRICKY_TEXT | REPEATED_TEXT, min_size=1, max_size=8))
def test_token_ids_match_tiktoken_and_round_trip(encoders, texts):
    codec, reference_encode = encoders
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [reference_encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_bpe_breaks_ties_leftmost_and_skips_merges_for_in_vocabulary_pieces():
    codec, reference_encode = make_encoders(
        [*(bytes([code]) for code in range(256)), b"aa", None, b"xyz"]
    )
    texts = ["aaa", "a" * 129, "xyz", "xyzz"]
    ids = codec.encode(pa.array(texts)).to_pylist()
    assert (
        ids
        == [[256, 97], [256] * 64 + [97], [258], list(b"xyzz")]
        == list(map(reference_encode, texts))
    )


def test_round_trip_report_hashes_match_tiktoken(spark, medium_data, encoders):
    report_df = token_round_trip(spark, medium_data)
    assert get_physical_plan(report_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(report_df)
    rows_by_id = collect_by_doc_id(report_df)
    for doc in read_table_rows(medium_data, "documents"):
        ids = encoders[1](doc["text"])
        hash_inputs = (" ".join(map(str, ids)), doc["text"])
        digests = (hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs)
        assert rows_by_id[doc["doc_id"]][1:] == (len(ids), *digests)


def test_edge_case_rows_round_trip(spark, encoders):
    rows = [(None, None), (1, ""), (2, "<|endoftext|>"), (2, "<|endoftext|>")]
    rows += [(3, prose(1, 100_000)), (4, "ab" * 20_000)]
    tokenizer = Tokenizer(spark)
    docs_df = documents(spark, rows, "ids", "decoded")
    encoded_df = docs_df.withColumn("ids", tokenizer.encode("text"))
    actual = encoded_df.withColumn("decoded", tokenizer.decode("ids")).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.ids, row.decoded) == (
            encoders[1](row.text or ""),
            (row.text or "").encode(),
        )
    assert docs_df.limit(0).select(tokenizer.encode("text")).collect() == []

    invalid_ids_df = spark.createDataFrame(
        [(None,), ([None],), ([-1],), ([10**6],)], "ids array<int>"
    )
    assert (
        invalid_ids_df.coalesce(1).select(tokenizer.decode("ids")).collect()
        == [(None,)] * 4
    )
