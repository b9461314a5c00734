import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kerbflow.llm.decontamination import find_overlaps
from kerbflow.llm.documents import read_table
from kerbflow.llm.jaccard_join import cluster_by_jaccard
from kerbflow.llm.tokenizer import Tokenizer
from kerbflow.operators.checkpoints import materialize
from tests.llm.corpus import collect_by_doc_id, documents, prose, replace_words

BANNER = "We use cookies on this site."
LEAKED_TEXT = prose(500, 30)


@pytest.fixture
def data_dir(tmp_path):
    """Write quality labels (documents 0-19 low, 20-59 high) and one benchmark item."""
    labels = {"doc_id": range(60), "quality": [int(n >= 20) for n in range(60)]}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [LEAKED_TEXT]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


@pytest.mark.parametrize(
    "lengths", [[120] * 6, range(50, 301, 50)], ids=["equal", "varied"]
)
def test_applies_every_stage_and_handles_edge_case_rows(spark, data_dir, lengths):
    low_quality = [
        (n, replace_words(prose(n), *range(120), mark="$$$")) for n in range(20)
    ]
    clean = [(n, prose(n, 20 * (n - 19))) for n in range(20, 59)] + [
        (59, prose(59, 30_000))
    ]
    bodies = [(n, prose(n, length)) for n, length in enumerate(lengths, 60)]
    with_banner = [(n, f"{BANNER}\n{body}") for n, body in bodies]
    duplicates = [
        clean[5],
        (69, clean[9][1]),
        *((n, replace_words(clean[9][1], n)) for n in range(70, 78)),
    ]
    contaminated = [
        (80, f"{prose(80)} {LEAKED_TEXT}"),
        (None, f"{LEAKED_TEXT} {prose(81)}"),
    ]
    rows = [
        *low_quality,
        *clean,
        *with_banner,
        *duplicates,
        *contaminated,
        (None, prose(82)),
        (90, None),
        (91, ""),
    ]
    conflicting_columns = (
        "doc_key",
        "score",
        "dropped_lines",
        "class_id",
        "spans",
        "n_tokens",
    )
    documents(spark, rows, *conflicting_columns).write.parquet(
        f"{data_dir}/documents.parquet"
    )

    result = corpus_pipeline.run(spark, data_dir)
    actual = result.withColumn(
        "text", Tokenizer(spark).decode("token_ids").cast("string")
    ).collect()
    expected = [*clean, with_banner[0], *bodies[1:], (None, prose(82))]
    texts = [(row.doc_id, row.text) for row in actual if row.doc_id != 90]
    assert sorted(texts, key=repr) == sorted(expected, key=repr)
    assert all(
        row[name] == "mine" for row in actual for name in conflicting_columns[:-1]
    )
    assert all(row.n_tokens == len(row.token_ids) for row in actual)


def test_keeps_repeated_lines_only_in_texts_that_remain_near_duplicates(
    spark, data_dir
):
    passage = prose(50, 400)
    shared_line = prose(51, 12)
    unrelated = [f"{passage}\n{prose(n)}" for n in range(5)]
    similar_by_passage = [
        f"{passage}\n{shared_line}\n{prose(n, 15)}" for n in range(5, 10)
    ]
    near_duplicates = [
        f"{prose(52)}\n{replace_words(prose(53), n)}" for n in range(10, 16)
    ]
    docs = documents(spark, [*unrelated, *similar_by_passage, *near_duplicates])
    actual = collect_by_doc_id(corpus_pipeline.drop_boilerplate(spark, docs, data_dir))
    expected = [
        unrelated[0],
        *map(prose, range(1, 5)),
        f"{shared_line}\n{prose(5, 15)}",
    ]
    expected += [*(prose(n, 15) for n in range(6, 10)), *near_duplicates]
    assert [actual[n].text for n in range(16)] == expected


def test_line_dedup_does_not_mask_contamination_or_near_duplicates(spark, data_dir):
    contaminated = [f"{prose(n)}\n{LEAKED_TEXT}" for n in range(3)]
    with_banner = [f"{BANNER}\n{prose(n)}" for n in range(3, 8)]
    # Each edited variant is a near-duplicate of the last (unedited) variant only.
    lines = [prose(n, 30) for n in range(100, 108)]
    variants = [
        [
            replace_words(line, 7, 20) if line_no // 2 == edited_pair else line
            for line_no, line in enumerate(lines)
        ]
        for edited_pair in range(5)
    ]
    # This pair meets the similarity threshold only when the banner is included.
    body = prose(201, 110)
    borderline_pair = [
        f"{BANNER}\n{prose(200, 25)}\n{text}"
        for text in (body, replace_words(body, 20, 40, 60))
    ]
    docs = documents(
        spark,
        [*contaminated, *with_banner, *map("\n".join, variants), *borderline_pair],
    )
    for _, stage in corpus_pipeline.STAGES[1:4]:
        docs = materialize(stage(spark, docs, data_dir))
    actual = collect_by_doc_id(docs)
    assert sorted(actual) == [3, 4, 5, 6, 7, 8, 13]
    assert [actual[n].text for n in range(4, 8)] == [prose(n) for n in range(4, 8)]


def test_filtered_corpus_has_no_contamination_or_near_duplicates(spark, large_data):
    filtered = docs = read_table(spark, large_data, "documents").repartition(8)
    for _, stage in corpus_pipeline.STAGES[:4]:
        filtered = materialize(stage(spark, filtered, large_data))
    retained_originals = docs.join(filtered, "doc_id", "left_semi")
    hits = find_overlaps(
        retained_originals, read_table(spark, large_data, "benchmark")
    ).filter("n_hit > 0")
    assert hits.select("doc_id").collect() == []
    assert cluster_by_jaccard(retained_originals).filter("n_links > 0").collect() == []
    assert filtered.count() > 0.7 * docs.count()


@pytest.mark.parametrize("texts", [[], [None]])
def test_every_stage_accepts_empty_input_and_null_text(spark, data_dir, texts):
    docs = documents(spark, texts, "lang")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, data_dir).collect() == docs.collect()
    tokenized_rows = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert [row.token_ids for row in tokenized_rows] == [[]] * len(texts)
