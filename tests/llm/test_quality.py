import math
import random
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from kerbflow.llm import quality
from kerbflow.llm.documents import read_table
from kerbflow.llm.queries import is_held_out, quality_scores, rate_documents
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    prose,
    replace_words,
    read_table_rows,
)

PREFERENCES_SCHEMA = "winner_id long, loser_id long"


def test_predicts_held_out_labels_without_label_leakage(spark, medium_data):
    actual = collect_by_doc_id(quality_scores(spark, medium_data))
    labelled = [
        (actual[row["doc_id"]], row["quality"])
        for row in read_table_rows(medium_data, "labels")
    ]
    assert (
        mean(row.predicted == label for row, label in labelled if row.held_out) >= 0.95
    )
    assert mean(row.is_rejected for row, label in labelled if label) <= 0.01
    assert mean(row.is_rejected for row, label in labelled if not label) >= 0.9

    docs, labels = (
        read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    rescored = collect_by_doc_id(
        rate_documents(docs.repartition(3), labels.withColumn("quality", flipped_label))
    )
    assert all(
        rescored[doc_id].score == pytest.approx(row.score)
        for doc_id, row in actual.items()
    )


def test_strengths_match_reference_gradient_descent(spark):
    rng = random.Random(1)
    texts = [
        replace_words(prose(n, 40 + n), *range(n % 40), mark="$$") for n in range(60)
    ]
    pairs = [(n % 60, rng.randrange(60)) for n in range(600)]
    pairs = [sorted(pair, key=lambda n: n % 40 + rng.gauss(0, 8)) for pair in pairs]
    features = quality.text_features(pa.array(texts))
    features = features / np.maximum(features.std(axis=0), 0.01)
    feature_diffs = np.array(
        [features[winner] - features[loser] for winner, loser in pairs]
    )
    weights = np.zeros(features.shape[1])
    learning_rate = 4 / np.linalg.norm(feature_diffs, 2) ** 2
    for _ in range(30_000):
        weights += learning_rate * (
            feature_diffs.T @ (1 / (1 + np.exp(feature_diffs @ weights))) - weights
        )

    docs = documents(spark, texts)
    ranker = quality.fit_ranker(docs, spark.createDataFrame(pairs, PREFERENCES_SCHEMA))
    actual = collect_by_doc_id(quality.score_documents(docs, ranker))
    strengths = [actual[n].strength for n in range(60)]
    assert np.corrcoef(strengths, features @ weights)[0, 1] == pytest.approx(
        1, abs=1e-8
    )


def test_learns_ranking_from_noisy_preferences_and_rejects_bottom_quantile(spark):
    rng = random.Random(1)
    docs = documents(
        spark, [replace_words(prose(n, 200), *range(n), mark="$") for n in range(200)]
    )
    pairs = [sorted(rng.sample(range(0, 200, 2), 2)) for _ in range(3000)]
    preferences = [
        (a, b) if rng.random() < 1 / (1 + math.exp((a - b) / 20)) else (b, a)
        for a, b in pairs
    ]
    ranker = quality.fit_ranker(
        docs, spark.createDataFrame(preferences, PREFERENCES_SCHEMA)
    )
    actual = collect_by_doc_id(quality.score_documents(docs, ranker, reject_share=0.25))
    assert (
        mean(actual[n].score > actual[n + 40].score for n in range(1, 160, 2)) >= 0.95
    )
    lowest_scoring_ids = sorted(actual, key=lambda doc_id: actual[doc_id].score)[:50]
    assert {doc_id for doc_id, row in actual.items() if row.is_rejected} == set(
        lowest_scoring_ids
    )


def test_handles_edge_case_rows(spark):
    low_quality = [replace_words(prose(n), *range(120), mark="$$$") for n in range(10)]
    rows = [
        *low_quality,
        *map(prose, range(10, 30)),
        (None, low_quality[0]),
        (30, None),
        (31, ""),
    ]
    rows += [(10, prose(10)), (32, prose(1, 50_000))]
    docs = documents(spark, rows, "score", "features", "doc_key")
    label_rows = [(n, int(n >= 10)) for n in range(30)] + [
        (None, 1),
        (30, None),
        (999, 0),
        (0, 0),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    ranker = quality.fit_ranker(docs, quality.preferences_from_labels(labels))

    scores = quality.score_documents(docs, ranker)
    score_by_id = {row.doc_id: row.score for row in scores.collect()}
    assert score_by_id[None] == score_by_id[0] < 0.5 < score_by_id[10]
    assert 0 <= score_by_id[30] == score_by_id[31] <= 1
    filtered = quality.drop_rejected(docs, scores)
    assert filtered.columns == docs.columns
    ids = [row.doc_id for row in filtered.filter("coalesce(doc_id, 0) < 30").collect()]
    assert sorted(ids) == [10, *range(10, 30)]

    tied_docs = documents(spark, [prose(1)] * 4)
    assert (
        quality.score_documents(tied_docs, ranker, 0.5).filter("is_rejected").isEmpty()
    )
    single_class_scores = rate_documents(docs, labels.filter("quality = 1"))
    assert single_class_scores.select("score", "is_rejected").distinct().collect() == [
        (0.5, False)
    ]
    assert rate_documents(docs.limit(0), labels).collect() == []
