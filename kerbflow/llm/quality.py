"""Score document quality with a Bradley-Terry model of pairwise preferences.

A document's strength is linear in its text features, and the probability that it is preferred to
another is the logistic function of their difference in strength. The model is fitted on a bounded
sample of preferences; scores and the rejection quantile are computed over the whole corpus.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    exp,
    floor,
    greatest,
    least,
    lit,
    zip_with,
)

from kerbflow.llm.documents import bounded_sample, doc_key, or_empty, exclude_documents
from kerbflow.llm.words import (
    Words,
    distinct,
    offsets_to_segment_ids,
    iter_text_slices,
    utf8_bytes,
)
from kerbflow.operators.checkpoints import materialize_with_metrics

# ASCII character classes whose relative frequencies in a text are used as features.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\n",
    "punctuation": ".,;:'\"()-",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}
FEATURES = (
    *_CHARACTER_CLASSES,
    "byte_entropy",
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_words",
    "repeated_word_pairs",
    "log_words",
)
_NEWTON_STEPS = 50
# Strengths are clipped to this magnitude and binned in steps of 0.001 to bound the histogram size.
_MAX_STRENGTH = 50.0
_LEVELS_PER_UNIT = 1000


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of `FEATURES` per text. No feature depends on a language's vocabulary."""
    data, offsets = utf8_bytes(texts)
    counts = np.array(
        [np.bincount(data[a:b], minlength=256) for a, b in pairwise(offsets)]
    )
    freqs = counts / np.maximum(np.diff(offsets), 1)[:, None]
    class_freqs = [
        freqs[:, list(chars.encode())].sum(axis=1)
        for chars in _CHARACTER_CLASSES.values()
    ]
    entropy = -(freqs * np.log2(np.maximum(freqs, 1e-12))).sum(axis=1)

    words = Words.of(texts)
    word_ids, vocabulary = words.numbered()
    text_ids = offsets_to_segment_ids(words.bounds)
    n_words = np.diff(words.bounds)
    vocab_size = max(len(vocabulary), 1)
    same_text = text_ids[1:] == text_ids[:-1]
    bigrams = ((text_ids[1:] * vocab_size + word_ids[:-1]) * vocab_size + word_ids[1:])[
        same_text
    ]

    def count_per_text(sorted_text_ids: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(sorted_text_ids, np.arange(len(texts) + 1)))

    word_lengths = words.ends - words.starts
    word_counts = [
        count_per_text(text_ids.compress(word_lengths <= 3)),
        count_per_text(text_ids.compress(word_lengths >= 20)),
        count_per_text(
            text_ids[1:].compress(same_text & (word_ids[1:] == word_ids[:-1]))
        ),
        n_words
        - count_per_text(distinct(text_ids * vocab_size + word_ids) // vocab_size),
        np.maximum(n_words - 1, 0) - count_per_text(distinct(bigrams) // vocab_size**2),
    ]
    word_ratios = np.array(word_counts) / np.maximum(n_words, 1)
    return np.column_stack(
        [*np.sqrt(class_freqs), entropy, *word_ratios, np.log1p(n_words)]
    )


@dataclass(frozen=True)
class Ranker:
    """Weights for `FEATURES`, scaled so that a strength is the log-odds of high quality.

    The default model is untrained and assigns every text a strength of 0.
    """

    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    offset: float = 0.0

    def strength(self, text: Column | str) -> Column:
        terms = zip_with(
            _extract_features(text), lit(list(self.weights)), lambda x, w: x * w
        )
        return aggregate(terms, lit(self.offset), lambda acc, x: acc + x)


def preferences_from_labels(
    labels: DataFrame, max_labels: int = 10_000, pairs_per_label: int = 4
) -> DataFrame:
    """Build (`winner_id`, `loser_id`) pairs from documents with `quality` 1 and 0, respectively.

    Uses a deterministic sample of at most `max_labels` labels and pairs each with the opposite
    class at least `pairs_per_label` times. Null labels and ids are skipped. The result is empty if
    only one class is present.
    """
    valid_labels = labels.selectExpr(
        "CAST(doc_id AS long)", "CAST(quality AS int)"
    ).dropna()
    sample = bounded_sample(valid_labels, max_labels, "doc_id", "quality").toArrow()
    ids = sample["doc_id"].to_numpy()
    quality = sample["quality"].to_numpy()
    positives = ids[quality == 1]
    negatives = ids[quality == 0]
    size = (
        max(len(positives), len(negatives)) if len(positives) and len(negatives) else 0
    )
    rng = np.random.default_rng(1)
    winners, losers = (
        np.concatenate(
            [np.resize(rng.permutation(side), size) for _ in range(pairs_per_label)]
        )
        for side in (positives, negatives)
    )
    return labels.sparkSession.createDataFrame(
        pa.table({"winner_id": winners, "loser_id": losers})
    )


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 50_000,
    penalty: float = 1.0,
) -> Ranker:
    """Fit a ranker by penalised maximum likelihood on at most `max_pairs` sampled preferences.

    The loss is logistic in the difference of the winner's and loser's features. That leaves the
    intercept undetermined, so strengths are then calibrated on whether a document mostly wins.
    Pairs with an unknown document are skipped. Returns the default model if no pairs remain.
    """
    pairs = preferences.selectExpr(
        "CAST(winner_id AS long)", "CAST(loser_id AS long)"
    ).dropna()
    sample = bounded_sample(pairs, max_pairs, "winner_id", "loser_id").toArrow()
    pair_ids = np.column_stack(
        [sample["winner_id"].to_numpy(), sample["loser_id"].to_numpy()]
    )
    ids, features = _features_by_id(docs, distinct(pair_ids.ravel()))
    winners, losers = np.searchsorted(
        ids, pair_ids[np.isin(pair_ids, ids).all(axis=1)]
    ).T
    if not len(winners):
        return Ranker()

    scale = np.maximum(features.std(axis=0), 0.01)
    weights = (
        _fit_logistic((features[winners] - features[losers]) / scale, penalty) / scale
    )

    net_wins = np.bincount(winners, minlength=len(ids)) - np.bincount(
        losers, minlength=len(ids)
    )
    strengths = features @ weights
    centre = (strengths[winners].mean() + strengths[losers].mean()) / 2
    margins = (
        np.column_stack([strengths - centre, np.ones(len(ids))])
        * np.sign(net_wins)[:, None]
    )
    slope, offset = _fit_logistic(margins, penalty / 100)
    return Ranker(tuple((slope * weights).tolist()), float(offset - slope * centre))


def score_documents(
    docs: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Return `doc_key`, `doc_id`, `strength`, `score` and `is_rejected` for each row of `docs`.

    `score` is the probability that the document is high quality. Documents below the
    `reject_share` quantile of all scores are rejected; ties at the cutoff are kept. By default the
    share is the fraction of low-quality documents that the model expects in this corpus, and no
    document scoring above 0.5 is rejected.

    Each text is scored as a whole, with null treated as empty. Null ids and duplicate rows are
    scored and counted normally, other columns are ignored, and empty input gives empty output.
    """
    strengths = docs.select(
        doc_key(), "doc_id", ranker.strength("text").alias("strength")
    )
    clipped = greatest(least("strength", lit(_MAX_STRENGTH)), lit(-_MAX_STRENGTH))
    level = floor(clipped * _LEVELS_PER_UNIT)
    scored, metrics = materialize_with_metrics(
        strengths.withColumn("score", 1 / (1 + exp(-clipped))),
        rows=F.count("*"),
        poor=F.sum(1 - col("score")),
    )
    if reject_share is None:
        cutoff = min(_find_cutoff_level(scored, level, round(metrics["poor"] or 0)), 0)
    else:
        cutoff = _find_cutoff_level(scored, level, reject_share * metrics["rows"])
    return scored.withColumn("is_rejected", level < cutoff)


def drop_rejected(docs: DataFrame, scores: DataFrame) -> DataFrame:
    """Drop the rows of `docs` that `score_documents` rejected, leaving the rest unchanged."""
    return exclude_documents(docs, scores.filter("is_rejected"))


def _extract_features(text: Column | str) -> Column:
    @arrow_udf("array<double>")
    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in map(text_features, iter_text_slices(batches)):
            offsets = np.arange(len(features) + 1, dtype=np.int32) * len(FEATURES)
            yield pa.ListArray.from_arrays(offsets, features.ravel())

    return featurize(or_empty(text))


def _features_by_id(
    docs: DataFrame, sampled_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `sampled_ids` that exist in `docs`, sorted, along with their feature matrix."""
    ids = docs.sparkSession.createDataFrame(pa.table({"doc_id": sampled_ids}))
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(ids), "doc_id", "left_semi"
    )
    featurized = sampled_docs.select(
        "doc_id", _extract_features("text").alias("features")
    )
    table = (
        featurized.groupBy("doc_id").agg(F.min("features").alias("features")).toArrow()
    )
    table = table.sort_by("doc_id")
    features = table["features"].combine_chunks().flatten().to_numpy()
    return table["doc_id"].to_numpy(), features.reshape(-1, len(FEATURES))


def _fit_logistic(margins: np.ndarray, penalty: float) -> np.ndarray:
    """Minimize the ridge-penalised logistic loss of `margins @ weights` with Newton's method."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -margins @ weights).sum() + penalty * weights @ weights / 2
        )

    weights = np.zeros(margins.shape[1])
    for _ in range(_NEWTON_STEPS):
        p_error = np.exp(-np.logaddexp(0, margins @ weights))
        hessian = (margins.T * p_error * (1 - p_error)) @ margins + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, p_error @ margins - penalty * weights)
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _find_cutoff_level(scored: DataFrame, level: Column, max_rows: float) -> float:
    """Return the highest level that has at most `max_rows` rows below it."""
    for value, count in sorted(scored.groupBy(level).count().collect()):
        max_rows -= count
        if max_rows < 0:
            return value
    return math.inf
