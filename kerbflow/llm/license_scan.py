"""Detect license notices with a paragraph classifier and confirm them against templates.

One-vs-rest logistic regressions on word unigrams and bigrams give each paragraph a probability for
every license family and for "unknown", meaning it grants none of them. The families are trained on
templates augmented with word dropout. "unknown" is trained on corpus prose, negated grants and
grants of other licenses. A prediction is confirmed if the paragraph names the family verbatim and
contains most bigrams of one of its templates. Scanning is a single pass without a shuffle.
"""

import random
import re
from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    pmod,
    size,
    sort_array,
    split,
)

from kerbflow.functions.values import let
from kerbflow.llm import license_notices
from kerbflow.llm.documents import bounded_sample, or_empty
from kerbflow.llm.words import (
    Words,
    sizes_to_offsets,
    distinct,
    group_by_segment,
    offsets_to_segment_ids,
    iter_text_slices,
)

UNKNOWN = "unknown"

_NOTICES_SCHEMA = (
    "array<struct<family: string, start: long, end: long, probability: double,"
    " similarity: double, is_confirmed: boolean>>"
)
_EXAMPLES_PER_FAMILY = 150
_TRAINING_STEPS = 120
# A line at least this long that does not end a sentence is treated as wrapping onto the next line.
_MIN_WRAPPED_LINE_CHARS = 20
_SENTENCE_END = r"""[.!?]["')\s]*$"""
# A license name is negated by one of these words up to seven words before it in the same clause.
_NEGATION_PATTERN = re.compile(
    r"(?:\b(?:not|never|cannot|no longer|neither|nor|formerly|previously)|n['’]t)"
    r"(?:\s+(?!but\b)[\w-]+){0,7}\s+$"
)
_NEGATION_WINDOW_CHARS = 200


class _Features(NamedTuple):
    """Sparse binary paragraph-by-n-gram matrix with `count` rows, in sorted COO format."""

    rows: np.ndarray
    columns: np.ndarray
    count: int

    def of(self, row: int) -> np.ndarray:
        return self.columns[slice(*np.searchsorted(self.rows, [row, row + 1]))]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by class-by-n-gram `weights` to get a score per class and paragraph."""
        scores = [np.bincount(self.rows, w[self.columns], self.count) for w in weights]
        return np.array(scores)


class _Ngrams:
    """Unigram and bigram vocabulary built from the templates and negative examples."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        negatives = [
            text
            for group in license_notices.build_negative_examples()
            for text in group
        ]
        words = Words.of(pa.array([text for _, text in templates] + negatives))
        word_ids, self._words = words.numbered()
        is_same_text = np.diff(offsets_to_segment_ids(words.bounds)) == 0
        bigram_keys = word_ids[:-1] * len(self._words) + word_ids[1:]
        self._bigrams = pd.Index(distinct(bigram_keys[is_same_text]))
        self.first_bigram, self.width = len(self._words), len(self._words) + len(
            self._bigrams
        )

    def features(
        self, lines: pa.Array, paragraph_ids: np.ndarray | None = None
    ) -> _Features:
        """Extract n-gram features per line, or per paragraph if `paragraph_ids` is given."""
        if paragraph_ids is None:
            paragraph_ids = np.arange(len(lines))
        words = Words.of(lines)
        word_ids = pc.index_in(words.spelling, self._words).fill_null(-1).to_numpy()
        positions = np.flatnonzero(word_ids >= 0)
        word_ids = word_ids[positions].astype(np.int64)
        rows = paragraph_ids[offsets_to_segment_ids(words.bounds)[positions]]
        starts = np.flatnonzero((np.diff(positions) == 1) & (np.diff(rows) == 0))
        bigram_keys = word_ids[starts] * len(self._words) + word_ids[starts + 1]
        bigram_ids = self._bigrams.get_indexer(bigram_keys)
        bigram_cells = (rows[starts] * self.width + self.first_bigram + bigram_ids)[
            bigram_ids >= 0
        ]
        cells = distinct(np.concatenate([rows * self.width + word_ids, bigram_cells]))
        return _Features(
            *np.divmod(cells, self.width), paragraph_ids.max(initial=-1) + 1
        )

    def condensed(self, lines: pa.Array) -> pa.Array:
        """Reduce each line to a bounded-length text with the same features."""
        words = [word.decode() for word in self._words.to_pylist()]
        pairs = (divmod(key, len(words)) for key in self._bigrams)
        vocab = np.array(
            words + [f"{words[left]} {words[right]}" for left, right in pairs], object
        )
        matrix = self.features(lines)
        return pa.array(
            [" … ".join(vocab[matrix.of(row)]) for row in range(matrix.count)]
        )


class LicenseModel:
    """License family classifier trained on `templates`, with `background` paragraphs as negatives.

    Square brackets in a template mark the key phrase that identifies the family. Without brackets,
    the whole template is the key phrase. Features are limited to the n-grams of the templates and
    negative examples, so model size does not depend on the corpus.
    """

    def __init__(self, templates: Sequence[tuple[str, str]], background: Sequence[str]):
        families, template_texts = zip(*templates)
        self.classes = [UNKNOWN, *dict.fromkeys(families)]
        self._ngrams = ngrams = _Ngrams(templates)
        matrix = ngrams.features(pa.array(template_texts))
        self._template_classes = np.array(
            [self.classes.index(family) for family in families]
        )
        self._template_bigrams = np.zeros((ngrams.width, len(templates)), bool)
        self._template_bigrams[matrix.columns, matrix.rows] = (
            matrix.columns >= ngrams.first_bigram
        )
        self._template_sizes = np.maximum(self._template_bigrams.sum(axis=0), 1)

        class_by_pattern = dict(
            zip(map(_name_pattern, template_texts), self._template_classes)
        )
        longest_first = sorted(class_by_pattern, key=len, reverse=True)
        self._names = re.compile("|".join(f"({pattern})" for pattern in longest_first))
        self._name_classes = [class_by_pattern[pattern] for pattern in longest_first]

        # The corpus is unlabeled, so paragraphs similar to a template cannot be used as negatives.
        sample = ngrams.features(pa.array(background, pa.string()))
        similarities = (self._held(sample.of(row)).max() for row in range(sample.count))
        prose = [
            text
            for text, similarity in zip(background, similarities)
            if similarity < 0.5
        ]
        texts, label_sets = zip(*_generate_training_examples(templates, prose))
        labels = np.array(
            [[name in targets for targets in label_sets] for name in self.classes]
        )
        texts, is_held_out = pa.array(texts), np.arange(len(texts)) % 5 == 0
        self._weights = np.zeros((len(self.classes), ngrams.width))
        priors = labels.mean(axis=1, keepdims=True)
        self._bias = np.log(priors / (1 - priors))
        self._train(
            ngrams.features(texts.filter(~is_held_out)), labels[:, ~is_held_out]
        )
        self._calibrate(
            ngrams.features(texts.filter(is_held_out)), labels[:, is_held_out]
        )

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        """Predict probabilities with one row per class and one column per paragraph."""
        return self._chances(self._ngrams.features(paragraphs))

    def notices(
        self, texts: pa.Array, min_probability: float, min_similarity: float
    ) -> pa.Array:
        """Return each text's notices, one per paragraph and family reaching `min_probability`."""
        line_lists = pc.split_pattern(texts, "\n")
        lines = line_lists.flatten()
        text_offsets = line_lists.offsets.to_numpy()
        lengths = pc.utf8_length(lines).to_numpy()
        suffixes = pc.utf8_slice_codeunits(lines, -4)
        is_paragraph_end = np.array(pc.match_substring_regex(suffixes, _SENTENCE_END))
        is_paragraph_end |= (lengths < _MIN_WRAPPED_LINE_CHARS) | (
            np.roll(lengths, -1) <= 1
        )
        is_paragraph_end[text_offsets[1:] - 1] = True
        ends = np.flatnonzero(is_paragraph_end) + 1
        starts = np.append(0, ends[:-1])

        features = self._ngrams.features(lines, sizes_to_offsets(is_paragraph_end)[:-1])
        probabilities = self._chances(features)
        rows, families = np.nonzero(probabilities[1:].T >= min_probability)
        families = families + 1
        starts = starts[rows]
        ends = ends[rows]
        similarity = np.zeros(len(rows))
        is_named = np.zeros(len(rows), bool)
        for i, (row, family) in enumerate(zip(rows, families)):
            similarity[i] = self._held(features.of(row))[
                self._template_classes == family
            ].max()
            is_named[i] = family in self._named(
                " ".join(lines[starts[i] : ends[i]].to_pylist())
            )

        char_offsets = sizes_to_offsets(lengths + 1)
        text_ids = offsets_to_segment_ids(text_offsets)[starts]
        fields = {
            "family": pa.array(self.classes).take(families),
            "start": char_offsets[starts] - char_offsets[text_offsets[text_ids]],
            "end": char_offsets[ends] - 1 - char_offsets[text_offsets[text_ids]],
            "probability": probabilities[families, rows],
            "similarity": similarity,
            "is_confirmed": is_named & (similarity >= min_similarity),
        }
        notices = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return group_by_segment(text_ids, notices, len(texts))

    def _chances(self, features: _Features) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -features.times(self._weights) - self._bias))

    def _held(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the fraction of each template's bigrams contained in `ngrams`."""
        return self._template_bigrams[ngrams].sum(axis=0) / self._template_sizes

    def _named(self, paragraph: str) -> set[int]:
        """Return the named families' class ids, ignoring names negated or inside a longer name."""
        text = paragraph.lower()
        return {
            self._name_classes[match.lastindex - 1]
            for match in self._names.finditer(text)
            if not _NEGATION_PATTERN.search(
                text, max(match.start() - _NEGATION_WINDOW_CHARS, 0), match.start()
            )
        }

    def _train(
        self, features: _Features, labels: np.ndarray, l2_penalty: float = 0.1
    ) -> None:
        """Minimize the L2-regularized log loss with AdaGrad, which suits rare features."""
        transposed = _Features(features.columns, features.rows, self._ngrams.width)
        weight_grad_sq_sum, bias_grad_sq_sum = 1e-9, 1e-9
        for _ in range(_TRAINING_STEPS):
            errors = self._chances(features) - labels
            weight_grad = transposed.times(errors) + l2_penalty * self._weights
            bias_grad = errors.sum(axis=1, keepdims=True)
            weight_grad_sq_sum += weight_grad**2
            bias_grad_sq_sum += bias_grad**2
            self._weights -= weight_grad / np.sqrt(weight_grad_sq_sum)
            self._bias -= bias_grad / np.sqrt(bias_grad_sq_sum)

    def _calibrate(self, features: _Features, labels: np.ndarray) -> None:
        """Fit per-class Platt scaling (Platt, 1999) by grid search on the held-out log loss."""
        grid = np.array(list(product(np.geomspace(0.5, 2, 9), np.linspace(-2, 2, 9))))
        for class_id, logits in enumerate(features.times(self._weights) + self._bias):
            margins = (grid[:, :1] * logits + grid[:, 1:]) * np.where(
                labels[class_id], 1, -1
            )
            scale, shift = grid[np.logaddexp(0, -margins).sum(axis=1).argmin()]
            self._weights[class_id] *= scale
            self._bias[class_id] = scale * self._bias[class_id] + shift


def _name_pattern(wording: str) -> str:
    key_phrase = re.search(r"\[(.+)]", wording)
    words = re.findall(r"\w+", (key_phrase[1] if key_phrase else wording).lower())
    return r"\b" + r"\W+".join(words) + r"\b"


def _generate_training_examples(
    templates: Sequence[tuple[str, str]], prose: Sequence[str]
) -> Iterator[tuple[str, set[str]]]:
    """Yield (paragraph, labels) pairs: one or two example texts with word dropout, and prose."""
    rng, texts_by_family = random.Random(1), {}
    for family, text in templates:
        texts_by_family.setdefault(family, []).append(text)
    groups = [({family}, texts) for family, texts in texts_by_family.items()]
    groups += [
        (set(), texts) for texts in license_notices.build_negative_examples()
    ] * 2

    def sample_with_dropout(texts: Sequence[str]) -> str:
        tokens = re.findall(r"\[.+?]|[^\s[]+", rng.choice(texts))
        return " ".join(
            token for token in tokens if token[0] == "[" or rng.random() > 0.1
        )

    for group, _ in product(groups, range(_EXAMPLES_PER_FAMILY)):
        selected = [group, rng.choice(groups)] if rng.random() < 0.25 else [group]
        context = rng.choice(prose) if prose and rng.random() < 0.5 else ""
        families = set().union(*(labels for labels, _ in selected))
        yield " ".join(
            [context, *(sample_with_dropout(texts) for _, texts in selected)]
        ), families or {UNKNOWN}
    yield from ((text, {UNKNOWN}) for text in [*prose, *[""] * _EXAMPLES_PER_FAMILY])


def fit_license_model(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    max_background: int = 2000,
) -> LicenseModel:
    """Fit a model on `templates`, (family, text) pairs that default to the built-in ones.

    Background prose comes from a deterministic sample of at most `max_background` lines of `docs`,
    one per document and of any length. An empty corpus still yields a model.
    """
    templates = templates or license_notices.build_templates()
    ngrams = _Ngrams(templates)

    @arrow_udf("string")
    def condense(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(ngrams.condensed, iter_text_slices(batches))

    line = let(
        split("text", "\n"), lambda lines: lines[pmod(F.hash("doc_id"), size(lines))]
    )
    candidate_lines = docs.select("doc_id", condense(or_empty(line)).alias("line"))
    sample = bounded_sample(candidate_lines, max_background, "doc_id").collect()
    return LicenseModel(
        templates, list(dict.fromkeys(row.line for row in sample if row.line))
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.65,
) -> DataFrame:
    """Add the columns `notices` and `licenses` (the sorted confirmed families) to `docs`.

    A paragraph is a single line, or several lines wrapped mid-sentence. A notice records a
    paragraph's `start` and `end` offsets in code points and a `family` whose `probability` is at
    least `min_probability`. `is_confirmed` is true if the paragraph names that family without
    negating it and its `similarity` to the family's nearest template is at least `min_similarity`.
    A paragraph with several likely families gets one notice per family, in template order
    regardless of probability.

    Each text is scanned in full and independently, so null ids and duplicate rows are preserved.
    Null and empty texts get empty arrays, and empty input gives empty output. Existing `notices`
    and `licenses` columns are overwritten.
    """

    @arrow_udf(_NOTICES_SCHEMA)
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield model.notices(texts, min_probability, min_similarity)

    confirmed_families = F.filter("notices", lambda notice: notice["is_confirmed"])[
        "family"
    ]
    scanned = docs.withColumn("notices", classify(or_empty()))
    return scanned.withColumn(
        "licenses", sort_array(array_distinct(confirmed_families))
    )
