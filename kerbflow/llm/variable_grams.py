"""Variable-length grams (VGRAM), with a bound on how many grams a single edit can affect.

Grams that are frequent in the vocabulary are extended by the next character, so common substrings
become long grams and all inverted lists stay short (Li, Wang and Yang, 2007).
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def marked(word: str) -> str:
    """Wrap `word` in start and end markers, which are never edited."""
    return f"\x02{word}\x03"


@dataclass(frozen=True)
class GramDictionary:
    """A pruned gram trie containing every character and every extension of a `frequent` gram.

    Every substring of a frequent gram must also be frequent, so a gram depends only on its content.
    """

    frequent: frozenset[str]
    longest: int

    @classmethod
    def fit(
        cls,
        words: DataFrame,
        longest: int = 8,
        frequency: int = 200,
        max_grams: int = 200_000,
    ) -> "GramDictionary":
        """Count the grams in the `word` column and prune the trie below infrequent grams.

        A gram is frequent if it occurs more than `frequency` times. The threshold scales with the
        total character count so that at most `max_grams` exceed it. This affects the length of the
        inverted lists, but never which words are found.
        """
        total_chars = words.agg(F.sum(F.length("word") + 2)).first()[0] or 0
        threshold = max(frequency, total_chars * (longest - 1) // max_grams)
        counts = words.select("word").mapInArrow(
            partial(_count, longest), "gram string, n long"
        )
        frequent = (
            counts.groupBy("gram")
            .agg(F.sum("n").alias("n"))
            .filter(col("n") > threshold)
        )
        return cls(frozenset(frequent.toArrow()["gram"].to_pylist()), longest)

    @cached_property
    def _tails(self) -> frozenset[str]:
        return frozenset(gram[1:] for gram in self.frequent)

    def end_grams(self, text: str, length: int) -> tuple[str, str]:
        """Return the prefix and suffix grams of `text`, each limited to its half of `length`."""
        prefix_len = suffix_len = 1
        while (
            prefix_len < min(self.longest, length // 2)
            and text[:prefix_len] in self.frequent
        ):
            prefix_len += 1
        while (
            suffix_len < min(self.longest, length - length // 2)
            and text[-suffix_len:] in self.frequent
        ):
            suffix_len += 1
        return text[:prefix_len], text[-suffix_len:]

    def decompose(self, text: str, length: int) -> tuple[list[tuple[int, str]], int]:
        """Return the positional grams of `text` and the maximum number one edit can affect.

        Each position yields its longest gram, unless the previous gram subsumes it. An edit affects
        the grams that contain it, plus the next gram if a different character could cause a longer
        gram to subsume it. No gram exceeds half of `length`, so at least one is always unaffected.
        """
        max_gram_len = min(self.longest, length // 2)
        grams, deltas, end = [], [0] * (len(text) + 1), 0
        for start in range(len(text)):
            prev_end = end
            end = max(end, start + 1)
            limit = min(start + max_gram_len, len(text))
            while end < limit and text[start:end] in self.frequent:
                end += 1
            if end > prev_end:
                grams.append((start, text[start:end]))
                can_be_subsumed = (
                    end - start < max_gram_len and text[start : end - 1] in self._tails
                )
                deltas[max(start - can_be_subsumed, 0)] += 1
                deltas[end] -= 1
        return grams, max(accumulate(deltas))


def _count(longest: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter(
            text[start : start + size]
            for text in map(marked, batch["word"].to_pylist())
            for size in range(1, min(longest, (len(text) + 1) // 2))
            for start in range(len(text) - size + 1)
        )
        grams = pa.array(list(counts), pa.string())
        freqs = pa.array(counts.values(), pa.int64())
        yield pa.record_batch({"gram": grams, "n": freqs})
