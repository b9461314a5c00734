"""Group rare spelling variants under frequent words at edit distance 1.

Neighbours are found with an inverted index of variable-length grams. No single edit affects both
the first and last gram of a word, so the index is sharded by these two grams and by length. Within
a shard, a word's remaining grams key its posting lists. A neighbour must appear in all of them
except those that one edit can affect. Merging the lists yields the candidates, which are then
verified character by character.
"""

import math
import string
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    translate,
    when,
    xxhash64,
)

from kerbflow.llm.edit_distance import code_points
from kerbflow.llm.variable_grams import GramDictionary, marked
from kerbflow.llm.words import (
    sizes_to_offsets,
    distinct,
    offsets_to_segment_ids,
    concat_ranges,
    chunk_bounds,
)
from kerbflow.operators.checkpoints import materialize, materialize_with_metrics
from kerbflow.operators.skew import join_lookup

LATIN_LETTERS = "A-Za-zÀ-ÿ"

_SHARD_ENTRIES_SCHEMA = (
    "word string, n long, shard long, rest string, is_longer boolean, first_gram string"
)
_NEIGHBOURS_SCHEMA = "word string, n_near long, form string, form_n long"
_ENTRIES_PER_BATCH = 1 << 20


def word_occurrences(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return `doc_id` and `word` for each sequence of at least `min_length` `letters`.

    Only A-Z is lowercased. Null and empty texts produce no rows. Every input row is processed,
    including duplicates and rows with a null id.
    """
    tokens = regexp_extract_all("text", lit(f"[{letters}]{{{min_length},}}+"), 0)
    is_ascii = octet_length("run") == F.length("run")
    lowercased = translate("run", string.ascii_uppercase, string.ascii_lowercase)
    word = when(is_ascii, lower("run")).otherwise(lowercased)
    return docs.select("doc_id", explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def count_words(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return each `word` that meets `min_length` and `min_count`, with its occurrence count `n`."""
    counts = occurrences.groupBy("word").agg(
        count_if(F.length("word") >= min_length).alias("n")
    )
    return counts.where(col("n") >= max(min_count, 1))


def group_variants(
    counts: DataFrame,
    min_ratio: float = 5,
    dictionary: GramDictionary | None = None,
    block_words: int = 16_384,
) -> DataFrame:
    """Return each `word` in `counts` with its `form`, `root`, `n`, `n_near` and `form_n`.

    Two words are neighbours if they differ by exactly one inserted, deleted or substituted code
    point, and `n_near` is the number of neighbours. The most frequent neighbour, with ties broken
    by code-point order, is the word's canonical `form` if its count `form_n` is at least
    `min_ratio` times the word's count; otherwise both are null. Following `form` links
    transitively gives the `root`.

    Words may be any length, including empty. Counts `n` are summed across duplicate words, and null
    words and words without a positive count are dropped. Empty input produces empty output, and
    other columns are ignored. The result does not depend on `dictionary`, which by default is
    fitted on the input.
    """
    if min_ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variants, or forms run in circles."
        )
    totals = counts.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    words = materialize(totals.where("word IS NOT NULL AND n > 0"))
    grams = counts.sparkSession.sparkContext.broadcast(
        dictionary or GramDictionary.fit(words)
    )

    def search_tiles(seats: pa.Table) -> pa.Table:
        return _find_neighbours(grams.value, seats)

    entries = materialize(
        words.mapInArrow(partial(_assign_shards, grams), _SHARD_ENTRIES_SCHEMA)
    )
    matches = (
        _assign_tiles(entries, block_words)
        .groupBy("task")
        .applyInArrow(search_tiles, _NEIGHBOURS_SCHEMA)
    )
    best = F.min(struct(-col("form_n"), "form", "form_n")).alias("best")
    neighbours = matches.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    form = when(col("best.form_n") >= min_ratio * col("n"), col("best"))
    word_forms = words.join(neighbours, "word", "left").withColumns(
        {
            "form": form["form"],
            "form_n": form["form_n"],
            "n_near": coalesce("n_near", lit(0)),
        }
    )
    return _with_roots(materialize(word_forms.drop("best"))).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _with_roots(word_forms: DataFrame) -> DataFrame:
    """Add each word's `root` by pointer jumping, doubling the `form` links followed per iteration.

    Chains are short because counts increase along them.
    """
    roots = word_forms.where("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = roots.selectExpr("word AS root", "root AS further")
        joined, metrics = materialize_with_metrics(
            join_lookup(roots, next_hops, ["root"], ["word"], "left"),
            moved=count("further"),
        )
        roots = joined.selectExpr("word", "coalesce(further, root) AS root")
        if not metrics["moved"]:
            return word_forms.join(roots, "word", "left").withColumn(
                "root", coalesce("root", "word")
            )


def _assign_shards(
    grams: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each word to four shards, keyed by first or last gram and by length or length - 1.

    The `rest` of the word keeps one character of that gram in place of the boundary marker. In
    last-gram shards, `first_gram` identifies pairs already compared in a first-gram shard.
    """
    for batch in filter(len, batches):
        entries = []
        for row, text in enumerate(map(marked, batch["word"].to_pylist())):
            for length in range(max(len(text) - 1, 2), len(text) + 1):
                first, last = grams.value.end_grams(text, length)
                suffix = text[len(first) - 1 :]
                prefix = text[: len(text) - len(last) + 1]
                entries.append(
                    (row, f"{length}<{first}", suffix, len(text) > length, None)
                )
                entries.append(
                    (row, f"{length}>{last}", prefix, len(text) > length, first)
                )
        rows, shards, remainders, is_longer, first_grams = zip(*entries)
        shard_keys = np.array([shard.encode() for shard in shards], object)
        columns = {
            "word": batch["word"].take(list(rows)),
            "n": batch["n"].take(list(rows)),
            "shard": pd.util.hash_array(shard_keys, categorize=False).view(np.int64),
            "rest": pa.array(remainders, pa.string()),
            "is_longer": pa.array(is_longer),
            "first_gram": pa.array(first_grams, pa.string()),
        }
        yield pa.record_batch(columns)


def _assign_tiles(seats: DataFrame, block_words: int) -> DataFrame:
    """Assign shard entries to a `tile` and tiles to a `task`, splitting large shards into blocks.

    A tile is a single block or a pair of blocks. In a pair, only words with different `block`
    values are compared.
    """
    sizes = seats.groupBy("shard").agg(count("*").alias("size"))
    sizes, metrics = materialize_with_metrics(
        sizes.withColumn("blocks", ceil(col("size") / block_words)),
        seats=F.sum(col("size") * col("blocks")),
    )
    oversized_shards = sizes.where("blocks > 1").drop("size")
    n_blocks = coalesce("blocks", lit(1))
    tile = xxhash64("shard", least("block", "met"), greatest("block", "met"))
    return (
        join_lookup(seats, oversized_shards, ["shard"], ["word"], "left")
        .withColumn("block", pmod(xxhash64("word"), n_blocks))
        .withColumn("met", explode(sequence(lit(0), n_blocks - 1)))
        .withColumns({"tile": tile, "is_alone": col("block") == col("met")})
        .withColumn(
            "task", pmod("tile", math.ceil((metrics["seats"] or 1) / block_words))
        )
        .drop("shard", "blocks", "met")
    )


def _find_neighbours(dictionary: GramDictionary, seats: pa.Table) -> pa.Table:
    """Return the neighbour count and most frequent neighbour per matched word in these tiles."""
    seats = seats.sort_by([("n", "descending"), ("word", "ascending")])
    is_longer, is_single_block, block = (
        seats[name].to_numpy() for name in ("is_longer", "is_alone", "block")
    )
    first_grams = seats["first_gram"].combine_chunks().dictionary_encode()
    first_gram_ids = first_grams.indices.fill_null(-1).to_numpy()
    comparer = _WordComparer(seats["word"].to_pylist())
    n_near = np.zeros(len(seats), np.int64)
    best = np.full(len(seats), len(seats))
    for left, right in _GramIndex(dictionary, seats).candidates():
        is_eligible = is_longer[right] | (left < right)
        is_eligible &= is_single_block[left] | (block[left] != block[right])
        is_eligible &= (first_gram_ids[left] < 0) | (
            first_gram_ids[left] != first_gram_ids[right]
        )
        left = left[is_eligible]
        right = right[is_eligible]
        is_neighbour = comparer.one_edit_apart(left, right)
        for word, neighbour in ((left, right), (right, left)):
            np.add.at(n_near, word[is_neighbour], 1)
            np.minimum.at(best, word[is_neighbour], neighbour[is_neighbour])
    matched_rows = np.flatnonzero(n_near)
    forms = seats.select(["word", "n"]).take(best[matched_rows])
    columns = [seats["word"].take(matched_rows), n_near[matched_rows], *forms.columns]
    return pa.table(columns, names=["word", "n_near", "form", "form_n"])


class _GramIndex:
    """An inverted index of shard entries, with one posting list per tile, gram and position."""

    def __init__(self, dictionary: GramDictionary, seats: pa.Table):
        gram_ids = {}

        @cache
        def encode_grams(rest: str, is_longer: bool) -> tuple[list[int], int]:
            grams, affected = dictionary.decompose(rest, len(rest) - is_longer)
            if is_longer:
                # Grams after the extra character are shifted by one relative to the shorter word.
                grams = {
                    *grams,
                    *((position - 1, gram) for position, gram in grams[1:]),
                }
            return [
                gram_ids.setdefault(gram, len(gram_ids)) for gram in grams
            ], affected

        is_longer = seats["is_longer"].to_numpy()
        grams, affected = zip(
            *map(encode_grams, seats["rest"].to_pylist(), is_longer.tolist())
        )
        self._affected = np.array(affected)
        self._n_grams = np.array([len(ids) for ids in grams])
        entry_ids = offsets_to_segment_ids(sizes_to_offsets(self._n_grams))
        tiles = pd.factorize(seats["tile"].to_numpy())[0]
        keys = tiles[entry_ids] * len(gram_ids) + np.array(
            [gram for ids in grams for gram in ids]
        )
        list_ids = pd.factorize(keys)[0]
        self._postings = distinct(list_ids * len(seats) + entry_ids)
        self._sizes = np.bincount(list_ids)
        self._probes = np.flatnonzero(~is_longer)
        self._shortest_first = list_ids[np.lexsort((self._sizes[list_ids], entry_ids))]

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches pairing each probe with the words in all but `affected` of its lists.

        A candidate must appear in at least one of any `affected + 1` posting lists, so only the
        shortest lists are merged. The longer ones are binary searched for the resulting words.
        """
        n_entries = len(self._affected)
        list_starts = sizes_to_offsets(self._sizes)
        gram_starts = sizes_to_offsets(self._n_grams)[:-1]
        n_short = self._affected + 1
        n_long = self._n_grams - n_short
        cum_sizes = sizes_to_offsets(self._sizes[self._shortest_first])
        costs = (cum_sizes[gram_starts + n_short] - cum_sizes[gram_starts]) * (
            n_long + 1
        )
        for start, end in chunk_bounds(costs[self._probes], _ENTRIES_PER_BATCH):
            probes = self._probes[start:end]
            list_ids = self._shortest_first[
                concat_ranges(gram_starts[probes], n_short[probes])
            ]
            probe_ids = np.repeat(
                np.repeat(probes, n_short[probes]), self._sizes[list_ids]
            )
            entry_ids = (
                self._postings[
                    concat_ranges(list_starts[list_ids], self._sizes[list_ids])
                ]
                % n_entries
            )
            pairs, overlap = np.unique(
                probe_ids * n_entries + entry_ids, return_counts=True
            )
            left, right = np.divmod(pairs, n_entries)

            pair_ids = offsets_to_segment_ids(sizes_to_offsets(n_long[left]))
            list_ids = self._shortest_first[
                concat_ranges(gram_starts[left] + n_short[left], n_long[left])
            ]
            search_keys = list_ids * n_entries + right[pair_ids]
            found_keys = self._postings.take(
                np.searchsorted(self._postings, search_keys), mode="clip"
            )
            overlap += np.bincount(
                pair_ids[found_keys == search_keys], minlength=len(pairs)
            )
            has_min_overlap = overlap >= self._n_grams[left] - self._affected[left]
            yield left[has_min_overlap], right[has_min_overlap]


class _WordComparer:
    """Vectorized comparison of word pairs."""

    def __init__(self, words: list[str]):
        self._lengths = np.array([len(word) for word in words])
        self._bounds = sizes_to_offsets(self._lengths)
        self._letters = code_points("".join(words))

    def one_edit_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether one substitution or insertion turns each left word into the right word."""
        length = self._lengths[left]
        length_diff = self._lengths[right] - length
        prefix_length = self._agreement(
            self._bounds[left], self._bounds[right], length, 1
        )
        ends = (self._bounds[word_ids + 1] - 1 for word_ids in (left, right))
        n_unmatched = (
            length - prefix_length - self._agreement(*ends, length - prefix_length, -1)
        )
        return (length_diff >= 0) & (n_unmatched + length_diff == 1)

    def _agreement(
        self, left_pos: np.ndarray, right_pos: np.ndarray, limits: np.ndarray, step: int
    ):
        match_lengths, active, offset = np.zeros_like(limits), np.flatnonzero(limits), 0
        while len(active):
            letters = (
                self._letters[pos[active] + step * offset]
                for pos in (left_pos, right_pos)
            )
            active, offset = active[np.equal(*letters)], offset + 1
            match_lengths[active] = offset
            active = active[limits[active] > offset]
        return match_lengths
