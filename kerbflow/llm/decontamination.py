"""Detect and remove benchmark contamination in training documents.

Each task builds an FM-index per shard of documents and queries it with every benchmark window.
Only match positions are shuffled, not the document text.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    octet_length,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from kerbflow.llm.documents import (
    join_annotations,
    doc_key,
    or_empty,
    with_text,
    exclude_documents,
)
from kerbflow.llm.fm_index import FmIndex
from kerbflow.llm.words import (
    Words,
    sizes_to_offsets,
    group_by_segment,
    offsets_to_segment_ids,
    iter_text_slices,
    utf8_bytes,
)
from kerbflow.operators.checkpoints import materialize, materialize_with_metrics

_DOCUMENT_SEPARATOR = 1
_FIRST_WORD_ID = 2
_POSITIONS_SCHEMA = "array<struct<word: long, char: long>>"
_OVERLAP_SCHEMA = f"struct<n_words: long, starts: {_POSITIONS_SCHEMA}, ends: {_POSITIONS_SCHEMA}, item_ids: array<string>>"


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 4 << 20,
    blocks_per_pass: int = 8,
) -> DataFrame:
    """Find each document's overlaps with the items (`item_id`, `text`) in `benchmark`.

    A window is `window_size` consecutive words of an item, or the whole item if it is shorter.
    Matching ignores case and punctuation. The result has `doc_key`, `doc_id`, `n_words`, `n_hit`
    (words covered by any match), the sorted `item_ids` as strings, and the `spans` to remove.
    Overlapping or adjacent matches are merged into (`start`, `end`, `words`) spans, with offsets
    in code points and an exclusive end.

    The benchmark is measured and split into blocks of about `block_bytes`. Each pass over the
    documents indexes every shard once and searches it for `blocks_per_pass` blocks. Larger
    benchmarks take several sequential passes, which caps the number of blocks broadcast at once.
    A shard holds whole documents totaling about `shard_bytes`, or a single larger document.

    Null and empty texts have no words, and an empty benchmark matches nothing. Items with a null
    id still match but are omitted from `item_ids`. Rows with the same id (including null) and text
    count as one document. Other columns are ignored, and empty `docs` gives an empty result.
    """
    blocks = _split_benchmark(benchmark, block_bytes)
    pass_results = []
    while blocks:
        pass_blocks, blocks = blocks[:blocks_per_pass], blocks[blocks_per_pass:]
        broadcasts = [
            docs.sparkSession.sparkContext.broadcast(block.toArrow())
            for block in pass_blocks
        ]
        pass_result = docs.select(
            doc_key(),
            _search_overlaps(broadcasts, window_size, shard_bytes).alias("found"),
        )
        if blocks:
            # The last pass emits every document, so earlier passes only need to keep matches.
            pass_result = materialize(pass_result.where("size(found.starts) > 0"))
            for block in broadcasts:
                block.destroy()
        pass_results.append(pass_result)

    def collect_sorted(field: str) -> Column:
        return sort_array(flatten(collect_list(f"found.{field}")))

    by_document = reduce(lambda a, b: a.union(b), pass_results).groupBy("doc_key")
    overlaps = by_document.agg(
        F.max("found.n_words").alias("n_words"),
        collect_sorted("starts").alias("starts"),
        collect_sorted("ends").alias("ends"),
        array_distinct(array_compact(collect_sorted("item_ids"))).alias("item_ids"),
    )
    # Merge intervals: with starts and ends sorted separately, a start past the previous end is a gap.
    spans_sql = """zip_with(
        filter(starts, (start, i) -> coalesce(start.word > get(ends, i - 1).word, true)),
        filter(ends, (stop, i) -> coalesce(get(starts, i + 1).word > stop.word, true)),
        (a, b) -> named_struct('start', a.char, 'end', b.char, 'words', b.word - a.word))"""
    return overlaps.withColumn("spans", expr(spans_sql)).selectExpr(
        "doc_key",
        "doc_key.doc_id",
        "n_words",
        "aggregate(spans, 0L, (total, span) -> total + span.words) AS n_hit",
        "item_ids",
        "spans",
    )


def drop_contaminated(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Drop the rows of `docs` that `find_overlaps` matched, leaving the rest unchanged."""
    return exclude_documents(docs, overlaps.where("n_hit > 0"))


def remove_overlap_spans(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Remove matched spans from `text` and record them in `removed_spans`, keeping every row."""
    contaminated = overlaps.where("n_hit > 0").select(
        "doc_key", col("spans").alias("removed_spans")
    )
    annotated = join_annotations(docs, contaminated).withColumn(
        "removed_spans", coalesce("removed_spans", array())
    )
    clean_segments_sql = """zip_with(
        array(0L) || removed_spans.end,
        removed_spans.start || array(length(text)),
        (start, stop) -> substring(text, start + 1, stop - start))"""
    return with_text(
        annotated,
        when(col("text").isNotNull(), array_join(expr(clean_segments_sql), "")),
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct benchmark items into one or more blocks of about `block_bytes`."""
    items = benchmark.select(
        col("item_id").cast("string"), or_empty().alias("text")
    ).distinct()
    items, metrics = materialize_with_metrics(
        items, bytes=F.sum(octet_length("text") + 32)
    )
    num_blocks = math.ceil((metrics["bytes"] or 1) / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), num_blocks)
    return [items.where(block_id == i) for i in range(num_blocks)]


def _search_overlaps(
    blocks: list[Broadcast], window_size: int, shard_bytes: int
) -> Column:
    @arrow_udf(_OVERLAP_SCHEMA)
    def search_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        benchmark_windows = [
            _BenchmarkWindows(block.value, window_size) for block in blocks
        ]
        for texts in iter_text_slices(batches, shard_bytes):
            yield _Shard(texts).findings(benchmark_windows)

    # Mark the UDF nondeterministic so that filter pushdown does not run the search twice.
    return search_shards.asNondeterministic()(or_empty())


class _BenchmarkWindows:
    """Sliding word windows for one block of benchmark items."""

    def __init__(self, items: pa.Table, window_size: int):
        words = Words.of(items["text"].combine_chunks())
        self.numbers, self.vocabulary = words.numbered()
        self.firsts, self.lengths, item_offsets = words.windows(window_size)
        self.items = offsets_to_segment_ids(item_offsets)
        self.item_ids = items["item_id"].to_numpy()


class _Shard:
    """A batch of whole documents with a word-level FM-index."""

    def __init__(self, texts: pa.Array):
        self._texts, self._words = texts, Words.of(texts)
        word_ids, self._vocabulary = self._words.numbered()
        symbols = np.insert(
            word_ids + _FIRST_WORD_ID, self._words.bounds[1:], _DOCUMENT_SEPARATOR
        )
        self._index = FmIndex(symbols)

    def findings(self, blocks: list[_BenchmarkWindows]) -> pa.Array:
        """Return each text's word count, match start and end positions, and matched item ids."""
        words, num_texts = self._words, len(self._texts)
        occurrences, hits = map(pd.concat, zip(*map(self._occurrences, blocks)))
        occurrences = occurrences.sort_values("first")
        hits = hits.sort_values("text")
        text_indices = occurrences["text"].to_numpy()
        data, offsets = utf8_bytes(self._texts)
        continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

        def group_positions(
            word_offsets: np.ndarray, byte_offsets: np.ndarray
        ) -> pa.Array:
            fields = [
                word_offsets - words.bounds[text_indices],
                to_char_offsets(byte_offsets) - to_char_offsets(offsets[text_indices]),
            ]
            positions = pa.StructArray.from_arrays(fields, ["word", "char"])
            return group_by_segment(text_indices, positions, num_texts)

        starts = occurrences["first"].to_numpy()
        ends = occurrences["end"].to_numpy()
        item_ids = pa.array(hits["item_id"].to_numpy(), pa.string(), from_pandas=True)
        columns = {
            "n_words": np.diff(words.bounds),
            "starts": group_positions(starts, words.starts[starts]),
            "ends": group_positions(ends, words.ends[ends - 1]),
            "item_ids": group_by_segment(hits["text"].to_numpy(), item_ids, num_texts),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _occurrences(
        self, block: _BenchmarkWindows
    ) -> tuple[pd.DataFrame, pd.DataFrame]:
        """Return the block's match positions and matched `item_id` values, both keyed by `text`."""
        block_word_ids = (
            pc.index_in(self._vocabulary, block.vocabulary).fill_null(-1).to_numpy()
        )
        word_to_symbol = np.zeros(len(block.vocabulary), np.int64)
        word_to_symbol[block_word_ids[block_word_ids >= 0]] = (
            np.flatnonzero(block_word_ids >= 0) + _FIRST_WORD_ID
        )
        symbols = word_to_symbol[block.numbers]
        oov_cumsum = sizes_to_offsets(symbols == 0)
        candidates = np.flatnonzero(
            oov_cumsum[block.firsts + block.lengths] == oov_cumsum[block.firsts]
        )
        low, high = self._index.search(
            symbols, block.firsts[candidates], block.lengths[candidates]
        )

        # Identical windows share an FM-index row range, so deduplicate before locating them.
        match_ranges = np.column_stack([low, high - low, block.lengths[candidates]])[
            low < high
        ]
        phrases, match_to_phrase = np.unique(match_ranges, axis=0, return_inverse=True)
        start_rows, counts, lengths = phrases.T
        positions = self._index.locate(start_rows, counts)
        phrase_ids = offsets_to_segment_ids(sizes_to_offsets(counts))
        text_starts = self._words.bounds + np.arange(len(self._words.bounds))
        text_indices = np.searchsorted(text_starts, positions, side="right") - 1
        starts = positions - text_indices
        occurrences = pd.DataFrame(
            {"text": text_indices, "first": starts, "end": starts + lengths[phrase_ids]}
        )

        text_phrases = pd.DataFrame(
            {"text": text_indices, "phrase": phrase_ids}
        ).drop_duplicates()
        phrase_items = {
            "phrase": match_to_phrase.ravel(),
            "item": block.items[candidates[low < high]],
        }
        hits = text_phrases.merge(
            pd.DataFrame(phrase_items).drop_duplicates(), on="phrase"
        )
        hits = hits[["text", "item"]].drop_duplicates()
        return occurrences, hits.assign(item_id=block.item_ids[hits["item"].to_numpy()])
