"""Slice and tokenize Arrow text batches without allocating a Python object per word."""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

# Intermediate arrays are about 30x the size of the input text; this limit keeps them in cache.
SLICE_BYTES = 1 << 20

# Regex equivalent of the `Words` tokenizer, for text with ASCII letters already lowercased.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
_IS_WORD_BYTE = bytes(code not in _SEPARATORS for code in range(256))
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null `texts` and their `len(texts) + 1` offsets."""
    is_large = texts.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_slices(
    batches: Iterable[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield the texts in order, in slices of about `slice_bytes`, without splitting any text."""
    for texts in batches:
        if len(texts):
            for start, end in chunk_bounds(np.diff(utf8_bytes(texts)[1]), slice_bytes):
                yield texts[start:end]


def chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return the bounds of consecutive chunks, each within `limit` excluding its last item."""
    _, starts = np.unique(sizes_to_offsets(sizes)[:-1] // limit, return_index=True)
    return pairwise([*starts.tolist(), len(sizes)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous segments to `len(sizes) + 1` offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element, given the segment `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct integers. Sorting is much faster here than `np.unique`'s hashing."""
    sorted_values = np.sort(values)
    return sorted_values[
        np.append(True, sorted_values[1:] != sorted_values[:-1])[: len(sorted_values)]
    ]


def group_by_segment(
    segment_ids: np.ndarray, values: pa.Array, num_segments: int
) -> pa.Array:
    """Group `values` into one list per segment. `segment_ids` must be sorted."""
    offsets = np.searchsorted(segment_ids, np.arange(num_segments + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer, so each output bit depends on many input bits."""
    values = (values ^ (values >> np.uint64(32))) * _ODD_MULTIPLIER
    return values ^ (values >> np.uint64(29))


class Words(NamedTuple):
    """Tokenized texts. Words are runs of alphanumeric or non-ASCII characters, A-Z lowercased."""

    spelling: pa.Array
    # The words of text `i` are `spelling[bounds[i] : bounds[i + 1]]`.
    bounds: np.ndarray
    # Byte offsets of each word in the concatenated texts.
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, offsets = utf8_bytes(texts)
        raw = data.tobytes()
        is_word_byte = np.frombuffer(raw.translate(_IS_WORD_BYTE), bool)
        continues_word = np.zeros(len(raw) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        word_bytes = raw.translate(_LOWER_CASE, _SEPARATORS)
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(ends - starts)),
            pa.py_buffer(word_bytes),
        ]
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
        return cls(words, np.searchsorted(starts, offsets), starts, ends)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return their IDs and the vocabulary."""
        encoded = self.spelling.dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts, lengths and per-text offsets of all sliding windows of `size` words.

        A text with fewer words yields one window, and a text with no words yields none.
        """
        word_counts = np.diff(self.bounds)
        window_counts = np.where(
            word_counts > 0, np.maximum(word_counts - size + 1, 1), 0
        )
        lengths = np.repeat(np.minimum(word_counts, size), window_counts)
        return (
            concat_ranges(self.bounds[:-1], window_counts),
            lengths,
            sizes_to_offsets(window_counts),
        )

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each window (stable across batches) and the per-text offsets."""
        word_ids, vocabulary = self.numbered()
        unique_words = vocabulary.to_numpy(zero_copy_only=False)
        word_hashes = pd.util.hash_array(unique_words, categorize=False)[word_ids]
        starts, lengths, offsets = self.windows(size)
        hashes = np.zeros(len(starts), np.uint64)
        for position in range(size):
            hashes *= _ODD_MULTIPLIER
            hashes += word_hashes.take(starts + position, mode="clip") * (
                position < lengths
            )
        return mix64(hashes), offsets
