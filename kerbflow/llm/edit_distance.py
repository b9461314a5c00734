"""Exact, batched edit distance threshold checks for pairs of texts."""

from collections.abc import Iterator, Sequence
from functools import cached_property
from os.path import commonprefix

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from kerbflow.llm.words import sizes_to_offsets, offsets_to_segment_ids, concat_ranges

# Most common prefixes are very short, so scan them with increasing strides.
_STRIDES = (4, 256)
_TRIGRAM_BINS = 1024
_PAIRS_PER_BATCH = 512
_MATCH_WORDS_PER_BATCH = 1 << 21
# Cost per DP column, in array words: the fixed overhead of a vectorized step, and a single-pair step.
_STEP_OVERHEAD, _PAIR_OVERHEAD = 1500, 40
_PIECE, _DRIFT = 8, 24
_INITIAL_BAND_WIDTH = 1024
_COLUMNS_PER_BATCH = 192


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


class EditDistanceComparer:
    """Compares the texts in one tile by character-level Levenshtein distance."""

    def __init__(self, texts: Sequence[str]):
        self._texts, padding = texts, _STRIDES[-1]
        self.lengths = np.array([len(text) for text in texts], np.int64)
        self._starts = sizes_to_offsets(self.lengths + 1) + padding
        self._characters = np.zeros(self._starts[-1] + padding, np.int32)
        self._trigrams = np.empty((len(texts), _TRIGRAM_BINS), np.int32)
        for i, (start, codes) in enumerate(zip(self._starts, map(code_points, texts))):
            self._characters[start : start + len(codes)] = codes
            self._trigrams[i] = _trigram_counts(codes)
        # Unique sentinels stop prefix and suffix scans at text boundaries.
        self._characters[self._starts - 1] = -1 - np.arange(len(self._starts))
        self._forwards, self._backwards = (
            sliding_window_view(
                np.ascontiguousarray(self._characters[::direction]), padding
            )
            for direction in (1, -1)
        )

    def within(
        self, left_indices: np.ndarray, right_indices: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair of texts is within its `max_edits`. A pair's indices must differ.

        An edit changes at most three trigrams, so a trigram prefilter rejects most non-matches.
        """
        is_within = (
            np.abs(self.lengths[left_indices] - self.lengths[right_indices])
            <= max_edits
        )
        for batch in _batch_indices(is_within):
            trigram_diff = (
                self._trigrams[left_indices[batch]]
                - self._trigrams[right_indices[batch]]
            )
            trigram_distance = np.abs(trigram_diff).sum(axis=1) + np.abs(
                trigram_diff.sum(axis=1)
            )
            is_within[batch] = trigram_distance <= 6 * max_edits[batch]
        for batch in _batch_indices(is_within):
            is_within[batch] = self._decide(
                left_indices[batch], right_indices[batch], max_edits[batch]
            )
        return is_within

    def _decide(
        self, left_indices: np.ndarray, right_indices: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Check each pair's edit distance after stripping its common prefix and suffix.

        Truncating both substrings by the same amount never increases their distance. Large batches
        therefore get a vectorized check of the truncated substrings first, which resolves short
        and unrelated pairs.
        """
        starts = self._starts[[left_indices, right_indices]]
        sizes = self.lengths[[left_indices, right_indices]]
        prefix_lengths = _common_prefix_lengths(self._forwards, *starts)
        suffix_lengths = _common_prefix_lengths(
            self._backwards, *(len(self._characters) - starts - sizes)
        )
        starts += prefix_lengths
        sizes -= np.minimum(prefix_lengths + suffix_lengths, sizes.min(axis=0))

        is_within, is_unresolved = np.ones((2, len(left_indices)), bool)
        trim_lengths = np.clip(
            sizes.max(axis=0) - 3 * max_edits // 2, 0, sizes.min(axis=0)
        )
        num_words = len(left_indices) * ((sizes[0] - trim_lengths).max() // 64 + 1)
        is_batch_cheaper = (
            num_words + _STEP_OVERHEAD < len(left_indices) * _PAIR_OVERHEAD
        )
        if (
            is_batch_cheaper
            and num_words * self._alphabet_size <= _MATCH_WORDS_PER_BATCH
        ):
            is_within = (
                _myers_distances(self._characters, starts, sizes - trim_lengths)
                <= max_edits
            )
            is_unresolved = is_within & (trim_lengths > 0)
        for pair in np.flatnonzero(is_unresolved):
            threshold, spans = int(max_edits[pair]), zip(
                starts[:, pair], sizes[:, pair]
            )
            if not _is_within_greedy_bound(
                self._texts[left_indices[pair]],
                self._texts[right_indices[pair]],
                threshold,
            ):
                left, right = (
                    self._characters[start : start + size] for start, size in spans
                )
                is_within[pair] = _is_within_distance(left, right, threshold)
        return is_within

    @cached_property
    def _alphabet_size(self) -> int:
        return len(pd.unique(self._characters)) - len(self.lengths)


def _batch_indices(mask: np.ndarray) -> Iterator[np.ndarray]:
    indices = np.flatnonzero(mask)
    return (
        indices[i : i + _PAIRS_PER_BATCH]
        for i in range(0, len(indices), _PAIRS_PER_BATCH)
    )


def _common_prefix_lengths(
    windows: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of start offsets."""
    lengths = (windows[:, 0][left_starts] == windows[:, 0][right_starts]).astype(
        np.int64
    )
    active = lengths.nonzero()[0]
    strides = iter(_STRIDES)
    while len(active):
        lookahead = windows[:, : next(strides, _STRIDES[-1])]
        offsets = lengths[active]
        mismatches = (
            lookahead[left_starts[active] + offsets]
            != lookahead[right_starts[active] + offsets]
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(
            has_mismatch, mismatches.argmax(axis=1), lookahead.shape[1]
        )
        active = active[~has_mismatch]
    return lengths


def _is_within_greedy_bound(left: str, right: str, max_edits: int) -> bool:
    """Return whether greedily matching chunks and replacing the gaps costs at most `max_edits`.

    This cheap upper bound confirms most near-duplicates. A False result is inconclusive.
    """
    edits = left_pos = right_pos = 0
    for start in range(0, len(left) - _PIECE + 1, _PIECE):
        search_end = right_pos + 2 * (start - left_pos) + _PIECE + _DRIFT
        match_pos = right.find(left[start : start + _PIECE], right_pos, search_end)
        if match_pos >= 0:
            if start > left_pos or match_pos > right_pos:
                edits += _replacement_cost(
                    left[left_pos:start], right[right_pos:match_pos]
                )
            left_pos = start + _PIECE
            right_pos = match_pos + _PIECE
        elif (
            start - left_pos > min(max_edits - edits, _INITIAL_BAND_WIDTH) + 2 * _PIECE
        ):
            return False
    return edits + _replacement_cost(left[left_pos:], right[right_pos:]) <= max_edits


def _replacement_cost(left: str, right: str) -> int:
    """Count the edits needed to replace everything between the common prefix and suffix."""
    prefix_length = len(commonprefix([left, right]))
    suffix_length = len(
        commonprefix([left[prefix_length:][::-1], right[prefix_length:][::-1]])
    )
    return max(len(left), len(right)) - prefix_length - suffix_length


def _is_within_distance(left: np.ndarray, right: np.ndarray, max_edits: int) -> bool:
    """Check edit distance with widening DP bands, so even long near-duplicates are cheap."""
    shorter, longer = sorted((left, right), key=len)
    band_width = max(_INITIAL_BAND_WIDTH, len(longer) - len(shorter))
    while not _is_within_banded_distance(longer, shorter, min(band_width, max_edits)):
        if band_width >= max_edits:
            return False
        band_width *= 4
    return True


def _is_within_banded_distance(
    longer: np.ndarray, shorter: np.ndarray, max_edits: int
) -> bool:
    """Return whether the edit distance between `longer` and `shorter` is at most `max_edits`.

    Only diagonals reachable within the threshold are computed (Ukkonen, 1985). Columns are encoded
    as in `_myers_distances`, but in two arbitrary-precision integers. The distance never decreases
    along the final cell's diagonal, so the search exits early once it exceeds the threshold there.
    """
    length_diff = len(longer) - len(shorter)
    margin = (max_edits - length_diff) // 2
    top = bottom = top_distance = v_pos = v_neg = 0

    def sum_vertical_deltas(num_rows: int) -> int:
        row_mask = (1 << num_rows) - 1
        return (v_pos & row_mask).bit_count() - (v_neg & row_mask).bit_count()

    for start in range(0, len(shorter), _COLUMNS_PER_BATCH):
        end = min(start + _COLUMNS_PER_BATCH, len(shorter))
        shift = max(start - margin, 0) - top
        top_distance = top_distance + sum_vertical_deltas(shift)
        top = top + shift
        overlap_mask = (1 << bottom - top) - 1
        bottom = min(end + length_diff + margin, len(longer))
        band_mask = (1 << bottom - top) - 1
        v_pos, v_neg = (
            v_pos >> shift | band_mask ^ overlap_mask,
            v_neg >> shift & overlap_mask,
        )

        chars = shorter[start:end].tolist()
        alphabet = list(set(chars))
        is_equal = longer[top:bottom] == np.array(alphabet, longer.dtype)[:, None]
        packed = np.packbits(is_equal, axis=1, bitorder="little")
        match_masks = {
            char: int.from_bytes(row, "little") for char, row in zip(alphabet, packed)
        }
        for eq in map(match_masks.get, chars):
            diag_zero = (((eq & v_pos) + v_pos) ^ v_pos) | eq | v_neg
            h_pos = (v_neg | (diag_zero | v_pos) ^ band_mask) << 1 | 1
            v_pos, v_neg = (
                (v_pos & diag_zero) << 1 | (diag_zero | h_pos) ^ band_mask
            ) & band_mask, h_pos & diag_zero
        top_distance += end - start
        if top_distance + sum_vertical_deltas(end + length_diff - top) > max_edits:
            return False
    return True


def _myers_distances(
    characters: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute the edit distance of each substring pair using bit vectors (Myers, 1999).

    Each DP column is stored as bitmasks of positive and negative vertical deltas, 64 rows per word.
    Each word lags the one above it by a column, so all words of all pairs advance in a single step.
    """
    (heights, widths), pairs = sizes, np.arange(sizes.shape[1])
    codes, alphabet = pd.factorize(
        characters[concat_ranges(starts.ravel(), sizes.ravel())]
    )
    row_codes, column_codes = np.split(codes + 1, [heights.sum()])
    num_words = heights.max() // 64 + 1
    num_symbols = len(alphabet) + 1

    table_offsets = (
        np.arange(num_words * len(pairs)).reshape(num_words, -1) * num_symbols
    )
    rows = concat_ranges(np.zeros_like(pairs), heights)
    match_masks = np.zeros(table_offsets.size * num_symbols, np.uint64)
    mask_indices = (
        table_offsets[rows >> 6, offsets_to_segment_ids(sizes_to_offsets(heights))]
        + row_codes
    )
    np.add.at(match_masks, mask_indices, np.uint64(1) << (rows & 63).astype(np.uint64))
    columns = np.zeros((widths.max() + 2 * num_words, len(pairs)), np.int64)
    columns[
        concat_ranges(np.full_like(pairs, num_words), widths),
        offsets_to_segment_ids(sizes_to_offsets(widths)),
    ] = column_codes

    v_pos = np.full(table_offsets.shape, ~np.uint64(0))
    v_neg, carry_pos, carry_neg = (np.zeros_like(v_pos) for _ in range(3))
    carry_pos[0] = 1
    last_word, last_bit = np.divmod(np.maximum(heights - 1, 0), 64)
    last_word_indices = last_word * len(pairs) + pairs
    distances = heights.copy()
    for step in range(widths.max() + num_words - 1):
        eq = match_masks.take(table_offsets + columns[step + num_words : step : -1])
        x_v, eq = eq | v_neg, eq | carry_neg
        x_h = (((eq & v_pos) + v_pos) ^ v_pos) | eq
        h_pos, h_neg = v_neg | ~(x_h | v_pos), v_pos & x_h
        increment, decrement = (
            bits.take(last_word_indices).view(np.int64) >> last_bit & 1
            for bits in (h_pos, h_neg)
        )
        distances += (increment - decrement) * (step - last_word < widths)
        shifted_h_pos = h_pos << 1 | carry_pos
        v_pos, v_neg = (
            h_neg << 1 | carry_neg | ~(x_v | shifted_h_pos),
            shifted_h_pos & x_v,
        )
        carry_pos[1:], carry_neg[1:] = h_pos[:-1] >> 63, h_neg[:-1] >> 63
    return np.where(heights > 0, distances, widths)


def _trigram_counts(text: np.ndarray) -> np.ndarray:
    codes = text.astype(np.int64)
    bins = (codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:]) % _TRIGRAM_BINS
    return np.bincount(bins, minlength=_TRIGRAM_BINS)
