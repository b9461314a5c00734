"""FM-index built by each task over its shard of words. All queries are vectorized."""

import numpy as np

from kerbflow.llm.words import sizes_to_offsets, concat_ranges


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start position of every suffix in sorted order. The last symbol must be the only 0.

    Uses prefix doubling, and each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    order = np.arange(size)
    rank = symbols.astype(np.int64)
    tied = np.arange(size)
    prefix_len = 1
    base = max(size, int(symbols.max()) + 1)
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * base + rank.take(suffixes + prefix_len, mode="clip")
        key_order = np.argsort(keys)
        keys = keys[key_order]
        suffixes = suffixes[key_order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied.compress(~(is_boundary[:-1] & is_boundary[1:]))
        prefix_len *= 2
    return order


class RankBitVector:
    """Bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, indices: np.ndarray) -> np.ndarray:
        return (self._words[indices >> 6] >> (indices & 63).astype(np.uint64)) & 1 == 1

    def rank(self, indices: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (indices & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[indices >> 6] + np.bitwise_count(
            self._words[indices >> 6] & mask
        )


class WaveletTree:
    """A sequence stored as one bit vector per symbol bit.

    Uses the wavelet matrix layout: each level stores all left children before all right children,
    so no node pointers are needed even for a large alphabet.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in reversed(range(int(symbols.max()).bit_length())):
            goes_right = symbols & (1 << bit) != 0
            self._levels.append((bit, RankBitVector(goes_right)))
            symbols = np.concatenate(
                [symbols.compress(~goes_right), symbols.compress(goes_right)]
            )

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the symbols at `indices`."""
        symbols = np.zeros_like(indices)
        for _, level in self._levels:
            goes_right = level.at(indices)
            symbols = symbols << 1 | goes_right
            indices = self._descend(level, indices, goes_right)
        return symbols

    def rank(self, symbols: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Count the occurrences of `symbols[j]` before `indices[i, j]`."""
        indices = np.vstack([np.zeros_like(symbols), indices])
        for bit, level in self._levels:
            indices = self._descend(level, indices, symbols & (1 << bit) != 0)
        return indices[1:] - indices[0]

    @staticmethod
    def _descend(
        level: RankBitVector, indices: np.ndarray, goes_right: np.ndarray
    ) -> np.ndarray:
        ones = level.rank(indices)
        return np.where(goes_right, level.zeros + ones, indices - ones)


class FmIndex:
    """Phrase index over positive symbols. The suffix array is sampled every `step` text positions."""

    def __init__(self, symbols: np.ndarray, step: int = 8):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % step == 0
        self._rows = len(text)
        self._first_row = sizes_to_offsets(np.bincount(text))
        self._preceding = WaveletTree(text[suffixes - 1])
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open suffix array range of each phrase `symbols[start:start + length]`.
        The range is empty if the phrase does not occur. All its symbols must be in the alphabet.
        """
        rows = np.tile([[0], [self._rows]], len(starts))
        active = np.arange(len(starts))
        for n_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > n_matched) & (rows[0, active] < rows[1, active])
            ]
            prev_symbols = symbols[starts[active] + lengths[active] - n_matched - 1]
            rows[:, active] = self._step_back(prev_symbols, rows[:, active])
        return rows

    def locate(self, start_rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Resolve row ranges to text positions by LF-mapping each row back to a sampled suffix."""
        rows = concat_ranges(start_rows, counts)
        positions = np.zeros_like(rows)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled = self._is_sampled.at(rows)
            positions[pending[is_sampled]] += self._samples[
                self._is_sampled.rank(rows[is_sampled])
            ]
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            rows = self._step_back(self._preceding.at(rows), rows)[0]
            positions[pending] += 1
        return positions

    def _step_back(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self._first_row[symbols] + self._preceding.rank(symbols, rows)
