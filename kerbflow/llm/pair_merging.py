"""Byte-pair encoding (BPE) merges using a segment tree over each text piece's byte positions.

Each leaf stores the merge rank of the token at that position and the next live token, with the
position packed into the low bits. Internal nodes store minima, so the root is the leftmost pair
with the lowest rank. A merge updates three leaves, each in logarithmic time.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from kerbflow.llm.words import sizes_to_offsets, utf8_bytes

# Sentinel token for padding and for positions consumed by a merge. It never forms a pair.
_GAP = -1
_NO_RANK = 1 << 24
# Pieces shorter than this are merged in vectorized batches of `_POSITIONS_PER_BATCH` positions.
_MAX_WIDTH = 64
_POSITIONS_PER_BATCH = 1 << 16


class PairMerger:
    """Applies BPE merges for a vocabulary where token ids are ranks and every byte is a token."""

    def __init__(self, tokens: Sequence[bytes | None]):
        ranks = {token: rank for rank, token in enumerate(tokens) if token}
        self._byte_ids = np.array(
            [ranks[bytes([code])] for code in range(256)], np.int32
        )
        pairs = {
            ranks[token[:split]] * _NO_RANK + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pairs), dtype=np.int64)
        self._ranks = np.array([*pairs.values(), _NO_RANK], np.int32)

    def merge(self, pieces: pa.Array) -> pa.Array:
        """Return the list of token ids for each piece."""
        sizes = np.diff(utf8_bytes(pieces)[1])
        widths = 1 << np.frexp(sizes)[1].astype(np.int64)
        merged = [pa.array([], pa.list_(pa.int32()))]
        for width in np.unique(widths).tolist():
            same_width = pieces.filter(widths == width)
            if width > _MAX_WIDTH:
                token_ids = [
                    self._merge_alone(piece, width) for piece in same_width.to_pylist()
                ]
                merged.append(pa.array(token_ids, pa.list_(pa.int32())))
                continue
            batch_size = _POSITIONS_PER_BATCH // width
            for start in range(0, len(same_width), batch_size):
                merged.append(
                    self._merge_together(same_width[start : start + batch_size], width)
                )
        return pa.concat_arrays(merged).take(
            np.argsort(np.argsort(widths, kind="stable"))
        )

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[
            self._pairs.get_indexer(left.astype(np.int64) * _NO_RANK + right)
        ]

    def _trees(self, tokens: np.ndarray, width: int) -> np.ndarray:
        """Build concatenated segment trees in heap layout, `2 * width` nodes per `width` tokens."""
        ranks = self._pair_ranks(tokens, np.append(tokens[1:], _GAP)).reshape(-1, width)
        levels = [ranks.astype(np.int64) * width + np.arange(width)]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, 0::2], levels[0][:, 1::2]))
        return np.hstack([levels[0], *levels]).ravel()

    def _merge_together(self, pieces: pa.Array, width: int) -> pa.Array:
        """Encode a batch of short pieces, applying one merge per unfinished piece at each step."""
        data, offsets = utf8_bytes(pieces)
        tokens = np.full(len(pieces) * width, _GAP, np.int32)
        tokens[(np.arange(width) < np.diff(offsets)[:, None]).ravel()] = self._byte_ids[
            data
        ]
        # Each piece is a circular doubly linked list whose last position is a `_GAP` sentinel.
        grid = np.arange(len(tokens)).reshape(-1, width)
        next_pos = np.roll(grid, -1, axis=1).ravel()
        prev_pos = np.roll(grid, 1, axis=1).ravel()
        tree = self._trees(tokens, width)

        starts = grid[:, 0]
        while len(starts := starts[tree[2 * starts + 1] < _NO_RANK * width]):
            tree_offsets = 2 * starts
            rank, position = np.divmod(tree[tree_offsets + 1], width)
            left = starts + position
            before, right = prev_pos[left], next_pos[left]
            after = next_pos[right]
            tokens[left], tokens[right] = rank, _GAP
            next_pos[left], prev_pos[after] = after, left
            for changed, pair_rank in (
                (right, _NO_RANK),
                (left, self._pair_ranks(rank, tokens[after])),
                (before, self._pair_ranks(tokens[before], rank)),
            ):
                node = changed - starts + width
                min_key = np.int64(width) * pair_rank + node - width
                tree[tree_offsets + node] = min_key
                for _ in range(width.bit_length() - 1):
                    min_key = np.minimum(min_key, tree[tree_offsets + (node ^ 1)])
                    node >>= 1
                    tree[tree_offsets + node] = min_key

        is_live = tokens != _GAP
        token_offsets = sizes_to_offsets(is_live.reshape(-1, width).sum(axis=1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(token_offsets, tokens[is_live])

    def _merge_alone(self, piece: bytes, width: int) -> np.ndarray:
        """Encode one long piece in a scalar loop to avoid NumPy overhead on its many merges."""
        ids = np.full(width, _GAP, np.int32)
        ids[: len(piece)] = self._byte_ids[np.frombuffer(piece, np.uint8)]
        tokens = memoryview(ids)
        tree = memoryview(self._trees(ids, width))
        next_pos, prev_pos = (
            memoryview(np.roll(np.arange(width), shift)) for shift in (-1, 1)
        )

        while tree[1] < _NO_RANK * width:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            after = next_pos[right]
            tokens[left], tokens[right] = rank, _GAP
            next_pos[left], prev_pos[after] = after, left
            for changed in (right, left, prev_pos[left]):
                pair = tokens[changed] * _NO_RANK + tokens[next_pos[changed]]
                pair_index = self._pairs.get_loc(pair) if pair in self._pairs else -1
                node = changed + width
                min_key = self._ranks.item(pair_index) * width + changed
                while node and tree[node] != min_key:
                    tree[node] = min_key
                    min_key = min(min_key, tree[node ^ 1])
                    node >>= 1
        return ids[ids != _GAP]
