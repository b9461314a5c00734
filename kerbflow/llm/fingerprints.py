"""Document fingerprints that embed edit distance into Hamming distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk that emits one
character per step, then advances or stays based on a random bit determined by the step and the
character. All texts share these bits, so two walks misaligned by an edit soon resynchronize. A
fingerprint samples a few bits from the output of several walks, at steps spread over the text.

Many edits misalign two walks permanently, so long near-duplicates would never match on a full band
of samples. The walks used for LSH banding therefore restart at content-defined anchors.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    bit_count,
    col,
    explode,
    greatest,
    lit,
    lower,
    lpad,
    shiftright,
    size,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, BinaryType

from kerbflow.llm.documents import or_empty
from kerbflow.llm.edit_distance import EditDistanceComparer, code_points
from kerbflow.llm.linking import (
    BLOCK_BYTES,
    component_roots,
    identity_columns,
    cluster_documents,
)
from kerbflow.llm.words import sizes_to_offsets, mix64, iter_text_slices
from kerbflow.operators.checkpoints import materialize
from kerbflow.schemas import LONG, columns

# Number of 4-bit samples per fingerprint band. Each band is packed into one long.
BAND_SAMPLES = 12

_FINGERPRINT_SCHEMA = columns(
    n_chars=LONG,
    edited_digest=BinaryType(),
    fingerprint=ArrayType(LONG),
    edited_fingerprint=ArrayType(LONG),
)
_END_SYMBOL = 0
# Batch sizes chosen to keep the walk positions in the CPU cache.
_TEXTS_AT_ONCE, _STEPS_AT_ONCE = 512, 128
# Up to this many walks, a scalar loop is faster than the vectorized path.
_WALK_COUNT_THRESHOLD = 24
# Anchor selection makes many passes over a slice; this size keeps it in the CPU cache.
_ANCHORED_BYTES = 1 << 17
# An anchor is a 4-gram read as one integer. Each text is split into `_CELLS` cells, and each anchor
# is selected from a window of `_RUN_CELLS` consecutive cells.
_ANCHOR_CHARS = 4
_CELLS, _RUN_CELLS = 32, 4


@dataclass(frozen=True)
class EditEmbedding:
    """CGK embedding. Fingerprints are comparable only if built with identical parameters."""

    walks: int = 8
    bands_per_walk: int = 2
    seed: int = 1

    def bands(self, texts: pa.Array) -> pa.Array:
        """Return each text's fingerprint as a list of bands, ordered by walk."""
        return self.bands_by_version(texts)[0]

    def bands_by_version(self, texts: pa.Array, *revisions: pa.Array) -> list[pa.Array]:
        """Return the `bands` of the texts and of each set of revisions. Null is treated as empty.

        Walks over the common prefix of a text and its revision are computed only once.
        """
        versions = (texts, *revisions)
        n_bands = self.walks * self.bands_per_walk
        longest_first = np.argsort(-_lengths(texts), kind="stable")
        bands = np.zeros((len(versions), len(texts), n_bands), np.int64)
        for start in range(0, len(texts), _TEXTS_AT_ONCE):
            rows = longest_first[start : start + _TEXTS_AT_ONCE]
            batch = pa.chunked_array(
                [version.slice(i, 1) for version in versions for i in rows]
            )
            leaders = np.arange(len(batch)) % len(rows)
            bands[:, rows] = self._sample(batch, leaders).reshape(
                len(versions), -1, n_bands
            )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * n_bands
        return [pa.ListArray.from_arrays(offsets, version.ravel()) for version in bands]

    def _sample(self, texts: pa.ChunkedArray, leaders: np.ndarray) -> np.ndarray:
        """Compute bands for a batch in which text `i` may share a prefix with text `leaders[i]`."""
        symbols, offsets = _symbols(texts)
        lengths = np.diff(offsets) - 1
        # A walk averages two steps per character. Past the end of the text it emits the end marker.
        n_steps = 2 * lengths + 2 * np.sqrt(2 * lengths).astype(np.int64) + 1
        steps = self._sampled_steps(n_steps)
        samples = self._walk(
            _Walkers(symbols, offsets, leaders, self.walks), n_steps, steps
        )

        keys = (steps.T.astype(np.int64) << 8 | samples.T) * len(steps) + np.arange(
            len(steps)
        )
        bits = (mix64(mix64(keys.astype(np.uint64))) >> np.uint64(60)).astype(np.int64)
        return (
            bits.reshape(len(texts), -1, BAND_SAMPLES) << 4 * np.arange(BAND_SAMPLES)
        ).sum(2)

    def _sampled_steps(self, n_steps: np.ndarray) -> np.ndarray:
        """Draw a uniformly random walk step for each sample and text.

        As in reservoir sampling, step `s` replaces the current choice with probability
        `1 / (s + 1)`. This maximizes the chance that walks of different lengths pick the same step.
        """
        n_samples = self.walks * self.bands_per_walk * BAND_SAMPLES
        draws = 1 - np.random.default_rng([self.seed, 0]).random((64, n_samples))
        choices = np.zeros_like(draws)
        for i in range(1, len(choices)):
            choices[i] = np.floor((choices[i - 1] + 1) / draws[i])
        return np.array(
            [
                steps[np.searchsorted(steps, n_steps) - 1].astype(np.uint32)
                for steps in choices.T
            ]
        )

    def _walk(
        self, walkers: "_Walkers", n_steps: np.ndarray, steps: np.ndarray
    ) -> np.ndarray:
        """Run the walks of all texts together and return the symbols at the sampled `steps`."""
        samples = np.empty(steps.size, np.uint8)
        chunk_ids = steps.ravel() // _STEPS_AT_ONCE
        chunk_order = np.argsort(chunk_ids)
        rng = np.random.default_rng([self.seed, 1])
        for chunk, (start, end) in enumerate(
            pairwise(sizes_to_offsets(np.bincount(chunk_ids)))
        ):
            masks = rng.integers(
                256, size=(_STEPS_AT_ONCE, self.walks, 1), dtype=np.uint8
            )
            emitted, lanes = walkers.advance(masks, n_steps > chunk * _STEPS_AT_ONCE)
            idx = chunk_order[start:end]
            sample_idx, text_idx = np.divmod(idx, len(n_steps))
            walk_idx = sample_idx // (self.bands_per_walk * BAND_SAMPLES)
            samples[idx] = emitted[
                steps.ravel()[idx] % _STEPS_AT_ONCE, walk_idx, lanes[text_idx]
            ]
        return samples.reshape(steps.shape)


class _Walkers:
    """Walk positions for a batch. Each text reuses its leader's walks over their common prefix."""

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        leaders: np.ndarray,
        n_walks: int,
    ):
        self._symbols = symbols
        self._firsts = offsets[:-1]
        self._leaders = leaders.copy()
        self._places = np.tile(self._firsts, (n_walks, 1))
        self._follows = leaders != np.arange(len(leaders))
        self._shared = np.zeros(len(leaders), np.int64)
        for i in np.flatnonzero(self._follows):
            follower, leader = (
                symbols[offsets[j] : offsets[j + 1]] for j in (i, leaders[i])
            )
            differs = follower[: len(leader)] != leader[: len(follower)]
            self._shared[i] = differs.argmax() if differs.any() else len(differs)

    def advance(
        self, masks: np.ndarray, is_active: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Take one step per mask. Return symbols by (step, walk, lane) and each text's lane."""
        followers = np.flatnonzero(self._follows)
        leaders = self._leaders[followers]
        consumed = self._places[:, leaders] - self._firsts[leaders]
        detach = (
            consumed.max(axis=0) + len(masks) > self._shared[followers]
        ) | ~is_active[leaders]
        followers = followers[detach]
        self._places[:, followers] = self._firsts[followers] + consumed[:, detach]
        self._leaders[followers], self._follows[followers] = followers, False

        active = np.flatnonzero(is_active & ~self._follows)
        positions = self._places.take(active, axis=1)
        emitted = np.empty((len(masks), *positions.shape), np.uint8)
        _advance_walks(self._symbols, masks, positions, emitted)
        self._places[:, active] = positions
        return emitted, np.searchsorted(active, self._leaders)


@dataclass(frozen=True)
class AnchoredWalks:
    """LSH bands whose collision probability depends on the edit rate rather than the edit count.

    Each band hashes the approximate text length and random bits from every step of two short walks,
    about half a text apart. Each walk starts at the minimum hash in one eighth of the text, so
    near-duplicates start at the same character even when edits have shifted it. Texts that only
    share a line or a passage rarely match at both anchors.
    """

    n_bands: int = 64
    # Short texts have few unedited spans, so the walk length grows by this many steps per
    # doubling of the text length, up to `max_steps`.
    steps_per_doubling: float = 3.5
    max_steps: int = 24
    seed: int = 1

    def bands(self, texts: pa.Array) -> pa.Array:
        """Compute each text's bands, independently of the other texts in the batch."""
        symbols, text_offsets = _symbols(texts, marks=_ANCHOR_CHARS - 1)
        band_ids = np.arange(self.n_bands)[:, None]
        length_bucket = np.floor(
            2 * np.log2(np.diff(text_offsets)) + band_ids * 0.618 % 1
        )
        n_steps = self.steps_per_doubling * np.maximum(length_bucket / 2 - 2, 2)

        shape = (self.max_steps, 2 * self.n_bands)
        rng = np.random.default_rng([self.seed, 2])
        step_masks, sample_masks = rng.integers(
            1, 256, size=(2, *shape, 1), dtype=np.uint8
        )
        emitted = np.empty((*shape, len(texts)), np.uint8)
        _advance_walks(
            symbols, step_masks, self._anchors(symbols, text_offsets), emitted
        )
        bands = mix64((length_bucket * self.n_bands + band_ids).astype(np.uint64))
        for step, (left, right) in enumerate(
            (emitted & sample_masks).reshape(-1, 2, *n_steps.shape)
        ):
            bands = mix64(
                bands ^ (left.astype(np.uint64) << 8 | right) * (step < n_steps)
            )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * self.n_bands
        return pa.ListArray.from_arrays(offsets, bands.view(np.int64).T.ravel())

    def _anchors(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return start positions per text: every band's first walk, then every band's second."""
        ngrams = np.ndarray(
            len(symbols), "<u4", np.pad(symbols, (0, _ANCHOR_CHARS)), strides=1
        )
        keys = mix64(
            (ngrams * (symbols != _END_SYMBOL)).astype(np.uint64)
        ) << np.uint64(32)
        keys |= np.arange(len(symbols), dtype=np.uint64)

        cells = (
            offsets[:-1, None] + np.diff(offsets)[:, None] * np.arange(_CELLS) // _CELLS
        ).ravel()
        rng = np.random.default_rng([self.seed, 3])
        bands_per_salt = _CELLS // _RUN_CELLS // 2
        salts = rng.integers(
            1 << 32, size=-(-self.n_bands // bands_per_salt), dtype=np.uint64
        )
        min_keys = np.array(
            [np.minimum.reduceat(keys ^ salt, cells) for salt in salts << 32]
        )
        min_keys = min_keys.reshape(len(salts), -1, _CELLS)

        salt_idx, window_idx = np.divmod(np.arange(self.n_bands), bands_per_salt)
        left = window_idx * _RUN_CELLS + salt_idx % _RUN_CELLS
        right = left + _CELLS // 2 + (salt_idx % 3 - 1) * _RUN_CELLS
        window_cells = (
            np.append(left, right)[:, None] + np.arange(_RUN_CELLS)
        ) % _CELLS
        anchor_keys = min_keys[np.tile(salt_idx, 2)[:, None], :, window_cells].min(
            axis=1
        )
        return anchor_keys.astype(np.uint32).astype(np.int64)


def _advance_walks(
    symbols: np.ndarray, masks: np.ndarray, positions: np.ndarray, emitted: np.ndarray
) -> None:
    """Advance `positions` in place by one step per mask, writing the symbols read to `emitted`.

    A walk moves when the masked symbol has odd parity. That bit is independent for any two distinct
    symbols and always 0 for the end marker, so walks stop there.
    """
    if positions.size > _WALK_COUNT_THRESHOLD:
        (bits, ones), moves = np.ones((2, *positions.shape), np.uint8), np.empty_like(
            positions
        )
        for current, mask in zip(emitted, masks.repeat(positions.shape[1], axis=2)):
            symbols.take(positions, out=current, mode="wrap")
            np.bitwise_count(np.bitwise_and(current, mask, bits), bits)
            moves[:] = np.bitwise_and(bits, ones, bits)
            positions += moves
        return

    def step(position: int, mask: int, buffer: memoryview = symbols.data) -> int:
        return position + ((buffer[position] & mask).bit_count() & 1)

    for walk_idx, text_idx in np.ndindex(positions.shape):
        start = int(positions[walk_idx, text_idx])
        visited = list(accumulate(masks[:, walk_idx, 0].tolist(), step, initial=start))
        positions[walk_idx, text_idx] = visited.pop()
        emitted[:, walk_idx, text_idx] = symbols[visited]


def _lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.utf8_length(texts).fill_null(0).to_numpy().astype(np.int64)


def _symbols(
    texts: pa.Array | pa.ChunkedArray, marks: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return characters mapped to non-zero bytes, plus `marks` end markers per text, and offsets."""
    offsets = sizes_to_offsets(_lengths(texts) + marks)
    symbols = np.full(offsets[-1], _END_SYMBOL, np.uint8)
    for text, (start, end) in zip(texts, pairwise(offsets.tolist())):
        codes = code_points(text.as_py() or "")
        # Avoid `%`: integer division is vectorized but modulo is not.
        symbols[start : end - marks] = codes - codes // 255 * 255 + 1
    return symbols, offsets


def fingerprint(
    text: Column | str, embedding: EditEmbedding = EditEmbedding()
) -> Column:
    """Fingerprint a full text of any length, returning an array of bands.

    The result is deterministic, so equal texts get equal fingerprints. Null is treated as empty.
    """

    @arrow_udf("array<long>")
    def embed(texts: pa.Array) -> pa.Array:
        return embedding.bands(texts)

    return embed(text)


def as_hex(bands: Column | str) -> Column:
    """Format a fingerprint as a hex string with one digit per sample."""
    digits = transform(bands, lambda band: lpad(F.hex(band), BAND_SAMPLES, "0"))
    return lower(array_join(digits, ""))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of steps, from 0 to 1, at which two fingerprints' walks match."""

    def count_mismatches(a: Column, b: Column) -> Column:
        bits = a.bitwiseXOR(b)
        pairs = bits.bitwiseOR(shiftright(bits, 1))
        samples = pairs.bitwiseOR(shiftright(pairs, 2))
        return bit_count(samples.bitwiseAND(int("1" * BAND_SAMPLES, 16)))

    distance = aggregate(
        zip_with(left, right, count_mismatches), lit(0), lambda a, b: a + b
    )
    # Correct for the 1 in 16 samples that match by chance between unrelated walks.
    return greatest(lit(0.0), 1 - distance / (size(left) * BAND_SAMPLES * 15 / 16))


def fingerprint_revisions(
    docs: DataFrame, embedding: EditEmbedding = EditEmbedding()
) -> DataFrame:
    """Fingerprint each row's `versions` struct, which holds `text` and its revision `edited`.

    Returns `doc_id`, `n_chars`, `fingerprint`, `edited_fingerprint` and the SHA-256
    `edited_digest`, which is null for a null revision. No rows are dropped.
    """

    @arrow_udf(_FINGERPRINT_SCHEMA)
    def embed(versions: pa.Array) -> pa.Array:
        texts, revisions = versions.flatten()
        bands = embedding.bands_by_version(texts, revisions)
        buffers = (revision.as_buffer() for revision in revisions)
        digests = [
            None if buf is None else hashlib.sha256(buf).digest() for buf in buffers
        ]
        fields = [pa.array(_lengths(texts)), pa.array(digests, pa.binary()), *bands]
        return pa.StructArray.from_arrays(fields, _FINGERPRINT_SCHEMA.names)

    return docs.select("doc_id", embed("versions").alias("prints")).select(
        "doc_id", "prints.*"
    )


def compare_revisions(fingerprints: DataFrame, successors: DataFrame) -> DataFrame:
    """Hex-encode the output of `fingerprint_revisions` and add two similarity scores.

    `near_edited` compares a document with its revision. `near_next` compares it with its `next_id`
    in `successors`, and is null if there is no such document. If several rows have that id, the
    minimum fingerprint is used.
    """
    by_id = fingerprints.groupBy(col("doc_id").alias("next_id"))
    next_fingerprints = successors.join(
        by_id.agg(F.min("fingerprint").alias("next")), "next_id"
    )
    return fingerprints.join(next_fingerprints, "doc_id", "left").select(
        "doc_id",
        "n_chars",
        lower(F.hex("edited_digest")).alias("edited_sha256"),
        as_hex("fingerprint").alias("fingerprint"),
        as_hex("edited_fingerprint").alias("edited_fingerprint"),
        fingerprint_similarity("fingerprint", "edited_fingerprint").alias(
            "near_edited"
        ),
        when(
            col("next").isNotNull(), fingerprint_similarity("fingerprint", "next")
        ).alias("near_next"),
    )


def cluster_by_edit_distance(
    docs: DataFrame,
    max_edit_share: float = 0.1,
    block_bytes: int = BLOCK_BYTES,
    walks: AnchoredWalks = AnchoredWalks(),
) -> DataFrame:
    """Cluster by edit distance, returning `doc_id`, `class_id` and `original_id` per document.

    Documents that share a band from `walks` are candidates, and are linked if their exact edit
    distance is at most `max_edit_share` of the longer text (inclusive). There are no false
    positives. At any length, the default walks give at least 90% recall on pairs with 10% of their
    characters edited at random, and nearly 100% with fewer or clustered edits. A pair can be missed
    if evenly spaced edits disrupt every walk.

    Null text is treated as empty. Rows with the same integer id are one document, rows with a null
    id are dropped, and other columns are ignored. Empty input gives empty output.
    """

    @arrow_udf("array<long>")
    def compute_bands(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(walks.bands, iter_text_slices(batches, _ANCHORED_BYTES))

    banded = materialize(
        docs.select(*identity_columns(), compute_bands(or_empty()).alias("bands"))
    )
    verify = partial(_spanning_edges, max_edit_share)
    return cluster_documents(
        docs, banded, _candidate_buckets, verify, False, block_bytes
    )


def _candidate_buckets(banded: DataFrame) -> DataFrame:
    """Return the members of shared LSH buckets. Range partitioning also splits skewed buckets."""
    bands = banded.select("doc_id", explode("bands").alias("bucket"))
    sorted_bands = bands.repartitionByRange("bucket", "doc_id").sortWithinPartitions(
        "bucket"
    )
    shared = sorted_bands.mapInArrow(
        partial(map, _drop_singleton_buckets), bands.schema
    ).distinct()
    return materialize(shared.join(banded.select("doc_id", "n_bytes"), "doc_id"))


def _drop_singleton_buckets(bands: pa.RecordBatch) -> pa.RecordBatch:
    """Drop singleton buckets from sorted `bands` and rekey the rest by a hash of their members.

    Near-duplicates collide in many bands, and rekeying collapses those buckets into one. The first
    and last buckets may continue in an adjacent batch, so they are kept with their original keys.
    """
    if not len(bands):
        return bands
    ids = bands["doc_id"].to_numpy()
    keys = bands["bucket"].to_numpy()
    bucket = sizes_to_offsets(keys[1:] != keys[:-1])
    sizes = np.bincount(bucket)
    member_hashes = np.add.reduceat(
        mix64(mix64(~ids.view(np.uint64))), sizes_to_offsets(sizes)[:-1]
    )
    is_boundary = (bucket == 0) | (bucket == bucket[-1])
    new_keys = np.where(is_boundary, keys, member_hashes.view(np.int64)[bucket])
    return pa.record_batch({"doc_id": ids, "bucket": new_keys}).filter(
        is_boundary | (sizes[bucket] > 1)
    )


def _spanning_edges(
    max_edit_share: float, tile: pa.Table, wanted: np.ndarray
) -> np.ndarray:
    """Return verified edges that span each connected component, skipping already connected pairs.

    Each pass doubles the number of candidates a document checks in other components. Candidates in
    the most buckets go first, since they are central to their cluster and therefore the closest.
    """
    order = np.argsort(-pc.list_value_length(tile["buckets"]).to_numpy(), kind="stable")
    comparer = EditDistanceComparer(tile["text"].to_pylist())
    pending = wanted & _shared_bucket_matrix(tile)
    edges = np.zeros_like(wanted)
    max_candidates = 1
    while pending.any():
        selected = pending.copy()
        selected[:, order] &= (
            pending[:, order].cumsum(axis=1, dtype=np.int32) <= max_candidates
        )
        selected = selected | selected.T
        left, right = np.triu(selected).nonzero()
        max_lengths = np.maximum(comparer.lengths[left], comparer.lengths[right])
        max_edits = (max_edit_share * max_lengths + 1e-9).astype(np.int64)
        edges[left, right] = edges[right, left] = comparer.within(
            left, right, max_edits
        )
        roots = component_roots(edges)
        pending &= ~selected & (roots[:, None] != roots)
        max_candidates *= 2
    return edges


def _shared_bucket_matrix(tile: pa.Table) -> np.ndarray:
    buckets = tile["buckets"].combine_chunks()
    codes, unique_buckets = pd.factorize(buckets.flatten().to_numpy())
    doc_idx = buckets.value_parent_indices().to_numpy()
    members = np.zeros((len(unique_buckets), len(tile) // 8 + 1), np.uint8)
    np.bitwise_or.at(
        members, (codes, doc_idx >> 3), (128 >> (doc_idx & 7)).astype(np.uint8)
    )
    collisions = np.bitwise_or.reduceat(
        members[codes], sizes_to_offsets(np.bincount(doc_idx))[:-1]
    )
    return np.unpackbits(collisions, axis=1, count=len(tile)).view(bool)
