"""Byte-level BPE encoding and decoding as column functions. No shuffle is required."""

import base64
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from kerbflow.llm.documents import or_empty
from kerbflow.llm.pair_merging import PairMerger
from kerbflow.llm.words import iter_text_slices

RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization: contractions, letters, numbers, symbols and whitespace are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The vocabulary is broadcast to every executor, so its file size is capped.
MAX_RANK_FILE_BYTES = 32 << 20

# Each distinct piece is merged once per slice, so larger slices trade memory for speed.
_SLICE_BYTES = 8 << 20


class Tokenizer:
    """A BPE tokenizer backed by a broadcast vocabulary.

    `rank_file` has one line per token: its base64-encoded bytes and its rank, which is also its id.
    It defaults to `RANK_FILE` in the directory set by the TOKENIZER_DIR environment variable.

    Each value is processed independently and without truncation, so row ids, duplicate rows and
    other columns have no effect. Null is treated as an empty string, which has no tokens. Among
    pairs of equal rank, the leftmost merges first. There are no special tokens. Empty input
    produces empty output.
    """

    def __init__(
        self,
        spark: SparkSession,
        rank_file: str | None = None,
        pattern: str = SPLIT_PATTERN,
    ):
        tokens = read_ranks(
            rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
        )
        self._codec = spark.sparkContext.broadcast(
            cloudpickle.dumps(Codec(tokens, pattern))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode `text` as token ids."""
        codec_broadcast = self._codec

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(
                cloudpickle.loads(codec_broadcast.value).encode,
                iter_text_slices(batches, _SLICE_BYTES),
            )

        return encode(or_empty(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode `ids` to bytes. Return null if the list is null or any id is null or unknown."""
        codec_broadcast = self._codec

        @arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(cloudpickle.loads(codec_broadcast.value).decode, batches)

        return decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode `text` in one pass, returning its `ids` and the `decoded` bytes."""
        codec_broadcast = self._codec

        @arrow_udf("struct<ids: array<int>, decoded: binary>")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = cloudpickle.loads(codec_broadcast.value)
            for ids in map(codec.encode, iter_text_slices(batches, _SLICE_BYTES)):
                yield pa.StructArray.from_arrays(
                    [ids, codec.decode(ids)], ["ids", "decoded"]
                )

        return round_trip(or_empty(text))


def read_ranks(rank_file: str) -> list[bytes | None]:
    """Read a rank file into a list of tokens indexed by id, with None for unused ids."""
    path = Path(rank_file)
    if path.stat().st_size > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{rank_file} is larger than {MAX_RANK_FILE_BYTES} bytes")
    lines = (
        line.rpartition(b" ") for line in path.read_bytes().splitlines() if line.strip()
    )
    tokens = {int(rank): base64.b64decode(token) for token, _, rank in lines}
    return [tokens.get(rank) for rank in range(max(tokens) + 1)]


class Codec:
    """Encodes and decodes one Arrow batch at a time."""

    def __init__(self, tokens: Sequence[bytes | None], pattern: str = SPLIT_PATTERN):
        self._tokens = pa.array(tokens, pa.binary())
        self._merger = PairMerger(tokens)
        self._pattern = regex.compile(pattern)

    def encode(self, texts: pa.Array) -> pa.Array:
        piece_to_id = defaultdict(count().__next__)
        piece_ids, offsets = array("i"), [0]
        for text in texts:
            piece_ids.extend(
                map(piece_to_id.__getitem__, self._pattern.findall(text.as_py()))
            )
            offsets.append(len(piece_ids))
        pieces = pa.array(list(piece_to_id), pa.string()).cast(pa.binary())
        encoded = self._encode_pieces(pieces).take(np.asarray(piece_ids))
        return pa.ListArray.from_arrays(encoded.offsets.take(offsets), encoded.values)

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.values
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        token_bytes = self._tokens.take(pc.if_else(in_vocab, flat_ids, None))
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, token_bytes), b""
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces. One already in the vocabulary maps to its id, even if no merge yields it."""
        token_ids = pc.index_in(pieces, self._tokens)
        singletons = pa.ListArray.from_arrays(
            np.arange(len(pieces) + 1, dtype=np.int32), token_ids
        )
        merged = self._merger.merge(pc.if_else(token_ids.is_valid(), b"", pieces))
        return pc.if_else(token_ids.is_valid(), singletons, merged)
