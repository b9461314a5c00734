"""Jaccard similarity join on word shingles, using a MinHash LSH forest.

Each tree encodes a document as a path of MinHash values, and two documents share the first `d`
values with probability `similarity ** d`. Sorting the paths flattens the tries, so that each node
is a contiguous range of paths with a common prefix. Documents under the same node are candidates,
which are verified by comparing their shingle sets exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    substring,
    xxhash64,
)

from kerbflow.llm.documents import or_empty
from kerbflow.llm.linking import BLOCK_BYTES, identity_columns, cluster_documents
from kerbflow.llm.words import (
    Words,
    sizes_to_offsets,
    distinct,
    offsets_to_segment_ids,
    iter_text_slices,
    utf8_bytes,
)
from kerbflow.operators.checkpoints import materialize, broadcast_if_small

_LABEL_BYTES = 2
_SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class LshForestConfig:
    """Similarity threshold and recall settings for the LSH forest."""

    threshold: float = 0.8
    shingle_words: int = 5
    # Minimum probability that a pair exactly at the threshold becomes a candidate.
    target_recall: float = 0.999
    trees: int = 32
    depth: int = 8
    # Nodes with at most this many leaves use shorter prefixes than the target recall requires,
    # down to `shortest`. This is cheap and helps pairs that have no indirect link.
    sparse_leaves: int = 4
    shortest: int = 5
    seed: int = 1

    def __post_init__(self):
        if not 0 < self.trees <= 256 or self.recall(1) < self.target_recall:
            raise ValueError(
                "A forest needs enough trees for its target recall, and at most 256."
            )

    @property
    def path_bytes(self) -> int:
        """Size of an encoded path: one byte for the tree index plus one label per level."""
        return 1 + self.depth * _LABEL_BYTES

    def recall(self, prefix_len: int) -> float:
        """Return the probability that a pair at the threshold shares such a prefix in any tree."""
        return 1 - (1 - self.threshold**prefix_len) ** self.trees

    def sign(self, texts: pa.Array) -> pa.Array:
        """Return each text's MinHash signature as concatenated paths, or null if it has no words."""
        shingles, offsets = Words.of(texts).shingles(self.shingle_words)
        has_words = np.diff(offsets) > 0
        hashes = shingles.astype(np.uint32) | 1
        starts = offsets[:-1][has_words]
        rng = np.random.default_rng(self.seed)
        multipliers = (
            rng.integers(1 << 32, size=self.trees * self.depth, dtype=np.uint32) | 1
        )
        minhashes = np.zeros((len(texts), len(multipliers)), np.uint32)
        for column, multiplier in enumerate(multipliers):
            minhashes[has_words, column] = np.minimum.reduceat(
                hashes * multiplier, starts
            )

        paths = np.empty((len(texts), self.trees, self.path_bytes), np.uint8)
        paths[:, :, 0] = np.arange(self.trees)
        labels = (minhashes >> 1).astype("<u2").view(np.uint8)
        paths[:, :, 1:] = labels.reshape(len(texts), self.trees, -1)
        return pa.array([row.tobytes() for row in paths], pa.binary(), mask=~has_words)

    def ascend(self, leaves: pa.RecordBatch) -> pa.RecordBatch:
        """Keep the sorted `leaves` that may share a node, and add that node's `prefix` length.

        Prefixes are shortened one level at a time until the target recall is met, and after that
        only for sparse nodes. The first and last nodes may continue in an adjacent batch, so they
        are treated as dense.
        """
        paths = utf8_bytes(leaves["path"])[0].reshape(-1, self.path_bytes)
        common_bytes = np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(
            axis=1
        )
        common_levels = (common_bytes - 1) // _LABEL_BYTES
        prefix_lens = np.zeros(len(paths), np.int32)
        is_candidate = np.zeros(len(paths), bool)
        for length in range(self.depth, 0, -1):
            is_required = (
                length == self.depth or self.recall(length + 1) < self.target_recall
            )
            if not is_required and length < self.shortest:
                break
            node_ids = sizes_to_offsets(common_levels < length)
            sizes = np.bincount(node_ids)
            sizes[[0, -1]] = self.sparse_leaves + 2
            should_ascend = is_required | (sizes[node_ids] <= self.sparse_leaves)
            prefix_lens[should_ascend] = length
            is_candidate |= should_ascend & (sizes[node_ids] > 1)
        return leaves.append_column("prefix", pa.array(prefix_lens)).filter(
            is_candidate
        )

    def verify(self, tile: pa.Table, candidate_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the candidate pairs whose Jaccard similarity meets the threshold."""
        similarity = jaccard_matrix(tile["text"].combine_chunks(), self.shingle_words)
        return candidate_mask & (similarity >= self.threshold)


def jaccard_matrix(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute pairwise shingle Jaccard similarity within a tile. The diagonal is not meaningful."""
    shingles, offsets = Words.of(texts).shingles(shingle_words)
    cells = distinct(
        pd.factorize(shingles)[0] * len(texts) + offsets_to_segment_ids(offsets)
    )
    columns, rows = np.divmod(cells, len(texts))
    sizes = np.bincount(rows, minlength=len(texts)).astype(np.int32)

    is_shared = np.bincount(columns) > 1
    shared_mask = is_shared[columns]
    rows = rows[shared_mask]
    columns = sizes_to_offsets(is_shared)[columns[shared_mask]]
    intersection = np.zeros((len(texts), len(texts)), np.int32)
    for start in range(0, is_shared.sum(), _SHINGLES_PER_BATCH):
        batch = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_BATCH]))
        incidence = np.zeros((len(texts), columns[batch][-1] - start + 1), np.float32)
        incidence[rows[batch], columns[batch] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int32)
    return intersection / np.maximum(sizes[:, None] + sizes - intersection, 1)


def cluster_by_jaccard(
    docs: DataFrame,
    forest: LshForestConfig = LshForestConfig(),
    count_links: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents, returning `doc_id`, `class_id`, `original_id` and optionally `n_links`.

    The output has one row per document. Two documents are linked if their texts are equal or the
    Jaccard similarity of their shingle sets is at least the threshold (inclusive). Case and
    punctuation are ignored, and a text shorter than a shingle forms a single shingle. `n_links` is
    the number of linked documents, `class_id` is the minimum id in the connected component, and
    `original_id` is the minimum id among exact duplicates.

    Null text is treated as empty, and texts without words link only to exact duplicates. Texts are
    never truncated. Rows with the same integer id are one document, rows with a null id are
    dropped, and other columns are ignored. Empty input gives empty output.
    """

    @arrow_udf("binary")
    def compute_paths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(forest.sign, iter_text_slices(batches))

    signed = materialize(
        docs.select(*identity_columns(), compute_paths(or_empty()).alias("paths"))
    )
    assign_nodes = partial(_assign_trie_nodes, forest)
    verify_half_distance = replace(forest, threshold=(1 + forest.threshold) / 2).verify
    return cluster_documents(
        docs,
        signed,
        assign_nodes,
        forest.verify,
        count_links,
        block_bytes,
        verify_half_distance,
    )


def drop_near_duplicates(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep the row with the minimum id in each cluster, unchanged, and all rows with a null id.

    If several rows have that id, one with the minimum text is kept. Only those rows are shuffled.
    """
    drop_ids = clusters.where("doc_id != class_id").select("doc_id")
    repeated_ids = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    tied_ids = broadcast_if_small(repeated_ids.join(drop_ids, "doc_id", "left_anti"))
    unique_docs = docs.join(
        broadcast_if_small(drop_ids.union(tied_ids)), "doc_id", "left_anti"
    )
    min_text_row = min_by(struct(*docs.columns), or_empty()).alias("row")
    deduplicated = (
        docs.join(tied_ids, "doc_id", "left_semi").groupBy("doc_id").agg(min_text_row)
    )
    return unique_docs.select(docs.columns).union(deduplicated.select("row.*"))


def _assign_trie_nodes(forest: LshForestConfig, signed: DataFrame) -> DataFrame:
    """Bucket documents by trie node. Range partitioning also splits skewed nodes."""
    signature_bytes = forest.trees * forest.path_bytes
    leaves = signed.where("paths IS NOT NULL").withColumn(
        "first", explode(sequence(lit(1), lit(signature_bytes), lit(forest.path_bytes)))
    )
    path = substring("paths", col("first"), lit(forest.path_bytes)).alias("path")
    leaves = leaves.select("doc_id", "n_bytes", path)
    sorted_leaves = leaves.repartitionByRange("path", "doc_id").sortWithinPartitions(
        "path"
    )
    candidates = sorted_leaves.mapInArrow(
        partial(map, forest.ascend), "doc_id long, n_bytes int, path binary, prefix int"
    )
    node = substring("path", lit(1), 1 + col("prefix") * _LABEL_BYTES)
    return materialize(
        candidates.select("doc_id", "n_bytes", xxhash64(node).alias("bucket"))
    )
