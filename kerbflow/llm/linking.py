"""Cluster documents from candidate buckets without materializing candidate pairs.

Exact duplicates are first collapsed into their original. Originals that share buckets are packed
into size-bounded blocks. Each task compares one tile: either a single block, or the members of two
blocks that share a bucket. Every candidate pair falls in at most one tile, no matter how many
buckets contain it, and a tile returns one row per document.

An oversized group spans several blocks. Each block is first compared only with the group's anchor
(its minimum id). Documents resolved by this pass need no pairwise comparison, so they cost linear
time. If only clusters are needed, every document connected to the anchor is resolved. If links are
counted, only those within half the distance threshold of the anchor are: by the triangle
inequality, any two of them are linked. The rest of the group needs one tile per pair of blocks.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from kerbflow.llm.components import connected_components
from kerbflow.llm.documents import or_empty
from kerbflow.operators.checkpoints import materialize, broadcast_if_small
from kerbflow.operators.skew import SALT_COLUMN, join_lookup, salt_hot_keys

BLOCK_BYTES = 2 << 20
# Per-document overhead on top of its text size. This caps a block at about a thousand documents.
_ROW_BYTES = 2048
# Approximate number of a bucket's groups for which one task collects candidate blocks.
_GROUPS_PER_TASK = 64

# Takes a tile with `text` and `buckets` and a mask of the pairs to compare, and returns the
# symmetric adjacency matrix of the linked pairs.
Compare = Callable[[pa.Table, np.ndarray], np.ndarray]


def identity_columns() -> list[Column]:
    """Return the columns that `cluster_documents` requires alongside each document's sketch."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        unhex(sha2(or_empty(), 256)).alias("digest"),
        octet_length(or_empty()).alias("n_bytes"),
    ]


def cluster_documents(
    docs: DataFrame,
    sketches: DataFrame,
    to_buckets: Callable[[DataFrame], DataFrame],
    compare: Compare,
    count_links: bool,
    block_bytes: int = BLOCK_BYTES,
    within_half: Compare | None = None,
) -> DataFrame:
    """Return one row per non-null `doc_id` with `class_id`, `original_id` and optional `n_links`.

    `sketches` is a materialized table with the `identity_columns` of `docs`. `to_buckets` maps a
    subset of its rows to (`doc_id`, `n_bytes`, `bucket`). `class_id` is the minimum id in the
    connected component, and `original_id` is the minimum id with identical text. Exact duplicates
    count as linked.

    If links are defined by a threshold on a metric, `within_half` compares at half that threshold.
    """
    members = _with_originals(sketches.filter("doc_id IS NOT NULL"))
    originals = members.filter("doc_id = original_id")
    copy_counts = originals.filter("copies > 1").select("doc_id", "copies").distinct()
    texts = docs.select(col("doc_id").cast("long"), or_empty().alias("text"))

    def with_copies(df: DataFrame) -> DataFrame:
        return df.join(copy_counts, "doc_id", "left").fillna({"copies": 1})

    def verify_candidates(df: DataFrame, compare_fn: Compare = compare) -> DataFrame:
        return materialize(
            _verify(
                texts.join(broadcast_if_small(with_copies(df)), "doc_id"), compare_fn
            )
        )

    packed = _pack_blocks(_assign_anchors(to_buckets(originals)), block_bytes)
    if (count_links and within_half is None) or packed.filter("blocks > 1").isEmpty():
        edges = verify_candidates(_assign_candidate_blocks(packed))
    else:
        anchor_compare = _restrict_to_min_id(within_half) if count_links else compare
        anchor_edges = verify_candidates(_assign_anchor_tiles(packed), anchor_compare)
        resolved = anchor_edges.selectExpr(
            "doc_id", "root AS home", "true AS is_settled"
        ).distinct()
        anchored = packed.drop("is_settled", "blocks").join(
            resolved, ["doc_id", "home"], "left"
        )
        anchored = materialize(anchored.fillna({"is_settled": False}))
        resolved_edges = (
            _expand_cliques(with_copies(anchored.filter("is_settled")))
            if count_links
            else anchor_edges
        )
        edges = resolved_edges.union(
            verify_candidates(
                _assign_candidate_blocks(_pack_blocks(anchored, block_bytes))
            )
        )

    roots = connected_components(edges.selectExpr("doc_id AS node", "root AS other"))
    link_counts = edges.groupBy(col("doc_id").alias("node")).agg(
        F.sum("links").alias("links")
    )
    linked = link_counts.join(roots, "node").withColumnRenamed("node", "original_id")
    by_doc = join_lookup(members, linked, ["original_id"], ["doc_id"], "left").groupBy(
        "doc_id"
    )
    clusters = by_doc.agg(
        F.min(coalesce("root", "original_id")).alias("class_id"),
        F.min("original_id").alias("original_id"),
        F.max(expr("coalesce(links, 0) + copies - 1")).alias("n_links"),
    )
    return clusters if count_links else clusters.drop("n_links")


def component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given an adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _with_originals(sketches: DataFrame) -> DataFrame:
    """Add the `original_id` and the number of exact `copies` of each sketch's text."""
    digest_stats = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original_id"), count_distinct("doc_id").alias("copies")
    )
    members = join_lookup(
        sketches, digest_stats.filter("copies > 1"), ["digest"], ["doc_id"], "left"
    )
    members = members.withColumn("original_id", coalesce("original_id", "doc_id"))
    return members.fillna({"copies": 1})


def _assign_anchors(buckets: DataFrame) -> DataFrame:
    """Return the documents that share a bucket, with their shared `buckets` and anchor (`home`).

    The anchor is the minimum id within two bucket hops. Near-duplicates almost always get the same
    anchor, so a group usually fits in one block and is shuffled only once.
    """
    neighbours = _propagate_anchors(buckets.withColumn("home", col("doc_id")))
    anchored = _propagate_anchors(
        neighbours.withColumn("bucket", explode("buckets")).drop("buckets")
    )
    return anchored.withColumn("is_settled", lit(False))


def _propagate_anchors(buckets: DataFrame) -> DataFrame:
    is_shared = (F.min("doc_id") < F.max("doc_id")).alias("has_company")
    shared = buckets.groupBy("bucket").agg(F.min("home").alias("least"), is_shared)
    shared = shared.filter("has_company").drop("has_company")
    return materialize(
        join_lookup(buckets, shared, ["bucket"], ["doc_id"])
        .groupBy("doc_id")
        .agg(
            F.min("least").alias("home"),
            F.max("n_bytes").alias("n_bytes"),
            collect_set("bucket").alias("buckets"),
        )
    )


def _pack_blocks(anchored: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each document a `block`, and add the number of `blocks` if its group is oversized."""
    group_keys = ["home", "is_settled"]
    n_blocks = ceil(F.sum(col("n_bytes") + _ROW_BYTES) / block_bytes)
    oversized = (
        anchored.groupBy(group_keys).agg(n_blocks.alias("blocks")).filter("blocks > 1")
    )
    block_index = pmod(xxhash64("doc_id"), coalesce("blocks", lit(1)))
    with_counts = join_lookup(anchored, oversized, group_keys, ["doc_id"], "left")
    return with_counts.withColumn("block", xxhash64(*group_keys, block_index))


def _assign_anchor_tiles(packed: DataFrame) -> DataFrame:
    """Build one tile per block of an oversized group, replicating the anchor document into each."""
    oversized = packed.filter("blocks > 1")
    anchor_blocks = oversized.selectExpr("home AS doc_id", "block").distinct()
    anchors = anchor_blocks.join(packed.select("doc_id", "buckets"), "doc_id")
    return (
        oversized.select(anchors.columns)
        .union(anchors)
        .withColumn("meets", array("block"))
    )


def _restrict_to_min_id(compare: Compare) -> Compare:
    """Wrap `compare` so that it only checks pairs that include the tile's minimum id."""

    def compare_with_first(tile: pa.Table, pair_mask: np.ndarray) -> np.ndarray:
        is_first = np.arange(len(pair_mask)) == 0
        return compare(tile, pair_mask & (is_first | is_first[:, None]))

    return compare_with_first


def _expand_cliques(resolved: DataFrame) -> DataFrame:
    """Derive `_verify` output without comparisons, treating each `home` group as a clique."""
    totals = resolved.groupBy("home").agg(F.sum("copies").alias("total"))
    with_totals = join_lookup(resolved, totals, ["home"], ["doc_id"])
    return with_totals.selectExpr("doc_id", "home AS root", "total - copies AS links")


def _assign_candidate_blocks(packed: DataFrame) -> DataFrame:
    """Return each document with the blocks to compare it against (`meets`).

    These are the blocks of other groups in its buckets and, if it is unresolved, its own block.
    Each block is its own group (`party`), except that an anchor's resolved blocks form one group.
    """
    group_id = expr("if(is_settled, home, block) AS party")
    memberships = packed.select(
        "doc_id", "block", group_id, explode("buckets").alias("bucket")
    )
    own_block = expr("if(party = block, array(block), array())")
    candidate_blocks = array_union(own_block, flatten(collect_set("rivals")))
    return (
        join_lookup(
            memberships,
            _other_group_blocks(memberships),
            ["bucket", "party"],
            ["doc_id"],
            "left",
        )
        .groupBy("doc_id", "block", "party")
        .agg(candidate_blocks.alias("meets"), collect_list("bucket").alias("buckets"))
        .drop("party")
    )


def _other_group_blocks(seated: DataFrame) -> DataFrame:
    """For each `bucket` and group (`party`), collect the blocks of any other groups in the bucket.

    Salting spreads a bucket's groups across tasks. The partition count is explicit because Spark
    would otherwise coalesce the partitions based on their small input size.
    """
    blocks = materialize(
        seated.selectExpr("bucket", "party AS rival", "block").distinct()
    )
    groups = blocks.selectExpr("bucket", "rival AS party").distinct()
    salted_sides = salt_hot_keys(
        groups, blocks, ["bucket"], ["party"], _GROUPS_PER_TASK
    )
    n_partitions = int(seated.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["bucket", SALT_COLUMN]
    salted_groups, salted_blocks = (
        df.repartition(n_partitions, *join_keys) for df in salted_sides
    )
    pairs = salted_groups.join(salted_blocks.hint("merge"), join_keys).filter(
        "party != rival"
    )
    return (
        pairs.groupBy(*join_keys, "party")
        .agg(collect_set("block").alias("rivals"))
        .drop(SALT_COLUMN)
    )


def _verify(seated: DataFrame, compare: Compare) -> DataFrame:
    """Verify candidate pairs and return one row per tile and linked document.

    `root` is the minimum id in the document's component within the tile, and `links` is its link
    count in that tile.
    """

    def verify_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids, first_indices = np.unique(tile["doc_id"].to_numpy(), return_index=True)
        tile = tile.take(first_indices)
        sides = ids if key[0] == key[1] else tile["block"].to_numpy()
        pair_mask = sides[:, None] != sides
        adjacency = compare(tile, pair_mask) if pair_mask.any() else pair_mask
        n_links = adjacency @ tile["copies"].to_numpy()
        edges = pa.table(
            {"doc_id": ids, "root": ids[component_roots(adjacency)], "links": n_links}
        )
        return edges.filter(n_links > 0)

    exploded = seated.withColumn("met", explode("meets")).drop("meets")
    tile_keys = {"low": least("block", "met"), "high": greatest("block", "met")}
    tiles = exploded.withColumns(tile_keys).groupBy(*tile_keys)
    return tiles.applyInArrow(verify_tile, "doc_id long, root long, links long")
