"""Connected components of a graph whose edges join nearby grid cells.

Label propagation needs one shuffle per hop of the longest chain. Instead, each grid tile resolves
its internal edges in a single task. Only edges that cross tile borders move on to the next level,
where they connect the components found so far within tiles 16 times as wide. A city needs two
levels, and a task never holds more than one tile's cells or the borders of its subtiles.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from kerbflow.operators.checkpoints import materialize, materialize_with_metrics

_FIRST_TILE_BITS = 6
_TILE_GROWTH_BITS = 4


def label_components(cells: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` ID to each row of `cells`, shared by all connected cells.

    `cells` has `cell_x` and `cell_y`. Each row of `edges` connects (`cell_x`, `cell_y`) to
    (`to_x`, `to_y`), both of which must be present in `cells`.
    """
    cells, bounds = materialize_with_metrics(
        cells,
        west=F.min("cell_x"),
        south=F.min("cell_y"),
        span=expr("greatest(max(cell_x) - min(cell_x), max(cell_y) - min(cell_y))"),
    )
    min_x, min_y, span = (bounds[name] or 0 for name in ("west", "south", "span"))

    def node_id_sql(x: str, y: str) -> str:
        return f"shiftleft({x} - {min_x}L, 32) + ({y} - {min_y}L)"

    labelled = cells.selectExpr("*", f"{node_id_sql('cell_x', 'cell_y')} AS component")
    pending_edges = edges.selectExpr(
        f"{node_id_sql('cell_x', 'cell_y')} AS a", f"{node_id_sql('to_x', 'to_y')} AS b"
    )
    max_bits = max(span.bit_length(), _FIRST_TILE_BITS)
    for bits in range(
        _FIRST_TILE_BITS, max_bits + _TILE_GROWTH_BITS, _TILE_GROWTH_BITS
    ):
        offset_mask = (1 << min(bits, 31)) - 1
        tile_mask = ~(offset_mask << 32 | offset_mask)
        tiled_edges = pending_edges.selectExpr(
            "a",
            "b",
            f"a & {tile_mask}L AS tile",
            f"((a ^ b) & {tile_mask}L) = 0 AS is_inner",
        )
        if bits >= max_bits:
            return _relabel(labelled, "component", _resolve_tiles(tiled_edges))
        tiled_edges = materialize(tiled_edges)
        roots = materialize(_resolve_tiles(tiled_edges.where("is_inner")))
        labelled = _relabel(labelled, "component", roots)
        cross_tile_edges = tiled_edges.where("NOT is_inner").select("a", "b")
        pending_edges = _relabel(_relabel(cross_tile_edges, "a", roots), "b", roots)


def _resolve_tiles(edges: DataFrame) -> DataFrame:
    """Map each `node` in `edges` to the smallest node ID (`root`) reachable within its tile."""

    def find_roots(tile: pd.DataFrame) -> pd.DataFrame:
        nodes, endpoints = np.unique(
            tile[["a", "b"]].to_numpy().ravel(), return_inverse=True
        )
        a, b = endpoints[0::2], endpoints[1::2]
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        return pd.DataFrame({"node": nodes, "root": nodes[root]})

    tiles = edges.select("tile", "a", "b").groupBy("tile")
    return tiles.applyInPandas(find_roots, "node long, root long")


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, coalesce("root", column)).select(df.columns)
