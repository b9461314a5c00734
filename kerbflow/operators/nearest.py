"""Exact nearest-neighbour join within a search radius, at any point or site density.

The map is partitioned into tiles several search radii wide. Each site is shuffled to its own tile
and each point to every tile within its radius, so shuffle size scales with row count, not density.
Dense tiles are salted into buckets, and sparse ones are grouped into blocks. Each block finds the
nearest candidate sites for its points, and great-circle distance picks the best across all blocks.

Positions are not matched across the antimeridian.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from kerbflow.functions.distance import (
    METRES_PER_DEGREE,
    Extent,
    cells_near,
    distance_metres_sql,
)
from kerbflow.functions.values import let, evaluate_once
from kerbflow.operators.box_search import POINT_COLUMN, closest_sites
from kerbflow.operators.checkpoints import materialize_with_metrics
from kerbflow.operators.skew import (
    SALT_COLUMN,
    TASK_ROWS,
    repartition_by_row_count,
    salt_hot_keys,
)

# Tile width as a multiple of the search radius.
_TILE_WIDTH = 8
# Each task processes several blocks, which balances task sizes.
_BLOCK_ROWS = 50_000
# Maximum number of (point, bounding box) pairs that a task compares at once.
_FEW_PAIRS = 20_000

_SITE_COLUMNS = ["lat", "lon", "label"]


def join_nearest_within(
    points: DataFrame,
    sites: DataFrame,
    metres: float,
    label: str,
    on: Sequence[str] = (),
) -> DataFrame:
    """Add the nearest site's `label` and its distance, as `metres`, to each row of `points`.

    Both DataFrames need `lat` and `lon`, and `sites` is read more than once. Only sites that match
    on the join keys `on` are considered. Ties are broken by the smallest label. Both added columns
    are null if no site is within the search radius.
    """
    labelled_sites = sites.select(*on, "lat", "lon", col(label).alias("label"))
    with_sites = _with_sites(points, labelled_sites, metres, list(on))
    distance_sql = distance_metres_sql("lat", "lon", "site.lat", "site.lon")
    distances = expr(
        f"transform(sites, site -> struct({distance_sql} AS metres, site.label))"
    )
    match = let(
        array_min(distances), lambda nearest: when(nearest["metres"] <= metres, nearest)
    )
    matched = with_sites.select(*points.columns, evaluate_once(match))
    return matched.select(*points.columns, col("label").alias(label), "metres")


def _with_sites(
    points: DataFrame, sites: DataFrame, metres: float, on: list[str]
) -> DataFrame:
    """Add a `sites` array holding each point's nearest-site candidates."""
    location_cols = [*on, "lat", "lon"]
    max_pairs = _FEW_PAIRS

    def search_block(block: pa.Table) -> pa.Table:
        return closest_sites(block, on, metres, max_pairs)

    points_with_id, metrics = materialize_with_metrics(
        points.withColumn(POINT_COLUMN, monotonically_increasing_id()),
        points=count("*"),
    )
    bucketed = _union_with_buckets(
        points_with_id.select(*location_cols, POINT_COLUMN), sites, metres, on
    )
    row_count = metrics["points"] + sites.count()
    num_blocks = (
        row_count // _BLOCK_ROWS + points.sparkSession.sparkContext.defaultParallelism
    )
    with_block = bucketed.withColumn("block", pmod("share", num_blocks)).drop("share")
    by_block = repartition_by_row_count(with_block, row_count, "block").groupBy("block")
    closest = by_block.applyInArrow(
        search_block, with_block.select(POINT_COLUMN, *_SITE_COLUMNS).schema
    )

    def repartition_by_point(df: DataFrame) -> DataFrame:
        return repartition_by_row_count(df, metrics["points"], POINT_COLUMN)

    candidates = (
        repartition_by_point(closest)
        .groupBy(POINT_COLUMN)
        .agg(collect_list(struct(*_SITE_COLUMNS)).alias("sites"))
    )
    return repartition_by_point(points_with_id).join(
        candidates.hint("merge"), POINT_COLUMN, "left"
    )


def _union_with_buckets(
    points: DataFrame, sites: DataFrame, metres: float, on: list[str]
) -> DataFrame:
    """Union both sides so a point has a bucket key (`share`) in common with each site in range."""
    tile_width = _TILE_WIDTH * metres / METRES_PER_DEGREE
    location_cols = [*on, "lat", "lon"]
    tile_key = xxhash64(*on, "tile_y", "tile_x").alias("share")
    tile_ys, tile_xs = cells_near(Extent.of_point("lat", "lon"), metres, tile_width)
    points = (
        points.dropna(subset=location_cols)
        .withColumn("tile_y", explode(tile_ys))
        .withColumn("tile_x", explode(tile_xs))
        .select(*points.columns, tile_key)
    )
    sites = (
        sites.dropna(subset=location_cols)
        .selectExpr(
            "*",
            f"floor(lat / {tile_width}D) AS tile_y",
            f"floor(lon / {tile_width}D) AS tile_x",
        )
        .select(*sites.columns, tile_key)
    )

    def salt_buckets(
        skewed: DataFrame, other: DataFrame, salt_cols: list[str]
    ) -> list[DataFrame]:
        sides = salt_hot_keys(skewed, other, ["share"], salt_cols, TASK_ROWS)
        return [
            side.withColumn("share", xxhash64("share", SALT_COLUMN)).drop(SALT_COLUMN)
            for side in sides
        ]

    sites, points = salt_buckets(sites, points, _SITE_COLUMNS)
    points, sites = salt_buckets(points, sites, [POINT_COLUMN])
    return points.unionByName(sites, allowMissingColumns=True)
