"""One-to-one matching of end events to start events that occur nearby and shortly after.

Both sides are first aggregated into counts per bucket (one grid cell in one hour). Each task then
matches the counts in a tile of buckets, so its work is bounded by the tile's extent in space and
time regardless of skew. Rows are numbered so that each bucket is a contiguous range of row numbers,
and matching counts pairs two such ranges. Only unmatched buckets that could match outside their
tile are retried with shifted tilings.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count_if,
    explode,
    expr,
    floor,
    pmod,
    radians,
    when,
)

from kerbflow.functions.distance import METRES_PER_DEGREE
from kerbflow.operators.checkpoints import materialize, materialize_with_metrics
from kerbflow.operators.numbering import add_row_numbers

_AXES = ("hour", "cell_y", "cell_x")
_MIN_TILE_SHAPE = (96, 256, 256)
# On each axis, at most one of the four shifted tilings separates two buckets that are less than a
# quarter tile apart, so at least one tiling puts them in the same tile.
_NUM_TILINGS = 4
_PAIRS_PER_ROW = 100_000
_PROBE_BATCH_SIZE = 1 << 20
_CELL_SCHEMA = "key string, is_start boolean, hour long, cell_y long, cell_x long"
_RANGE_SCHEMA = "first long, count long, partner long"


class MatchTolerance(NamedTuple):
    """Maximum `hours` and `metres` from an end to its start, on a grid of `cell`-metre cells."""

    hours: int
    metres: float
    cell: float

    def offsets(self) -> np.ndarray:
        """Return the allowed end-to-start bucket offsets, sorted by time and then by distance."""
        radius = self.metres / self.cell
        cell_range = range(-math.floor(radius), math.floor(radius) + 1)
        candidates = product(range(1, self.hours + 1), cell_range, cell_range)
        in_range = [
            offset for offset in candidates if math.hypot(*offset[1:]) <= radius
        ]
        return np.array(
            sorted(in_range, key=lambda offset: (offset[0], math.hypot(*offset[1:])))
        )


def grid_cell(lat: str, lon: str, metres: float) -> dict[str, Column]:
    """Return `cell_y` and `cell_x` on a grid that is square in each ten-degree latitude band."""
    scale = METRES_PER_DEGREE / metres
    cos_lat = cos(radians(F.round(lat, -1)))
    return {
        "cell_y": floor(col(lat) * scale),
        "cell_x": floor(col(lon) * scale * cos_lat),
    }


def match_ends_to_starts(
    df: DataFrame, key: str, id_col: str, tolerance: MatchTolerance
) -> tuple[DataFrame, DataFrame]:
    """Return the matched pairs (`key` plus the `end` and `start` ids) and the unmatched rows.

    `df` must have `is_start`, `hour`, `lat`, `lon` and a unique `id_col`. Only rows with the same
    string `key` are paired. Matching continues until no unmatched end has an unmatched start
    within `tolerance`.
    """
    gridded_df = df.withColumns(grid_cell("lat", "lon", tolerance.cell))
    bucket_cols = [key, "is_start", *_AXES]
    numbered_df = add_row_numbers(
        gridded_df, [*bucket_cols, "lat", "lon", id_col], "number"
    )
    buckets_df = numbered_df.groupBy(col(key).alias("key"), *bucket_cols[1:]).agg(
        F.min("number").alias("first"),
        F.count("*").alias("count"),
        expr("0L AS partner"),
    )

    offsets = tolerance.offsets()
    tile_shape = np.maximum(
        _MIN_TILE_SHAPE, _NUM_TILINGS * offsets.max(axis=0)
    ).tolist()

    def match_tiles(buckets_df: DataFrame, shift: int) -> DataFrame:
        tile_coords = (
            floor(col(axis) / size + shift / _NUM_TILINGS)
            for axis, size in zip(_AXES, tile_shape)
        )
        by_tile = buckets_df.withColumn("tile", array(*tile_coords)).groupBy(
            "key", "tile"
        )
        return by_tile.applyInArrow(
            _make_tile_matcher(offsets, tile_shape), f"{_CELL_SCHEMA}, {_RANGE_SCHEMA}"
        )

    needs_retry = (col("partner") == 0) & _can_match_outside_tile(offsets, tile_shape)
    buckets_df, metrics = materialize_with_metrics(
        match_tiles(buckets_df, 0), open=count_if(needs_retry)
    )
    if metrics["open"]:
        buckets_df = buckets_df.union(
            reduce(match_tiles, range(1, _NUM_TILINGS), buckets_df.filter(needs_retry))
        )

    matches_df = materialize(
        buckets_df.filter("partner > 0")
        .selectExpr("*", f"explode(sequence(0, count - 1, {_PAIRS_PER_ROW})) AS low")
        .selectExpr(
            "*",
            f"explode(sequence(low, least(low + {_PAIRS_PER_ROW}, count) - 1)) AS n",
        )
        .selectExpr("first + n AS number", "partner + n AS partner")
    )
    ends_df = numbered_df.select(
        col("number").alias("partner"), col(id_col).alias("end")
    )
    pairs_df = numbered_df.join(matches_df, "number").join(ends_df, "partner")
    matched_numbers_df = matches_df.select(
        explode(array("number", "partner")).alias("number")
    )
    unmatched_df = numbered_df.join(matched_numbers_df, "number", "left_anti").select(
        df.columns
    )
    return pairs_df.select(key, "end", col(id_col).alias("start")), unmatched_df


def _can_match_outside_tile(offsets: np.ndarray, tile_shape: list[int]) -> Column:
    """Return a predicate for buckets that could match outside their unshifted tile."""
    max_hours, *cell_margins = offsets.max(axis=0).tolist()
    hour = pmod("hour", tile_shape[0])
    near_boundary = when(col("is_start"), hour < max_hours).otherwise(
        hour + max_hours >= tile_shape[0]
    )
    for axis, size, margin in zip(_AXES[1:], tile_shape[1:], cell_margins):
        near_boundary |= ~pmod(axis, size).between(margin, size - 1 - margin)
    return near_boundary


def _make_tile_matcher(offsets: np.ndarray, tile_shape: list[int]):
    """Build a function that splits a tile's unmatched ranges into matches and remainders.

    Matched ranges have `partner` set. For a given offset, each end bucket maps to a single start
    bucket, so all buckets can be matched at once.
    """
    strides = np.array([4 * tile_shape[1] * tile_shape[2], 2 * tile_shape[2], 1])
    flat_offsets = offsets @ strides

    def iter_candidate_offsets(ends: np.ndarray, starts: np.ndarray) -> Iterator[int]:
        """Yield the offsets that map at least one end to a start. Most tiles have few."""
        if len(ends) and len(starts):
            for batch in np.array_split(
                flat_offsets, len(flat_offsets) * len(ends) // _PROBE_BATCH_SIZE + 1
            ):
                targets = batch[:, None] + ends
                nearest = starts.take(np.searchsorted(starts, targets), mode="clip")
                yield from batch[(nearest == targets).any(axis=1)]

    def match(buckets: pa.Table) -> pa.Table:
        first, count, partner = np.vstack(
            [buckets["first"], buckets["count"], buckets["partner"]]
        )
        is_start = buckets["is_start"].to_numpy()
        positions = (
            np.column_stack([buckets[axis].to_numpy() for axis in _AXES]) @ strides
        )
        unmatched = np.flatnonzero(partner == 0)
        unmatched = unmatched[np.argsort(positions[unmatched])]
        ends = unmatched[~is_start[unmatched]]
        starts = unmatched[is_start[unmatched]]
        start_positions, matches = positions[starts], []
        for offset in iter_candidate_offsets(positions[ends], start_positions):
            candidates = starts.take(
                np.searchsorted(start_positions, positions[ends] + offset), mode="clip"
            )
            is_match = (positions[candidates] == positions[ends] + offset) & (
                count[candidates] > 0
            )
            if is_match.any():
                end_idx = ends[is_match]
                start_idx = candidates[is_match]
                pair_counts = np.minimum(count[end_idx], count[start_idx])
                matches.append(
                    [start_idx, first[start_idx], pair_counts, first[end_idx]]
                )
                for idx in (end_idx, start_idx):
                    first[idx] += pair_counts
                    count[idx] -= pair_counts
                ends = ends[count[ends] > 0]

        remaining = np.flatnonzero(count)
        row_idx, *ranges = np.hstack(
            [
                [remaining, first[remaining], count[remaining], partner[remaining]],
                *matches,
            ]
        )
        bucket_keys = buckets.select(["key", "is_start", *_AXES]).take(row_idx)
        return pa.table(
            [*bucket_keys.columns, *ranges],
            [*bucket_keys.column_names, "first", "count", "partner"],
        )

    return match
