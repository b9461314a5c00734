"""Nearest-neighbour search within one block, using a bounding box hierarchy over its sites."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from kerbflow.functions.distance import EARTH_RADIUS_METRES

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Point ID column; null for site rows.
POINT_COLUMN = "kerbflow_point"

_BRANCHING_FACTOR = 4
# Keep sites within this many metres of the minimum distance, so rounding cannot affect the result.
_TOLERANCE = 1e-6


def closest_sites(
    block: pa.Table, on: list[str], metres: float, max_pairs: int
) -> pa.Table:
    """Return each point's nearest sites within `metres` that match on `on`, one per location.

    Uses chord distance, which ranks sites the same way as great-circle distance. A fourth
    dimension puts rows with different `on` values outside each other's search radius.
    """
    location_cols = [*on, "lat", "lon"]
    keyed = block.append_column("curve", _z_order(block)).combine_chunks()
    keyed = keyed.append_column("has_label", block["label"].is_valid())
    sort_keys = [*on, "curve", "lat", "lon", "has_label", "label"]
    rows = keyed.sort_by([(name, "ascending") for name in sort_keys])
    is_site = rows[POINT_COLUMN].is_null().to_numpy()
    points = np.flatnonzero(~is_site)
    sites = np.flatnonzero(is_site)
    projected = rows.select([POINT_COLUMN, "lat", "lon", "label"])
    if not (len(points) and len(sites)):
        return projected.slice(0, 0)
    sites = sites[
        _differs_from_previous(rows.select(location_cols).take(sites), location_cols)
    ]

    lat, lon = (
        np.radians(rows[name].to_numpy().astype(float)) for name in ("lat", "lon")
    )
    unit_vectors = np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1
    )
    group_offsets = np.cumsum(_differs_from_previous(rows, on)) * np.ceil(metres + 1)
    coords = np.column_stack([EARTH_RADIUS_METRES * unit_vectors, group_offsets])

    reach = np.full(len(points), float(metres))
    insertion_idx = np.searchsorted(sites, points)
    for offset in (-2, -1, 0, 1):
        neighbours = sites.take(insertion_idx + offset, mode="clip")
        reach = np.minimum(
            reach, _length(coords.take(points, 0) - coords.take(neighbours, 0))
        )
    point_idx, site_idx = _descend(
        coords.take(points, 0), coords.take(sites, 0), reach, max_pairs
    )
    return projected.take(sites[site_idx]).set_column(
        0, POINT_COLUMN, rows[POINT_COLUMN].take(points[point_idx])
    )


def _descend(
    points: np.ndarray, sites: np.ndarray, reach: np.ndarray, max_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (point, nearest site) indices, pruning boxes further away than a known site."""
    levels = [(sites, sites)]
    while len(levels[-1][0]) > 1:
        low, high = levels[-1]
        starts = np.arange(0, len(low), _BRANCHING_FACTOR)
        levels.append(
            (np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts))
        )

    candidates = [np.empty((2, 0), int)]
    stack = [(len(levels) - 1, np.arange(len(points)), np.zeros(len(points), int))]
    while stack:
        level, point_idx, box_idx = stack.pop()
        if len(point_idx) > max(max_pairs, _BRANCHING_FACTOR):
            mid = len(point_idx) // 2
            stack += [
                (level, point_idx[:mid], box_idx[:mid]),
                (level, point_idx[mid:], box_idx[mid:]),
            ]
            continue
        coords, (low, high) = points.take(point_idx, 0), levels[level]
        np.minimum.at(
            reach,
            point_idx,
            _length(coords - sites.take(box_idx * _BRANCHING_FACTOR**level, 0)),
        )
        box_distance = _length(
            coords
            - np.minimum(
                np.maximum(coords, low.take(box_idx, 0)), high.take(box_idx, 0)
            )
        )
        is_candidate = box_distance <= reach[point_idx] + _TOLERANCE
        point_idx = point_idx[is_candidate]
        box_idx = box_idx[is_candidate]
        if not level:
            candidates.append(np.stack([point_idx, box_idx]))
        elif len(point_idx):
            children = (
                box_idx[:, None] * _BRANCHING_FACTOR + np.arange(_BRANCHING_FACTOR)
            ).ravel()
            exists = children < len(levels[level - 1][0])
            stack.append(
                (
                    level - 1,
                    point_idx.repeat(_BRANCHING_FACTOR)[exists],
                    children[exists],
                )
            )
    point_idx, site_idx = np.hstack(candidates)
    is_closest = (
        _length(points.take(point_idx, 0) - sites.take(site_idx, 0))
        <= reach[point_idx] + _TOLERANCE
    )
    return point_idx[is_closest], site_idx[is_closest]


def _length(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _differs_from_previous(rows: pa.Table, names: list[str]) -> np.ndarray:
    differs = np.arange(len(rows)) == 0
    for name in names:
        differs[1:] |= pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy()
    return differs


def _z_order(rows: pa.Table) -> pa.Array:
    """Interleave coordinate bits into Z-order (Morton) codes, which mostly preserve locality."""

    def spread_bits(name: str) -> np.ndarray:
        bits = ((rows[name].to_numpy().astype(float) + 180) / 360 * 2**31).astype(
            np.int64
        )
        for shift in (16, 8, 4, 2, 1):
            bits = (bits | bits << shift) & (2**64 - 1) // (2**shift + 1)
        return bits

    return pa.array(spread_bits("lat") << 1 | spread_bits("lon"))
