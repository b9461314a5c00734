import json
import math
import random
from fractions import Fraction

import pytest

from kerbflow import schemas
from kerbflow.operators.checkpoints import BROADCAST_LIMIT_SETTING
from kerbflow.operators.containment import Grid, ZoneIndex
from kerbflow.plans.places import boundaries
from kerbflow.settings import Box
from kerbflow.sources import geojson
from tests.compare import assert_rows_equal
from tests.samples import feature, make_df, ring

# Grids: cell edges through every vertex, coarse cells, partial zone coverage, and no coverage.
GRIDS = [
    Grid(Box(-32, 32, -32, 32), 128),
    Grid(Box(-30, 31, -29, 33), 7),
    Grid(Box(-5, 3.3, -7, 2.9), 13),
    Grid(),
]
NOTCHED_RING = [[6, 0], [10, 0], [10, 4], [8, 2], [6, 4], [6, 0]]
ZONES = [
    feature(1, [ring(0, 0, 4, 4), ring(1, 1, 2, 2)], [NOTCHED_RING]),
    feature(2, [ring(3, 3, 5, 5)]),
    feature(3, [ring(-9, -9, -1, -1), ring(-8, -8, -2, -2)], [ring(-6, -6, -4, -4)]),
]
CASES = {
    "interior": (2.5, 0.5, 1),
    "the same point again": (2.5, 0.5, 1),
    "overlap, where the later feature wins": (3.5, 3.5, 2),
    "border of the later feature": (3.0, 3.5, 1),
    "hole": (1.5, 1.5, None),
    "border of the hole": (1.0, 1.5, None),
    "outer border": (4.0, 2.0, None),
    "vertex": (0.0, 0.0, None),
    "ray along a level edge": (0.5, 1.0, 1),
    "ray through a vertex": (7.0, 2.0, 1),
    "notch": (8.0, 3.0, None),
    "slanted border": (9.0, 3.0, None),
    "island in a hole": (-5.0, -5.0, 3),
    "far away": (1e300, 20.0, None),
    "no position": (None, None, None),
    "no latitude": (-1.5, None, None),
    "no longitude": (None, -1.5, None),
}


def assign_points_to_zones(spark, features, points, grid):
    index = ZoneIndex.of_features(make_df(spark, schemas.ZONE_FEATURES, features), grid)
    return index.assign(make_df(spark, "lon double, lat double", points)).select(
        "lon", "lat", "qnr"
    )


@pytest.mark.parametrize("grid", GRIDS)
def test_zone_assignment_excludes_boundaries_and_holes(spark, grid):
    points = [case[:2] for case in CASES.values()]
    assert_rows_equal(
        assign_points_to_zones(spark, ZONES, points, grid), CASES.values()
    )


def test_zone_assignment_is_unchanged_when_index_exceeds_broadcast_limit(
    spark, settings
):
    settings(BROADCAST_LIMIT_SETTING, "0")
    points = [case[:2] for case in CASES.values()]
    assert_rows_equal(
        assign_points_to_zones(spark, ZONES, points, GRIDS[0]), CASES.values()
    )


def side_of_ring(x, y, vertices):
    """Return 1 if the point is inside the ring, 0 if on it, else -1, using exact arithmetic."""
    crossings = 0
    for (x1, y1), (x2, y2) in zip(vertices, vertices[1:]):
        is_collinear = (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1)
        if (
            is_collinear
            and min(x1, x2) <= x <= max(x1, x2)
            and min(y1, y2) <= y <= max(y1, y2)
        ):
            return 0
        if (y1 > y) != (y2 > y):
            crossings += x < x1 + Fraction(y - y1) * Fraction(x2 - x1, y2 - y1)
    return 1 if crossings % 2 else -1


def contains(polygons, x, y):
    ring_sides = [
        [side_of_ring(x, y, vertices) for vertices in polygon] for polygon in polygons
    ]
    is_inside = any(sides[0] == 1 and 1 not in sides[1:] for sides in ring_sides)
    return is_inside and not any(0 in sides for sides in ring_sides)


@pytest.mark.parametrize("grid", GRIDS)
def test_zone_assignment_matches_brute_force_for_irregular_overlapping_zones(
    spark, grid
):
    rng = random.Random(grid.cells_across)

    def make_star_ring(x, y, min_radius, max_radius):
        polar_coords = [
            (math.tau * n / 11, rng.uniform(min_radius, max_radius)) for n in range(11)
        ]
        vertices = [
            [x + int(r * math.cos(a)), y + int(r * math.sin(a))]
            for a, r in polar_coords
        ]
        return (vertices + vertices[:1])[:: rng.choice([1, -1])]

    def make_polygon():
        x = rng.randrange(-12, 12)
        y = rng.randrange(-12, 12)
        return [make_star_ring(x, y, 6, 14), make_star_ring(x, y, 2, 4)][
            : rng.choice([1, 2])
        ]

    zones = {index: [make_polygon(), make_polygon()] for index in range(5)}
    points = [
        (rng.randrange(-50, 50) / 2, rng.randrange(-50, 50) / 2) for _ in range(2500)
    ]
    expected = [
        (
            x,
            y,
            max(
                (i for i, polygons in zones.items() if contains(polygons, x, y)),
                default=None,
            ),
        )
        for x, y in points
    ]
    features = [feature(index, *polygons) for index, polygons in zones.items()]
    assert_rows_equal(assign_points_to_zones(spark, features, points, grid), expected)


def test_assigns_points_to_reprojected_swiss_grid_zones(spark):
    square = feature(1, [ring(2_682_900, 1_247_900, 2_683_100, 1_248_100)], epsg=2056)
    reprojected_df = boundaries.convert_geojson_to_degrees(
        make_df(spark, schemas.ZONE_FEATURES, [square])
    )
    points_df = make_df(
        spark, "lon double, lat double", [(8.5377, 47.3776), (8.5477, 47.3776)]
    )
    assert_rows_equal(
        ZoneIndex.of_features(reprojected_df).assign(points_df).select("qnr"),
        [(1,), (None,)],
    )


def test_unsupported_coordinate_systems_are_logged(spark, caplog):
    rows = [ZONES[0], feature(9, [ring(0, 0, 1, 1)], epsg=3857)]
    boundaries.log_unsupported_features(make_df(spark, schemas.ZONE_FEATURES, rows))
    assert caplog.messages == ["Feature 9 is skipped: EPSG:3857 is not supported"]


def test_geojson_export_writes_single_ordered_feature_collection(spark, tmp_path):
    precise_feature = feature(5, [ring(8.123456789012345, 47.1, 8.2, 47.2)])
    rows = [
        precise_feature,
        (2, 'A "b"\n', None, None, 3, 4326, "{"),
        feature(0, [NOTCHED_RING], epsg=2056),
    ]
    geojson.write_zones(
        make_df(spark, schemas.ZONE_FEATURES, rows), str(tmp_path / "zones")
    )
    (part_file,) = (tmp_path / "zones").glob("part-*")
    collection = json.loads(part_file.read_text())
    first, second = collection["features"]
    assert collection["type"] == "FeatureCollection"
    properties = {"qname": 'A "b"\n', "knr": 3}
    assert first == {"type": "Feature", "properties": properties, "geometry": None}
    assert second["geometry"] == json.loads(precise_feature[-1])
