"""Check nearest sites, hubs and connected components against brute force.

The inputs include dense clusters that force splitting.
"""

import random

import numpy as np
import pyarrow as pa
import pytest

from kerbflow import schemas
from kerbflow.operators import box_search, nearest
from kerbflow.operators.components import label_components
from kerbflow.plans.places.walking import cluster_stations_into_hubs
from tests.compare import assert_rows_equal
from tests.samples import make_df, metres


def generate_random_points(rng, count, lat, lon, stddev):
    return [(rng.gauss(lat, stddev), rng.gauss(lon, stddev)) for _ in range(count)]


def reference_connected_components(nodes, are_adjacent):
    groups = []
    for node in nodes:
        adjacent = [
            group
            for group in groups
            if any(are_adjacent(node, other) for other in group)
        ]
        groups = [group for group in groups if group not in adjacent] + [
            {node}.union(*adjacent)
        ]
    return groups


@pytest.mark.parametrize(("lat", "lon"), [(47.37, 8.53), (0.0, 0.0), (-69.0, -120.0)])
def test_nearest_join_matches_brute_force(spark, monkeypatch, lat, lon):
    monkeypatch.setattr(nearest, "_FEW_PAIRS", 0)
    rng = random.Random(lat)
    point_coords = generate_random_points(
        rng, 300, lat, lon, 0.02
    ) + generate_random_points(rng, 300, lat + 2e-4, lon, 2e-5)
    site_coords = generate_random_points(
        rng, 150, lat, lon, 0.01
    ) + generate_random_points(rng, 600, lat, lon, 2e-5)
    points = [(i % 2, *coord) for i, coord in enumerate(point_coords + site_coords[:9])]
    sites = [
        (i % 2, *coord, i) for i, coord in enumerate(site_coords + site_coords[:90])
    ]

    def find_nearest_site(group, *coord):
        distance, label = min(
            (metres(*coord, *s[1:3]), s[3]) for s in sites if s[0] == group
        )
        return (label, distance) if distance <= 500 else (None, None)

    joined_df = nearest.join_nearest_within(
        make_df(spark, "shift int, lat double, lon double", points),
        make_df(spark, "shift int, lat double, lon double, label int", sites),
        500,
        "label",
        on=["shift"],
    )
    assert_rows_equal(
        joined_df, [(*point, *find_nearest_site(*point)) for point in points]
    )


def test_nearest_join_breaks_ties_by_smallest_label(spark):
    points_df = make_df(spark, "lat double, lon double", [(47.375, 8.5)])
    equidistant_sites = [(47.375, 8.5 - 1 / 512, "b"), (47.375, 8.5 + 1 / 512, "a")]
    sites_df = make_df(spark, "lat double, lon double, label string", equidistant_sites)
    assert (
        nearest.join_nearest_within(points_df, sites_df, 500, "label").first().label
        == "a"
    )


def test_nearest_join_prunes_candidate_pairs_between_adjacent_clusters(
    spark, monkeypatch
):
    pair_counts = []
    original_with_sites = nearest._with_sites

    def with_sites_spy(*args):
        candidates_df = original_with_sites(*args)
        pair_counts.append(candidates_df.selectExpr("explode(sites)").count())
        return candidates_df

    monkeypatch.setattr(nearest, "_with_sites", with_sites_spy)
    rng = random.Random(1)
    points_df = make_df(
        spark,
        "lat double, lon double",
        generate_random_points(rng, 5000, 47.3703, 8.53, 3e-5),
    )
    sites_df = make_df(
        spark,
        "lat double, lon double",
        generate_random_points(rng, 5000, 47.37, 8.53, 3e-5),
    )
    joined_df = nearest.join_nearest_within(
        points_df, sites_df.selectExpr("*", "lat AS label"), 500, "label"
    )
    assert joined_df.dropna().count() == 5000
    assert sum(pair_counts) < 5000 * 5000 / 50


def test_each_site_is_shuffled_once_regardless_of_density(spark):
    def make_grid_df(count, id_column):
        coord_exprs = ("47.3D + id % 997 / 1e4 AS lat", "8.4D + id % 991 / 1e4 AS lon")
        return spark.range(count).selectExpr(*coord_exprs, f"id AS {id_column}")

    points_df = make_grid_df(1000, box_search.POINT_COLUMN)
    for count in (1000, 200_000):
        bucketed_df = nearest._union_with_buckets(
            points_df, make_grid_df(count, "label"), 500, []
        )
        site_count, point_count = bucketed_df.selectExpr(
            "count(label)", f"count({box_search.POINT_COLUMN})"
        ).first()
        assert site_count == count and point_count < 2000


def test_splitting_dense_tiles_into_buckets_preserves_sites_and_points(
    spark, monkeypatch
):
    monkeypatch.setattr(nearest, "TASK_ROWS", 40)
    rng = random.Random(3)
    point_coords = generate_random_points(rng, 150, 47.37, 8.53, 1e-4) * 2
    site_coords = generate_random_points(rng, 200, 47.37, 8.53, 1e-4) * 2
    sites = [(*coord, i) for i, coord in enumerate(site_coords)]
    joined_df = nearest.join_nearest_within(
        make_df(spark, "lat double, lon double", [*point_coords, (None, 8.53)]),
        make_df(
            spark, "lat double, lon double, label int", [*sites, (47.37, None, -1)]
        ),
        500,
        "label",
    )
    matches = (
        min((metres(*coord, *site[:2]), site[2]) for site in sites)
        for coord in point_coords
    )
    expected = [
        (*coord, label, distance)
        for coord, (distance, label) in zip(point_coords, matches)
    ]
    assert_rows_equal(joined_df, [*expected, (None, 8.53, None, None)])


def test_box_search_prunes_distance_computations_between_clusters(monkeypatch):
    distance_counts = []
    original_length = box_search._length

    def length_spy(vectors):
        distance_counts.append(len(vectors))
        return original_length(vectors)

    monkeypatch.setattr(box_search, "_length", length_spy)
    rng = random.Random(1)
    clusters = [
        generate_random_points(rng, 20_000, lat, 8.53, 3e-5) for lat in (47.3703, 47.37)
    ]
    lat, lon = zip(*clusters[0], *clusters[1])
    ids = [*range(20_000), *[None] * 20_000]
    block = pa.table(
        {"lat": lat, "lon": lon, box_search.POINT_COLUMN: ids, "label": ids[::-1]}
    )
    matches = box_search.closest_sites(block, [], 500, 20_000)
    assert len(matches[box_search.POINT_COLUMN].unique()) == 20_000
    assert sum(distance_counts) < 20_000 * 20_000 / 50


def test_hubs_match_brute_force(spark):
    rng = random.Random(2)
    chain = [(47.33, 8.45 + step * 0.0013) for step in range(120)]
    coords = generate_random_points(
        rng, 250, 47.37, 8.53, 0.007
    ) + generate_random_points(rng, 90, 47.37, 8.53, 1e-5)
    stations = {f"s{i:03}": coord for i, coord in enumerate(coords + chain)}
    rows = [
        (station_id, None, "p", *coord, "Zone", 1)
        for station_id, coord in stations.items()
    ]
    hubs = reference_connected_components(
        stations, lambda a, b: metres(*stations[a], *stations[b]) <= 100
    )
    assert_rows_equal(
        cluster_stations_into_hubs(
            make_df(spark, schemas.STATION_LOC, rows + rows[:20])
        ),
        [(station_id, min(hub), len(hub)) for hub in hubs for station_id in hub],
    )


def test_connected_components_span_multiple_tiles(spark):
    outbound = [(x, -3) for x in range(-700, 700)]
    hairpin = outbound + [(699, -2)] + [(x, -1) for x, _ in reversed(outbound)]
    diagonal = [(n, n) for n in range(5, 200)]
    chains = [hairpin, diagonal, [(50, 900)]]
    edges = [(*a, *b) for chain in chains for a, b in zip(chain, chain[1:])]
    labelled_df = label_components(
        make_df(
            spark,
            "cell_x long, cell_y long",
            [cell for chain in chains for cell in chain],
        ),
        make_df(spark, "cell_x long, cell_y long, to_x long, to_y long", edges),
    )
    label_by_cell = {(x, y): label for x, y, label in labelled_df.collect()}
    labels_per_chain = [{label_by_cell[cell] for cell in chain} for chain in chains]
    assert [len(labels) for labels in labels_per_chain] == [1, 1, 1]
    assert len(set().union(*labels_per_chain)) == 3
