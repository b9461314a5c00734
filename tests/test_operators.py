import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count_distinct

from kerbflow.operators.asof import join_asof
from kerbflow.operators.numbering import add_row_numbers
from kerbflow.operators.runs import (
    find_consecutive_runs,
    count_distinct_per_hour,
    find_gaps,
)
from kerbflow.operators.sampling import sample_distinct
from kerbflow.operators.stationary import compute_stationary_distribution
from kerbflow.plans.explore.queries import map_sample
from kerbflow.plans.movement.queries import zone_steady_state
from tests.compare import assert_rows_equal, get_reference_rows, run_sql
from tests.samples import make_df, hour


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-200, 200), st.integers(1, 70)), min_size=2, max_size=8
    )
)
def test_runs_and_gaps_match_sequential_scan(spark, intervals):
    hours = {start + offset for start, length in intervals for offset in range(length)}
    grouped = itertools.groupby(
        range(min(hours), max(hours) + 1), key=hours.__contains__
    )
    segments = [(is_present, list(segment)) for is_present, segment in grouped]
    df = make_df(
        spark, "key string, hour long", [("k", epoch_hour) for epoch_hour in hours]
    )
    runs = [
        ("k", segment[0], segment[-1]) for is_present, segment in segments if is_present
    ]
    gaps = [
        ("k", segment[0], segment[-1])
        for is_present, segment in segments
        if not is_present
    ]
    assert_rows_equal(find_consecutive_runs(df, ["key"]), runs)
    assert_rows_equal(find_gaps(df.union(df), ["key"]), gaps)


def test_count_distinct_per_hour_matches_builtin_count_distinct(spark):
    rng = random.Random(1)
    values = [None, "", "a", "b"]
    rows = [(*rng.choices(values, k=2), rng.randrange(-70, 140)) for _ in range(1500)]
    df = make_df(spark, "key string, value string, hour long", rows)
    assert_rows_equal(
        count_distinct_per_hour(df, ["key"], "value"),
        df.groupBy("key", "hour").agg(count_distinct("value")),
    )


def test_row_numbers_are_contiguous_across_range_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(min(i % 9, 3), i) for i in range(500)]
    numbered_df = add_row_numbers(
        make_df(spark, "a int, b int", rows), ["a", "b"], "id", after=40
    )
    assert_rows_equal(
        numbered_df, [(*row, i) for i, row in enumerate(sorted(rows), start=41)]
    )


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(1)
    key_times = {
        (rng.choice(["a", "b", None]), hour(rng.randrange(20, 200))) for _ in range(25)
    }
    versions = [(key, time, rng.choice([1, 2, None])) for key, time in key_times]
    events = [
        (key, hour(offset))
        for key in ("a", "a", "b", "c", None)
        for offset in range(240)
    ]

    def get_version_as_of(key, time):
        candidates = [
            row[1:] for row in versions if key and row[0] == key and row[1] <= time
        ]
        return max(candidates, default=(None, None))

    joined_df = join_asof(
        make_df(spark, "key string, seen timestamp_ntz", events),
        make_df(spark, "key string, since timestamp_ntz, value int", versions),
        "key",
        "seen",
        "since",
    )
    assert_rows_equal(
        joined_df, [(*event, *get_version_as_of(*event)) for event in events]
    )


def test_sample_depends_on_seed_but_not_on_row_order_or_duplicates(spark):
    rows = (
        [("large", n) for n in range(3000)]
        + [("exact", n) for n in range(20)]
        + [("few", None)]
    )

    def draw_sample(input_rows, seed):
        df = make_df(spark, "kind string, n int", input_rows)
        return Counter(map(tuple, sample_distinct(df, ["kind"], 20, seed).collect()))

    sample = draw_sample(rows, seed=1)
    assert Counter(kind for kind, _ in sample) == {"large": 20, "exact": 20, "few": 1}
    assert set(sample.values()) == {1} and set(sample) <= set(rows)
    assert draw_sample(rows[::-1] * 3, seed=1) == sample != draw_sample(rows, seed=2)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_map_sample_has_expected_group_sizes_and_no_hourly_bias(spark, request, data):
    data_dir = request.getfixturevalue(data)
    _, population = run_sql(
        """SELECT DISTINCT provider_id, (last_updated + INTERVAL 30 MINUTE)::DATE,
            vehicle_id, last_updated, lat, lon FROM vehicle_log""",
        data_dir,
    )
    sample = list(map(tuple, map_sample(spark, data_dir).collect()))
    sizes = Counter(row[:2] for row in population)
    assert len(set(sample) & set(population)) == len(sample)
    assert Counter(row[:2] for row in sample) == {
        group: min(n, 50) for group, n in sizes.items()
    }
    for hour_of_day in range(24):
        expected = sum(
            min(1, 50 / sizes[row[:2]])
            for row in population
            if row[3].hour == hour_of_day
        )
        assert abs(
            sum(row[3].hour == hour_of_day for row in sample) - expected
        ) <= 4 * math.sqrt(expected)


def reference_stationary_distribution(nodes, edges, damping):
    """Approximate the stationary distribution using a high power of the dense transition matrix."""
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    out_weights = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / len(nodes)
    )
    distribution = np.linalg.matrix_power(
        damping * transitions + (1 - damping) / len(nodes), 512
    )[0]
    return list(
        zip(nodes, out_weights.ravel().astype(int).tolist(), distribution.tolist())
    )


def test_stationary_distribution_matches_matrix_power(spark):
    nodes = [1, 2, 3, 4]
    edges = [(1, 1, 2), (1, 2, 5), (2, 1, 1), (2, 3, 3)]
    distribution_df = compute_stationary_distribution(
        make_df(spark, "node long", [(node,) for node in nodes]),
        make_df(spark, "source long, target long, weight long", edges),
        0.3,
    )
    assert_rows_equal(
        distribution_df, reference_stationary_distribution(nodes, edges, 0.3)
    )


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_zone_steady_state_matches_matrix_power(spark, request, data):
    data_dir = request.getfixturevalue(data)
    zones = sorted({row[0] for row in get_reference_rows("zone_supply", data_dir)})
    flows = [row[:3] for row in get_reference_rows("zone_flows", data_dir)]
    assert_rows_equal(
        zone_steady_state(spark, data_dir),
        reference_stationary_distribution(zones, flows, 0.85),
    )
