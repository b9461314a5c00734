"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from kerbflow.operators.checkpoints import BROADCAST_LIMIT_SETTING
from kerbflow.plans.lake import transforms
from kerbflow.plans.lake.jobs import Lookups
from kerbflow.plans.lake.store import Lake
from kerbflow.plans.movement.steps import compute_steps
from kerbflow.plans.places.queries import assign_zone
from kerbflow.plans.warehouse import star
from kerbflow.sources import feeds
from kerbflow.sources.landing import Landing
from tests.compare import get_physical_plan
from tests.samples import hour


def test_vehicle_load_has_no_shuffle_or_duplicate_expensive_expressions(
    spark, small_data
):
    landing = Landing(spark, small_data)
    lookups = Lookups(landing).providers_and_zones()
    polls_df = feeds.SkippedDocumentCounter(
        feeds.parse_records(landing.vehicles(), feeds.VEHICLES)
    ).documents
    plan = get_physical_plan(transforms.build_vehicle_log(polls_df, *lookups))
    assert not re.search(r"\bExchange|Python", plan)
    assert plan.count("BroadcastHashJoin") == 2
    # The fast-path parse and its fallback each appear once, in a single plan node.
    (parse_node,) = (node for node in plan.splitlines() if "from_json(" in node)
    assert (
        parse_node.count("(last_updated,LongType")
        == parse_node.count("(~last_updated,String")
        == 1
    )
    assert plan.count("aggregate(") == 1


@pytest.mark.parametrize(
    ("limit", "join"), [("64000000", "BroadcastHashJoin"), ("9", "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, settings, small_data, limit, join
):
    settings(BROADCAST_LIMIT_SETTING, limit)
    assert re.findall(
        r"\w+Join", get_physical_plan(assign_zone(spark, small_data))
    ) == [join]


def test_nightly_load_pushes_down_date_filter_and_prunes_columns(
    spark, settings, small_data
):
    settings("spark.sql.maxMetadataStringLength", "2000")
    plan = get_physical_plan(
        star.fact_availability(Lake(spark, small_data).rows([hour(24).date()]))
    )
    (scan,) = (line for line in plan.splitlines() if "vehicle_log" in line)
    assert "GreaterThanOrEqual(last_updated,2024-12-09T23:30)" in scan
    assert "LessThan(last_updated,2024-12-10T23:30)" in scan
    assert re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]) == [
        "provider_id",
        "is_disabled",
        "last_updated",
        "qnr",
    ]


def test_compute_steps_uses_one_shuffle_and_one_sort(spark, small_data):
    plan = get_physical_plan(compute_steps(Lake(spark, small_data).vehicle_log.read()))
    assert (plan.count("Exchange"), plan.count("Sort ")) == (1, 1)
