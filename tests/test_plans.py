"""Physical plan properties: no cartesian products, no Python evaluation, one parse per row."""

from __future__ import annotations

import pytest

from basketflow.plans import blocks, event_log, purchases
from tests.conftest import data_dir

BAD_NODES = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        purchases.top_countries,
        purchases.lookup_country,
        purchases.unlocated_purchases,
        purchases.cidr_join,
        blocks.overlapping_blocks,
        blocks.address_space_gaps,
        blocks.country_address_ranges,
        event_log.count_purchases,
    ],
)
def test_no_cartesian_or_python(spark, job):
    df = job(spark, data_dir("sf0.001"))
    df.collect()
    plan = _plan(df)
    for node in BAD_NODES:
        assert node not in plan, f"{job.__name__}: {node}"


def test_country_match_is_a_broadcast_hash_join(spark):
    df = purchases.top_countries(spark, data_dir("sf0.001"))
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_line_split_runs_once(spark):
    for job in (event_log.count_purchases, event_log.drop_malformed, event_log.rejects_by_reason_per_day):
        df = job(spark, data_dir("sf0.001"))
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("regexp_extract_all") == 1, job.__name__


def test_address_and_network_parsed_once_per_side(spark):
    df = purchases.top_countries(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(client_ip") == 1
    assert plan.count("RLIKE(network") == 1
