"""The as-of join against a search of all versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from basketflow.operators.as_of import as_of_join

START = dt.datetime(2025, 6, 2)


@pytest.mark.parametrize("limit", [1_000_000, 0])
def test_matches_a_search_of_all_versions(spark, limit):
    draw = random.Random(6)
    hours = sorted(draw.sample(range(500), 25)) + [700, 701]
    versions = [(START + dt.timedelta(hours=h), n) for n, h in enumerate(hours)]
    times = [START + dt.timedelta(hours=draw.randrange(-50, 900), seconds=draw.choice([0, -1, 1])) for _ in range(800)]
    times += [t for t, _ in versions] + [None]
    rows = spark.createDataFrame(list(enumerate(times)), "id INT, at TIMESTAMP_NTZ")
    held = as_of_join(rows, "at", spark.createDataFrame(versions, "since TIMESTAMP_NTZ, version INT"), "since", limit)
    assert held.columns == ["id", "at", "since", "version"]
    got = {r.id: r.version for r in held.collect()}
    assert held.count() == len(times)
    assert got == {i: max((n for s, n in versions if t and s <= t), default=None) for i, t in enumerate(times)}


def test_no_versions(spark):
    rows = spark.createDataFrame([(1, START)], "id INT, at TIMESTAMP_NTZ")
    none = spark.createDataFrame([], "since TIMESTAMP_NTZ, version INT")
    assert [tuple(r) for r in as_of_join(rows, "at", none, "since").collect()] == [(1, START, None, None)]
