"""The dated history of blocks: what each date sees, and merging twice."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from basketflow.plans import geo_history as H
from basketflow.plans.releases import BLOCK_FILE, PLACE_FILE
from basketflow.sources import geo_release, tables
from tests.conftest import data_dir

FIRST, SECOND = dt.date(2025, 6, 30), dt.date(2025, 7, 31)
SCHEMA = (
    "network STRING, geoname_id BIGINT, registered_country_geoname_id BIGINT, represented_country_geoname_id BIGINT,"
    " is_anonymous_proxy TINYINT, is_satellite_provider TINYINT, country_name STRING"
)


def _state(spark, **countries):
    rows = [(n, 1, None, None, 0, 0, c) for n, c in countries.items()]
    return spark.createDataFrame(rows, SCHEMA)


def _rows(history):
    return sorted(((r.network, r.country_name, r.valid_from, r.valid_to) for r in history.collect()), key=str)


def test_blocks_end_and_begin(spark):
    opened = {"valid_from": F.lit(None).cast("date"), "valid_to": F.lit(None).cast("date")}
    history = _state(spark, stays="A", moves="A", goes="A", unnamed=None).withColumns(opened)
    first = _state(spark, stays="A", moves="B", comes="C", unnamed=None)
    merged = H.merge_release(history, first, FIRST)
    assert _rows(merged) == sorted([
        ("comes", "C", FIRST, None), ("goes", "A", None, FIRST), ("moves", "A", None, FIRST), ("moves", "B", FIRST, None),
        ("stays", "A", None, None), ("unnamed", None, None, None),
    ], key=str)
    assert _rows(H.merge_release(merged, first, SECOND)) == _rows(merged)
    back = H.merge_release(merged, _state(spark, moves="A", goes="A"), SECOND)
    assert [r for r in _rows(back) if r[0] in ("moves", "goes")] == sorted([
        ("goes", "A", None, FIRST), ("goes", "A", SECOND, None),
        ("moves", "A", None, FIRST), ("moves", "A", SECOND, None), ("moves", "B", FIRST, SECOND),
    ], key=str)


def test_each_date_sees_its_own_release(spark):
    table, d = f"history_{uuid.uuid4().hex[:8]}", data_dir("odd")
    history = H.merge_geo_history(spark, d, table)
    rows = [tuple(r) for r in history.collect()]
    loaded = H.block_state(tables.geo_blocks(spark, d), tables.geo_places(spark, d)).collect()
    lines = tables.geo_release_lines(spark, d)
    new = H.block_state(
        geo_release.release_blocks(lines.where(F.col("file_name") == BLOCK_FILE)),
        geo_release.release_places(lines.where(F.col("file_name") == PLACE_FILE)),
    ).collect()
    assert sorted((r[:-2] for r in rows if r[-2] is None), key=str) == sorted(map(tuple, loaded), key=str)
    assert sorted((r[:-2] for r in rows if r[-1] is None), key=str) == sorted(map(tuple, new), key=str)
    assert {r[-2] for r in rows} == {None, FIRST} == {r[-1] for r in rows}
    again = H.merge_geo_history(spark, d, table, SECOND)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(rows, key=str)
