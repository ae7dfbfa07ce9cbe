"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from basketflow.operators import geo
from basketflow.plans import event_log, purchases
from basketflow.sources import tables
from tests.conftest import data_dir


def test_distinct_clients_within_five_percent(spark):
    d = data_dir("sf0.01")
    approx = {r["country_name"]: r["clients"] for r in purchases.approx_distinct_clients_per_country(spark, d).collect()}
    m = geo.match_countries(
        geo.valid_purchases(tables.purchase_records(spark, d)), tables.geo_blocks(spark, d), tables.geo_places(spark, d)
    )
    exact = {r[0]: r[1] for r in m.groupBy("country_name").agg(F.countDistinct("client_ip")).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v, k


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = sum(1 for v in values if v < got) + 1
    hi = sum(1 for v in values if v <= got)
    return lo - 0.01 * n <= target <= hi + 0.01 * n


def test_price_quantiles_rank_error(spark):
    d = data_dir("sf0.01")
    rows = purchases.approx_price_quantiles_by_category(spark, d).collect()
    prices = {}
    for r in geo.valid_purchases(tables.purchase_records(spark, d)).select("product_category", "product_price").collect():
        prices.setdefault(r[0], []).append(r[1])
    for r in rows:
        vals = prices[r["product_category"]]
        assert r["n"] == len(vals)
        for q, col in ((0.5, "price_p50"), (0.9, "price_p90"), (0.99, "price_p99")):
            assert _rank_ok(vals, r[col], q), (r["product_category"], col)


def test_heavy_hitters(spark):
    d = data_dir("sf0.01")
    got = {r["product_name"]: r["est_count"] for r in purchases.approx_top_products(spark, d).collect()}
    counts = {r[0]: r[1] for r in geo.valid_purchases(tables.purchase_records(spark, d)).groupBy("product_name").count().collect()}
    total = sum(counts.values())
    for name, c in counts.items():
        if c >= 0.01 * total:
            assert name in got
        if c < 0.005 * total:
            assert name not in got
    for name, est in got.items():
        assert abs(est - counts[name]) <= 0.001 * total


def test_ingest_lag_quantiles(spark):
    d = data_dir("sf0.01")
    rows = event_log.approx_ingest_lag_quantiles(spark, d).collect()
    v = event_log._valid(spark, d, keep=["ingest_time"]).select(
        "date_tag", F.col("ingest_time").cast("timestamp").cast("double").alias("i"),
        F.col("purchase_date").cast("timestamp").cast("double").alias("p"),
    ).collect()
    lags = {}
    for r in v:
        lags.setdefault(r["date_tag"], []).append(int(r["i"] - r["p"]))
    for r in rows:
        vals = lags[r["date_tag"]]
        assert r["n"] == len(vals)
        assert _rank_ok(vals, r["lag_p50_s"], 0.5) and _rank_ok(vals, r["lag_p95_s"], 0.95)
