"""The purchase generator: reproducible however the work is split, with the stated distributions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from basketflow.sources import generate
from tests.conftest import data_dir


def _catalog(spark):
    return spark.read.parquet(os.path.join(data_dir("sf0.001"), "product_catalog.parquet"))


def test_same_rows_whatever_the_partitioning(spark):
    a = generate.generate_purchases(spark, _catalog(spark), 5000, seed=7, partitions=1)
    b = generate.generate_purchases(spark, _catalog(spark), 5000, seed=7, partitions=13)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    c = generate.generate_purchases(spark, _catalog(spark), 5000, seed=8, partitions=1)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))


def test_distributions_at_a_million_rows(spark):
    cat = _catalog(spark)
    n = 1_000_000
    df = generate.generate_purchases(spark, cat, n, seed=42, anchor_date="2025-06-29")
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("product_price").alias("mean"),
        F.min(F.to_date("purchase_date")).alias("d0"),
        F.max(F.to_date("purchase_date")).alias("d1"),
    ).collect()[0]
    assert stats["n"] == n
    assert abs(float(stats["mean"]) - 100.0) <= 0.2
    assert str(stats["d0"]) == "2025-06-24" and str(stats["d1"]) == "2025-06-30"
    k = cat.select("product_category").distinct().count()
    shares = df.groupBy("product_category").count().collect()
    assert len(shares) == k
    for r in shares:
        assert abs(r["count"] / n - 1 / k) <= 0.005
    pairs = df.select("product_category", "product_name").distinct().join(cat, ["product_category", "product_name"], "left_anti")
    assert pairs.count() == 0
    assert df.where(~F.col("client_ip").rlike(r"^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}$")).count() == 0
