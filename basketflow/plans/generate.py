"""Generating purchase tables from the product catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow.sources import generate, tables


def generate_purchases(
    spark: SparkSession, data_dir: str, n: int | None = None, seed: int = 42, anchor_date: str = "2025-06-29"
) -> DataFrame:
    """Purchases drawn from the catalogue; ``n`` defaults to the purchase table's size."""
    if n is None:
        n = tables.purchase_records(spark, data_dir).count()
    return generate.generate_purchases(spark, tables.product_catalog(spark, data_dir), n, seed, anchor_date)
