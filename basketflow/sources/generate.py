"""Reproducible synthetic purchases with the event producer's distributions.

Every random draw is a hash of (row id, seed, field), so a row depends only
on its id: the same parameters give the same rows however Spark splits the
work, and any size can be generated in parallel from ``spark.range``.

Distributions:

* category uniform over the catalogue's categories, title uniform within it;
* price in cents ``abs(trunc(Normal(10000, 3000)))``;
* day uniform over ``anchor_date - 5`` .. ``anchor_date + 1``;
* time of day ``abs(Normal(43200 s, 8640 s)) mod 86400`` whole seconds;
* client address uniform over all 2^32 addresses.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.functions.network import number_to_ip
from basketflow.functions.values import PRICE_TYPE

_MANTISSA = (1 << 53) - 1


def _uniform(seed: int, field: int) -> Column:
    """Uniform [0, 1) draw from the row id; independent per field."""
    h = F.xxhash64(F.col("id"), F.lit(seed), F.lit(field))
    return (h.bitwiseAND(F.lit(_MANTISSA))).cast("double") / float(1 << 53)


def _normal(seed: int, field: int) -> Column:
    """Standard normal draw by the Box-Muller transform."""
    u1 = F.lit(1.0) - _uniform(seed, field)  # (0, 1], so the log is finite
    u2 = _uniform(seed, field + 1)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def catalogue_index(catalog: DataFrame) -> DataFrame:
    """(cat_index, product_category, titles) with titles sorted; one row per category.

    The window runs over one row per category, a catalogue-sized input.
    """
    cats = catalog.groupBy("product_category").agg(F.array_sort(F.collect_set("product_name")).alias("titles"))
    return cats.withColumn("cat_index", F.row_number().over(Window.orderBy("product_category")) - 1)


def generate_purchases(
    spark: SparkSession, catalog: DataFrame, n: int, seed: int = 42, anchor_date: str = "2025-06-29",
    partitions: int | None = None,
) -> DataFrame:
    """``n`` purchases drawn from ``catalog`` (product_category, product_name)."""
    cats = catalogue_index(catalog)
    k = cats.agg(F.count(F.lit(1))).scalar()
    rows = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    cents = F.abs((F.lit(10000.0) + F.lit(3000.0) * _normal(seed, 3)).cast("bigint"))
    seconds = F.abs((F.lit(43200.0) + F.lit(8640.0) * _normal(seed, 5)).cast("bigint")) % 86400
    day = F.date_add(F.date_sub(F.to_date(F.lit(anchor_date)), 5), F.floor(_uniform(seed, 7) * 7).cast("int"))
    ip = F.floor(_uniform(seed, 8) * float(1 << 32)).cast("bigint")
    drawn = rows.select(
        F.floor(_uniform(seed, 1) * k).cast("int").alias("cat_index"),
        _uniform(seed, 2).alias("_u_title"),
        (cents.cast("decimal(20,0)") / 100).cast(PRICE_TYPE).alias("product_price"),
        (F.to_timestamp_ntz(F.date_format(day, "yyyy-MM-dd")) + F.make_dt_interval(secs=seconds.cast("int")))
        .alias("purchase_date"),
        number_to_ip(ip).alias("client_ip"),
    )
    # One row per category: Spark's planner broadcasts it by its size estimate.
    joined = drawn.join(cats, "cat_index")
    title = F.element_at("titles", (F.floor(F.col("_u_title") * F.size("titles")) + 1).cast("int"))
    return joined.select(
        title.alias("product_name"), "product_price", "purchase_date", "product_category", "client_ip"
    )
