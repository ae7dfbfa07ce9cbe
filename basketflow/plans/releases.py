"""Newer releases of the network blocks and places: importing one, and what it would change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.values import TOTAL_TYPE
from basketflow.operators import geo
from basketflow.session import new_work_dir
from basketflow.sinks import catalog
from basketflow.sources import geo_release, tables

BLOCK_FILE, PLACE_FILE = "country-blocks-ipv4.csv", "country-locations-en.csv"


def import_geo_release(
    spark: SparkSession,
    block_files: str | list[str],
    place_files: str | list[str],
    blocks_table: str = "network_blocks",
    places_table: str = "network_places",
    rejects_path: str | None = None,
) -> DataFrame:
    """Replace the managed block and place tables with a published release.

    Damaged lines go to a table at ``rejects_path`` (must not exist yet;
    default: a fresh folder) with their file and line number. Returns every
    block with the country of its place.
    """
    block_lines = geo_release.numbered_lines(spark, block_files)
    place_lines = geo_release.numbered_lines(spark, place_files)
    damaged = geo_release.damaged_lines(block_lines, place_lines)
    damaged.write.parquet(rejects_path or new_work_dir(spark, "damaged-release-lines"))
    places = catalog.replace_table(geo_release.release_places(place_lines), places_table)
    blocks = catalog.replace_table(geo_release.release_blocks(block_lines), blocks_table)
    return blocks.join(places.select("geoname_id", "country_iso_code", "country_name"), "geoname_id", "left").select(
        *geo.BLOCK_COLUMNS, "country_iso_code", "country_name"
    )


def country_moves(purchases: DataFrame, old: tuple[DataFrame, DataFrame], new: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Purchases and spend per pair of countries that two (blocks, places) releases disagree on.

    Each purchase passes two broadcast lookups; only the pairs are shuffled.
    """
    priced = purchases.select("client_ip", "product_price")
    before = geo.lookup_country(priced, *old).withColumnRenamed("country_name", "old_country_name")
    after = geo.lookup_country(before, *new).withColumnRenamed("country_name", "new_country_name")
    return (
        after.where(~F.col("old_country_name").eqNullSafe(F.col("new_country_name")))
        .groupBy("old_country_name", "new_country_name")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("product_price").cast(TOTAL_TYPE).alias("spent_total"))
    )


def geo_release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a newer release would move between countries, before switching to it."""
    lines = tables.geo_release_lines(spark, data_dir)
    return country_moves(
        geo.valid_purchases(tables.purchase_records(spark, data_dir)),
        (tables.geo_blocks(spark, data_dir), tables.geo_places(spark, data_dir)),
        (
            geo_release.release_blocks(lines.where(F.col("file_name") == BLOCK_FILE)),
            geo_release.release_places(lines.where(F.col("file_name") == PLACE_FILE)),
        ),
    )
