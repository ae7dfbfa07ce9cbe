"""A dated history of the network blocks, so that reports on past purchases keep the countries of their time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators.geo import BLOCK_COLUMNS
from basketflow.plans.releases import BLOCK_FILE, PLACE_FILE
from basketflow.session import new_work_dir
from basketflow.sinks import catalog
from basketflow.sources import geo_release, tables

STATE = [*BLOCK_COLUMNS, "country_name"]


def block_state(blocks: DataFrame, places: DataFrame) -> DataFrame:
    """Each block with the country of its place (NULL for an unknown place)."""
    return blocks.join(places.select("geoname_id", "country_name"), "geoname_id", "left").select(*STATE)


def merge_release(history: DataFrame, state: DataFrame, release_date: dt.date) -> DataFrame:
    """``history`` (STATE, ``valid_from``, ``valid_to``) after ``state`` took effect on ``release_date``.

    ``valid_to`` is the first day on which a row no longer holds; NULL dates are
    open. A block that did not change keeps its row, one that is gone or
    changed ends, and one that is new or changed begins. Merging the same state
    again changes nothing.
    """
    whole = F.struct(*STATE)
    current = history.where("valid_to IS NULL").select("network", whole.alias("old"), "valid_from")
    both = current.join(state.select("network", whole.alias("new")), "network", "full")
    date, still = F.lit(release_date).cast("date"), F.lit(None).cast("date")

    def row(values: str, since, until):
        return F.struct(F.col(values).alias("block"), since.alias("valid_from"), until.alias("valid_to"))

    same = F.coalesce(F.col("old") == F.col("new"), F.lit(False)) | F.col("old").eqNullSafe(F.col("new"))
    ended = F.when(F.col("old").isNotNull(), row("old", F.col("valid_from"), date))
    begun = F.when(F.col("new").isNotNull(), row("new", date, still))
    rows = F.when(same, F.array(row("old", F.col("valid_from"), still))).otherwise(F.array_compact(F.array(ended, begun)))
    merged = both.select(F.inline(rows)).select("block.*", "valid_from", "valid_to")
    return history.where("valid_to IS NOT NULL").select(*STATE, "valid_from", "valid_to").unionByName(merged)


def merge_geo_history(
    spark: SparkSession, data_dir: str, table: str = "network_history", release_date: dt.date = dt.date(2025, 6, 30)
) -> DataFrame:
    """Merge the newer release into ``table``, which starts with the loaded blocks if it does not exist yet."""
    if spark.catalog.tableExists(table):
        history = spark.table(table)
    else:
        loaded = block_state(tables.geo_blocks(spark, data_dir), tables.geo_places(spark, data_dir))
        history = loaded.withColumns({"valid_from": F.lit(None).cast("date"), "valid_to": F.lit(None).cast("date")})
    lines = tables.geo_release_lines(spark, data_dir)
    state = block_state(
        geo_release.release_blocks(lines.where(F.col("file_name") == BLOCK_FILE)),
        geo_release.release_places(lines.where(F.col("file_name") == PLACE_FILE)),
    )
    merged, path = merge_release(history, state, release_date), new_work_dir(spark, "network-history")
    merged.write.parquet(path)  # the table is read until here
    return catalog.replace_table(spark.read.schema(merged.schema).parquet(path), table)
