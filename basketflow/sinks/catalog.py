"""Catalog tables: the event log exposed in place, dimension tables and stored reports.

The event table is a text table partitioned by ``date_tag`` whose partitions
point at the landed day directories; the files are never moved or copied,
and a day is visible only once its directory is attached. Tables written by
jobs are managed: the catalog owns their files and drops them with the table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.sources import event_log as ev

_NAME_RE = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _check_name(table: str) -> str:
    if not _NAME_RE.match(table):
        raise ValueError(f"not a plain table name: {table!r}")
    return table


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_event_table(spark: SparkSession, table: str, location: str) -> None:
    """Text table over ``location``, partitioned by ``date_tag``; no files are touched."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_check_name(table)} (value STRING, date_tag STRING) "
        f"USING text OPTIONS (lineSep '\\n') PARTITIONED BY (date_tag) LOCATION {_sql_text(location)}"
    )


def attach_partitions(spark: SparkSession, table: str, partitions: DataFrame) -> int:
    """Attach each (date_tag, location) row as a partition; attached ones stay unchanged.

    Partition DDL runs on the driver, one statement per day directory; the
    list is the small set of days, never the data.
    """
    rows = partitions.select("date_tag", "location").distinct().collect()
    for r in rows:
        spark.sql(
            f"ALTER TABLE {_check_name(table)} ADD IF NOT EXISTS "
            f"PARTITION (date_tag = {_sql_text(r['date_tag'])}) LOCATION {_sql_text(r['location'])}"
        )
    return len(rows)


def event_table_purchases(spark: SparkSession, table: str) -> DataFrame:
    """Purchases read from the event table: every non-empty line of an attached day.

    Fields that do not parse are NULL and no row is dropped for it; date_tag is
    the partition's own tag.
    """
    lines = spark.table(_check_name(table)).where(F.col("value") != "")
    parsed = ev.with_parsed(lines)
    return parsed.select(*ev.PURCHASE_COLUMNS, "date_tag")


def attached_days(spark: SparkSession, table: str) -> DataFrame:
    """``date_tag`` of every day attached to the event table."""
    names = spark.sql(f"SHOW PARTITIONS {_check_name(table)}")
    return names.select(F.regexp_extract("partition", "^date_tag=(.*)$", 1).alias("date_tag"))


def landed_day_directories(lines: DataFrame) -> DataFrame:
    """Landed ``.../events/yyyy/MM/dd`` directories as (date_tag, location, lines), with their line counts."""
    dirs = (
        lines.select(ev.day_directory("file_path").alias("location"))
        .where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    tag = F.regexp_replace(F.regexp_extract("location", r"([0-9]{4}/[0-9]{2}/[0-9]{2})\z", 1), "/", "-")
    return dirs.select(tag.alias("date_tag"), "location", "lines")


def missing_day_directories(lines: DataFrame, attached: DataFrame) -> DataFrame:
    """Landed day directories (see ``landed_day_directories``) whose location is not among the ``attached``."""
    missing = landed_day_directories(lines).join(attached.select("location"), "location", "left_anti")
    return missing.select("date_tag", "location", "lines")


def replace_table(df: DataFrame, table: str, partition: str | None = None) -> DataFrame:
    """Replace a managed table's contents with ``df`` and return the stored table."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition:
        writer = writer.partitionBy(partition)
    writer.saveAsTable(_check_name(table))
    return df.sparkSession.table(table)
