"""Client addresses shortened in lines that landed long ago, so the log keeps no personal data longer than needed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.network import OCTET_RE
from basketflow.plans import sql_views as V
from basketflow.session import own_session

#: An address that no digit or dot touches; its first three octets are the group.
ADDRESS = rf"(?<![0-9.])((?:{OCTET_RE}\.){{3}}){OCTET_RE}(?![0-9.])"

LINE = ["value", "file_path", "ingest_time"]


def shortened_addresses(text: str | Column) -> Column:
    """``text`` with 0 for the last octet of every valid address in it; all else stays byte for byte."""
    return F.regexp_replace(text, ADDRESS, "$10")


def anonymise_old_addresses(spark: SparkSession, table: str, keep_days: int = 7) -> DataFrame:
    """Shorten the addresses in ``table``'s lines that landed more than ``keep_days`` days before its latest day.

    The table has (value, file_path, ingest_time) by ``date_tag``, the landing
    day. Only old days that still hold a longer address are written again, in
    place of their partitions; the files of all other days are not touched. The
    old files stay until all new ones are complete, and a run that broke off is
    finished by the next one.
    Returns every line.
    """
    session = own_session(spark, {
        # Replaces the partitions after the write, so the table itself can be read for it.
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # A task that reads small files of several days keeps a file open for each instead of sorting its lines.
        "spark.sql.maxConcurrentOutputFileWriters": "32",
    })
    lines = session.table(table)
    day = F.unix_date(F.col("date_tag").try_cast("date"))
    old = day < _latest_day(session, table, day) - keep_days
    short = shortened_addresses("value")
    changed = lines.where(old & (F.col("value") != short)).select("date_tag").distinct()
    days = [r[0] for r in changed.collect()]  # landing days
    if days:
        rewritten = lines.where(F.col("date_tag").isin(days)).select(short.alias("value"), *LINE[1:], "date_tag")
        rewritten.write.mode("overwrite").insertInto(table)
        spark.catalog.refreshTable(table)
    return spark.table(table).select(*LINE)


def _latest_day(spark: SparkSession, table: str, day: Column) -> int:
    """The largest ``day`` among ``table``'s lines, from the partition names; 0 if no line has one.

    A partition may be empty, so the newest ones are tried until one has a line.
    """
    names = spark.sql(f"SHOW PARTITIONS {table}")
    tags = names.select(F.url_decode(F.substring_index("partition", "=", -1)).alias("date_tag"))  # names are escaped
    days = sorted({r[0] for r in tags.select(day).collect()} - {None}, reverse=True)
    return next((d for d in days if not spark.table(table).where(day == d).isEmpty()), 0)


# --- DuckDB statement of the result above (run by the test suite) ------------------------

ANONYMISE_OLD_ADDRESSES_SQL = rf"""
WITH lines AS (SELECT *, {V.LANDING_DAY_SQL} AS day FROM event_lines),
runs AS (SELECT *, regexp_extract_all(value, '[0-9.]+|[^0-9.]+') AS runs,
                day < CAST((SELECT max(CAST(day AS DATE)) FROM lines) - 7 AS VARCHAR) AS old FROM lines)
SELECT CASE WHEN old THEN array_to_string(list_transform(runs, lambda r: CASE WHEN regexp_full_match(r, '{V.IPV4}')
         THEN regexp_extract(r, '^(.*\.)', 1) || '0' ELSE r END), '') ELSE value END AS value, file_path, ingest_time
FROM runs"""
