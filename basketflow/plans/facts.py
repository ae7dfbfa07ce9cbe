"""The log as tables that are quick to read: located purchases by day, and fewer, larger files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.values import day_tag
from basketflow.operators import geo
from basketflow.plans import sql_views as V
from basketflow.session import new_work_dir
from basketflow.sinks import catalog
from basketflow.sinks.event_log import read_landed_text
from basketflow.sources import event_log as ev
from basketflow.sources import tables


def build_purchase_facts(
    spark: SparkSession, data_dir: str, table: str = "purchase_facts", rejects_path: str | None = None,
    line_paths: list[str] | None = None,
) -> DataFrame:
    """Replace ``table`` with all valid purchases and their country, partitioned by purchase day.

    Reads the landed text files in ``line_paths`` if given, else the event_lines
    table. Rejected lines go to a new table at ``rejects_path`` (default: a
    fresh folder) with their file and reason.
    """
    lines = ev.read_event_log(spark, line_paths) if line_paths else tables.event_lines(spark, data_dir)
    ev.rejected_rows(lines).write.parquet(rejects_path or new_work_dir(spark, "rejects"))
    located = geo.lookup_country(
        ev.drop_malformed(lines), tables.geo_blocks(spark, data_dir), tables.geo_places(spark, data_dir)
    )
    facts = located.select(
        *ev.PURCHASE_COLUMNS, "country_name", "date_tag", day_tag("purchase_date").alias("purchase_day")
    )
    # A day's rows come together before the write; adaptive execution splits large days.
    return catalog.replace_table(facts.hint("rebalance", F.col("purchase_day")), table, partition="purchase_day")


def _day_contents(lines: DataFrame) -> DataFrame:
    """Per day: lines, bytes with line breaks, files, and a sum of line hashes that no order changes."""
    per_file = lines.groupBy("date_tag", "file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("value") + F.lit(1).cast("bigint")).alias("bytes"),
        F.sum(F.xxhash64("value").cast("decimal(38,0)")).alias("content"),
    )
    return per_file.groupBy("date_tag").agg(
        F.sum("lines").alias("lines"), F.sum("bytes").alias("bytes"), F.sum("content").alias("content"),
        F.count(F.lit(1)).alias("files"),
    )


def compact_event_log(
    spark: SparkSession, data_dir: str, target_bytes: int = 134217728, path: str | None = None,
    line_paths: list[str] | None = None,
) -> DataFrame:
    """Rewrite each landing day's lines as few text files of about ``target_bytes``.

    The new log goes to ``path`` (must not exist yet; default: a fresh folder),
    one ``date_tag=<day>`` directory per day. It is read back, and the job fails
    if a day's lines are not the ones that were there before.
    """
    lines = ev.read_event_log(spark, line_paths) if line_paths else tables.event_lines(spark, data_dir)
    lines = lines.select(
        F.coalesce("value", F.lit("")).alias("value"), "file_path", ev.landing_day("file_path").alias("date_tag")
    )
    stats, out = new_work_dir(spark, "days"), path or new_work_dir(spark, "compacted")
    _day_contents(lines).write.parquet(stats)
    before = spark.read.parquet(stats)
    days = before.select(F.col("date_tag").alias("day"), F.ceil(F.col("bytes") / target_bytes).alias("n"))
    total = days.agg(F.sum("n")).first()[0] or 1

    # The draw is made on the scan, whose order a lost task repeats, so a line keeps its file.
    drawn = lines.select("value", "date_tag", F.rand(7).alias("draw"))
    placed = drawn.join(F.broadcast(days), F.col("date_tag").eqNullSafe(F.col("day")))  # one row per landing day
    files = placed.select("value", "date_tag", F.floor(F.col("draw") * F.col("n")).alias("file"))
    spread = files.repartition(total, "date_tag", "file").select("value", "date_tag")
    spread.write.partitionBy("date_tag").option("lineSep", "\n").text(out)

    landed = read_landed_text(spark, out).select("value", "date_tag", F.col("_metadata.file_path").alias("file_path"))
    after = _day_contents(landed).select(F.struct("date_tag", "lines", "bytes", "content").alias("kept"), "files")
    compared = before.select(
        F.struct("date_tag", "lines", "bytes", "content").alias("kept"), F.col("files").alias("files_before")
    ).join(after.withColumnRenamed("files", "files_after"), "kept", "full")
    if not compared.where("files_before IS NULL OR files_after IS NULL").isEmpty():
        raise RuntimeError(f"the lines in {out} differ from those of the log; keep the old files")
    return compared.select("kept.date_tag", "kept.lines", "kept.bytes", "files_before", "files_after")


# --- DuckDB statements of the results above (run by the test suite) ---------------------

BUILD_PURCHASE_FACTS_SQL = f"""{V.PARSED_WITH},{V.BLOCK_RANGES_CTE},{V.NAMED_BLOCKS_CTE},
numbered AS (SELECT *, {V.ip_number_sql('client_ip')} AS ip, row_number() OVER () AS rid FROM valid_lines),
best AS (SELECT rid, arg_min(nb.country_name, (-nb.prefix_len, nb.country_name)) AS country_name
         FROM numbered JOIN named_blocks nb ON ip BETWEEN nb.ip_lo AND nb.ip_hi GROUP BY rid)
SELECT product_name, product_price, purchase_date, product_category, client_ip, country_name, date_tag,
       strftime(purchase_date, '%Y-%m-%d') AS purchase_day
FROM numbered LEFT JOIN best USING (rid)"""

# Every day of the test tables fits one file.
COMPACT_EVENT_LOG_SQL = f"""
SELECT {V.LANDING_DAY_SQL} AS date_tag, count(*) AS lines,
       CAST(sum(strlen(coalesce(value, '')) + 1) AS BIGINT) AS bytes, count(DISTINCT file_path) AS files_before,
       CAST(1 AS BIGINT) AS files_after
FROM event_lines GROUP BY 1"""
