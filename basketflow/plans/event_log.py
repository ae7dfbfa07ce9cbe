"""Jobs over the landed event lines: parsing, rejects and landing audits.

All of them start from the same single-projection parse
(``basketflow.sources.event_log``), so a line is split once however many
columns a job uses, and filters on the reject reason never change which rows
parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.functions import escaping
from basketflow.functions.values import day_tag, seconds_between
from basketflow.session import new_work_dir
from basketflow.sinks.event_log import read_landed_text
from basketflow.sinks.event_log import write_event_log as write_event_log_files
from basketflow.sources import event_log as ev
from basketflow.plans import sql_views as V
from basketflow.sources import tables


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.event_lines(spark, data_dir)


def _valid(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    parsed = ev.parse_event_lines(_lines(spark, data_dir), keep=keep)
    return parsed.where(F.col("reject_reason").isNull()).drop("reject_reason")


def scan_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line unchanged with its landing day, in both directory layouts."""
    return ev.scan_event_log(tables.event_lines(spark, data_dir))


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed purchases for every non-empty line, with the reject reason."""
    return ev.read_purchases(_lines(spark, data_dir))


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases whose line parses fully."""
    return ev.drop_malformed(_lines(spark, data_dir))


def rejected_rows(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Bad lines with file, landing day and reason, written to a quarantine table.

    The rejects are written as Parquet to ``quarantine_path``, which must not
    exist yet (a fresh folder under the session's checkpoint directory by
    default), and read back from it.
    """
    path = quarantine_path or new_work_dir(spark, "quarantine")
    ev.rejected_rows(_lines(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def strip_escaped_commas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with every backslash-comma deleted, as the older loaders read them."""
    return ev.strip_escaped_commas(tables.event_lines(spark, data_dir))


def count_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines that parse fully, repeats counted each time."""
    return _valid(spark, data_dir).agg(F.count(F.lit(1)).alias("purchases"))


def rejects_by_reason_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per landing day and reason, with their share of the day's non-empty lines."""
    parsed = ev.parse_event_lines(_lines(spark, data_dir)).select("date_tag", "reject_reason")
    per_reason = parsed.groupBy("date_tag", "reject_reason").agg(F.count(F.lit(1)).alias("lines"))
    # At most four rows per day after the aggregation, so the window is small.
    day_lines = F.sum("lines").over(Window.partitionBy("date_tag"))
    return (
        per_reason.withColumn("share", (F.col("lines") / day_lines).cast("double"))
        .where(F.col("reject_reason").isNotNull())
        .select("date_tag", "reject_reason", "lines", "share")
    )


def event_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, empty lines, rejects, valid purchases and arrival range.

    One scan and one aggregation by file; the parse runs on every line and
    empty lines are told apart by their text.
    """
    lines = ev.with_parsed(_lines(spark, data_dir).select("value", "file_path", "ingest_time"))
    empty = F.col("value") == ""
    ok = F.col("reject_reason").isNull()
    return lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(empty, 1)).alias("empty_lines"),
        F.count(F.when(~empty & ~ok, 1)).alias("rejected"),
        F.count(F.when(~empty & ok, 1)).alias("valid"),
        F.min("ingest_time").alias("first_ingest"),
        F.max("ingest_time").alias("last_ingest"),
    ).select(
        "file_path",
        ev.landing_day("file_path").alias("date_tag"),
        "lines",
        "empty_lines",
        "rejected",
        "valid",
        "first_ingest",
        "last_ingest",
    )


def redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty line texts found in two or more files: batches delivered twice."""
    lines = _lines(spark, data_dir).where(F.col("value") != "").select("value", "file_path", "ingest_time")
    per_file = lines.groupBy("value", "file_path").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("ingest_time").alias("_first"), F.max("ingest_time").alias("_last")
    )
    return (
        per_file.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("_copies").alias("copies"),
            F.min("_first").alias("first_ingest"),
            F.max("_last").alias("last_ingest"),
        )
        .where(F.col("files") >= 2)
    )


def repeated_files(lines: DataFrame) -> DataFrame:
    """Files that deliver a batch again: ``file_path`` and ``kept_file``, the earliest file with the same lines.

    Files are compared on their sets of distinct non-empty lines. A set is
    summed up as its size and two sums over the lines' SHA-256 digests, which
    do not depend on order, so no file is gathered in one task.
    """
    digest = F.sha2("value", 256)
    part = lambda at: F.sum(F.conv(F.substring(digest, at, 15), 16, 10).cast("decimal(38,0)"))
    content = (
        lines.where(F.col("value") != "")
        .select("file_path", "value")
        .distinct()
        .groupBy("file_path")
        .agg(F.struct(F.count(F.lit(1)).alias("n"), part(1).alias("a"), part(16).alias("b")).alias("content"))
    )
    began = lines.groupBy("file_path").agg(F.min("ingest_time").alias("first"))
    files = content.join(began, "file_path")
    kept = files.groupBy("content").agg(F.min(F.struct("first", "file_path"))["file_path"].alias("kept_file"))
    return files.join(kept, "content").where("file_path != kept_file").select("file_path", "kept_file")


def drop_redelivered_batches(spark: SparkSession, data_dir: str, dropped_path: str | None = None) -> DataFrame:
    """Every landed line except those of files that deliver an earlier file's batch again.

    The dropped files are listed with the file each repeats in a new table at
    ``dropped_path`` (default: a fresh folder).
    """
    lines = _lines(spark, data_dir).select("value", "file_path", "ingest_time")
    path = dropped_path or new_work_dir(spark, "dropped-files")
    repeated_files(lines).write.parquet(path)
    return lines.join(spark.read.parquet(path), "file_path", "left_anti").select(*lines.columns)


def late_purchases(spark: SparkSession, data_dir: str, days: int = 5) -> DataFrame:
    """Valid purchases that landed more than ``days`` days after their purchase day."""
    # A landing tag that is not a date (possible in the date_tag= layout) gives NULL, not an error.
    late = F.datediff(F.col("date_tag").try_cast("date"), F.col("purchase_date").cast("date"))
    return (
        _valid(spark, data_dir)
        .withColumn("days_late", late.cast("int"))
        .where(F.col("days_late") > days)
    )


def landing_day_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: valid purchases on that day, earlier and later."""
    v = _valid(spark, data_dir).select("date_tag", day_tag("purchase_date").alias("_day"))
    return v.groupBy("date_tag").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(F.when(F.col("_day") == F.col("date_tag"), 1).otherwise(0)).cast("bigint").alias("same_day"),
        F.sum(F.when(F.col("_day") < F.col("date_tag"), 1).otherwise(0)).cast("bigint").alias("earlier"),
        F.sum(F.when(F.col("_day") > F.col("date_tag"), 1).otherwise(0)).cast("bigint").alias("later"),
    )


def approx_ingest_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile seconds from purchase time to arrival, per landing day."""
    v = _valid(spark, data_dir, keep=["ingest_time"]).select(
        "date_tag", seconds_between("purchase_date", "ingest_time").alias("lag")
    )
    q = F.percentile_approx("lag", [0.5, 0.95], accuracy)
    return v.groupBy("date_tag").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "date_tag",
        "n",
        F.col("_q")[0].cast("bigint").alias("lag_p50_s"),
        F.col("_q")[1].cast("bigint").alias("lag_p95_s"),
    )


def fit_generator_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: purchases, titles, and price and time-of-day mean and deviation."""
    v = _valid(spark, data_dir)
    tod = (F.hour("purchase_date") * 3600 + F.minute("purchase_date") * 60 + F.second("purchase_date")).cast("double")
    price = F.col("product_price").cast("double")
    return v.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.countDistinct("product_name").alias("products"),
        F.avg(price).alias("price_mean"),
        F.stddev_pop(price).alias("price_stddev"),
        F.avg(tod).alias("time_mean_s"),
        F.stddev_pop(tod).alias("time_stddev_s"),
    )


def parse_rule_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines on which the three loaders disagree, with what each one made of it.

    * lenient: the catalog table's reader -- every non-empty line is a row, a
      field that does not parse is NULL;
    * stripped: the older jobs -- delete every backslash-comma first, then keep
      only lines that parse fully;
    * strict: this library's reader -- keep lines that parse fully, commas kept.

    One row per non-empty line where acceptance or any field differs between
    them; ``differing_fields`` names the fields whose values differ.
    """
    lines = _lines(spark, data_dir).where(F.col("value") != "").select("value", "file_path")
    lines = lines.withColumn("_stripped", escaping.strip_escaped_commas("value"))
    both = ev.with_parsed(ev.with_parsed(lines), value="_stripped", prefix="s_")
    diffs = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"s_{c}")), F.lit(c)) for c in ev.PURCHASE_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    out = both.select(
        "value",
        "file_path",
        ev.landing_day("file_path").alias("date_tag"),
        F.lit(True).alias("lenient_accepted"),
        F.col("reject_reason").isNull().alias("strict_accepted"),
        F.col("s_reject_reason").isNull().alias("stripped_accepted"),
        "reject_reason",
        F.col("s_reject_reason").alias("stripped_reject_reason"),
        diffs.alias("differing_fields"),
        "product_name",
        F.col("s_product_name").alias("stripped_product_name"),
    )
    return out.where(
        (F.size("differing_fields") > 0) | ~F.col("strict_accepted") | ~F.col("stripped_accepted")
    )


# --- DuckDB statements of the results above (run by the test suite) ---------------------

_PCOLS = "product_name, product_price, purchase_date, product_category, client_ip, date_tag"

SCAN_EVENT_LOG_SQL = f"SELECT value, {V.LANDING_DAY_SQL} AS date_tag FROM event_lines"

READ_PURCHASES_SQL = f"{V.PARSED_WITH} SELECT {_PCOLS}, reject_reason FROM parsed"

DROP_MALFORMED_SQL = f"{V.PARSED_WITH} SELECT {_PCOLS} FROM valid_lines"

REJECTED_ROWS_SQL = f"{V.PARSED_WITH} SELECT value, file_path, date_tag, reject_reason FROM parsed WHERE reject_reason IS NOT NULL"

STRIP_ESCAPED_COMMAS_SQL = r"SELECT replace(value, '\,', '') AS value, file_path FROM event_lines"

COUNT_PURCHASES_SQL = f"{V.PARSED_WITH} SELECT count(*) AS purchases FROM valid_lines"

REJECTS_BY_REASON_PER_DAY_SQL = f"""{V.PARSED_WITH},
c AS (SELECT date_tag, reject_reason, count(*) AS lines FROM parsed GROUP BY 1, 2)
SELECT * FROM (SELECT date_tag, reject_reason, lines, lines / sum(lines) OVER (PARTITION BY date_tag) AS share FROM c)
WHERE reject_reason IS NOT NULL"""

EVENT_FILE_STATS_SQL = f"""{V.PARSED_WITH},
r AS (SELECT file_path, count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected,
             count(*) FILTER (WHERE reject_reason IS NULL) AS valid FROM parsed GROUP BY 1)
SELECT e.file_path, {V.LANDING_DAY_SQL.replace('file_path', 'e.file_path')} AS date_tag, count(*) AS lines,
       count(*) FILTER (WHERE value = '') AS empty_lines, coalesce(any_value(r.rejected), 0) AS rejected,
       coalesce(any_value(r.valid), 0) AS valid, min(ingest_time) AS first_ingest, max(ingest_time) AS last_ingest
FROM event_lines e LEFT JOIN r ON e.file_path = r.file_path GROUP BY e.file_path"""

REDELIVERED_LINES_SQL = """
SELECT value, count(DISTINCT file_path) AS files, count(*) AS copies, min(ingest_time) AS first_ingest,
       max(ingest_time) AS last_ingest
FROM event_lines WHERE value <> '' GROUP BY value HAVING count(DISTINCT file_path) >= 2"""

LATE_PURCHASES_SQL = f"""{V.PARSED_WITH}
SELECT * FROM (SELECT {_PCOLS}, CAST(date_diff('day', CAST(purchase_date AS DATE), CAST(date_tag AS DATE)) AS INTEGER) AS days_late
               FROM valid_lines) WHERE days_late > 5"""

LANDING_DAY_MISMATCH_SQL = f"""{V.PARSED_WITH},
d AS (SELECT date_tag, strftime(purchase_date, '%Y-%m-%d') AS day FROM valid_lines)
SELECT date_tag, count(*) AS purchases, count(*) FILTER (WHERE day = date_tag) AS same_day,
       count(*) FILTER (WHERE day < date_tag) AS earlier, count(*) FILTER (WHERE day > date_tag) AS later
FROM d GROUP BY 1"""

FIT_GENERATOR_PARAMETERS_SQL = f"""{V.PARSED_WITH},
d AS (SELECT product_category, product_name, CAST(product_price AS DOUBLE) AS price,
             CAST(hour(purchase_date) * 3600 + minute(purchase_date) * 60 + second(purchase_date) AS DOUBLE) AS tod
      FROM valid_lines)
SELECT product_category, count(*) AS purchases, count(DISTINCT product_name) AS products,
       avg(price) AS price_mean, stddev_pop(price) AS price_stddev, avg(tod) AS time_mean_s, stddev_pop(tod) AS time_stddev_s
FROM d GROUP BY 1"""


def write_event_log(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the typed purchase records back as escaped lines in day directories.

    Lines go to ``out_path`` (a fresh folder under the checkpoint root by
    default) as text in one ``date_tag=<day>`` directory per landing day, and
    are read back from there.
    """
    out = out_path or new_work_dir(spark, "event-log")
    write_event_log_files(tables.purchase_records(spark, data_dir), out)
    return read_landed_text(spark, out)


WRITE_EVENT_LOG_SQL = r"""
SELECT concat_ws(',',
         coalesce(replace(replace(product_name, '\', '\\'), ',', '\,'), '\N'),
         coalesce(rtrim(rtrim(CAST(product_price AS VARCHAR), '0'), '.'), '\N'),
         coalesce(strftime(purchase_date, '%Y-%m-%d %H:%M:%S'), '\N'),
         coalesce(replace(replace(product_category, '\', '\\'), ',', '\,'), '\N'),
         coalesce(replace(replace(client_ip, '\', '\\'), ',', '\,'), '\N')) AS value,
       date_tag
FROM purchase_records"""
