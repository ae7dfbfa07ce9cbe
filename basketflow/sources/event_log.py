"""The landed event log: scanning lines and parsing them into purchases.

Lines are read as text (``spark.read.text`` with file metadata, or a table
with ``value`` and ``file_path`` columns). Parsing is native expressions
only: one split per line (a regex only when the line holds a backslash), then
per-field string checks, each evaluated once per line. Bad lines
are never silently dropped: every non-empty line gets either a typed row or a
reject reason, in this order of precedence:

* ``field_count`` -- not exactly five fields, or a lone trailing backslash;
* ``bad_price``   -- price not ``[0-9]+(.[0-9]+)?``;
* ``bad_date``    -- time not exactly ``yyyy-MM-dd HH:mm:ss`` or not a real time.

An invalid client address is not a reason: the row is a purchase that no
country can be found for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions import escaping
from basketflow.functions.once import with_columns_once
from basketflow.functions.values import is_price_text, price_digits, time_from_text

PURCHASE_COLUMNS = ["product_name", "product_price", "purchase_date", "product_category", "client_ip"]
FIELD_COUNT = "field_count"
BAD_PRICE = "bad_price"
BAD_DATE = "bad_date"

#: How the names of files end that the ingest agent has not finished.
UNFINISHED = ".tmp"

def landing_day(file_path: str | Column) -> Column:
    """Landing day of a file from its path, in either directory layout.

    ``.../yyyy/MM/dd/<file>`` gives ``yyyy-MM-dd``; ``.../date_tag=D/<file>`` gives D.
    Worked out with a few cheap string functions on the path's last
    components (fixed slash positions, digits by translation), as it runs
    once per line.
    """
    fp = F.col(file_path) if isinstance(file_path, str) else file_path
    tail = F.substring_index(fp, "/", -4)  # yyyy/MM/dd/<file> in the dated layout
    ymd = F.left(tail, F.lit(10))
    dated = (
        (F.substring(tail, 5, 1) == "/")
        & (F.substring(tail, 8, 1) == "/")
        & (F.substring(tail, 11, 1) == "/")
        & (F.length(F.translate(ymd, "0123456789", "")) == 2)
    )
    key_tail = F.substring_index(fp, "/date_tag=", -1)  # D/<file> in the keyed layout
    key = F.substring_index(key_tail, "/", 1)
    direct = F.concat(key, F.lit("/"), F.substring_index(key_tail, "/", -1)) == key_tail  # file right inside
    return (
        F.when(dated, F.replace(ymd, F.lit("/"), F.lit("-")))
        .when((F.instr(fp, "/date_tag=") > 0) & direct, key)
        .cast("string")
    )


def day_directory(file_path: str | Column) -> Column:
    """Directory of a file in the ``.../events/yyyy/MM/dd`` layout, else NULL."""
    fp = F.col(file_path) if isinstance(file_path, str) else file_path
    return F.when(
        fp.rlike(r"/events/[0-9]{4}/[0-9]{2}/[0-9]{2}/[^/]*\z"),
        F.regexp_extract(fp, r"^(.*)/[^/]*\z", 1),
    )


def read_event_log(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read landed text files as (value, file_path), one row per line.

    A path may name files, day directories or the log's root: files are found
    at any depth, whichever directory layout they are in. Files that the
    ingest agent is still writing (``*.tmp``) are left out; they come back
    under their final name. Lines are split on ``\\n`` only, so a carriage return stays part of its line.
    """
    return (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", True)
        .text(paths)
        .select("value", F.col("_metadata.file_path").alias("file_path"))
        .where(~F.col("file_path").endswith(UNFINISHED))
    )


def day_glob(root: str, days: list[str]) -> str:
    """One path pattern matching the files of the given landing days in both layouts.

    ``days`` are ``yyyy-MM-dd`` tags; the pattern names ``<root>/yyyy/MM/dd/*``
    and ``<root>/date_tag=yyyy-MM-dd/*`` for each, so a daily run lists and
    reads only its own directories instead of the whole log.
    """
    if not days:
        raise ValueError("no days given")
    dirs = []
    for day in days:
        y, m, d = day.split("-")
        dirs += [f"{y}/{m}/{d}", f"date_tag={day}"]
    return f"{root.rstrip('/')}/{{{','.join(dirs)}}}/*"


def scan_event_log(lines: DataFrame) -> DataFrame:
    """Every landed line unchanged, with the landing day of its file."""
    return lines.select("value", landing_day("file_path").alias("date_tag"))


def with_parsed(lines: DataFrame, value: str = "value", prefix: str = "") -> DataFrame:
    """Adds the parsed purchase fields of the line in column ``value``.

    New columns (each name preceded by ``prefix``): the five purchase columns
    and ``reject_reason``. Existing columns are kept; no row is dropped. The
    line is split once; each field is then unescaped and checked once, however
    many later filters or columns use it.
    """
    f_col, lone_col, n_col, price_col, time_col = (
        f"_{prefix}f", f"_{prefix}lone", f"_{prefix}n", f"_{prefix}price", f"_{prefix}time"
    )
    split = lines.select(
        "*",
        escaping.split_escaped(value).alias(f_col),
        escaping.has_lone_trailing_backslash(value).alias(lone_col),
    )
    name, price_txt, time_txt, category, ip = [escaping.unescape_field(F.get(F.col(f_col), i)) for i in range(5)]
    fields = split.select(
        "*",
        F.size(f_col).alias(n_col),
        name.alias(f"_{prefix}name"),
        price_txt.alias(price_col),
        time_txt.alias(time_col),
        category.alias(f"_{prefix}category"),
        ip.alias(f"_{prefix}ip"),
    )
    purchase_date = time_from_text(time_col)
    price_ok = is_price_text(price_col)
    reason = (
        F.when(F.col(lone_col) | (F.col(n_col) != 5), F.lit(FIELD_COUNT))
        .when(~price_ok, F.lit(BAD_PRICE))
        .when(purchase_date.isNull(), F.lit(BAD_DATE))
    )
    # Only the small derived columns pass the evaluate-once barrier; the text
    # fields are plain columns, so their strings are not copied again.
    typed = with_columns_once(
        fields,
        {
            f"{prefix}product_price": F.when(price_ok, price_digits(price_col)),
            f"{prefix}purchase_date": purchase_date,
            f"{prefix}reject_reason": reason.cast("string"),
        },
    )
    added = {f"{prefix}{c}" for c in [*PURCHASE_COLUMNS, "reject_reason"]}
    return typed.select(
        *[c for c in lines.columns if c not in added],
        F.col(f"_{prefix}name").alias(f"{prefix}product_name"),
        f"{prefix}product_price",
        f"{prefix}purchase_date",
        F.col(f"_{prefix}category").alias(f"{prefix}product_category"),
        F.col(f"_{prefix}ip").alias(f"{prefix}client_ip"),
        f"{prefix}reject_reason",
    )


def parse_event_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed purchases for every non-empty line, with ``reject_reason``.

    ``lines`` needs ``value`` and ``file_path``. The output has the purchase
    columns, ``date_tag`` (landing day), ``reject_reason`` and any extra input
    columns named in ``keep``. Empty lines are skipped; repeated lines give
    repeated rows.
    """
    keep = keep or []
    needed = list(dict.fromkeys(["value", "file_path", *keep]))
    parsed = with_parsed(lines.where(F.col("value") != "").select(*needed))
    return parsed.select(
        *PURCHASE_COLUMNS,
        landing_day("file_path").alias("date_tag"),
        "reject_reason",
        *keep,
    )


def read_purchases(lines: DataFrame) -> DataFrame:
    """Typed purchase table: one row per non-empty line, with its reject reason."""
    return parse_event_lines(lines)


def drop_malformed(lines: DataFrame) -> DataFrame:
    """Purchases whose line parses fully; the rows the reports use."""
    return parse_event_lines(lines).where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected_rows(lines: DataFrame) -> DataFrame:
    """Bad non-empty lines with file, landing day and the first reason that applies."""
    parsed = parse_event_lines(lines, keep=["value", "file_path"])
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "value", "file_path", "date_tag", "reject_reason"
    )


def strip_escaped_commas(lines: DataFrame) -> DataFrame:
    """Raw lines with every backslash-comma pair deleted, as the older loaders did."""
    return lines.select(escaping.strip_escaped_commas("value").alias("value"), "file_path")
