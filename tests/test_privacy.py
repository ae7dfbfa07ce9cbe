"""Shortened client addresses: which ones, in which days, and what stays as it was."""

from __future__ import annotations

import os
import uuid
from collections import Counter

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from basketflow.plans.privacy import ANONYMISE_OLD_ADDRESSES_SQL, anonymise_old_addresses, shortened_addresses
from basketflow.session import checkpoint_root, own_session
from basketflow.sinks.catalog import replace_table
from basketflow.sources import event_log as ev
from basketflow.sources import tables
from tests.conftest import data_dir, duckdb_views


def test_only_valid_addresses_change(spark):
    # Made-up texts and what is left of them.
    texts = {
        "a,1.25,2025-06-02 10:00:00,b,100.72.14.9": "a,1.25,2025-06-02 10:00:00,b,100.72.14.0",
        "1.2.3.4 and 255.255.255.255;010.001.1.77": "1.2.3.0 and 255.255.255.0;010.001.1.0",
        "1.2.3.4.5 1.2.3 256.1.1.1 1.2.3.999 .1.2.3.4 1.2.3.4.": "1.2.3.4.5 1.2.3 256.1.1.1 1.2.3.999 .1.2.3.4 1.2.3.4.",
        "9.9.9.0": "9.9.9.0", "": "", "x1.1.1.1y": "x1.1.1.0y",
    }
    df = spark.createDataFrame([(t,) for t in texts], "t STRING").select("t", shortened_addresses("t").alias("s"))
    assert {r.t: r.s for r in df.collect()} == texts
    assert df.where(shortened_addresses("s") != F.col("s")).isEmpty()


def test_old_days_are_rewritten_and_young_ones_left(spark):
    d, table = data_dir("odd"), f"log_{uuid.uuid4().hex[:8]}"
    lines = tables.event_lines(spark, d).withColumn("date_tag", ev.landing_day("file_path"))
    replace_table(lines, table, "date_tag")

    def files():
        return {f: os.path.getmtime(f.removeprefix("file:")) for f in spark.table(table).inputFiles()}

    before = files()
    got = anonymise_old_addresses(spark, table)
    want = duckdb_views(d).execute(ANONYMISE_OLD_ADDRESSES_SQL).fetchall()
    assert got.columns == ["value", "file_path", "ingest_time"] and Counter(map(tuple, got.collect())) == Counter(want)
    after = files()
    days = sorted({f.split("date_tag=")[1][:10] for f in before})
    assert {f for f in before if after.get(f) == before[f]} == {f for f in before if f.split("date_tag=")[1][:10] >= days[-8]}
    reasons = [Counter(r.reject_reason for r in ev.read_purchases(df).collect()) for df in (lines, got)]
    assert reasons[0] == reasons[1]
    anonymise_old_addresses(spark, table)
    assert files() == after


def test_old_days_are_rewritten_without_a_copy_elsewhere(spark):
    # Made-up lines; the latest day that has any is 2025-06-10.
    lines = [
        ("a 1.2.3.4", "2025-06-01"), ("a 1.2.3.4", "2025-06-01"), ("", "2025-06-01"), (None, "2025-06-01"),
        ("b 1.2.3.4", "2025-06-02"), ("c 1.2.3.4", "2025-06-03"), ("d 1.2.3.4", "2025-06-10"),
        ("e 1.2.3.4", None), ("f 1.2.3.4", "unknown"),
    ]
    table, scratch = f"log_{uuid.uuid4().hex[:8]}", f"{checkpoint_root(spark).removeprefix('file:')}/basketflow"
    df = spark.createDataFrame(lines, "value STRING, date_tag STRING")
    replace_table(df.selectExpr("value", "'f' AS file_path", "localtimestamp() AS ingest_time", "date_tag"), table, "date_tag")
    spark.sql(f"ALTER TABLE {table} ADD PARTITION (date_tag = '2025-07-01')")  # a day without lines

    before = set(os.listdir(scratch)) if os.path.exists(scratch) else set()
    got = anonymise_old_addresses(spark, table)
    assert Counter(r.value for r in got.collect()) == Counter(
        v.replace("1.2.3.4", "1.2.3.0") if v and day in ("2025-06-01", "2025-06-02") else v for v, day in lines
    )
    tags = Counter(r.date_tag for r in spark.table(table).select("date_tag").collect())
    assert tags == Counter(day for _, day in lines)
    assert (set(os.listdir(scratch)) if os.path.exists(scratch) else set()) == before


def test_a_table_without_lines_stays_empty(spark):
    table = f"log_{uuid.uuid4().hex[:8]}"
    empty = spark.createDataFrame([], "value STRING, file_path STRING, ingest_time TIMESTAMP_NTZ, date_tag STRING")
    replace_table(empty, table, "date_tag")
    assert anonymise_old_addresses(spark, table).isEmpty()


def test_own_session_has_the_options_and_database_of_the_other(spark):
    mode, rows = "spark.sql.sources.partitionOverwriteMode", "spark.sql.parquet.columnarReaderBatchSize"
    database, before = f"db_{uuid.uuid4().hex[:8]}", spark.catalog.currentDatabase()
    spark.sql(f"CREATE DATABASE {database}")
    SparkSession.builder.config("spark.executor.memory", "999m").getOrCreate()  # too late to count, but the session lists it
    spark.catalog.setCurrentDatabase(database)
    spark.conf.set(rows, "1000")
    try:
        own = own_session(spark, {mode: "dynamic"})
    finally:
        spark.conf.unset(rows)
        spark.catalog.setCurrentDatabase(before)
    assert (own.conf.get(rows), own.catalog.currentDatabase(), own.conf.get(mode).lower()) == ("1000", database, "dynamic")
    assert spark.conf.get(mode).lower() == "static"
