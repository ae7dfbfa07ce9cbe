"""Parsing escaped event lines: precedence of reasons, escapes, layouts and the write/read round trip."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from basketflow.sources import event_log as ev
from tests.conftest import data_dir

# Made-up landed lines covering each rule; the blank line is the end-of-batch marker.
DIRTY = [
    "Plain,100.25,2019-05-13 12:00:00,A,10.0.0.1",
    "Salt\\, Pepper,99.5,2019-05-13 12:00:01,A,10.1.2.3",
    "Slash\\\\,7,2019-05-12 23:59:59,B,215.0.0.1",
    "",
    "Fraction,1.239,2019-05-14 00:00:00,B,192.0.2.1",
    "BadPrice,x,2019-05-13 12:00:00,A,10.0.0.1",
    "BadDate,1,13/05/2019,A,10.0.0.1",
    "Short,1",
    "Extra,1,2019-05-13 12:00:00,A,10.0.0.1,z",
    "BadIp,1,2019-05-13 12:00:00,A,1.2.3.256",
]
PATH = "hdfs://namenode:8020/events/2019/05/13/FlumeData.1"


def _lines(spark, values, path=PATH):
    return spark.createDataFrame([(v, path) for v in values], "value STRING, file_path STRING")


def test_dirty_lines(spark):
    parsed = ev.read_purchases(_lines(spark, DIRTY)).collect()
    assert len(parsed) == 9
    reasons = {r["product_name"]: r["reject_reason"] for r in parsed}
    assert reasons["BadPrice"] == "bad_price"
    assert reasons["BadDate"] == "bad_date"
    assert reasons["Short"] == "field_count"
    assert reasons["Extra"] == "field_count"
    good = ev.drop_malformed(_lines(spark, DIRTY)).collect()
    assert sorted(r["product_name"] for r in good) == sorted(["Plain", "Salt, Pepper", "Slash\\", "Fraction", "BadIp"])
    assert sum(r["product_price"] for r in good) == Decimal("208.98")
    assert {r["date_tag"] for r in good} == {"2019-05-13"}
    assert [r["product_price"] for r in good if r["product_name"] == "Fraction"] == [Decimal("1.23")]


def test_reasons_follow_precedence_and_escapes(spark):
    lines = [
        "a,x,bad,c,1.2.3.4",  # price checked before time
        "a,1,2025-06-01 10:00:00,c,1.2.3.4\\",  # lone trailing backslash, dropped
        "a\\\\,1,2025-06-01 10:00:00,c,1.2.3.4\\\\",  # escaped trailing backslash is fine
        "\\N,1,2025-06-01 10:00:00,\\N,\\N",  # \N fields are NULL
        "a,\\N,2025-06-01 10:00:00,c,d",
        "a\\x,1,2025-06-01 10:00:00,c\\,d,e",
        "a\r,1,2025-06-01 10:00:00,c,d",
        " Lead,1,2025-06-01 10:00:00,c,d",
        "a;1;2025-06-01 10:00:00;c;d",
    ]
    rows = ev.read_purchases(_lines(spark, lines)).collect()
    assert [r["reject_reason"] for r in rows] == [
        "bad_price", "field_count", None, None, "bad_price", None, None, None, "field_count"
    ]
    assert rows[1]["client_ip"] == "1.2.3.4"
    assert rows[2]["product_name"] == "a\\" and rows[2]["client_ip"] == "1.2.3.4\\"
    assert rows[3]["product_name"] is None and rows[3]["product_category"] is None
    assert rows[5]["product_name"] == "ax" and rows[5]["product_category"] == "c,d"
    assert rows[6]["product_name"] == "a\r"
    assert rows[7]["product_name"] == " Lead"


def test_landing_day_layouts(spark):
    paths = [
        ("hdfs://nn:8020/events/2025/06/02/FlumeData.1", "2025-06-02"),
        ("hdfs://nn:8020/events/date_tag=2025-06-03/part-0000.txt", "2025-06-03"),
        ("file:/tmp/x/events/2025/6/02/f", None),
        ("file:/tmp/x/events/date_tag=2025-06-03/sub/f", None),
    ]
    df = spark.createDataFrame(paths, "file_path STRING, want STRING")
    for r in df.select("want", ev.landing_day("file_path").alias("got")).collect():
        assert r["got"] == r["want"]


def test_rejects_and_valid_partition_the_non_empty_lines(spark):
    lines = spark.read.parquet(os.path.join(data_dir("odd"), "event_lines.parquet"))
    non_empty = lines.where(F.col("value") != "").count()
    assert ev.drop_malformed(lines).count() + ev.rejected_rows(lines).count() == non_empty


def test_read_event_log_from_files(spark, tmp_path):
    day = tmp_path / "events" / "2019" / "05" / "13"
    day.mkdir(parents=True)
    (day / "FlumeData.1").write_text("\n".join(DIRTY) + "\n", encoding="utf-8")
    other = tmp_path / "events" / "date_tag=2019-05-14"
    other.mkdir(parents=True)
    (other / "part-0").write_text("Plain,1,2019-05-14 00:00:00,A,10.0.0.1\n", encoding="utf-8")
    lines = ev.read_event_log(spark, [str(tmp_path / "events" / "*" / "*" / "*" / "*"), str(other)])
    scanned = ev.scan_event_log(lines).collect()
    assert len(scanned) == len(DIRTY) + 1
    assert sorted({r["date_tag"] for r in scanned}) == ["2019-05-13", "2019-05-14"]


def test_day_glob_reads_only_the_given_days(spark, tmp_path):
    root = tmp_path / "events"
    for rel, text in [("2019/05/13/a", "x\n"), ("2019/05/14/b", "y\n"), ("date_tag=2019-05-14/c", "z\n"),
                      ("date_tag=2019-05-15/d", "w\n")]:
        (root / rel).parent.mkdir(parents=True, exist_ok=True)
        (root / rel).write_text(text, encoding="utf-8")
    lines = ev.read_event_log(spark, ev.day_glob(str(root), ["2019-05-14"]))
    got = sorted((r["value"], r["date_tag"]) for r in ev.scan_event_log(lines).collect())
    assert got == [("y", "2019-05-14"), ("z", "2019-05-14")]


TEXT = st.text(
    alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\n\r"), max_size=12
) | st.sampled_from(["\\N", "\\", ",", "\\,", "a\\\\,b", " "])
