"""JDBC export modes against an embedded Derby database, and catalog tables."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from basketflow.plans import catalog, export
from basketflow.plans.catalog import attach_missing_partitions
from basketflow.sinks.catalog import attach_partitions, create_event_table, event_table_purchases, missing_day_directories
from basketflow.sources import event_log as ev
from tests.conftest import data_dir

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _derby(spark, ddl: list[str]) -> str:
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"
    for stmt in ddl:
        (
            spark.read.format("jdbc").option("url", url).options(**DERBY)
            .option("sessionInitStatement", stmt)
            .option("query", "SELECT 1 AS one FROM SYSIBM.SYSDUMMY1").load().collect()
        )
    return url


CREATE = 'CREATE TABLE REPORT ("item" VARCHAR(1000) NOT NULL PRIMARY KEY, "measure" DECIMAL(28,2))'


def _expected(spark, d):
    return sorted(tuple(r) for r in export.snapshot_rows(spark, d).collect())


def test_truncate_load_keeps_the_key_and_replaces_rows(spark):
    d = data_dir("sf0.001")
    url = _derby(spark, [CREATE, "INSERT INTO REPORT VALUES ('old', 1.00)"])
    got = export.export_reports_truncate_load(spark, d, url, "REPORT", properties=DERBY)
    assert sorted(tuple(r) for r in got.collect()) == _expected(spark, d)
    again = export.export_reports_truncate_load(spark, d, url, "REPORT", properties=DERBY)
    assert sorted(tuple(r) for r in again.collect()) == _expected(spark, d)
    # The key survived: appending the same rows must now fail.
    with pytest.raises(Exception):
        export.export_reports_append(spark, d, url, "REPORT", properties=DERBY)


def test_snapshot_rows_skip_empty_items(spark):
    d = data_dir("odd")
    rows = export.snapshot_rows(spark, d, "top_countries").collect()
    assert all(r["item"] for r in rows)


def test_save_report_table_replaces(spark):
    d = data_dir("sf0.001")
    name = f"top_categories_{uuid.uuid4().hex[:8]}"
    first = sorted(tuple(r) for r in catalog.save_report_table(spark, d, "top_categories", table=name).collect())
    second = sorted(tuple(r) for r in catalog.save_report_table(spark, d, "top_categories", table=name).collect())
    assert first == second and len(first) == 10


def test_load_geo_dimensions_keeps_valid_blocks(spark, tmp_path):
    d = data_dir("odd")
    sfx = uuid.uuid4().hex[:8]
    blocks = catalog.load_geo_dimensions(spark, d, f"blocks_{sfx}", f"places_{sfx}", str(tmp_path / "bad"))
    total = spark.read.parquet(f"{d}/geo_blocks.parquet").count()
    bad = spark.read.parquet(str(tmp_path / "bad")).count()
    assert blocks.count() + bad == total and bad > 0
    assert spark.table(f"places_{sfx}").count() == spark.read.parquet(f"{d}/geo_places.parquet").count()
    blocks = catalog.load_geo_dimensions(spark, d, f"blocks_{sfx}", f"places_{sfx}", str(tmp_path / "bad2"))
    assert blocks.count() + bad == total


def test_event_table_shows_only_attached_days(spark, tmp_path):
    root = tmp_path / "events"
    for day, text in [("2019/05/13", "A,1,2019-05-13 10:00:00,c,1.2.3.4\n\nB,x,2019-05-13 10:00:00,c,1.2.3.4\n"),
                      ("2019/05/14", "C,2,2019-05-14 10:00:00,c,1.2.3.4\n")]:
        (root / day).mkdir(parents=True)
        (root / day / "FlumeData.1").write_text(text, encoding="utf-8")
    (root / "date_tag=2019-05-15").mkdir()
    (root / "date_tag=2019-05-15" / "part-0").write_text("D,3,2019-05-15 10:00:00,c,1.2.3.4\n", encoding="utf-8")
    table = f"events_{uuid.uuid4().hex[:8]}"
    create_event_table(spark, table, f"file:{root}")
    parts = spark.createDataFrame([("2019-05-13", f"file:{root}/2019/05/13")], "date_tag STRING, location STRING")
    attach_partitions(spark, table, parts)
    rows = event_table_purchases(spark, table).collect()
    assert sorted(r["product_name"] for r in rows) == ["A", "B"]
    assert {r["date_tag"] for r in rows} == {"2019-05-13"}
    assert [r["product_price"] for r in rows if r["product_name"] == "B"] == [None]
    lines = spark.createDataFrame(
        [("x", f"file:{root}/2019/05/13/FlumeData.1"), ("y", f"file:{root}/2019/05/14/FlumeData.1"),
         ("z", f"file:{root}/date_tag=2019-05-15/part-0")],
        "value STRING, file_path STRING",
    )
    missing = missing_day_directories(lines, parts).collect()
    assert [(r["date_tag"], r["lines"]) for r in missing] == [("2019-05-14", 1)]
    attach_partitions(spark, table, missing_day_directories(lines, parts))
    attach_partitions(spark, table, missing_day_directories(lines, parts))
    assert sorted(r["product_name"] for r in event_table_purchases(spark, table).collect()) == ["A", "B", "C"]
    one_day = event_table_purchases(spark, table).where(F.col("date_tag") == "2019-05-14")
    assert [r["product_name"] for r in one_day.collect()] == ["C"]
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date_tag" in plan  # the day filter prunes partitions at the scan


def test_attaching_missing_days_finds_none_the_second_time(spark, tmp_path):
    root = tmp_path / "events"
    for day, text in (("2025/06/02", "a,1\n\n"), ("2025/06/03", "b,2\n"), ("date_tag=2025-06-04", "c,3\n")):
        (root / day).mkdir(parents=True)
        (root / day / "part-1").write_text(text)
    table = f"log_{uuid.uuid4().hex[:8]}"
    create_event_table(spark, table, str(root))
    lines = ev.read_event_log(spark, str(root))
    first = attach_missing_partitions(spark, lines, table=table)
    assert sorted((r.date_tag, r.lines) for r in first.collect()) == [("2025-06-02", 2), ("2025-06-03", 1)]
    assert attach_missing_partitions(spark, lines, table=table).collect() == []
    assert sorted(r.value for r in spark.table(table).collect()) == ["", "a,1", "b,2"]
    with pytest.raises(ValueError):
        attach_missing_partitions(spark, lines)
