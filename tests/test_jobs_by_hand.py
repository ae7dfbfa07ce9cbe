"""Country, block, event-line and snapshot jobs over a few made-up rows, with every expected row written out."""

from __future__ import annotations

import math
from datetime import datetime as T
from decimal import Decimal as D

import pytest

from basketflow.plans import blocks as B
from basketflow.plans import event_log as E
from basketflow.plans import purchases as P
from basketflow.plans import snapshots as S
from basketflow.sources.tables import SCHEMAS
from tests.test_reports_by_hand import ROWS as PURCHASES

OLD, NEW, KEYED = "hdfs://n/events/2025/06/01/a", "hdfs://n/events/2025/06/09/b", "hdfs://n/events/date_tag=2025-06-09/c"
TEA = "tea,2,2025-06-01 00:00:10,drinks,1.0.0.1"
TABLES = {
    "purchase_records": PURCHASES,
    "product_catalog": [("Austen", "Emma"), ("Austen", "Persuasion"), ("Joyce", "Ulysses"), ("Joyce", "Exiles")],
    "geo_places": [
        ("1", "en", "EU", "Europe", "AA", "Alpha", "1"), ("2", "en", "AS", "Asia", "BB", "Beta", "0"),
        ("3", "en", "AF", "Africa", None, None, "0"),
    ],
    "geo_blocks": [
        ("1.0.0.0/24", "1", "1", None, "0", "0"), ("1.0.0.2", "2", "2", None, "0", "0"),
        ("9.9.9.0/24", None, "1", None, "1", "0"), ("64.0.0.0/2", "77", "1", None, "0", "0"),
        ("1.2.3/8", "3", None, None, "0", "1"),
    ],
    "event_lines": [
        (TEA, OLD, "2025-06-01 01:00:00"), ("", OLD, "2025-06-01 01:00:01"), ("cut,short", OLD, "2025-06-01 01:00:02"),
        (TEA, NEW, "2025-06-09 01:00:00"), ("tea,4,2025-06-09 00:00:30,drinks,?", NEW, "2025-06-09 01:00:01"),
        ("pen,x,2025-06-09 00:00:30,office,?", NEW, "2025-06-09 01:00:02"),
        ("pen,1,2025-06-10 00:00:00,office,?", KEYED, "2025-06-09 01:00:03"),
    ],
    "report_snapshots": [
        ("1", "hive", "top_countries", "Old", "9", "2025-01-01"), ("2", "hive", "top_countries", "Alpha", "5", "2025-01-02"),
        ("2", "hive", "top_countries", None, "1", "2025-01-02"), ("3", "dataframe", "top_countries", "Alpha", "5", "2025-01-02"),
        ("3", "dataframe", "top_countries", None, "2", "2025-01-02"), ("4", "rdd", "top_countries", "Alpha", "5", "2025-01-02"),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    for table, rows in TABLES.items():
        columns = [c.split(" ") for c in SCHEMAS[table].split(", ")]
        text = spark.createDataFrame(rows, ", ".join(f"{name} STRING" for name, _ in columns))
        text.selectExpr(*[f"CAST({name} AS {kind}) AS {name}" for name, kind in columns]).write.parquet(f"{path}/{table}.parquet")
    return path


D1, D2 = "2025-06-02", "2025-06-03"
TEA_ROW = ("tea", D("2.00"), T(2025, 6, 1, 0, 0, 10), "drinks", "1.0.0.1")
CASES = [
    (P.count_by, {("Austen", 4), ("austen ", 1), ("Joyce", 1)}),
    (P.top_categories_per_day, {(D1, "Austen", 3, 1), (D2, "Austen", 1, 1), (D2, "Joyce", 1, 2), (D2, "austen ", 1, 3)}),
    (P.hourly_purchase_profile, {(0, 1, 1 / 6), (9, 4, 4 / 6), (23, 1, 1 / 6)}),
    (P.price_histogram, {(D(0), 2, D(11)), (D(10), 3, D("39.99")), (D(20), 1, D(20))}),
    (P.catalog_coverage, {("Austen", "Emma", True, 2), ("Austen", "Persuasion", True, 2), ("Joyce", "Ulysses", True, 1),
                          ("Joyce", "Exiles", True, 0), ("austen ", "Emma", False, 1)}),
    (P.category_case_variants, {("Austen", "austen", True, 4), ("austen ", "austen", False, 1)}),
    (P.spend_by_category, {("Austen", 4, D(31), D("7.75"), 2), ("austen ", 1, D("19.99"), D("19.99"), 1), ("Joyce", 1, D(20), D(20), 1)}),
    # An address inside two blocks counts for both.
    (P.spend_by_continent, {("Europe", D(31), 4), ("Asia", D(11), 2)}),
    (P.top_countries_by_purchase_count, {("Alpha", 4), ("Beta", 2)}),
    (P.spend_by_country_per_day, {("Alpha", D1, D("25.50"), 3), ("Alpha", D2, D("5.50"), 1), ("Beta", D1, D("5.50"), 1), ("Beta", D2, D("5.50"), 1)}),
    (P.top_categories_per_country, {("Alpha", "Austen", 4, 1), ("Beta", "Austen", 2, 1)}),
    (P.proxy_purchases, {("9.9.9.0/24", 1, 0, 1, D("19.99"))}),
    (P.unlocated_purchases, {("invalid_address", 1, D(20)), ("no_place_id", 1, D("19.99"))}),
    (B.located_blocks, {tuple(int(x) if x and x.isdigit() else x for x in r) for r in TABLES["geo_blocks"] if r[1]}),
    (B.wide_networks, {("64.0.0.0/2", 77, 2, 2**30)}),
    (B.network_countries, {("1.0.0.0/24", 1, "Alpha", "Europe"), ("1.0.0.2", 2, "Beta", "Asia"), ("1.2.3/8", 3, None, "Africa")}),
    (B.unknown_place_blocks, {("64.0.0.0/2", 77, 1)}),
    (E.rejects_by_reason_per_day, {("2025-06-01", "field_count", 1, 1 / 2), ("2025-06-09", "bad_price", 1, 1 / 4)}),
    (E.event_file_stats, {(OLD, "2025-06-01", 3, 1, 1, 1, T(2025, 6, 1, 1), T(2025, 6, 1, 1, 0, 2)),
                          (NEW, "2025-06-09", 3, 0, 1, 2, T(2025, 6, 9, 1), T(2025, 6, 9, 1, 0, 2)),
                          (KEYED, "2025-06-09", 1, 0, 0, 1, T(2025, 6, 9, 1, 0, 3), T(2025, 6, 9, 1, 0, 3))}),
    (E.redelivered_lines, {(TEA, 2, 2, T(2025, 6, 1, 1), T(2025, 6, 9, 1))}),
    (E.late_purchases, {(*TEA_ROW, "2025-06-09", 8)}),
    (E.landing_day_mismatch, {("2025-06-01", 1, 1, 0, 0), ("2025-06-09", 3, 1, 1, 1)}),
    (E.fit_generator_parameters, {("drinks", 3, 1, 8 / 3, math.sqrt(8 / 9), 50 / 3, math.sqrt(800 / 9)), ("office", 1, 1, 1.0, 0.0, 0.0, 0.0)}),
    (S.compare_reports, {("a_only", None, D(1)), ("b_only", None, D(2))}),
    (S.engine_report_agreement, {("top_countries", "Alpha", D(5), D(5), D(5), True), ("top_countries", None, D(1), D(2), None, False)}),
]


def _rounded(rows):
    return sorted(str(tuple(round(v, 9) if isinstance(v, float) else v.normalize() if isinstance(v, D) else v for v in r)) for r in rows)


@pytest.mark.parametrize("job,want", CASES, ids=lambda x: getattr(x, "__name__", ""))
def test_rows(spark, folder, job, want):
    assert _rounded(job(spark, folder).collect()) == _rounded(want)
