"""Reports over a few made-up purchases, with every expected row written out."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from basketflow.plans import purchases as P
from basketflow.sources.tables import SCHEMAS

ROWS = [
    # product, price, purchased at, category, address, landing day
    ("Emma", "10.00", "2025-06-02 09:00:00", "Austen", "1.0.0.1", "2025-06-02"),
    ("Emma", "10.00", "2025-06-02 09:00:00", "Austen", "1.0.0.1", "2025-06-02"),
    ("Persuasion", "5.50", "2025-06-02 23:59:59", "Austen", "1.0.0.2", "2025-06-02"),
    ("Persuasion", "5.50", "2025-06-03 00:00:00", "Austen", "1.0.0.2", "2025-06-03"),
    ("Emma", "19.99", "2025-06-03 09:30:00", "austen ", "9.9.9.9", "2025-06-03"),
    ("Ulysses", "20.00", "2025-06-03 09:30:00", "Joyce", "not an address", "2025-06-03"),
    ("Ulysses", None, "2025-06-03 09:30:00", "Joyce", "1.0.0.1", "2025-06-03"),
    ("Dubliners", "1.00", "2025-06-03 10:00:00", None, "1.0.0.1", "2025-06-03"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = spark.createDataFrame(ROWS, "a string, b string, c string, d string, e string, f string")
    kinds = [c.split(" ") for c in SCHEMAS["purchase_records"].split(", ")]
    typed = rows.selectExpr(*[f"CAST({x} AS {kind}) AS {name}" for x, (name, kind) in zip("abcdef", kinds)])
    typed.write.parquet(f"{path}/purchase_records.parquet")
    return path


# Job, its parameters, column types and rows. Rows with a missing field are no purchases.
CASES = [
    (P.top_categories, {"n": 2}, "string bigint", [("Austen", 4), ("Joyce", 1)]),
    (P.top_products, {"n": 2}, "string bigint", [("Emma", 3), ("Persuasion", 2)]),
    (P.top_client_ips, {"n": 1}, None, [("1.0.0.1", 2)]),
    (P.duplicate_purchase_rows, {}, None, [("Emma", D("10.00"), "Austen", "1.0.0.1", 2)]),
]


@pytest.mark.parametrize("job,options,kinds,want", CASES, ids=lambda x: getattr(x, "__name__", None))
def test_rows_and_types(spark, folder, job, options, kinds, want):
    df = job(spark, folder, **options)
    if kinds:
        assert " ".join(kind for _, kind in df.dtypes) == kinds
    got = [tuple(v for v in r if not hasattr(v, "isoformat") and v != "2025-06-02") for r in df.collect()]
    assert [g[: len(w)] for g, w in zip(got, want)] == want and len(got) == len(want)


def test_ranks_and_ties_within_categories(spark, folder):
    rows = P.top_products_per_category(spark, folder, n=1).collect()
    # Emma and Persuasion tie at two each in Austen; the smaller title wins.
    assert sorted((r.product_category, r.product_name) for r in rows) == [("Austen", "Emma"), ("Joyce", "Ulysses"), ("austen ", "Emma")]


def test_days_split_at_midnight(spark, folder):
    rows = {str(r[0]): r[1] for r in P.daily_purchase_counts(spark, folder).collect()}
    assert rows == {"2025-06-02": 3, "2025-06-03": 3}
