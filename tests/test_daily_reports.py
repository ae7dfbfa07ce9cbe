"""Day-by-day reports, purchase facts and compaction over a small log of text files."""

from __future__ import annotations

import pytest

from basketflow.functions.network import register_match_network
from basketflow.plans import facts
from tests.conftest import data_dir

# Made-up lines of three landing days, in both directory layouts.
LOG = {
    "2025/06/01/a": ["tea,1.5,2025-06-01 10:00:00,drinks,10.0.0.1", "tea,1.5,2025-06-01 10:00:00,drinks,10.0.0.1", ""],
    "2025/06/01/b": ["broken", "pen\\, red,2,2025-05-30 09:00:00,office,11.0.0.1"],
    "date_tag=2025-06-02/c": ["ink,7,2025-06-02 09:00:00,office,10.0.0.9", "a\rb", ""],
    "2025/06/03/d": ["tea,3,2025-06-03 09:00:00,drinks,nowhere"],
}
DAYS = ["2025-06-01", "2025-06-02", "2025-06-03"]


@pytest.fixture
def log(tmp_path):
    for name, lines in LOG.items():
        (tmp_path / "log" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "log" / name).write_bytes("".join(f"{x}\n" for x in lines).encode())
    return str(tmp_path / "log")


@pytest.fixture
def geo(spark):
    return (
        spark.createDataFrame([("10.0.0.0/8", 1), ("11.0.0.0/8", 2)], "network STRING, geoname_id LONG"),
        spark.createDataFrame([(1, "Alpha"), (2, "Beta")], "geoname_id LONG, country_name STRING"),
    )


def test_facts_are_replaced_not_doubled(spark, log):
    spark.sql("CREATE DATABASE IF NOT EXISTS facts_test")
    for _ in range(2):
        got = facts.build_purchase_facts(spark, data_dir("sf0.001"), "facts_test.purchases", line_paths=[log])
        assert got.count() == 5
    assert {r[0] for r in got.select("purchase_day").collect()} == {"2025-05-30", "2025-06-01", "2025-06-02", "2025-06-03"}
    assert "PARTITIONED" in spark.sql("SHOW CREATE TABLE facts_test.purchases").first()[0]


def test_later_sessions_find_match_network(spark):
    for _ in range(2):
        register_match_network(spark, permanent=True)
    later = spark.newSession()
    assert later.sql("SELECT match_network('10.1.2.3', '10.0.0.0/8')").first()[0] is True
