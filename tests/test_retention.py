"""Report versions to remove: against plain SQL, by hand, and on a second run."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from basketflow.plans import retention
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duckdb_views

DAY = datetime(2025, 6, 1)
COLUMNS = "path string, report string, day string, version bigint, started_at timestamp_ntz, finished_at timestamp_ntz, size_bytes bigint"


def stored(spark, folder, rows):
    """A table of (path, report, day, version, hours until it finished)."""
    made = [(p, r, d, v, DAY, None if h is None else DAY + timedelta(hours=h), 1) for p, r, d, v, h in rows]
    spark.createDataFrame(made, COLUMNS).write.parquet(f"{folder}/report_versions.parquet")
    return str(folder)


@pytest.mark.parametrize("run", [retention.RUN, 3])
def test_matches_sql(spark, monkeypatch, run):
    """Also where a report's versions are spread over many windows."""
    monkeypatch.setattr(retention, "RUN", run)
    got = retention.removable_report_versions(spark, data_dir("sf0.01"))
    want = duckdb_views(data_dir("sf0.01")).execute(retention.REMOVABLE_REPORT_VERSIONS_SQL)
    assert got.columns == [c[0] for c in want.description]
    rows = got.collect()
    assert rows
    assert_same_rows([tuple(r) for r in rows], want.fetchall(), "removable_report_versions")


def test_by_hand(spark, tmp_path):
    rows = [
        ("a0", "a", None, 0, 1), ("a1", "a", None, 1, None), ("a2", "a", None, 2, 10), ("a2again", "a", None, 2, 9), ("a3", "a", None, 3, None),
        ("b0", "a", "2025-06-01", 0, 50), ("b1", "a", "2025-06-01", 1, 11), ("c0", "c", None, 0, 2), ("c9000", "c", None, 9_000, 3),
    ]
    folder = stored(spark, tmp_path, rows)

    def listed(**options):
        return {r.path: (r.replaced_at - DAY) // timedelta(hours=1) for r in retention.removable_report_versions(spark, folder, **options).collect()}

    assert listed() == {"a0": 9, "a1": 9, "b0": 11, "c0": 3}
    assert listed(now=DAY + timedelta(hours=33)) == {"a0": 9, "a1": 9, "c0": 3}  # exactly 24 hours after hour 9
    assert listed(now=DAY + timedelta(hours=10), keep_hours=7) == {"c0": 3}


def test_nothing_is_left_to_remove_after_a_removal(spark, tmp_path):
    versions = spark.read.parquet(data_dir("sf0.001") + "/report_versions.parquet")
    gone = retention.removable_report_versions(spark, data_dir("sf0.001"))
    versions.join(gone, "path", "left_anti").write.parquet(str(tmp_path / "report_versions.parquet"))
    latest = versions.agg({"finished_at": "max"}).first()[0]
    assert retention.removable_report_versions(spark, str(tmp_path), now=latest).collect() == []


def test_empty_table(spark, tmp_path):
    assert retention.removable_report_versions(spark, stored(spark, tmp_path, [])).collect() == []
