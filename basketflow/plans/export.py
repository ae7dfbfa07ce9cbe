"""Exporting stored report rows to a database table keyed by item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.sinks import jdbc
from basketflow.sources import tables


def snapshot_rows(
    spark: SparkSession, data_dir: str, report: str = "top_countries", run_id: int | None = None
) -> DataFrame:
    """(item, measure) rows of one exported run of a report; NULL or empty items left out.

    Without ``run_id`` the latest run of the report (by export time, ties to the
    larger id) is used.
    """
    snap = tables.report_snapshots(spark, data_dir).where(F.col("report") == report)
    if run_id is None:
        latest = snap.agg(F.max(F.struct("exported_at", "run_id")).run_id.alias("run_id"))
        snap = snap.join(latest, "run_id", "left_semi")
    else:
        snap = snap.where(F.col("run_id") == run_id)
    return snap.where(F.col("item").isNotNull() & (F.col("item") != "")).select("item", "measure")


def export_reports_replace(
    spark: SparkSession, data_dir: str, url: str, table: str, report: str = "top_countries",
    run_id: int | None = None, properties: dict[str, str] | None = None,
) -> DataFrame:
    """Drop, recreate and fill the target table; returns its content afterwards."""
    rows = snapshot_rows(spark, data_dir, report, run_id)
    jdbc.export_replace(rows, url, table, properties, column_types=jdbc.REPORT_COLUMN_TYPES)
    return jdbc.read_table(spark, url, table, properties)


def export_reports_truncate_load(
    spark: SparkSession, data_dir: str, url: str, table: str, report: str = "top_countries",
    run_id: int | None = None, properties: dict[str, str] | None = None,
) -> DataFrame:
    """Empty the existing target table (keeping its key), insert, report the row count."""
    rows = snapshot_rows(spark, data_dir, report, run_id)
    written = jdbc.export_truncate_load(rows, url, table, properties)
    print(f"{table}: {written} rows written")
    return jdbc.read_table(spark, url, table, properties)


def export_reports_append(
    spark: SparkSession, data_dir: str, url: str, table: str, report: str = "top_countries",
    run_id: int | None = None, properties: dict[str, str] | None = None,
) -> DataFrame:
    """Insert into the existing target table; a key already present fails the job."""
    rows = snapshot_rows(spark, data_dir, report, run_id)
    jdbc.export_append(rows, url, table, properties)
    return jdbc.read_table(spark, url, table, properties)
