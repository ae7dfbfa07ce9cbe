"""Checks over report rows exported by earlier runs of the three report engines.

The snapshot table is small (a few rows per run), but the jobs stay
declarative: the "latest run" is found with an aggregate and a semi join,
never collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.sources import tables

ENGINES = ["hive", "dataframe", "rdd"]


def _latest_runs(snap: DataFrame, keys: list[str]) -> DataFrame:
    """Run id of the latest run per ``keys`` by exported_at, ties to the larger run_id."""
    latest = F.max(F.struct("exported_at", "run_id")).run_id
    return snap.groupBy(*keys).agg(latest.alias("run_id"))


def compare_reports(
    spark: SparkSession,
    data_dir: str,
    report: str = "top_countries",
    run_a: int | None = None,
    run_b: int | None = None,
) -> DataFrame:
    """Rows of one exported report on which run A and run B differ, as multisets.

    By default run A is the latest ``hive`` run and run B the latest
    ``dataframe`` run of the report.
    """
    snap = tables.report_snapshots(spark, data_dir).where(F.col("report") == report)

    def rows(run_id: int | None, engine: str) -> DataFrame:
        if run_id is not None:
            picked = snap.where(F.col("run_id") == run_id)
        else:
            runs = _latest_runs(snap.where(F.col("engine") == engine), ["engine"]).select("run_id")
            picked = snap.join(runs, "run_id", "left_semi")
        return picked.select("item", "measure")

    a = rows(run_a, "hive")
    b = rows(run_b, "dataframe")
    return a.exceptAll(b).select(F.lit("a_only").alias("side"), "item", "measure").unionByName(
        b.exceptAll(a).select(F.lit("b_only").alias("side"), "item", "measure")
    )


def engine_report_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item by item, the measures in each engine's latest export of each report."""
    snap = tables.report_snapshots(spark, data_dir).where(F.col("engine").isin(ENGINES))
    runs = _latest_runs(snap, ["report", "engine"])
    latest = snap.join(runs, ["report", "engine", "run_id"], "left_semi")
    wide = latest.groupBy("report", "item").pivot("engine", ENGINES).agg(F.first("measure"))
    agree = (
        F.col("hive").isNotNull()
        & F.col("dataframe").isNotNull()
        & F.col("rdd").isNotNull()
        & (F.col("hive") == F.col("dataframe"))
        & (F.col("dataframe") == F.col("rdd"))
    )
    return wide.select(
        "report",
        "item",
        F.col("hive").alias("hive_measure"),
        F.col("dataframe").alias("dataframe_measure"),
        F.col("rdd").alias("rdd_measure"),
        F.coalesce(agree, F.lit(False)).alias("agree"),
    )


# --- DuckDB statements of the results above (run by the test suite) ---------------------

_LATEST = """
latest AS (SELECT report, engine, arg_max(run_id, (exported_at, run_id)) AS run_id
           FROM report_snapshots GROUP BY report, engine)"""

COMPARE_REPORTS_SQL = f"""WITH {_LATEST},
a AS (SELECT item, measure FROM report_snapshots s JOIN latest l USING (report, engine, run_id)
      WHERE s.report = 'top_countries' AND s.engine = 'hive'),
b AS (SELECT item, measure FROM report_snapshots s JOIN latest l USING (report, engine, run_id)
      WHERE s.report = 'top_countries' AND s.engine = 'dataframe')
SELECT 'a_only' AS side, * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)
UNION ALL
SELECT 'b_only' AS side, * FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)"""

ENGINE_REPORT_AGREEMENT_SQL = f"""WITH {_LATEST},
r AS (SELECT s.report, s.engine, s.item, s.measure FROM report_snapshots s JOIN latest l USING (report, engine, run_id)
      WHERE s.engine IN ('hive', 'dataframe', 'rdd')),
w AS (SELECT report, item,
             any_value(measure) FILTER (WHERE engine = 'hive') AS hive_measure,
             any_value(measure) FILTER (WHERE engine = 'dataframe') AS dataframe_measure,
             any_value(measure) FILTER (WHERE engine = 'rdd') AS rdd_measure
      FROM r GROUP BY report, item)
SELECT *, coalesce(hive_measure = dataframe_measure AND dataframe_measure = rdd_measure, false) AS agree FROM w"""
