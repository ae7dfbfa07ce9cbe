"""Stored report versions that no reader can still need."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketflow.sources import tables

#: Versions that one window covers; a report with any number of versions is spread over tasks by that.
RUN = 4096


def with_replaced_at(versions: DataFrame) -> DataFrame:
    """``versions`` plus ``replaced_at``: when a greater version of the same report and day first finished.

    It is null while none has. Unfinished versions replace nothing, and equal
    numbers do not replace each other. A null day is a day like any other.
    """
    placed = versions.withColumn("run", F.floor(F.col("version") / RUN))
    greater = Window.partitionBy("report", "day", "run").orderBy(F.desc("version")).rangeBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("report", "day").orderBy(F.desc("run")).rowsBetween(Window.unboundedPreceding, -1)
    after = (
        placed.groupBy("report", "day", "run")
        .agg(F.min("finished_at").alias("first"))
        .select(F.col("report").alias("r"), F.col("day").alias("d"), F.col("run").alias("n"), F.min("first").over(later).alias("after"))
    )
    same = F.col("report").eqNullSafe(F.col("r")) & F.col("day").eqNullSafe(F.col("d")) & F.col("run").eqNullSafe(F.col("n"))
    return (
        placed.withColumn("within", F.min("finished_at").over(greater))
        .join(after, same, "left")
        .select(*versions.columns, F.least("within", "after").alias("replaced_at"))
    )


def removable_report_versions(spark: SparkSession, data_dir: str, now: datetime | None = None, keep_hours: int = 24) -> DataFrame:
    """List the stored versions that were replaced ``keep_hours`` or more before ``now``.

    Readers that opened a version before it was replaced have had that long to
    finish. ``now`` defaults to the latest end of any write. The newest
    finished version of every report and day is never listed. This lists
    directories and removes none: that is left to whoever owns the storage.
    """
    versions = tables.report_versions(spark, data_dir)
    moment = F.lit(now).cast("timestamp_ntz") if now else versions.agg(F.max("finished_at")).scalar()
    old = F.col("replaced_at") + F.make_dt_interval(hours=F.lit(keep_hours)) <= moment
    return with_replaced_at(versions).where(old).select("path", "report", "day", "version", "replaced_at", "size_bytes")


# --- DuckDB statement of the result above (run by the test suite) ------------------------

REMOVABLE_REPORT_VERSIONS_SQL = """
SELECT v.path, v.report, v.day, v.version, min(w.finished_at) AS replaced_at, v.size_bytes
FROM report_versions v JOIN report_versions w
  ON v.report = w.report AND v.day IS NOT DISTINCT FROM w.day AND w.version > v.version AND w.finished_at IS NOT NULL
GROUP BY ALL
HAVING min(w.finished_at) + INTERVAL 24 HOUR <= (SELECT max(finished_at) FROM report_versions)"""
