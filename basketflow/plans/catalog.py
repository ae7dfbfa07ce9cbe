"""Catalog jobs: dimension tables, stored reports and the day-partitioned event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.values import TOTAL_TYPE
from basketflow.operators import geo
from basketflow.plans import purchases
from basketflow.plans import sql_views as V
from basketflow.session import new_work_dir
from basketflow.sinks import catalog
from basketflow.sources import geo_files, tables

REPORTS = {
    "top_categories": ("product_category", "purchase_count"),
    "top_products": ("product_name", "purchase_count"),
    "top_countries": ("country_name", "spent_total"),
}


def report_rows(spark: SparkSession, data_dir: str, report: str, n: int = 10) -> DataFrame:
    """A top report as (item, measure) rows."""
    if report not in REPORTS:
        raise ValueError(f"unknown report {report!r}; expected one of {sorted(REPORTS)}")
    key, measure = REPORTS[report]
    df = getattr(purchases, report)(spark, data_dir, n)
    return df.select(F.col(key).alias("item"), F.col(measure).cast(TOTAL_TYPE).alias("measure"))


def save_report_table(
    spark: SparkSession, data_dir: str, report: str = "top_categories", table: str | None = None, n: int = 10
) -> DataFrame:
    """Compute a top report and replace the catalog table named after it."""
    return catalog.replace_table(report_rows(spark, data_dir, report, n), table or report)


def load_geo_dimensions(
    spark: SparkSession,
    data_dir: str,
    blocks_table: str = "network_blocks",
    places_table: str = "network_places",
    rejects_path: str | None = None,
    block_files: str | list[str] | None = None,
    place_files: str | list[str] | None = None,
) -> DataFrame:
    """Replace the managed block and place tables; invalid networks are set aside with their text.

    The published CSV files are read if given, else the tables in ``data_dir``.

    The block table keeps the stored columns plus prefix_len, ip_lo and ip_hi,
    for valid networks only. ``rejects_path`` must not exist yet (default: a
    fresh folder). Returns the block table.
    """
    blocks = geo.with_network_range(geo_files.blocks(spark, data_dir, block_files))
    bad = blocks.where(F.col("prefix_len").isNull()).select(*geo.BLOCK_COLUMNS)
    bad.write.parquet(rejects_path or new_work_dir(spark, "invalid-networks"))
    catalog.replace_table(geo_files.places(spark, data_dir, place_files), places_table)
    return catalog.replace_table(blocks.where(F.col("prefix_len").isNotNull()), blocks_table)


def register_event_log(spark: SparkSession, table: str, location: str, partitions: DataFrame) -> DataFrame:
    """Expose landed lines under ``location`` as ``table``, attaching the listed days.

    ``partitions`` has (date_tag, location) rows. Returns the purchases visible
    through the table: unattached days and other layouts stay invisible.
    """
    catalog.create_event_table(spark, table, location)
    catalog.attach_partitions(spark, table, partitions)
    return catalog.event_table_purchases(spark, table)


def attach_missing_partitions(
    spark: SparkSession, lines: DataFrame, attached: DataFrame | None = None, table: str | None = None
) -> DataFrame:
    """Day directories holding lines but not yet attached; attaches them to ``table`` if given.

    ``attached`` lists the known directories (``location``). Without it, the
    days that ``table`` already has count as attached, so a second run finds
    nothing. The result is materialised before attaching: it lists what this
    run attached.
    """
    if attached is None:
        if table is None:
            raise ValueError("name the attached directories or the table that has them")
        days = catalog.landed_day_directories(lines)
        missing = days.join(catalog.attached_days(spark, table), "date_tag", "left_anti")
    else:
        missing = catalog.missing_day_directories(lines, attached)
    if table is not None:
        path = new_work_dir(spark, "missing-days")
        missing.write.parquet(path)
        missing = spark.read.schema(missing.schema).parquet(path)
        catalog.attach_partitions(spark, table, missing)
    return missing


# --- DuckDB statements of the results above (run by the test suite) ---------------------

SAVE_REPORT_TABLE_SQL = """
SELECT product_category AS item, CAST(count(*) AS DECIMAL(28,2)) AS measure FROM purchase_records
WHERE product_price IS NOT NULL AND purchase_date IS NOT NULL AND product_category IS NOT NULL AND client_ip IS NOT NULL
GROUP BY 1 ORDER BY count(*) DESC, product_category LIMIT 10"""

LOAD_GEO_DIMENSIONS_SQL = f"WITH {V.BLOCK_RANGES_CTE} SELECT * FROM valid_ranges"
