"""Reports on what sells: subtotals, best-seller lists and samples for an audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.functions.values import TOTAL_TYPE
from basketflow.operators import geo
from basketflow.operators.as_of import MAX_BROADCAST_ROWS, as_of_join
from basketflow.operators.sampling import weighted_sample
from basketflow.plans import sql_views as V
from basketflow.sources import tables

LEVELS = ["total", "continent", "country", "category"]


def spend_with_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend by continent, country and category, with the totals of each level in one report.

    Every purchase counts once, at its most specific block's country; those
    without a country stay in the report under NULL. ``level`` tells such a
    NULL from a column that the level does not group by.
    """
    located = geo.lookup_country(
        geo.valid_purchases(tables.purchase_records(spark, data_dir)).select("client_ip", "product_category", "product_price"),
        tables.geo_blocks(spark, data_dir),
        tables.geo_places(spark, data_dir),
        place_columns=("country_name", "continent_name"),
    )
    groups = ["continent_name", "country_name", "product_category"]
    # The purchases are summed once; the levels above add up those sums.
    finest = located.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), F.sum("product_price").cast(TOTAL_TYPE).alias("spent"))
    rolled = finest.rollup(*groups).agg(
        F.grouping_id().alias("open"), F.sum("n").alias("purchases"), F.sum("spent").cast(TOTAL_TYPE).alias("spent_total")
    )
    level = F.element_at(F.array(*map(F.lit, LEVELS)), F.lit(4) - F.bit_count("open"))
    report = rolled.select(level.alias("level"), *groups, "purchases", "spent_total")
    return report.where("purchases IS NOT NULL")


def purchase_listed_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase record with its title's rank in the best-seller list exported last before the purchase."""
    rows = tables.report_snapshots(spark, data_dir).where("report = 'top_products'")
    lists = rows.groupBy(F.col("exported_at").alias("_listed_at")).agg(F.max("run_id").alias("run_id"))
    held = as_of_join(tables.purchase_records(spark, data_dir), "purchase_date", lists, "_listed_at")
    order = Window.partitionBy("run_id", "exported_at").orderBy(F.desc("measure"), F.asc_nulls_last("item"))
    ranks = rows.select("run_id", F.col("exported_at").alias("_listed_at"), F.col("item").alias("product_name"),
                        F.row_number().over(order).alias("listed_rank"))
    titles = ranks.groupBy("run_id", "_listed_at", "product_name").agg(F.min("listed_rank").alias("listed_rank"))
    if rows.count() <= MAX_BROADCAST_ROWS:
        titles = F.broadcast(titles)
    return held.join(titles, ["run_id", "_listed_at", "product_name"], "left").select(
        *[c for c in held.columns if c not in ("run_id", "_listed_at")], "run_id", "listed_rank"
    )


def audit_sample(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 1) -> DataFrame:
    """``n`` purchases of each category, drawn with chances in proportion to their price; the same for one seed."""
    purchases = geo.valid_purchases(tables.purchase_records(spark, data_dir)).where("product_price > 0")
    return weighted_sample(purchases, "product_category", "product_price", n, seed)


# --- DuckDB statements of the results above (run by the test suite) ---------------------

SPEND_WITH_SUBTOTALS_SQL = f"""WITH {V.BLOCK_RANGES_CTE},{V.PURCHASES_CTE},{V.NAMED_BLOCKS_CTE},
pr AS (SELECT *, row_number() OVER () AS rid FROM purchases),
best AS (SELECT rid, arg_min((nb.country_name, nb.continent_name), (-nb.prefix_len, nb.country_name, nb.continent_name)) AS place
         FROM pr JOIN named_blocks nb ON ip BETWEEN nb.ip_lo AND nb.ip_hi GROUP BY rid),
placed AS (SELECT place[1] AS country_name, place[2] AS continent_name, product_category, product_price FROM pr LEFT JOIN best USING (rid))
SELECT CASE grouping(continent_name, country_name, product_category)
         WHEN 7 THEN 'total' WHEN 3 THEN 'continent' WHEN 1 THEN 'country' ELSE 'category' END AS level,
       continent_name, country_name, product_category, count(*) AS purchases, CAST(sum(product_price) AS DECIMAL(28,2)) AS spent_total
FROM placed GROUP BY ROLLUP (continent_name, country_name, product_category)"""

PURCHASE_LISTED_RANK_SQL = """
WITH listed AS (SELECT *, row_number() OVER (PARTITION BY run_id, exported_at ORDER BY measure DESC, item NULLS LAST) AS r
                FROM report_snapshots WHERE report = 'top_products'),
lists AS (SELECT exported_at, max(run_id) AS run_id FROM listed GROUP BY 1)
SELECT p.*, (SELECT arg_max(l.run_id, l.exported_at) FROM lists l WHERE l.exported_at <= p.purchase_date) AS run_id,
       (SELECT CAST(min(r) AS INTEGER) FROM listed WHERE item = p.product_name AND (exported_at, run_id) =
          (SELECT max((l.exported_at, l.run_id)) FROM lists l WHERE l.exported_at <= p.purchase_date)) AS listed_rank
FROM purchase_records p"""
