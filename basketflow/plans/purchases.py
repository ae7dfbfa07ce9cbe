"""Reports over the typed purchase table.

Each job reads the tables it needs from ``data_dir`` and returns a lazy
DataFrame. "Purchases" are the rows with price, time, category and address
all present; two equal rows are two purchases. Country reports match client
addresses to network blocks with the broadcast bucketed range join in
``basketflow.operators.geo``; they aggregate map-side before the only shuffle,
whose size is bounded by the number of output groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.network import in_network, ip_number, register_match_network
from basketflow.functions.values import TOTAL_TYPE, day_dir, day_tag, price_cents, price_from_cents
from basketflow.operators import geo
from basketflow.operators import ranges as R
from basketflow.operators.intervals import interval_summary
from basketflow.operators.topn import top_n, top_n_per_group
from basketflow.plans import sql_views as V
from basketflow.sources import tables

PURCHASE_COLUMNS = ["product_name", "product_price", "purchase_date", "product_category", "client_ip", "date_tag"]


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.purchase_records(spark, data_dir)


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.valid_purchases(_records(spark, data_dir))


def _matches(spark: SparkSession, data_dir: str, place_columns=("country_name",), block_columns=()) -> DataFrame:
    return geo.match_countries(
        _purchases(spark, data_dir),
        tables.geo_blocks(spark, data_dir),
        tables.geo_places(spark, data_dir),
        place_columns=place_columns,
        block_columns=block_columns,
    )


# --- column helpers over the typed table -------------------------------------------------


def with_ip_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase record plus ``ip_number`` (NULL for an invalid address)."""
    return tables.purchase_records(spark, data_dir).withColumn("ip_number", ip_number("client_ip"))


def with_price_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase record plus the price in whole cents and converted back."""
    df = tables.purchase_records(spark, data_dir).withColumn("price_cents", price_cents("product_price"))
    return df.withColumn("price_back", price_from_cents("price_cents"))


def with_date_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase record plus its purchase day as ``yyyy-MM-dd`` and ``yyyy/MM/dd``."""
    return tables.purchase_records(spark, data_dir).select(
        "*", day_tag("purchase_date").alias("purchase_day"), day_dir("purchase_date").alias("purchase_dir")
    )


def filter_by_network(spark: SparkSession, data_dir: str, network: str = "100.64.0.0/10") -> DataFrame:
    """Purchase records whose valid client address lies inside ``network``.

    The network literal is parsed once by Catalyst's constant folding; an
    invalid network matches nothing.
    """
    return tables.purchase_records(spark, data_dir).where(in_network("client_ip", F.lit(network)))


# --- counts and top N ---------------------------------------------------------------------


def count_by(spark: SparkSession, data_dir: str, column: str = "product_category") -> DataFrame:
    """Purchases per value of ``column`` (NULL is its own group)."""
    return _purchases(spark, data_dir).groupBy(column).agg(F.count(F.lit(1)).alias("purchase_count"))


def top_categories(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return top_n(count_by(spark, data_dir, "product_category"), "product_category", "purchase_count", n)


def top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top products by name alone: one title in two categories is one key."""
    return top_n(count_by(spark, data_dir, "product_name"), "product_name", "purchase_count", n)


def top_products_per_category(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    counts = (
        _purchases(spark, data_dir)
        .groupBy("product_category", "product_name")
        .agg(F.count(F.lit(1)).alias("purchase_count"))
    )
    return top_n_per_group(counts, "product_category", "product_name", "purchase_count", n)


def top_categories_per_day(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top categories within each landing day partition (``date_tag``)."""
    counts = (
        _purchases(spark, data_dir)
        .groupBy("date_tag", "product_category")
        .agg(F.count(F.lit(1)).alias("purchase_count"))
    )
    return top_n_per_group(counts, "date_tag", "product_category", "purchase_count", n)


def top_client_ips(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Addresses with the most purchases, exact text, invalid addresses included."""
    per_ip = _purchases(spark, data_dir).groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("product_price").cast(TOTAL_TYPE).alias("spent_total")
    )
    return top_n(per_ip, "client_ip", "purchases", n)


def daily_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, spend and distinct address texts per purchase day."""
    return (
        _purchases(spark, data_dir)
        .groupBy(day_tag("purchase_date").alias("purchase_day"))
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum("product_price").cast(TOTAL_TYPE).alias("spent_total"),
            F.countDistinct("client_ip").alias("clients"),
        )
    )


def hourly_purchase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per hour of day and their share of all purchases."""
    per_hour = _purchases(spark, data_dir).groupBy(F.hour("purchase_date").alias("hour")).agg(
        F.count(F.lit(1)).alias("purchases")
    )
    total = per_hour.agg(F.sum("purchases")).scalar()
    return per_hour.select("hour", "purchases", (F.col("purchases") / total).cast("double").alias("share"))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and spend per price band of ten currency units."""
    band = (F.floor(F.col("product_price") / 10) * 10).cast("decimal(18,2)")
    return (
        _purchases(spark, data_dir)
        .groupBy(band.alias("band_lo"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("product_price").cast(TOTAL_TYPE).alias("spent_total"))
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per (category, title) pair in the catalogue or among purchases."""
    sold = (
        _purchases(spark, data_dir)
        .groupBy("product_category", "product_name")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    catalog = (
        tables.product_catalog(spark, data_dir)
        .select("product_category", "product_name")
        .distinct()
        .withColumn("in_catalog", F.lit(True))
    )
    keys = [
        sold["product_category"].eqNullSafe(catalog["product_category"])
        & sold["product_name"].eqNullSafe(catalog["product_name"])
    ]
    joined = sold.join(catalog, keys, "full_outer")
    return joined.select(
        F.coalesce(catalog["product_category"], sold["product_category"]).alias("product_category"),
        F.coalesce(catalog["product_name"], sold["product_name"]).alias("product_name"),
        F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog"),
        F.coalesce(F.col("purchases"), F.lit(0)).cast("bigint").alias("purchases"),
    )


def category_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category spellings that differ only by letter case or surrounding white space."""
    records = (
        tables.purchase_records(spark, data_dir)
        .where(F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    catalog = (
        tables.product_catalog(spark, data_dir)
        .select("product_category")
        .distinct()
        .withColumn("in_catalog", F.lit(True))
    )
    spellings = records.join(catalog, "product_category", "full_outer").select(
        "product_category",
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
    )
    # Java's \s and trim() miss Unicode spaces; strip every Unicode white space.
    folded = F.lower(F.regexp_replace("product_category", r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+\z", ""))
    spellings = spellings.withColumn("folded", folded)
    variants = spellings.groupBy("folded").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return spellings.join(variants.select("folded"), "folded", "left_semi").select(
        "product_category", "folded", "in_catalog", "purchases"
    )


def spend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, spend, average price and distinct titles per category."""
    return (
        _purchases(spark, data_dir)
        .groupBy("product_category")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum("product_price").cast(TOTAL_TYPE).alias("spent_total"),
            F.avg("product_price").cast("decimal(18,2)").alias("avg_price"),
            F.countDistinct("product_name").alias("products"),
        )
    )


def duplicate_purchase_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase records present more than once (all columns equal, NULLs equal), with copies.

    Equal rows are separate purchases, so nothing is removed; a burst of copies
    is the trace of a batch loaded twice.
    """
    records = _records(spark, data_dir)
    return (
        records.groupBy(*PURCHASE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


# --- country reports (all matches) --------------------------------------------------------


def cidr_join(spark: SparkSession, data_dir: str, bucket_bits: int = 16) -> DataFrame:
    """Every (purchase record, valid block containing its address) pair."""
    blocks = geo.valid_blocks(tables.geo_blocks(spark, data_dir)).select(
        F.col("network"), F.col("geoname_id"), F.col("prefix_len"), "ip_lo", "ip_hi"
    )
    purchases = geo.with_ip(_records(spark, data_dir))
    joined = R.range_join(purchases, "_ip", blocks, "inner", bucket_bits)
    return joined.select(*PURCHASE_COLUMNS, "network", "geoname_id", "prefix_len")


def resolved_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (country_name, product_price) row per match of a purchase to a named block."""
    return _matches(spark, data_dir).select("country_name", "product_price")


def spend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return _matches(spark, data_dir).groupBy("country_name").agg(
        F.sum("product_price").cast(TOTAL_TYPE).alias("spent_total"), F.count(F.lit(1)).alias("purchases")
    )


def top_countries(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Countries with the highest spend, every containing block counting."""
    spend = _matches(spark, data_dir).groupBy("country_name").agg(
        F.sum("product_price").cast(TOTAL_TYPE).alias("spent_total")
    )
    return top_n(spend, "country_name", "spent_total", n)


def top_countries_by_purchase_count(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    counts = _matches(spark, data_dir).groupBy("country_name").agg(F.count(F.lit(1)).alias("purchase_count"))
    return top_n(counts, "country_name", "purchase_count", n)


def spend_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    matches = _matches(spark, data_dir, place_columns=("country_name", "continent_name"))
    return matches.groupBy("continent_name").agg(
        F.sum("product_price").cast(TOTAL_TYPE).alias("spent_total"), F.count(F.lit(1)).alias("purchases")
    )


def spend_by_country_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and matches per (country, purchase day); the landing day is not used."""
    return (
        _matches(spark, data_dir)
        .groupBy("country_name", day_tag("purchase_date").alias("purchase_day"))
        .agg(F.sum("product_price").cast(TOTAL_TYPE).alias("spent_total"), F.count(F.lit(1)).alias("purchases"))
    )


def top_categories_per_country(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    counts = (
        _matches(spark, data_dir)
        .groupBy("country_name", "product_category")
        .agg(F.count(F.lit(1)).alias("purchase_count"))
    )
    return top_n_per_group(counts, "country_name", "product_category", "purchase_count", n)


def approx_distinct_clients_per_country(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct address texts per country (relative error ``rsd``)."""
    return (
        _matches(spark, data_dir)
        .groupBy("country_name")
        .agg(F.approx_count_distinct("client_ip", rsd).cast("double").alias("clients"))
    )


def proxy_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and spend per valid anonymous-proxy or satellite-provider block."""
    flagged = (
        geo.valid_blocks(tables.geo_blocks(spark, data_dir))
        .where((F.col("is_anonymous_proxy") == 1) | (F.col("is_satellite_provider") == 1))
        .select("network", "is_anonymous_proxy", "is_satellite_provider", "ip_lo", "ip_hi")
    )
    purchases = geo.with_ip(_purchases(spark, data_dir)).select("_ip", "product_price")
    joined = R.range_join(purchases, "_ip", flagged, "inner")
    return joined.groupBy("network", "is_anonymous_proxy", "is_satellite_provider").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("product_price").cast(TOTAL_TYPE).alias("spent_total")
    )


# --- country reports (longest prefix) -----------------------------------------------------


def lookup_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase record once, with the country of its most specific named block."""
    return geo.lookup_country(
        _records(spark, data_dir),
        tables.geo_blocks(spark, data_dir),
        tables.geo_places(spark, data_dir),
    ).select(*PURCHASE_COLUMNS, "country_name")


def top_countries_longest_prefix(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    located = geo.lookup_country(
        _purchases(spark, data_dir),
        tables.geo_blocks(spark, data_dir),
        tables.geo_places(spark, data_dir),
    )
    spend = (
        located.where(F.col("country_name").isNotNull())
        .groupBy("country_name")
        .agg(F.sum("product_price").cast(TOTAL_TYPE).alias("spent_total"))
    )
    return top_n(spend, "country_name", "spent_total", n)


def unlocated_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases no country report can place, by the first reason that applies.

    The facts about all blocks containing an address are summarised once per
    disjoint address interval, so each purchase needs one lookup.
    """
    places = tables.geo_places(spark, data_dir).select(
        "geoname_id", F.lit(True).alias("_known"), F.col("country_name")
    )
    blocks = geo.valid_blocks(tables.geo_blocks(spark, data_dir)).select("geoname_id", "ip_lo", "ip_hi")
    blocks = blocks.join(places, "geoname_id", "left")
    summary, bound = interval_summary(
        blocks,
        [
            F.max(F.col("geoname_id").isNotNull()).alias("_has_id"),
            F.max(F.coalesce(F.col("_known"), F.lit(False))).alias("_has_known"),
            F.max(F.coalesce(F.col("country_name") != "", F.lit(False))).alias("_has_name"),
        ],
    )
    summary = summary.select(
        F.col("start").alias("ip_lo"), F.col("end").alias("ip_hi"), "_has_id", "_has_known", "_has_name"
    )
    purchases = geo.with_ip(_purchases(spark, data_dir)).select("_ip", "product_price")
    looked = R.range_join(purchases, "_ip", summary, "left", exploded_rows=bound)
    reason = (
        F.when(F.col("_ip").isNull(), "invalid_address")
        .when(F.col("ip_lo").isNull(), "no_block")
        .when(~F.col("_has_id"), "no_place_id")
        .when(~F.col("_has_known"), "unknown_place")
        .when(~F.col("_has_name"), "no_country_name")
    )
    return (
        looked.select(reason.alias("reason"), "product_price")
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("product_price").cast(TOTAL_TYPE).alias("spent_total"))
    )


# --- approximate summaries ----------------------------------------------------------------


def approx_price_quantiles_by_category(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile price per category (rank error at most n / accuracy)."""
    q = F.percentile_approx("product_price", [0.5, 0.9, 0.99], accuracy)
    return (
        _purchases(spark, data_dir)
        .groupBy("product_category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "product_category",
            "n",
            F.col("_q")[0].cast("decimal(18,2)").alias("price_p50"),
            F.col("_q")[1].cast("decimal(18,2)").alias("price_p90"),
            F.col("_q")[2].cast("decimal(18,2)").alias("price_p99"),
        )
    )


def approx_top_products(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Heavy-hitter titles: every product with at least ``support`` of all purchases.

    Counting is a single pass with map-side partial counts; the total comes
    from the same aggregate as a scalar subquery.
    """
    counts = _purchases(spark, data_dir).groupBy("product_name").agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.agg(F.sum("est_count")).scalar()
    return counts.where(F.col("est_count") >= total * F.lit(support))


#: Address ranges that no public client can have.
RESERVED_NETWORKS = (
    "0.0.0.0/8", "10.0.0.0/8", "100.64.0.0/10", "127.0.0.0/8", "169.254.0.0/16",
    "172.16.0.0/12", "192.168.0.0/16", "224.0.0.0/4", "240.0.0.0/4",
)


def permanent_match_network(
    spark: SparkSession, data_dir: str, networks: tuple[str, ...] = RESERVED_NETWORKS
) -> DataFrame:
    """Purchases and spend per listed network, counted in SQL with the catalog's ``match_network``.

    The function is registered permanently, then called from a new session
    that registers nothing. One scan tests each address against every network.
    """
    register_match_network(spark, permanent=True)
    session = spark.newSession()
    tests = ", ".join(f"match_network(client_ip, :n{i}) AS m{i}" for i in range(len(networks)))
    sums = ", ".join(
        f"struct(:n{i} AS network, count_if(m{i}) AS purchases,"
        f" CAST(coalesce(sum(product_price) FILTER (WHERE m{i}), 0) AS DECIMAL(28,2)) AS spent_total)"
        for i in range(len(networks))
    )
    tables.purchase_records(session, data_dir).createOrReplaceTempView("purchase_records")
    return session.sql(
        f"SELECT inline(totals) FROM (SELECT array({sums}) AS totals"
        f" FROM (SELECT product_price, {tests} FROM purchase_records))",
        args={f"n{i}": network for i, network in enumerate(networks)},
    )


# --- DuckDB statements of the results above (run by the test suite) ---------------------

_COLS = "product_name, product_price, purchase_date, product_category, client_ip, date_tag"

WITH_IP_NUMBER_SQL = f"SELECT *, {V.ip_number_sql('client_ip')} AS ip_number FROM purchase_records"

WITH_PRICE_CENTS_SQL = """
SELECT *, CAST(product_price * 100 AS BIGINT) AS price_cents,
       CAST(CAST(product_price * 100 AS BIGINT) / 100 AS DECIMAL(18,2)) AS price_back
FROM purchase_records"""

WITH_DATE_TAG_SQL = """
SELECT *, strftime(purchase_date, '%Y-%m-%d') AS purchase_day, strftime(purchase_date, '%Y/%m/%d') AS purchase_dir
FROM purchase_records"""

FILTER_BY_NETWORK_SQL = f"""
SELECT {_COLS} FROM purchase_records
WHERE {V.ip_number_sql('client_ip')} BETWEEN 1681915904 AND 1686110207"""

COUNT_BY_SQL = f"""WITH {V.PURCHASES_CTE}
SELECT product_category, count(*) AS purchase_count FROM purchases GROUP BY product_category"""

TOP_CATEGORIES_SQL = f"""WITH {V.PURCHASES_CTE}
SELECT product_category, count(*) AS purchase_count FROM purchases GROUP BY 1
ORDER BY purchase_count DESC, product_category LIMIT 10"""

TOP_PRODUCTS_SQL = f"""WITH {V.PURCHASES_CTE}
SELECT product_name, count(*) AS purchase_count FROM purchases GROUP BY 1
ORDER BY purchase_count DESC, product_name LIMIT 10"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""WITH {V.PURCHASES_CTE},
c AS (SELECT product_category, product_name, count(*) AS purchase_count FROM purchases GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_category ORDER BY purchase_count DESC, product_name) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10"""

TOP_CATEGORIES_PER_DAY_SQL = f"""WITH {V.PURCHASES_CTE},
c AS (SELECT date_tag, product_category, count(*) AS purchase_count FROM purchases GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY date_tag ORDER BY purchase_count DESC, product_category) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10"""

TOP_CLIENT_IPS_SQL = f"""WITH {V.PURCHASES_CTE}
SELECT client_ip, count(*) AS purchases, CAST(sum(product_price) AS DECIMAL(28,2)) AS spent_total
FROM purchases GROUP BY 1 ORDER BY purchases DESC, client_ip LIMIT 10"""

DAILY_PURCHASE_COUNTS_SQL = f"""WITH {V.PURCHASES_CTE}
SELECT strftime(purchase_date, '%Y-%m-%d') AS purchase_day, count(*) AS purchases,
       CAST(sum(product_price) AS DECIMAL(28,2)) AS spent_total, count(DISTINCT client_ip) AS clients
FROM purchases GROUP BY 1"""

HOURLY_PURCHASE_PROFILE_SQL = f"""WITH {V.PURCHASES_CTE}
SELECT CAST(hour(purchase_date) AS INTEGER) AS hour, count(*) AS purchases,
       count(*) / sum(count(*)) OVER () AS share
FROM purchases GROUP BY 1"""

PRICE_HISTOGRAM_SQL = f"""WITH {V.PURCHASES_CTE}
SELECT CAST(floor(product_price / 10) * 10 AS DECIMAL(18,2)) AS band_lo, count(*) AS purchases,
       CAST(sum(product_price) AS DECIMAL(28,2)) AS spent_total
FROM purchases GROUP BY 1"""

CATALOG_COVERAGE_SQL = f"""WITH {V.PURCHASES_CTE},
sold AS (SELECT product_category, product_name, count(*) AS n FROM purchases GROUP BY 1, 2),
cat AS (SELECT DISTINCT product_category, product_name FROM product_catalog)
SELECT coalesce(cat.product_category, sold.product_category) AS product_category,
       coalesce(cat.product_name, sold.product_name) AS product_name,
       cat.product_name IS NOT NULL AS in_catalog, coalesce(sold.n, 0) AS purchases
FROM sold FULL OUTER JOIN cat
  ON sold.product_category IS NOT DISTINCT FROM cat.product_category
 AND sold.product_name IS NOT DISTINCT FROM cat.product_name"""

CATEGORY_CASE_VARIANTS_SQL = r"""
WITH rec AS (SELECT product_category, count(*) AS purchases FROM purchase_records
             WHERE product_category IS NOT NULL GROUP BY 1),
cat AS (SELECT DISTINCT product_category FROM product_catalog),
sp AS (SELECT coalesce(rec.product_category, cat.product_category) AS product_category,
              cat.product_category IS NOT NULL AS in_catalog, coalesce(rec.purchases, 0) AS purchases
       FROM rec FULL OUTER JOIN cat ON rec.product_category = cat.product_category),
f AS (SELECT *, lower(regexp_replace(product_category, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS folded FROM sp)
SELECT product_category, folded, in_catalog, purchases FROM f
WHERE folded IN (SELECT folded FROM f GROUP BY folded HAVING count(*) >= 2)"""

CIDR_JOIN_SQL = f"""WITH {V.BLOCK_RANGES_CTE}
SELECT pr.product_name, pr.product_price, pr.purchase_date, pr.product_category, pr.client_ip, pr.date_tag,
       v.network, v.geoname_id, v.prefix_len
FROM (SELECT *, {V.ip_number_sql('client_ip')} AS ip FROM purchase_records) pr
JOIN valid_ranges v ON pr.ip BETWEEN v.ip_lo AND v.ip_hi"""

RESOLVED_PURCHASES_SQL = f"""{V.COUNTRY_MATCHES_WITH}
SELECT country_name, product_price FROM matches"""

SPEND_BY_COUNTRY_SQL = f"""{V.COUNTRY_MATCHES_WITH}
SELECT country_name, CAST(sum(product_price) AS DECIMAL(28,2)) AS spent_total, count(*) AS purchases
FROM matches GROUP BY 1"""

TOP_COUNTRIES_SQL = f"""{V.COUNTRY_MATCHES_WITH}
SELECT country_name, CAST(sum(product_price) AS DECIMAL(28,2)) AS spent_total
FROM matches GROUP BY 1 ORDER BY spent_total DESC, country_name LIMIT 10"""

TOP_COUNTRIES_BY_PURCHASE_COUNT_SQL = f"""{V.COUNTRY_MATCHES_WITH}
SELECT country_name, count(*) AS purchase_count
FROM matches GROUP BY 1 ORDER BY purchase_count DESC, country_name LIMIT 10"""

SPEND_BY_CONTINENT_SQL = f"""{V.COUNTRY_MATCHES_WITH}
SELECT continent_name, CAST(sum(product_price) AS DECIMAL(28,2)) AS spent_total, count(*) AS purchases
FROM matches GROUP BY 1"""

SPEND_BY_COUNTRY_PER_DAY_SQL = f"""{V.COUNTRY_MATCHES_WITH}
SELECT country_name, strftime(purchase_date, '%Y-%m-%d') AS purchase_day,
       CAST(sum(product_price) AS DECIMAL(28,2)) AS spent_total, count(*) AS purchases
FROM matches GROUP BY 1, 2"""

TOP_CATEGORIES_PER_COUNTRY_SQL = f"""{V.COUNTRY_MATCHES_WITH},
c AS (SELECT country_name, product_category, count(*) AS purchase_count FROM matches GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY country_name ORDER BY purchase_count DESC, product_category) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3"""

PROXY_PURCHASES_SQL = f"""WITH {V.BLOCK_RANGES_CTE},{V.PURCHASES_CTE}
SELECT v.network, v.is_anonymous_proxy, v.is_satellite_provider, count(*) AS purchases,
       CAST(sum(pu.product_price) AS DECIMAL(28,2)) AS spent_total
FROM purchases pu JOIN valid_ranges v ON pu.ip BETWEEN v.ip_lo AND v.ip_hi
WHERE v.is_anonymous_proxy = 1 OR v.is_satellite_provider = 1
GROUP BY 1, 2, 3"""

_LONGEST_PREFIX = f"""WITH {V.BLOCK_RANGES_CTE},{V.NAMED_BLOCKS_CTE},
pr AS (SELECT *, {V.ip_number_sql('client_ip')} AS ip, row_number() OVER () AS rid FROM purchase_records),
best AS (SELECT pr.rid, arg_min(nb.country_name, (-nb.prefix_len, nb.country_name)) AS country_name
         FROM pr JOIN named_blocks nb ON pr.ip BETWEEN nb.ip_lo AND nb.ip_hi GROUP BY pr.rid)"""

LOOKUP_COUNTRY_SQL = f"""{_LONGEST_PREFIX}
SELECT {_COLS}, best.country_name FROM pr LEFT JOIN best USING (rid)"""

TOP_COUNTRIES_LONGEST_PREFIX_SQL = f"""{_LONGEST_PREFIX}
SELECT best.country_name, CAST(sum(product_price) AS DECIMAL(28,2)) AS spent_total
FROM pr JOIN best USING (rid)
WHERE product_price IS NOT NULL AND purchase_date IS NOT NULL AND product_category IS NOT NULL AND client_ip IS NOT NULL
GROUP BY 1 ORDER BY spent_total DESC, country_name LIMIT 10"""

UNLOCATED_PURCHASES_SQL = f"""WITH {V.BLOCK_RANGES_CTE},{V.PURCHASES_CTE},
pp AS (SELECT *, row_number() OVER () AS rid FROM purchases),
facts AS (
  SELECT pp.rid, bool_or(v.geoname_id IS NOT NULL) AS has_id, bool_or(g.geoname_id IS NOT NULL) AS has_known,
         bool_or(coalesce(g.country_name <> '', false)) AS has_name
  FROM pp JOIN valid_ranges v ON pp.ip BETWEEN v.ip_lo AND v.ip_hi
  LEFT JOIN geo_places g ON v.geoname_id = g.geoname_id
  GROUP BY pp.rid),
r AS (
  SELECT pp.product_price,
         CASE WHEN pp.ip IS NULL THEN 'invalid_address' WHEN facts.rid IS NULL THEN 'no_block'
              WHEN NOT has_id THEN 'no_place_id' WHEN NOT has_known THEN 'unknown_place'
              WHEN NOT has_name THEN 'no_country_name' END AS reason
  FROM pp LEFT JOIN facts USING (rid))
SELECT reason, count(*) AS purchases, CAST(sum(product_price) AS DECIMAL(28,2)) AS spent_total
FROM r WHERE reason IS NOT NULL GROUP BY 1"""

SPEND_BY_CATEGORY_SQL = f"""WITH {V.PURCHASES_CTE}
SELECT product_category, count(*) AS purchases, CAST(sum(product_price) AS DECIMAL(28,2)) AS spent_total,
       CAST(avg(product_price) AS DECIMAL(18,2)) AS avg_price, count(DISTINCT product_name) AS products
FROM purchases GROUP BY 1"""

DUPLICATE_PURCHASE_ROWS_SQL = f"""
SELECT {_COLS}, count(*) AS copies FROM purchase_records GROUP BY ALL HAVING count(*) >= 2"""

PERMANENT_MATCH_NETWORK_SQL = f"""WITH listed AS (
  SELECT n AS network, {V.ip_number_sql("split_part(n, '/', 1)")} AS lo,
         CAST(1 AS BIGINT) << (32 - CAST(split_part(n, '/', 2) AS INTEGER)) AS size
  FROM unnest({list(RESERVED_NETWORKS)}) AS t(n)),
numbered AS (SELECT {V.ip_number_sql("client_ip")} AS ip, product_price FROM purchase_records)
SELECT network, count(ip) AS purchases, CAST(coalesce(sum(product_price), 0) AS DECIMAL(28,2)) AS spent_total
FROM listed LEFT JOIN numbered ON ip >= lo AND ip < lo + size GROUP BY network"""
