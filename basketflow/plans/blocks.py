"""Jobs over the network block and place dimensions.

Containment between blocks is found with the same bucketed range join as
address matching (a block contains another exactly when it contains its first
address and is at least as wide), so no job compares all pairs of blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.network import MAX_IP, number_to_ip, register_match_network
from basketflow.operators import geo
from basketflow.operators import ranges as R
from basketflow.operators.networks import covering_networks
from basketflow.plans import sql_views as V
from basketflow.sources import tables


def with_network_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every block plus prefix_len, ip_lo and ip_hi (all NULL for an invalid network)."""
    return geo.with_network_range(tables.geo_blocks(spark, data_dir))


def located_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks that name a place; no fallback to the registered or represented country."""
    return tables.geo_blocks(spark, data_dir).where(F.col("geoname_id").isNotNull())


def wide_networks(spark: SparkSession, data_dir: str, threshold: int = 8) -> DataFrame:
    """Valid blocks with a prefix shorter than ``threshold`` and their address counts."""
    return (
        geo.valid_blocks(tables.geo_blocks(spark, data_dir))
        .where(F.col("prefix_len") < threshold)
        .select("network", "geoname_id", "prefix_len", (F.col("ip_hi") - F.col("ip_lo") + 1).alias("addresses"))
    )


def network_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks joined to their place: network to country and continent names."""
    places = tables.geo_places(spark, data_dir).select("geoname_id", "country_name", "continent_name")
    return (
        tables.geo_blocks(spark, data_dir)
        .select("network", "geoname_id")
        .join(places, "geoname_id")
        .select("network", "geoname_id", "country_name", "continent_name")
    )


def invalid_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks whose CIDR text cannot be used, to fix at the source."""
    return geo.invalid_blocks(tables.geo_blocks(spark, data_dir)).select("network", "geoname_id")


def unknown_place_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks whose place id is set but absent from the places table."""
    places = tables.geo_places(spark, data_dir).select("geoname_id")
    return (
        tables.geo_blocks(spark, data_dir)
        .where(F.col("geoname_id").isNotNull())
        .join(places, "geoname_id", "left_anti")
        .select("network", "geoname_id", "registered_country_geoname_id")
    )


def _containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """(inner block, containing other block) pairs over valid blocks."""
    valid = geo.valid_blocks(tables.geo_blocks(spark, data_dir)).select(
        "network", "geoname_id", "prefix_len", "ip_lo", "ip_hi"
    )
    inner = valid.select(
        F.col("network").alias("inner_network"),
        F.col("geoname_id").alias("inner_geoname_id"),
        F.col("prefix_len").alias("inner_prefix_len"),
        F.col("ip_lo").alias("_inner_lo"),
    )
    outer = valid.select(
        F.col("network").alias("outer_network"),
        F.col("geoname_id").alias("outer_geoname_id"),
        F.col("prefix_len").alias("outer_prefix_len"),
        "ip_lo",
        "ip_hi",
    )
    pairs = R.range_join(inner, "_inner_lo", outer, "inner")
    return pairs.where(
        (F.col("outer_prefix_len") <= F.col("inner_prefix_len")) & (F.col("outer_network") != F.col("inner_network"))
    )


def overlapping_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unordered pair of distinct overlapping blocks once, wider one first."""
    pairs = _containers(spark, data_dir)
    keep = (F.col("outer_prefix_len") < F.col("inner_prefix_len")) | (
        F.col("outer_network") < F.col("inner_network")
    )
    return pairs.where(keep).select(
        "outer_network", "inner_network", "outer_prefix_len", "inner_prefix_len", "outer_geoname_id", "inner_geoname_id"
    )


def block_nesting_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nesting depth and nearest enclosing block of every valid block."""
    valid = geo.valid_blocks(tables.geo_blocks(spark, data_dir)).select("network", "prefix_len")
    stats = _containers(spark, data_dir).groupBy("inner_network").agg(
        F.count(F.lit(1)).alias("depth"),
        F.min(F.struct(-F.col("outer_prefix_len"), F.col("outer_network").alias("n"))).n.alias("parent_network"),
    )
    return valid.join(stats, valid["network"] == stats["inner_network"], "left").select(
        "network",
        "prefix_len",
        F.coalesce("depth", F.lit(0)).cast("int").alias("depth"),
        "parent_network",
    )


def address_space_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal IPv4 ranges covered by no valid block."""
    valid = geo.valid_blocks(tables.geo_blocks(spark, data_dir)).select("ip_lo", "ip_hi")
    pieces = R.elementary_intervals(valid)
    uncovered = R.range_join(pieces, "start", valid, "left_anti").withColumn("_gap", F.lit(True))
    gaps = R.merge_adjacent(uncovered, "_gap")
    return gaps.select(
        F.col("start").alias("gap_start"),
        F.col("end").alias("gap_end"),
        (F.col("end") - F.col("start") + 1).alias("addresses"),
    )


def country_address_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal contiguous address runs per country, for a compact lookup table."""
    return geo.country_address_ranges(tables.geo_blocks(spark, data_dir), tables.geo_places(spark, data_dir))


def country_cidr_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest networks that hold exactly each country's addresses (longest-prefix rule), for firewalls and routers."""
    runs = geo.country_address_ranges(tables.geo_blocks(spark, data_dir), tables.geo_places(spark, data_dir))
    networks = covering_networks(runs, "range_start", "range_end")
    return networks.select(F.concat(number_to_ip("ip_lo"), F.lit("/"), F.col("prefix_len")).alias("network"), "country_name")


def sql_match_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """``match_network(ip, network)`` from SQL on probes at and past each block's edges."""
    register_match_network(spark)
    blocks = geo.with_network_range(tables.geo_blocks(spark, data_dir))
    probes = F.when(
        F.col("prefix_len").isNull(), F.array(F.lit(None).cast("bigint"))
    ).otherwise(
        F.array_distinct(
            F.filter(F.array("ip_lo", "ip_hi", F.col("ip_hi") + 1), lambda x: x <= F.lit(MAX_IP))
        )
    )
    pairs = blocks.select("network", F.explode(probes).alias("_n")).select(
        F.when(F.col("_n").isNull(), F.lit("10.0.0.1")).otherwise(number_to_ip("_n")).alias("ip"), "network"
    ).distinct()
    return pairs.select("ip", "network", F.expr("match_network(ip, network)").alias("matches"))




# --- DuckDB statements of the results above (run by the test suite) ---------------------

WITH_NETWORK_RANGE_SQL = f"WITH {V.BLOCK_RANGES_CTE} SELECT * FROM block_ranges"

LOCATED_BLOCKS_SQL = "SELECT * FROM geo_blocks WHERE geoname_id IS NOT NULL"

WIDE_NETWORKS_SQL = f"""WITH {V.BLOCK_RANGES_CTE}
SELECT network, geoname_id, prefix_len, ip_hi - ip_lo + 1 AS addresses FROM valid_ranges WHERE prefix_len < 8"""

NETWORK_COUNTRIES_SQL = """
SELECT b.network, b.geoname_id, p.country_name, p.continent_name
FROM geo_blocks b JOIN geo_places p ON b.geoname_id = p.geoname_id"""

INVALID_NETWORKS_SQL = f"WITH {V.BLOCK_RANGES_CTE} SELECT network, geoname_id FROM block_ranges WHERE prefix_len IS NULL"

UNKNOWN_PLACE_BLOCKS_SQL = """
SELECT network, geoname_id, registered_country_geoname_id FROM geo_blocks b
WHERE geoname_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM geo_places p WHERE p.geoname_id = b.geoname_id)"""

_CONTAINS = f"""WITH {V.BLOCK_RANGES_CTE},
pairs AS (
  SELECT o.network AS outer_network, i.network AS inner_network, o.prefix_len AS outer_prefix_len,
         i.prefix_len AS inner_prefix_len, o.geoname_id AS outer_geoname_id, i.geoname_id AS inner_geoname_id
  FROM valid_ranges o JOIN valid_ranges i
    ON o.ip_lo <= i.ip_lo AND o.ip_hi >= i.ip_hi AND o.network <> i.network)"""

OVERLAPPING_BLOCKS_SQL = f"""{_CONTAINS}
SELECT * FROM pairs WHERE outer_prefix_len < inner_prefix_len OR outer_network < inner_network"""

BLOCK_NESTING_DEPTH_SQL = f"""{_CONTAINS},
d AS (SELECT inner_network, count(*) AS depth,
             arg_min(outer_network, (-outer_prefix_len, outer_network)) AS parent_network
      FROM pairs GROUP BY 1)
SELECT v.network, v.prefix_len, CAST(coalesce(d.depth, 0) AS INTEGER) AS depth, d.parent_network
FROM valid_ranges v LEFT JOIN d ON v.network = d.inner_network"""

ADDRESS_SPACE_GAPS_SQL = f"""WITH {V.BLOCK_RANGES_CTE},
s AS (SELECT ip_lo, ip_hi, max(ip_hi) OVER (ORDER BY ip_lo, ip_hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_hi
      FROM valid_ranges),
g AS (SELECT coalesce(prev_hi, -1) + 1 AS gap_start, ip_lo - 1 AS gap_end FROM s WHERE ip_lo > coalesce(prev_hi, -1) + 1
      UNION ALL
      SELECT coalesce(max(ip_hi), -1) + 1, 4294967295 FROM valid_ranges HAVING coalesce(max(ip_hi), -1) < 4294967295)
SELECT gap_start, gap_end, gap_end - gap_start + 1 AS addresses FROM g"""

COUNTRY_ADDRESS_RANGES_SQL = f"""WITH {V.BLOCK_RANGES_CTE},{V.NAMED_BLOCKS_CTE},
edges AS (SELECT ip_lo AS b FROM named_blocks UNION SELECT ip_hi + 1 FROM named_blocks WHERE ip_hi < 4294967295
          UNION SELECT 0),
pieces AS (SELECT b AS s, coalesce(lead(b) OVER (ORDER BY b) - 1, 4294967295) AS e FROM edges),
won AS (SELECT s, e, arg_min(nb.country_name, (-nb.prefix_len, nb.country_name)) AS country_name
        FROM pieces JOIN named_blocks nb ON pieces.s BETWEEN nb.ip_lo AND nb.ip_hi GROUP BY s, e),
flagged AS (SELECT *, CASE WHEN lag(e) OVER (ORDER BY s) + 1 = s
                            AND lag(country_name) OVER (ORDER BY s) = country_name THEN 0 ELSE 1 END AS brk FROM won),
runs AS (SELECT *, sum(brk) OVER (ORDER BY s) AS run FROM flagged)
SELECT min(s) AS range_start, max(e) AS range_end, any_value(country_name) AS country_name,
       max(e) - min(s) + 1 AS addresses
FROM runs GROUP BY run"""

# From each run's first address, the largest network that starts there and still fits, until the run is used up.
COUNTRY_CIDR_LIST_SQL = f"""WITH RECURSIVE ranges AS ({COUNTRY_ADDRESS_RANGES_SQL}),
cut(country_name, lo, size, past) AS (
  SELECT country_name, range_start, (SELECT max(1::BIGINT << k) FROM range(33) t(k)
         WHERE range_start % (1::BIGINT << k) = 0 AND range_start + (1::BIGINT << k) <= range_end + 1), range_end + 1 FROM ranges
  UNION ALL
  SELECT country_name, lo + size, (SELECT max(1::BIGINT << k) FROM range(33) t(k)
         WHERE (lo + size) % (1::BIGINT << k) = 0 AND lo + size + (1::BIGINT << k) <= past), past FROM cut WHERE lo + size < past)
SELECT concat_ws('.', lo >> 24, (lo >> 16) & 255, (lo >> 8) & 255, lo & 255) || '/' || CAST(32 - round(log2(size)) AS INTEGER) AS network,
       country_name
FROM cut"""

SQL_MATCH_NETWORK_SQL = f"""WITH {V.BLOCK_RANGES_CTE},
probes AS (
  SELECT DISTINCT network, ip_lo, ip_hi, unnest(CASE WHEN prefix_len IS NULL THEN [NULL]
                                       WHEN ip_hi = 4294967295 THEN [ip_lo, ip_hi] ELSE [ip_lo, ip_hi, ip_hi + 1] END) AS n
  FROM block_ranges),
named AS (
  SELECT DISTINCT network, ip_lo, ip_hi, n,
         CASE WHEN n IS NULL THEN '10.0.0.1'
              ELSE concat_ws('.', n >> 24, (n >> 16) & 255, (n >> 8) & 255, n & 255) END AS ip
  FROM probes)
SELECT DISTINCT ip, network, CASE WHEN ip_lo IS NULL THEN NULL ELSE n BETWEEN ip_lo AND ip_hi END AS matches FROM named"""
