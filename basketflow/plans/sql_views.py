"""DuckDB SQL stating what the jobs return, as CTE text shared by the per-job SQL.

These statements are an independent, single-machine description of each
job's result over the same tables (registered as views under their table
names). The test suite runs them in DuckDB and compares with the Spark jobs.
They are never used to compute anything in Spark.
"""

from __future__ import annotations

OCTET = r"(?:[01]?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])"
IPV4 = rf"{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}"
NETWORK = rf"{IPV4}(?:/(?:[0-2]?[0-9]|3[0-2]))?"


def ip_number_sql(col: str) -> str:
    """DuckDB expression: unsigned number of a valid dotted address, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({col}, '{IPV4}') THEN "
        f"CAST(split_part({col}, '.', 1) AS BIGINT) * 16777216 + CAST(split_part({col}, '.', 2) AS BIGINT) * 65536"
        f" + CAST(split_part({col}, '.', 3) AS BIGINT) * 256 + CAST(split_part({col}, '.', 4) AS BIGINT) END"
    )


# Every geo_blocks row with prefix_len, ip_lo and ip_hi (NULL when the network is invalid).
BLOCK_RANGES_CTE = f"""
block_parts AS (
  SELECT *,
         CASE WHEN regexp_full_match(network, '{NETWORK}')
              THEN CASE WHEN contains(network, '/') THEN CAST(split_part(network, '/', 2) AS INTEGER) ELSE 32 END
         END AS prefix_len,
         {ip_number_sql("split_part(network, '/', 1)")} AS _base
  FROM geo_blocks
),
block_ranges AS (
  SELECT network, geoname_id, registered_country_geoname_id, represented_country_geoname_id,
         is_anonymous_proxy, is_satellite_provider, prefix_len,
         CASE WHEN prefix_len IS NOT NULL THEN (_base >> (32 - prefix_len)) << (32 - prefix_len) END AS ip_lo,
         CASE WHEN prefix_len IS NOT NULL
              THEN ((_base >> (32 - prefix_len)) << (32 - prefix_len)) + (CAST(1 AS BIGINT) << (32 - prefix_len)) - 1 END AS ip_hi
  FROM block_parts
),
valid_ranges AS (SELECT * FROM block_ranges WHERE prefix_len IS NOT NULL)"""

# Purchases the reports count, with their address number.
PURCHASES_CTE = f"""
purchases AS (
  SELECT *, {ip_number_sql("client_ip")} AS ip
  FROM purchase_records
  WHERE product_price IS NOT NULL AND purchase_date IS NOT NULL
    AND product_category IS NOT NULL AND client_ip IS NOT NULL
)"""

# Valid blocks whose place names a country.
NAMED_BLOCKS_CTE = """
named_blocks AS (
  SELECT r.network, r.geoname_id, r.prefix_len, r.ip_lo, r.ip_hi, p.country_name, p.continent_name
  FROM valid_ranges r JOIN geo_places p ON r.geoname_id = p.geoname_id
  WHERE p.country_name IS NOT NULL AND p.country_name <> ''
)"""

# One row per (purchase, containing named block): the all-matches rule.
MATCHES_CTE = """
matches AS (
  SELECT pu.*, nb.country_name, nb.continent_name, nb.network
  FROM purchases pu JOIN named_blocks nb ON pu.ip BETWEEN nb.ip_lo AND nb.ip_hi
)"""

COUNTRY_MATCHES_WITH = f"WITH {BLOCK_RANGES_CTE},{PURCHASES_CTE},{NAMED_BLOCKS_CTE},{MATCHES_CTE}"

# Every non-empty event line parsed by the strict rules, with its reject reason.
PARSED_LINES_CTE = r"""
line_split AS (
  SELECT *,
         regexp_full_match(value, '(?s)(?:.*[^\\])?(?:\\\\)*\\') AS _lone
  FROM event_lines WHERE value <> ''
),
line_fields AS (
  SELECT *,
         regexp_extract_all(CASE WHEN _lone THEN left(value, length(value) - 1) ELSE value END || ',',
                            '(?s)((?:[^,\\]|\\.)*),', 1) AS _raw
  FROM line_split
),
line_text AS (
  SELECT *,
         list_transform(_raw, lambda x: CASE WHEN x = '\N' THEN NULL ELSE regexp_replace(x, '(?s)\\(.)', '\1', 'g') END) AS _f
  FROM line_fields
),
line_typed AS (
  SELECT value, file_path, ingest_time, _lone, len(_raw) AS _n,
         _f[1] AS product_name, _f[2] AS _price, _f[3] AS _time, _f[4] AS product_category, _f[5] AS client_ip,
         coalesce(regexp_full_match(_f[2], '[0-9]+(\.[0-9]+)?'), false) AS _price_ok,
         coalesce(regexp_full_match(_f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  AND try_strptime(_f[3], '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS _time_ok
  FROM line_text
),
parsed AS (
  SELECT value, file_path, ingest_time, product_name,
         CASE WHEN _price_ok THEN TRY_CAST(split_part(_price, '.', 1) || '.' || rpad(split_part(_price, '.', 2), 2, '0') AS DECIMAL(18,2)) END AS product_price,
         CASE WHEN _time_ok THEN CAST(strptime(_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS purchase_date,
         product_category, client_ip,
         CASE WHEN regexp_matches(file_path, '/[0-9]{4}/[0-9]{2}/[0-9]{2}/[^/]*$')
              THEN replace(regexp_extract(file_path, '/([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '/', '-')
              WHEN regexp_matches(file_path, '/date_tag=[^/]*/[^/]*$')
              THEN regexp_extract(file_path, '/date_tag=([^/]*)/[^/]*$', 1) END AS date_tag,
         CASE WHEN _lone OR _n <> 5 THEN 'field_count'
              WHEN NOT _price_ok THEN 'bad_price'
              WHEN NOT _time_ok THEN 'bad_date' END AS reject_reason
  FROM line_typed
),
valid_lines AS (SELECT * FROM parsed WHERE reject_reason IS NULL)"""

PARSED_WITH = f"WITH {PARSED_LINES_CTE}"

LANDING_DAY_SQL = r"""CASE WHEN regexp_matches(file_path, '/[0-9]{4}/[0-9]{2}/[0-9]{2}/[^/]*$')
              THEN replace(regexp_extract(file_path, '/([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '/', '-')
              WHEN regexp_matches(file_path, '/date_tag=[^/]*/[^/]*$')
              THEN regexp_extract(file_path, '/date_tag=([^/]*)/[^/]*$', 1) END"""
