"""Network blocks, places and the address-to-country matching.

Two matching rules are supported:

* **all matches** -- a purchase counts once for every valid block containing
  its address whose place has a country name (overlapping blocks each count);
* **longest prefix** -- a purchase gets at most one country, from the most
  specific such block, ties to the least country name.

Both keep the purchase table on the streaming side of a broadcast join: blocks
and places are dimensions. For the longest-prefix rule the blocks are first
flattened into disjoint winner intervals, so each purchase matches at most one
interval and no per-purchase regrouping (a shuffle of the fact table) is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.network import ip_from_parts, ip_number, ip_parts, ip_shape, network_prefix_len
from basketflow.functions.once import with_columns_once
from basketflow.operators import ranges as R

BLOCK_COLUMNS = [
    "network",
    "geoname_id",
    "registered_country_geoname_id",
    "represented_country_geoname_id",
    "is_anonymous_proxy",
    "is_satellite_provider",
]


def with_network_range(blocks: DataFrame, network: str = "network") -> DataFrame:
    """Adds ``prefix_len``, ``ip_lo`` and ``ip_hi`` (NULL for an invalid network)."""
    net = F.col(network)
    parts = with_columns_once(
        blocks,
        {
            "_plen": network_prefix_len(net),
            "_base": ip_number(F.substring_index(net, "/", 1)),
        },
    )
    host_bits = F.lit(32) - F.col("_plen")
    lo = F.call_function("shiftleft", F.call_function("shiftright", F.col("_base"), host_bits), host_bits)
    size = F.call_function("shiftleft", F.lit(1).cast("bigint"), host_bits)
    return parts.select(
        *blocks.columns,
        F.col("_plen").alias("prefix_len"),
        lo.alias("ip_lo"),
        (lo + size - 1).alias("ip_hi"),
    )


def valid_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks whose network text is usable, with their address range."""
    return with_network_range(blocks).where(F.col("prefix_len").isNotNull())


def invalid_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.where(network_prefix_len("network").isNull())


def named_places(places: DataFrame) -> DataFrame:
    """Places that name a country (continent-only places have no country name)."""
    return places.where(F.col("country_name").isNotNull() & (F.col("country_name") != ""))


def country_blocks(
    blocks: DataFrame,
    places: DataFrame,
    place_columns: tuple[str, ...] = ("country_name",),
    max_broadcast_rows: int = R.DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Valid blocks whose non-NULL place id names a country: the matching candidates.

    Columns: network, geoname_id, prefix_len, ip_lo, ip_hi and ``place_columns``.
    """
    # Places are read straight from their table, so Spark's planner knows their
    # size and broadcasts them under its threshold (sort-merge join beyond it).
    named = named_places(places).select("geoname_id", *place_columns)
    return (
        valid_blocks(blocks)
        .where(F.col("geoname_id").isNotNull())
        .select("network", "geoname_id", "prefix_len", "ip_lo", "ip_hi")
        .join(named, "geoname_id")
    )


def with_ip(purchases: DataFrame, ip_column: str = "client_ip", out: str = "_ip") -> DataFrame:
    """Adds the address number of ``ip_column``, parsed once per row.

    The text is split once in a projection; the number is then built from the
    parts and passed through the evaluate-once barrier.
    """
    staged = purchases.select("*", ip_parts(ip_column).alias("_ip_parts"), ip_shape(ip_column).alias("_ip_shape"))
    numbered = with_columns_once(staged, {out: ip_from_parts(F.col("_ip_parts"), F.col("_ip_shape")).cast("bigint")})
    return numbered.drop("_ip_parts", "_ip_shape")


def valid_purchases(purchases: DataFrame) -> DataFrame:
    """Rows the reports count: price, time, category and address all present."""
    return purchases.where(
        F.col("product_price").isNotNull()
        & F.col("purchase_date").isNotNull()
        & F.col("product_category").isNotNull()
        & F.col("client_ip").isNotNull()
    )


def match_countries(
    purchases: DataFrame,
    blocks: DataFrame,
    places: DataFrame,
    place_columns: tuple[str, ...] = ("country_name",),
    bucket_bits: int = R.DEFAULT_BUCKET_BITS,
    max_broadcast_rows: int = R.DEFAULT_MAX_BROADCAST_ROWS,
    block_columns: tuple[str, ...] = (),
) -> DataFrame:
    """All-matches rule: one row per (purchase, containing named block).

    Adds ``place_columns`` (and any ``block_columns`` such as ``network``) to
    the purchase columns.
    """
    cands = country_blocks(blocks, places, place_columns, max_broadcast_rows)
    cands = cands.select("ip_lo", "ip_hi", *place_columns, *[F.col(c).alias(f"_blk_{c}") for c in block_columns])
    joined = R.range_join(with_ip(purchases), "_ip", cands, "inner", bucket_bits, max_broadcast_rows)
    for c in block_columns:
        joined = joined.withColumnRenamed(f"_blk_{c}", c)
    return joined.drop("_ip", "ip_lo", "ip_hi")


def country_intervals(
    blocks: DataFrame,
    places: DataFrame,
    bucket_bits: int = R.DEFAULT_BUCKET_BITS,
    max_broadcast_rows: int = R.DEFAULT_MAX_BROADCAST_ROWS,
    place_columns: tuple[str, ...] = ("country_name",),
) -> tuple[DataFrame, int]:
    """Disjoint ``(start, end, *place_columns)`` intervals by the longest-prefix rule.

    Among equally specific blocks, the place that sorts first by ``place_columns`` wins.

    Also returns an upper bound of their bucketed rows, from one small
    aggregate over the candidate blocks, so joins against the intervals need
    not compute them twice to size the broadcast.
    """
    cands = country_blocks(blocks, places, place_columns, max_broadcast_rows)
    cands = cands.withColumn("_place", F.struct(*place_columns))
    shift = 32 - bucket_bits
    span = F.call_function("shiftright", F.col("ip_hi"), F.lit(shift)) - F.call_function(
        "shiftright", F.col("ip_lo"), F.lit(shift)
    ) + 1
    stats = cands.agg(F.count(F.lit(1)).alias("n"), F.sum(span).alias("rows")).first()
    intervals = R.winner_intervals(
        cands,
        order=[-F.col("prefix_len")],
        value="_place",
        bucket_bits=bucket_bits,
        max_broadcast_rows=max_broadcast_rows,
        range_bucket_rows=stats["rows"] or 0,
    )
    bound = R.disjoint_bucket_bound(2 * stats["n"] + (1 << R.CHUNK_BITS), bucket_bits)
    return intervals.select("start", "end", "_place.*"), bound


def lookup_country(
    purchases: DataFrame,
    blocks: DataFrame,
    places: DataFrame,
    bucket_bits: int = R.DEFAULT_BUCKET_BITS,
    max_broadcast_rows: int = R.DEFAULT_MAX_BROADCAST_ROWS,
    place_columns: tuple[str, ...] = ("country_name",),
) -> DataFrame:
    """Longest-prefix rule: every purchase row once, plus ``place_columns`` (NULL if none)."""
    intervals, bound = country_intervals(blocks, places, bucket_bits, max_broadcast_rows, place_columns)
    intervals = intervals.withColumnsRenamed({"start": "ip_lo", "end": "ip_hi"})
    joined = R.range_join(
        with_ip(purchases), "_ip", intervals, "left", bucket_bits, max_broadcast_rows, exploded_rows=bound
    )
    return joined.drop("_ip", "ip_lo", "ip_hi")


def country_address_ranges(
    blocks: DataFrame,
    places: DataFrame,
    bucket_bits: int = R.DEFAULT_BUCKET_BITS,
    max_broadcast_rows: int = R.DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Maximal contiguous address runs with one country (longest-prefix rule)."""
    intervals, _ = country_intervals(blocks, places, bucket_bits, max_broadcast_rows)
    runs = R.merge_adjacent(intervals, "country_name")
    return runs.select(
        F.col("start").alias("range_start"),
        F.col("end").alias("range_end"),
        "country_name",
        (F.col("end") - F.col("start") + 1).alias("addresses"),
    )
