"""IPv4 address and CIDR network expressions.

An address is valid only as four dot-separated decimal octets of one to three
digits, each 0 to 255, and nothing else. Its number is the unsigned 32-bit
value, kept in a BIGINT so ranges sort and compare correctly. A network is such
an address with an optional ``/len`` (0 to 32, absent means 32). Host bits set
in the base are ignored. Everything else is invalid and gives NULL: nothing is
ever resolved by name, and nothing raises.

All expressions are native Spark SQL (string checks, ``split_part``, shifts),
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One octet: one to three decimal digits with a value of 0 to 255.
OCTET_RE = r"(?:[01]?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])"
IPV4_RE = rf"^{OCTET_RE}\.{OCTET_RE}\.{OCTET_RE}\.{OCTET_RE}\z"
# Optional prefix length: an integer 0 to 32.
NETWORK_RE = rf"^{OCTET_RE}\.{OCTET_RE}\.{OCTET_RE}\.{OCTET_RE}(?:/(?:[0-2]?[0-9]|3[0-2]))?\z"

MAX_IP = 4294967295


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _octets_to_number(text: Column) -> Column:
    parts = [F.split_part(text, F.lit("."), F.lit(i)).cast("bigint") for i in (1, 2, 3, 4)]
    return parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]


def ip_parts(ip: str | Column) -> Column:
    """The dot-separated parts of an address text (one split, no regex)."""
    return F.split(_col(ip), "\\.", -1)


def ip_shape(ip: str | Column) -> Column:
    """TRUE when the text holds only ASCII digits and exactly three dots."""
    return F.translate(_col(ip), "0123456789", "") == "..."


def ip_from_parts(parts: Column, shape: Column) -> Column:
    """Address number from ``ip_parts`` and ``ip_shape``: NULL unless each part
    has one to three digits and is at most 255."""
    ok = shape
    number = F.lit(0).cast("bigint")
    for i in range(4):
        part = F.get(parts, i)
        octet = part.try_cast("bigint")
        ok = ok & F.length(part).between(1, 3) & (octet <= 255)
        number = number * 256 + octet
    return F.when(ok, number)


def ip_number(ip: str | Column) -> Column:
    """Unsigned 32-bit number of a dotted IPv4 text, NULL when not valid."""
    return ip_from_parts(ip_parts(ip), ip_shape(ip)).cast("bigint")


def network_prefix_len(network: str | Column) -> Column:
    """Prefix length of a valid network text (32 when absent), else NULL."""
    net = _col(network)
    length = F.when(F.instr(net, "/") > 0, F.substring_index(net, "/", -1).cast("int")).otherwise(F.lit(32))
    return F.when(net.rlike(NETWORK_RE), length).cast("int")


def network_range(network: str | Column) -> Column:
    """Struct(prefix_len INT, ip_lo BIGINT, ip_hi BIGINT) of a network text.

    All three fields are NULL for an invalid network. ``ip_lo`` is the base with
    the low ``32 - prefix_len`` bits cleared and ``ip_hi`` the base with them set.
    """
    net = _col(network)
    valid = net.rlike(NETWORK_RE)
    plen = F.when(F.instr(net, "/") > 0, F.substring_index(net, "/", -1).cast("int")).otherwise(F.lit(32))
    base = _octets_to_number(F.substring_index(net, "/", 1))
    host_bits = F.lit(32) - plen
    size = F.call_function("shiftleft", F.lit(1).cast("bigint"), host_bits)
    lo = F.call_function("shiftleft", F.call_function("shiftright", base, host_bits), host_bits)
    return F.when(
        valid,
        F.struct(plen.cast("int").alias("prefix_len"), lo.alias("ip_lo"), (lo + size - 1).alias("ip_hi")),
    ).otherwise(
        F.struct(
            F.lit(None).cast("int").alias("prefix_len"),
            F.lit(None).cast("bigint").alias("ip_lo"),
            F.lit(None).cast("bigint").alias("ip_hi"),
        )
    )


def in_network(ip: str | Column, network: str | Column) -> Column:
    """TRUE when the address lies in the network, FALSE when not, NULL when either is invalid.

    Both arguments may be columns (a per-row network) or literals
    (``F.lit("100.64.0.0/10")``, folded to constants by the optimizer).
    """
    number = ip_number(ip)
    rng = network_range(network if isinstance(network, Column) else F.col(network))
    return F.when(number.isNotNull() & rng.prefix_len.isNotNull(), number.between(rng.ip_lo, rng.ip_hi))


def number_to_ip(number: str | Column) -> Column:
    """Dotted text of an address number 0 .. 2^32-1."""
    n = _col(number).cast("bigint")
    return F.concat_ws(
        ".",
        F.call_function("shiftright", n, F.lit(24)),
        F.call_function("shiftright", n, F.lit(16)).bitwiseAND(255),
        F.call_function("shiftright", n, F.lit(8)).bitwiseAND(255),
        n.bitwiseAND(255),
    )


def _number_sql(address: str) -> str:
    """SQL for the number of the valid dotted address that the SQL expression ``address`` gives."""
    parts = [f"CAST(substring_index(substring_index({address}, '.', {i}), '.', -1) AS BIGINT)" for i in (1, 2, 3, 4)]
    return f"{parts[0]} * 16777216 + {parts[1]} * 65536 + {parts[2]} * 256 + {parts[3]}"


_HOST_BITS_SQL = "32 - CASE WHEN instr(network, '/') > 0 THEN CAST(substring_index(network, '/', -1) AS INT) ELSE 32 END"

# SQL body of match_network(ip, network): TRUE when the address lies in the
# network, FALSE when not, NULL when either is NULL or invalid. Registered as a
# SQL function so Spark inlines it; no Python worker is involved. The address's
# number has a CASE of its own, without the network: a query that tests one
# address against several constant networks then parses it once per row.
MATCH_NETWORK_SQL = rf"""(ip STRING, network STRING)
RETURNS BOOLEAN
RETURN CASE
  WHEN network RLIKE '{NETWORK_RE}' THEN
    shiftright(CASE WHEN ip RLIKE '{IPV4_RE}' THEN {_number_sql("ip")} END, {_HOST_BITS_SQL})
    = shiftright({_number_sql("substring_index(network, '/', 1)")}, {_HOST_BITS_SQL})
END
"""


def register_match_network(spark, permanent: bool = False) -> None:
    """Register ``match_network(ip, network)`` as a SQL function.

    It lasts for the session, or with ``permanent`` stays in the catalog's
    current database, where every later session finds it by name.
    """
    kind = "FUNCTION" if permanent else "TEMPORARY FUNCTION"
    spark.sql(f"CREATE OR REPLACE {kind} match_network" + MATCH_NETWORK_SQL.replace("\\", "\\\\"))
