"""Address ranges as networks, and the networks that stand out by their traffic."""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def covering_networks(ranges: DataFrame, start: str, end: str) -> DataFrame:
    """``ranges`` with one row per network of the smallest set that covers exactly ``start`` to ``end``.

    Adds ``ip_lo`` and ``prefix_len``. The range is cut at its roundest
    address, the one with the most zero bits at its end. From there the sizes of
    the networks are the one-bits of the distance to either side.
    """
    lo, past = F.col(start), F.col(end) + 1
    zeros = F.length(F.bin((lo - 1).bitwiseXOR(past))) - 1
    cut = F.when(lo == 0, F.lit(0).cast("bigint")).otherwise(F.call_function("shiftleft", F.call_function("shiftright", past, zeros), zeros))
    before, after = cut - lo, past - cut

    def kept(distance, bits):
        return F.call_function("shiftleft", F.call_function("shiftright", distance, bits), bits)

    def networks(distance, first):
        sizes = F.filter(F.sequence(F.lit(0), F.lit(32)), lambda k: F.call_function("shiftright", distance, k).bitwiseAND(1) == 1)
        return F.transform(sizes, lambda k: F.struct(first(k).alias("ip_lo"), (32 - k).alias("prefix_len")))

    both = F.concat(networks(before, lambda k: cut - kept(before, k)), networks(after, lambda k: cut + kept(after, k + 1)))
    return ranges.select("*", F.inline(both))


def _heavy_networks(counts: DataFrame, least: int) -> dict[tuple[int, int], int]:
    """Purchases of every network (prefix length, leading bits) with at least ``least`` of them.

    Eight bits at a time, only below networks that are heavy themselves. Of one
    length there are at most (all purchases / ``least``) such networks, and 256
    times as many are looked at, whatever the size of the table.
    """
    spark, heavy, parents = counts.sparkSession, {}, [0]
    for length in (8, 16, 24, 32):
        known = F.broadcast(spark.createDataFrame([(p,) for p in parents], "parent long"))
        inside = counts.join(known, F.call_function("shiftright", "ip", F.lit(40 - length)) == F.col("parent"), "left_semi")
        network = F.call_function("shiftright", "ip", F.lit(32 - length))
        level = dict(inside.groupBy(network.alias("network")).agg(F.sum("purchases")).collect())
        for bits in range(length, length - 8, -1):
            heavy |= {(bits, n): total for n, total in level.items() if total >= least}
            above = defaultdict(int)
            for n, total in level.items():
                above[n >> 1] += total
            level = above
        if length == 8:
            heavy |= {(0, n): total for n, total in level.items() if total >= least}
        parents = [n for bits, n in heavy if bits == length]
        if not parents:
            break
    return heavy


def busiest_networks(counts: DataFrame, share: float) -> DataFrame:
    """Networks with at least ``share`` of all purchases, not counting those in busy networks inside them.

    ``counts`` has distinct addresses (``ip``, a number) with their
    ``purchases``. Returns ``ip_lo``, ``prefix_len``, ``purchases`` (all
    inside) and ``own_purchases``. At most 1 / ``share`` networks are busy, and
    only networks that heavy are brought together to settle which.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    total = counts.agg(F.sum("purchases")).first()[0] or 0
    least = max(1, math.ceil(Fraction(str(share)) * total))
    heavy = _heavy_networks(counts, least) if total else {}
    busy, taken = [], defaultdict(int)  # taken: purchases in busy networks inside
    for (length, network), inside in sorted(heavy.items(), reverse=True):
        own = inside - taken[length, network]
        if own >= least:
            busy.append((network << (32 - length), length, inside, own))
        taken[length - 1, network >> 1] += inside if own >= least else taken[length, network]
    return counts.sparkSession.createDataFrame(busy, "ip_lo long, prefix_len int, purchases long, own_purchases long")
