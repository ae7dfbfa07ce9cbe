"""Ranges as networks, and busy networks, against plain searches."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from basketflow.operators.networks import busiest_networks, covering_networks

LAST = 2**32 - 1


def _by_hand(lo, hi):
    """Take the largest network that starts at the first address left and fits."""
    found = []
    while lo <= hi:
        size = next(k for k in range(32, -1, -1) if lo % 2**k == 0 and lo + 2**k - 1 <= hi)
        found.append((lo, 32 - size))
        lo += 2**size
    return found


def test_fewest_networks_for_any_range(spark):
    draw = random.Random(1)
    ranges = [(0, LAST), (0, 0), (LAST, LAST), (1, LAST), (0, LAST - 1), (1, LAST - 1), (2**31 - 1, 2**31)]
    ranges += [tuple(sorted(draw.randrange(2 ** draw.randint(1, 32)) for _ in "ab")) for _ in range(300)]
    df = spark.createDataFrame(ranges, "lo BIGINT, hi BIGINT").distinct()
    got = {}
    for r in covering_networks(df, "lo", "hi").collect():
        got.setdefault((r.lo, r.hi), []).append((r.ip_lo, r.prefix_len))
    assert {k: sorted(v) for k, v in got.items()} == {r: _by_hand(*r) for r in ranges}


def _busy_by_hand(counts, share):
    total, level, found = sum(counts.values()), Counter(counts), []
    for length in range(32, -1, -1):
        for network, own in list(level.items()):
            if own and own >= share * total:
                inside = sum(n for ip, n in counts.items() if ip >> (32 - length) == network)
                found.append((network << (32 - length), length, inside, own))
                del level[network]
        up = Counter()
        for network, own in level.items():
            up[network >> 1] += own
        level = up
    return sorted(found)


@pytest.mark.parametrize("share", [0.01, 0.25, 1.0])
def test_busy_networks_match_every_length(spark, share):
    draw = random.Random(3)
    counts = Counter(draw.randrange(2**32) for _ in range(500))
    counts += Counter((10 << 24) + draw.randrange(2**10) for _ in range(900))
    counts[3_000_000_000] += 400
    df = spark.createDataFrame(list(counts.items()), "ip BIGINT, purchases BIGINT")
    assert sorted(map(tuple, busiest_networks(df, share).collect())) == _busy_by_hand(counts, share)


def test_no_purchases(spark):
    none = spark.createDataFrame([], "ip BIGINT, purchases BIGINT")
    assert busiest_networks(none, 0.5).collect() == []
    with pytest.raises(ValueError):
        busiest_networks(none, 0)
