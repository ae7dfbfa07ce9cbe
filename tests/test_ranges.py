"""The bucketed range join and interval flattening against brute force."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketflow.operators import ranges as R

MAX = 2**32 - 1


def _random_blocks(rng: random.Random, n: int):
    blocks = []
    for i in range(n):
        plen = rng.choice([0, 1, 7, 8, 9, 12, 15, 16, 17, 20, 24, 28, 31, 32])
        base = rng.randrange(0, 2**32)
        lo = (base >> (32 - plen)) << (32 - plen) if plen < 32 else base
        hi = lo + (1 << (32 - plen)) - 1
        blocks.append((f"b{i}", plen, lo, hi))
    return blocks


def _points(rng: random.Random, blocks, n: int):
    pts = [rng.randrange(0, 2**32) for _ in range(n)]
    for _, _, lo, hi in blocks:
        pts += [lo, hi, min(hi + 1, MAX), max(lo - 1, 0)]
    return pts + [0, MAX]


@pytest.mark.parametrize("bits", [4, 12, 16])
def test_range_join_matches_brute_force(spark, bits):
    rng = random.Random(bits)
    blocks = _random_blocks(rng, 40)
    pts = _points(rng, blocks, 300)
    bdf = spark.createDataFrame(blocks, "name STRING, plen INT, ip_lo BIGINT, ip_hi BIGINT")
    pdf = spark.createDataFrame([(p,) for p in pts], "ip BIGINT")
    got = Counter(tuple(r) for r in R.range_join(pdf, "ip", bdf, "inner", bits).select("ip", "name").collect())
    want = Counter((p, b[0]) for p in pts for b in blocks if b[2] <= p <= b[3])
    assert got == want
    left = R.range_join(pdf, "ip", bdf, "left", bits)
    assert left.count() == sum(want.values()) + sum(1 for p in pts if not any(b[2] <= p <= b[3] for b in blocks))


def test_range_join_without_broadcast_gives_the_same_rows(spark):
    rng = random.Random(7)
    blocks = _random_blocks(rng, 30)
    pts = _points(rng, blocks, 200)
    bdf = spark.createDataFrame(blocks, "name STRING, plen INT, ip_lo BIGINT, ip_hi BIGINT")
    pdf = spark.createDataFrame([(p,) for p in pts], "ip BIGINT")
    small = Counter(tuple(r) for r in R.range_join(pdf, "ip", bdf, "inner", 16).select("ip", "name").collect())
    big = Counter(tuple(r) for r in R.range_join(pdf, "ip", bdf, "inner", 16, max_broadcast_rows=1).select("ip", "name").collect())
    assert small == big


def test_winner_intervals_and_merge(spark):
    rng = random.Random(3)
    blocks = _random_blocks(rng, 25)
    vals = [(name, plen, lo, hi, rng.choice(["A", "B", "C"])) for name, plen, lo, hi in blocks]
    bdf = spark.createDataFrame(vals, "name STRING, plen INT, ip_lo BIGINT, ip_hi BIGINT, v STRING")
    won = R.winner_intervals(bdf, [-F.col("plen"), F.col("v")], "v").collect()
    pts = _points(rng, blocks, 500)

    def best(p):
        c = [(-b[1], b[4]) for b in vals if b[2] <= p <= b[3]]
        return min(c)[1] if c else None

    for p in pts:
        hits = [w["v"] for w in won if w["start"] <= p <= w["end"]]
        assert hits == ([best(p)] if best(p) else [])
    runs = sorted((r["start"], r["end"], r["v"]) for r in R.merge_adjacent(spark.createDataFrame(won), "v").collect())
    for (s1, e1, v1), (s2, e2, v2) in zip(runs, runs[1:]):
        assert e1 < s2
        assert not (e1 + 1 == s2 and v1 == v2), "adjacent runs with one value must merge"
    covered = sum(e - s + 1 for s, e, _ in runs)
    assert covered == sum(w["end"] - w["start"] + 1 for w in won)


def test_lookup_without_broadcast_gives_the_same_rows(spark):
    from basketflow.operators import geo
    from basketflow.sources import tables
    from tests.conftest import data_dir

    d = data_dir("odd")
    purchases = tables.purchase_records(spark, d)
    blocks, places = tables.geo_blocks(spark, d), tables.geo_places(spark, d)
    a = Counter(tuple(r) for r in geo.lookup_country(purchases, blocks, places).collect())
    b = Counter(tuple(r) for r in geo.lookup_country(purchases, blocks, places, max_broadcast_rows=0).collect())
    assert a == b and sum(a.values()) == purchases.count()


def test_hot_address_is_spread_without_broadcast(spark):
    """A tenth of the rows share one address; with shuffles only, they still land in several tasks."""
    points = spark.range(20_000).select("id", F.when(F.col("id") % 10 == 0, 77).when(F.col("id") % 10 > 1, F.col("id") * 100_000).alias("ip"))
    ranges = spark.createDataFrame([(0, 255, "low"), (70, 80, "inner"), (1 << 20, 1 << 30, "wide")], "ip_lo long, ip_hi long, name string")
    want = sorted(map(tuple, R.range_join(points, "ip", ranges, "left").select("id", "name").collect()), key=str)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = R.range_join(points, "ip", ranges, "left", max_broadcast_rows=0)
        tasks = joined.where("ip = 77").select(F.spark_partition_id()).distinct().count()
        got = sorted(map(tuple, joined.select("id", "name").collect()), key=str)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == want and tasks > 3
