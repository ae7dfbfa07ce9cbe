"""Weighted samples without replacement.

Every row draws a waiting time, exponential with its weight as the rate. The
rows that come first in their group are then exactly a sample drawn one by one,
each time with chances in proportion to the weights left. The draws come
from a hash of the row, so a sample depends on the rows and the seed alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def _waiting_times(copies: Column, weight: Column, n: int, draw) -> Column:
    """The first ``n`` waiting times among equal rows, in order.

    The first of c rows comes at c times their rate, the next at c - 1 times
    after that, and so on; so a row repeated a million times costs no more than ``n`` draws.
    """
    start = F.struct(F.lit(0.0).alias("now"), F.array().cast("array<double>").alias("times"))

    def wait(state, i):
        now = state["now"] - F.log(draw(i)) / ((copies - i + 1) * weight)
        return F.struct(now.alias("now"), F.concat(state["times"], F.array(now)).alias("times"))

    return F.aggregate(F.sequence(F.lit(1).cast("long"), F.least(copies, F.lit(n))), start, wait, lambda s: s["times"])


def weighted_sample(rows: DataFrame, group: str, weight: str, n: int, seed: int) -> DataFrame:
    """``n`` rows of each ``group`` (all, if it has fewer), drawn with chances in proportion to ``weight``.

    Weights are above 0. Equal rows are rows of their own, and several of them
    may be drawn. Only a 128-bit hash of each row is shuffled, not the row.
    """
    hashes = {"_a": F.xxhash64(F.lit(1), *rows.columns), "_b": F.xxhash64(F.lit(2), *rows.columns)}
    hashed = rows.withColumns(hashes)
    distinct = hashed.groupBy(group, F.col(weight).cast("double").alias("_weight"), "_a", "_b").agg(F.count(F.lit(1)).alias("_copies"))

    def draw(i):
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_a", "_b", i), 11)
        return (bits.cast("double") + 0.5) / float(1 << 53)

    times = distinct.select(group, "_a", "_b", F.explode(_waiting_times(F.col("_copies"), F.col("_weight"), n, draw)).alias("_time"))
    order = Window.partitionBy(group).orderBy("_time", "_a", "_b")
    drawn = times.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= n)
    picks = drawn.groupBy("_a", "_b").agg(F.count(F.lit(1)).cast("int").alias("_picks"))
    if rows.select(group).distinct().count() * n <= MAX_BROADCAST_ROWS:
        picks = F.broadcast(picks)
    found = hashed.join(picks, ["_a", "_b"]).dropDuplicates(["_a", "_b"])
    return found.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_picks")))).select(*rows.columns)
