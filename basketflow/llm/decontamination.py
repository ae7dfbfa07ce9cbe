"""Benchmark passages in documents, found with SimHash over item-sized windows.

Texts are rolling five-word shingles. Wherever a document holds an anchor of
a benchmark item (every fourth of its shingles, so that no window which shares
80 % of them can miss all), the window that lines up with the item gets a
64-bit SimHash. Window and item fingerprints meet through an index of eight
blocks: fingerprints that differ in at most 23 bits differ in at most 2 bits
of some block, so joining on every block value within 2 bits finds all of
them. Those pairs are then verified on their exact weighted shingles.

A shingle counts less the more items have it, in the fingerprints (by the root
of its weight) as in the verification; shingles outside the benchmark count
nothing. So a window that holds 80 % of an item by weight has a fingerprint at
an angle of 27 degrees at most, about 10 bits away, however much
wording the items share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.once import with_columns_once
from basketflow.llm.joins import join_facts
from basketflow.llm.storage import written
from basketflow.sources.tables import read_table

SHINGLE = 5
ANCHOR_EVERY = 4

#: Weighted share of an item's shingles that a window must hold.
SIMILARITY = 0.8

BLOCK_BITS, FLIPS = 8, 2
BLOCKS = 64 // BLOCK_BITS
RADIUS = BLOCKS * (FLIPS + 1) - 1

#: Anchors sent to every executor at a time (about 100 bytes each); a larger benchmark is searched in several passes.
MOST_ANCHORS = 500_000


def with_shingles(texts: DataFrame, text: str) -> DataFrame:
    """``texts`` with ``shingles`` in place of ``text``: hashes of its rolling five words, in lower case.

    Fewer than five words (or a null text) give none.
    """
    listed = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[ \t-\r]+"), "")
    worded = with_columns_once(texts, {"__words": listed}).drop(text)
    starts = F.when(F.size("__words") >= SHINGLE, F.sequence(F.lit(0), F.size("__words") - SHINGLE)).otherwise(F.array().cast("array<int>"))
    rolling = F.transform(starts, lambda i: F.xxhash64(*[F.col("__words")[i + j] for j in range(SHINGLE)]))
    return with_columns_once(worded, {"shingles": rolling}).drop("__words")


def simhash(weighed: Column) -> Column:
    """64 bits from an array of (``shingle``, ``weight``): each is set if the shingle hashes that have it set weigh more than the others."""
    signs = lambda bit: F.aggregate(weighed, F.lit(0.0), lambda total, s: total + F.when(F.getbit(s["shingle"], bit) == 1, s["weight"]).otherwise(-s["weight"]))
    majority = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda bit: (signs(bit) > 0).cast("long"))
    return F.aggregate(majority, F.lit(0).cast("long"), lambda bits, one: F.shiftleft(bits, 1).bitwiseOR(one))


def _block(fingerprint: Column, number: Column) -> Column:
    return F.call_function("shiftrightunsigned", fingerprint, number * BLOCK_BITS).bitwiseAND(F.lit(2**BLOCK_BITS - 1))


def _near_zero() -> Column:
    """All block values with at most FLIPS bits set."""
    return F.filter(F.sequence(F.lit(0), F.lit(2**BLOCK_BITS - 1)), lambda v: F.bit_count(v) <= FLIPS)


def benchmark_items(items: DataFrame, key: str, text: str) -> DataFrame:
    """``item``, ``size``, ``fingerprint`` and the distinct shingles of each item with their weights.

    A shingle weighs its count in the item, divided by the number of items
    that have it. ``short_items`` are left out.
    """
    texts = items.select(F.col(key).alias("item"), F.col(text).alias("text")).distinct()
    shingled = with_shingles(texts, "text").where(F.size("shingles") > 0)
    counted = shingled.select("item", "shingles", F.explode("shingles").alias("shingle")).groupBy("item", "shingles", "shingle").agg(F.count("*").alias("n"))
    spread = counted.groupBy("shingle").agg(F.countDistinct("item").alias("items"))
    weighed = counted.join(spread, "shingle").groupBy("item", "shingles").agg(
        F.collect_list(F.struct("shingle", "n", (1 / F.greatest("items", F.lit(1))).alias("weight"))).alias("weights")
    )
    rooted = F.array_sort(F.transform("weights", lambda s: F.struct(s["shingle"].alias("shingle"), (s["n"] * F.sqrt(s["weight"])).alias("weight"))))
    return weighed.select("item", "shingles", F.size("shingles").alias("size"), simhash(rooted).alias("fingerprint"), "weights")


def short_items(items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``items`` that are not searched for: fewer than five words are too few to be told from chance."""
    return with_shingles(items.withColumn("__text", F.col(text)), "__text").where(F.size("shingles") == 0).select(*items.columns)


def _windows(shingled: DataFrame, items: DataFrame) -> DataFrame:
    """``key``, ``start``, ``size``, ``window`` and its ``id`` for each item-sized window around an anchor."""
    anchors = (
        items.select("size", F.posexplode("shingles").alias("at", "anchor"))
        .where(F.col("at") % ANCHOR_EVERY == 0)
        .distinct()
    )
    start = F.greatest(F.lit(0), F.least(F.col("place") - F.col("at"), F.size("shingles") - F.col("size")))
    found = (
        shingled.select("key", "shingles", F.posexplode("shingles").alias("place", "anchor"))
        .join(F.broadcast(anchors), "anchor")
        .select("key", start.alias("start"), "size", F.slice("shingles", start + 1, F.col("size")).alias("window"))
    )
    return found.distinct().withColumn("id", F.struct(F.xxhash64("window"), F.xxhash64(F.lit(1), "window")))


def _fingerprints(windows: DataFrame, items: DataFrame) -> DataFrame:
    """``id`` and ``fingerprint`` of each different window."""
    weights = items.select(F.inline("weights")).groupBy("shingle").agg(F.sqrt(F.first("weight")).alias("weight"))
    each = windows.select("id", "window").dropDuplicates(["id"]).select("id", F.explode("window").alias("shingle"))
    known = join_facts(each, weights, "shingle").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("shingle", "weight"))).alias("known"))
    return known.select("id", simhash(F.col("known")).alias("fingerprint"))


def _near_pairs(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct pairs of a window's and an item's fingerprint, of one size, within RADIUS bits."""
    numbers = F.sequence(F.lit(0), F.lit(BLOCKS - 1))
    mine = windows.select("fingerprint", "size").distinct()
    mine = mine.select("fingerprint", "size", F.explode(numbers).alias("number")).withColumn("value", _block(F.col("fingerprint"), F.col("number")))
    theirs = items.select("item", "size", F.col("fingerprint").alias("other"), F.explode(numbers).alias("number"))
    theirs = theirs.select(
        "item", "size", "other", "number", F.explode(F.transform(_near_zero(), lambda v: v.cast("long").bitwiseXOR(_block(F.col("other"), F.col("number"))))).alias("value")
    )
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= RADIUS
    return mine.join(theirs, ["number", "value", "size"]).where(near).select("fingerprint", "size", "item").distinct()


def benchmark_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Which documents hold which benchmark items: ``key``, ``item_key``, ``first_word`` and ``similarity``.

    ``short_items`` are never found. One row per document and item, for the best (then first) window. The
    similarity is the weighted share, from 0.8 to 1, of the item's shingles
    that stand in a window of the item's size.
    """
    known = written(benchmark_items(items, item_key, item_text), "benchmark-items")
    passes = 1 + (known.agg(F.sum("size")).first()[0] or 0) // (ANCHOR_EVERY * MOST_ANCHORS)
    shingled = with_shingles(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text")
    some = [known.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == i) for i in range(passes)]
    found = reduce(DataFrame.union, [written(_windows(shingled, x), "windows") for x in some])
    windows = written(found.join(_fingerprints(found, known), "id").drop("id"), "window-fingerprints")
    pairs = _near_pairs(windows, known)
    held = F.aggregate(
        "weights",
        F.lit(0.0),
        lambda total, s: total + s["weight"] * F.least(s["n"], F.size(F.filter("window", lambda h: h == s["shingle"])).cast("long")),
    )
    whole = F.aggregate("weights", F.lit(0.0), lambda total, s: total + s["weight"] * s["n"])
    return (
        windows.join(pairs, ["fingerprint", "size"])
        .join(known.select("item", "weights"), "item")
        .select("key", "item", "start", F.round(held / whole, 6).alias("similarity"))
        .where(F.col("similarity") >= SIMILARITY)
        .groupBy("key", "item")
        .agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"))
        .select(F.col("key").alias(key), F.col("item").alias(item_key), (-F.col("best.back")).cast("long").alias("first_word"), "best.similarity")
    )


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items in all documents: see ``benchmark_leaks``."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
