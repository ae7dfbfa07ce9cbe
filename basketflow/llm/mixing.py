"""Documents mixed so that each source has its share of the words.

Every document draws a fixed number from its key. A source's share is all
documents below a threshold, so a larger share holds every smaller one. The
threshold comes from histograms: words are summed by source and bucket of
draws, the bucket in which the budget runs out is found, and only the documents
in that bucket are looked at more closely. Nothing is sorted but the last few,
and the documents are picked by a plain filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketflow.llm.joins import join_facts
from basketflow.llm.storage import written
from basketflow.sources.tables import read_table

#: Draws are whole numbers of so many bits; the first ones name the bucket.
DRAW_BITS, BUCKET_BITS = 62, 12

#: Words of the mix as a multiple of all words, and the most copies of a document.
TOTAL, MOST = 1.5, 2

#: Weights of the sources, in turn.
WEIGHTS = (3, 1, 2)


def word_count(text: Column) -> Column:
    """Number of longest runs without white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]++")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, total: float = TOTAL, most: float = MOST) -> DataFrame:
    """``sources`` (``source_size`` and ``weight``, one row per source) plus ``target``, its words in the mix.

    The targets share ``total`` times all words by weight. None exceeds
    ``most`` times its source's size; what is left over then goes to the
    others by weight. All weights are above 0, and ``total`` is at most ``most``.
    """
    if not 0 <= total <= most:
        raise ValueError("the sources cannot fill so large a mix")
    # Sources reach their cap in the order of cap / weight. If the first i have reached theirs, the rest share what is
    # left by weight; the largest such share per unit of weight is the one at which no source is above its cap.
    cap, everything = F.col("source_size") * float(most), Window.partitionBy()
    order = everything.orderBy(cap / F.col("weight"), F.xxhash64("source"))
    before = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * float(total) - before) / rest
    levelled = sources.withColumn("__level", level)  # one row per source
    return levelled.withColumn("target", F.least(cap, F.max("__level").over(everything) * F.col("weight"))).drop("__level")


def _boundary(sums: DataFrame, place: str) -> DataFrame:
    """For each source, the first ``place`` at which its ``words`` pass the ``budget``, and the ``budget`` left there."""
    running = Window.partitionBy("source").orderBy(place)
    passed = sums.withColumn("through", F.sum("words").over(running)).where("through > budget")
    first = passed.groupBy("source").agg(F.min(F.struct(place, (F.col("budget") - F.col("through") + F.col("words")).alias("budget"), "words")).alias("b"))
    return first.select("source", F.col(f"b.{place}").alias(place), "b.budget", "b.words")


def draw_thresholds(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """``source`` and ``threshold``: documents with a smaller ``draw`` have as nearly ``budget`` words as whole documents can.

    ``docs`` have ``source``, ``size`` and ``draw``; ``budgets`` one row per
    source. A source whose budget holds all its documents has no row.
    """
    bucket = F.shiftright("draw", DRAW_BITS - BUCKET_BITS)
    sums = docs.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
    coarse = written(_boundary(join_facts(sums, budgets.select("source", "budget"), "source"), "bucket"), "boundary-buckets")
    # Documents with one draw are alike, so the boundary bucket is left with a row for each different one.
    inside = join_facts(docs.withColumn("at", bucket), coarse.select("source", "bucket", "budget"), "source").where("at = bucket")
    fine = _boundary(inside.groupBy("source", "draw").agg(F.sum("size").alias("words"), F.first("budget").alias("budget")), "draw")
    # The document at the boundary is taken too if that brings the sum nearer to the budget.
    return fine.select("source", (F.col("draw") + (2 * F.col("budget") > F.col("words")).cast("long")).alias("threshold"))


def mixed(docs: DataFrame, weights: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", total: float = TOTAL, most: int = MOST, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes: ``key``, ``size``, ``source_size``, ``target`` and ``taken``.

    ``weights`` has one row per source (``source``, ``weight``), null included
    if documents without a source take part; documents of other sources are
    left out. ``size`` is the document's number of words, ``source_size`` and
    ``target`` belong to its source (see ``source_targets``). A document is
    taken whole, up to ``most`` times, so a source's words miss its target by
    half a document at most. Rows alike in key and text are taken alike; the
    same seed gives the same mix on any cluster.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, text), 64 - DRAW_BITS)
    rows = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), draw.alias("draw"))
    rows = written(rows, "mix-documents")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = written(source_targets(join_facts(sizes, weights.select("source", "weight"), "source"), total, most), "mix-sources")
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    shares = sources.withColumn("copies", whole).withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size"))
    thresholds = draw_thresholds(rows, shares)
    plan = join_facts(shares.select("source", "source_size", "target", "copies"), thresholds, "source", "left")
    once_more = F.coalesce(F.col("draw") < F.col("threshold"), F.lit(False)).cast("long")
    return join_facts(rows, plan, "source").select(
        F.col("key").alias(key), "size", "source_size", "target", (F.col("size") * (F.col("copies") + once_more)).alias("taken")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed by source; in code-point order, with null last, the sources weigh WEIGHTS in turn."""
    docs = read_table(spark, data_dir, "documents")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # one row per source
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (1 + (place - 1) % len(WEIGHTS)).cast("int"))
    return mixed(docs, docs.select("source").distinct().select("source", weight.alias("weight")))
