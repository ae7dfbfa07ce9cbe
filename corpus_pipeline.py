"""From raw documents to training data: filter, deduplicate, decontaminate, encode.

Each stage takes (spark, docs, data folder) and works on all that the stage
before it kept. All but the last return the columns of ``docs``.

Stages decide on rows, not on ids: a document that shares its id with another
one, or has none, is judged by its own text. Of rows with equal texts one
stays, also where their ids are equal too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm import decontamination, exact_dedup, near_dedup, pieces, quality
from basketflow.llm.joins import join_facts
from basketflow.llm.storage import written
from basketflow.sources.tables import read_table

#: Hundredths of their five-word shingles that two documents share at least, to count as near copies.
NEAR_COPY = 80



def _named(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``__row``, a key of the row's own from its id and text."""
    return docs.withColumn("__row", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` but for those whose ``__row`` is among ``rows``."""
    return _named(docs).join(rows.select("__row").distinct(), "__row", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    weights = quality.fitted_weights(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality.score_column(spark, weights, F.col("text")) >= quality.ACCEPTED)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts, the document with the largest id; of rows equal in both, any one."""
    named = _named(docs).withColumn("__key", F.struct("doc_id", "__row"))
    found = written(exact_dedup.exact_duplicates(named, "__key").select("__key.__row", "kept"), "copies")
    repeated = written(found.where("kept").groupBy("__row").count().where("count > 1").select("__row"), "repeated-rows")
    rest = _without(docs, found.where("NOT kept").select("__row").union(repeated))
    if repeated.isEmpty():
        return rest
    once = _named(docs).join(repeated, "__row", "left_semi").dropDuplicates(["__row"])
    return rest.union(once.select(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id."""
    named = _named(docs)
    groups = near_dedup.near_duplicates(named, "__row", similarity=NEAR_COPY).select("__row", "component_id")
    groups = written(groups.join(named.select("__row", "doc_id"), "__row"), "near-copies")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))["__row"].alias("first"))
    return _without(docs, join_facts(groups, first, "component_id").where("__row != first"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    named = _named(docs)
    return _without(docs, decontamination.benchmark_leaks(named, read_table(spark, data_dir, "benchmark"), "__row"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sampled piece ids of each document's text."""
    return pieces.encode(docs, "doc_id", "text", pieces.model_path())


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder; each stage's result is a table on the shared folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
