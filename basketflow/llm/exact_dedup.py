"""Exact duplicates found through content-defined chunk recipes.

A text is cut where its own wording says so, which gives equal passages equal
chunks wherever they stand. Each distinct chunk gets a short identifier, and a
text becomes its recipe: the ordered list of its chunks' identifiers. Two
texts are equal exactly when their recipes are. Texts are read once and never
shuffled; only digests and identifiers move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketflow.llm.storage import written
from basketflow.sources.tables import read_table

#: A chunk ends at the first such word boundary after MIN_CHUNK characters, at MAX_CHUNK at the latest.
#: Running text has one about every thousand characters; only a rare boundary lets shifted texts fall in step again.
BOUNDARY = r"[aei][ns]\s(?=[aiot][fnt])"
MIN_CHUNK, MAX_CHUNK = 200, 16_000


def content_chunks(text: Column) -> Column:
    """``text`` cut into chunks that concatenate to it again; an empty text is one empty chunk."""
    pattern = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?{BOUNDARY}|.{{1,{MAX_CHUNK}}}"
    return F.when(text == "", F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))


def chunk_recipes(digests: DataFrame) -> DataFrame:
    """Each distinct (``key``, ``text_sha256``) with its ``recipe``, from its ordered ``chunks`` (SHA-256 digests).

    An identifier is the first 8 bytes of the chunk's digest, verified over
    the dictionary of all distinct chunks: where two chunks share those bytes,
    both keep the full digest.
    """
    places = digests.select("key", "text_sha256", F.posexplode("chunks").alias("place", "digest"))
    alike = F.count("*").over(Window.partitionBy("short"))
    dictionary = (
        places.select("digest")
        .distinct()
        .withColumn("short", F.substring("digest", 1, 8))
        .select("digest", F.when(alike == 1, F.col("short")).otherwise(F.col("digest")).alias("chunk_id"))
    )
    listed = F.array_sort(F.collect_set(F.struct("place", "chunk_id")))
    return (
        places.join(dictionary, "digest")
        .groupBy("key", "text_sha256")
        .agg(listed.alias("listed"))
        .select("key", "text_sha256", F.col("listed.chunk_id").alias("recipe"))
    )


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: which document of its group of equal texts stays.

    Of equal texts the largest key stays (a null key only if the group has no
    other). Columns: ``key``, ``keep_id``, ``group_size`` (rows), ``kept`` and
    ``text_sha256``. A null text counts as empty. Rows repeated with one key
    count as copies; all of them are kept if their key is.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    digests = written(
        docs.select(
            F.col(key).alias("key"),
            F.sha2(whole, 256).alias("text_sha256"),
            F.transform(content_chunks(whole), lambda c: F.unhex(F.sha2(c, 256))).alias("chunks"),
        ),
        "chunk-digests",
    )
    recipes = written(chunk_recipes(digests), "recipes").withColumnsRenamed({"key": "k", "text_sha256": "s"})
    rows = digests.drop("chunks").join(recipes, F.col("key").eqNullSafe(F.col("k")) & (F.col("text_sha256") == F.col("s")))
    # Stored, so that the join reads two plain shuffles and adaptive execution can split a recipe that many rows have.
    groups = written(rows.groupBy("recipe").agg(F.max("key").alias("keep_id"), F.count("*").alias("group_size")), "recipe-groups")
    return rows.join(groups, "recipe").select(
        F.col("key").alias(key),
        "keep_id",
        "group_size",
        F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents: see ``exact_duplicates``."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
