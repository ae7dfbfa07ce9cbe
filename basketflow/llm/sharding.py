"""Weighted rendezvous hashing: which shard a record belongs to.

Every shard draws a score from the record's key and its own number, and the
best score wins. The draw of one shard does not depend on the others, so a
new shard takes records only into itself and every other record stays put;
a shard of weight 2 receives twice the records of a shard of weight 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketflow.sources.tables import read_table

SHARDS = 16

#: Rows numbered together in one task when records get their slots.
ROWS_PER_BLOCK = 20_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) that ``key`` belongs to.

    A shard of weight 0 receives nothing. Records with a null key share one
    shard, like records with any other equal key.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be above 0")
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
            uniform = (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))
            draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("score"), F.lit(shard).alias("shard")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def with_slots(records: DataFrame, shard: str, order: Sequence[str], slot: str = "slot") -> DataFrame:
    """``records`` plus each row's number within its shard, from 0 without gaps.

    No task numbers a whole shard: rows are dealt to blocks by a hash of the
    ``order`` columns, numbered within their block, and shifted by the sizes
    of the blocks before. Rows equal in all ``order`` columns are
    interchangeable.
    """
    blocks = max(1, records.count() // ROWS_PER_BLOCK)
    dealt = records.withColumn("__block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = Window.partitionBy(shard).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(shard, "__block")
        .agg(F.count("*").alias("__rows"))
        .select(shard, "__block", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    )
    within = Window.partitionBy(shard, "__block").orderBy(*order)
    return (
        dealt.join(starts, [shard, "__block"])
        .withColumn(slot, F.col("__start") + F.row_number().over(within) - 1)
        .drop("__block", "__start")
    )


def write_shards(sharded: DataFrame, shard: str, path: str) -> None:
    """Write one folder per shard; large shards are split over several files."""
    sharded.hint("rebalance", F.col(shard)).write.partitionBy(shard).parquet(path)


def shard_documents(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """Every document's shard by its id, its slot there, and its shard if one more were added.

    ``size`` is the text's UTF-8 length plus 1; a null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * shards).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return with_slots(placed, "shard", ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
