"""Joins that hold up when one key has a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks over which the rows of one key are spread.
SALTS = 16


def join_facts(rows: DataFrame, facts: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """``rows`` with what ``facts``, a table of one row per value of ``on``, says about them.

    Null equals null. ``rows`` of one value go to SALTS tasks by a hash of
    their other columns, and ``facts`` to each of them; where ``facts`` turn
    out small, adaptive execution broadcasts them instead.
    """
    others = [c for c in rows.columns if c != on]
    left = rows.withColumn("__salt", F.pmod(F.xxhash64(*others), F.lit(SALTS)).cast("int"))
    right = facts.withColumnRenamed(on, "__on").withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    same = left[on].eqNullSafe(right["__on"]) & (left["__salt"] == right["__part"])
    return left.join(right, same, how).drop("__salt", "__part", "__on")
