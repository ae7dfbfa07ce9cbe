"""As-of join: each row with the version that was in force at its time.

Versions become disjoint periods that never cross midnight, so a row meets only
the periods of its own day and matches at most one of them. No row is sorted
and no pair of row and version is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Periods of a few dozen bytes each, so a broadcast stays near 50 MB.
MAX_BROADCAST_ROWS = 1_000_000

#: Without a broadcast, each day is joined in so many parts.
SALTS = 16


def periods(versions: DataFrame, since: str) -> DataFrame:
    """``versions`` once for each day they hold on, with ``_day`` and ``_until`` (NULL: to the end of that day).

    No two versions share a ``since``. The last version's only later day
    stands for all days after it.
    """
    day = F.to_date(since)
    within = Window.partitionBy("_day").orderBy(since)
    own = versions.withColumn("_day", day).withColumn("_until", F.lead(since).over(within))
    # One row per calendar day with a version: the last one is carried on until the next such day.
    firsts = versions.groupBy(day.alias("_day")).agg(F.min(since).alias("_first"))
    order = Window.orderBy("_day")
    firsts = firsts.select("_day", F.lead("_day").over(order).alias("_next"), F.lead("_first").over(order).alias("_next_first"))
    tomorrow = F.date_add("_day", 1)
    carried = (
        own.where("_until IS NULL")
        .join(firsts, "_day")
        .withColumn("_on", F.explode(F.sequence(tomorrow, F.coalesce("_next", tomorrow))))
        .select(*versions.columns, F.col("_on").alias("_day"), F.when(F.col("_on") == F.col("_next"), F.col("_next_first")).alias("_until"))
    )
    return own.unionByName(carried)


def as_of_join(
    rows: DataFrame, time: str, versions: DataFrame, since: str, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Every row of ``rows`` once, plus the columns of the version with the greatest ``since`` not after its ``time``.

    They are NULL for a row without a time or before every version. The two
    tables share no column names, and no two versions share a ``since``.
    """
    last = versions.agg(F.max(F.to_date(since))).first()[0]
    held = periods(versions, since)
    day = F.least(F.to_date(time), F.date_add(F.lit(last).cast("date"), 1))
    left = rows.withColumn("_row_day", day)
    same = left["_row_day"] == held["_day"]
    if held.count() <= max_broadcast_rows:
        held = F.broadcast(held)
    else:
        left = left.withColumn("_row_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int"))
        held = held.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        same = same & (F.col("_row_salt") == F.col("_salt"))
    in_force = (F.col(since) <= F.col(time)) & (F.col("_until").isNull() | (F.col(time) < F.col("_until")))
    return left.join(held, same & in_force, "left").drop("_row_day", "_day", "_until", "_row_salt", "_salt")
