"""Summaries of all ranges containing each elementary address interval."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.operators import ranges as R


def interval_summary(
    ranges: DataFrame,
    aggs: list[Column],
    bucket_bits: int = R.DEFAULT_BUCKET_BITS,
    max_broadcast_rows: int = R.DEFAULT_MAX_BROADCAST_ROWS,
) -> tuple[DataFrame, int]:
    """``(start, end, *aggs)`` per elementary interval contained in at least one range.

    ``aggs`` are aggregate expressions over the columns of the containing ranges.
    Because the intervals are disjoint, a later lookup matches at most one of
    them, so per-address facts about overlapping ranges need no regrouping of
    the looked-up table.

    The second value bounds the bucketed rows of the result (see
    ``ranges.disjoint_bucket_bound``), so a lookup against it needs no count.
    """
    shift = 32 - bucket_bits
    span = F.call_function("shiftright", F.col("ip_hi"), F.lit(shift)) - F.call_function(
        "shiftright", F.col("ip_lo"), F.lit(shift)
    ) + 1
    stats = ranges.agg(F.count(F.lit(1)).alias("n"), F.sum(span).alias("rows")).first()
    intervals = R.elementary_intervals(ranges)
    matched = R.range_join(
        intervals, "start", ranges, "inner", bucket_bits, max_broadcast_rows, exploded_rows=stats["rows"] or 0
    )
    bound = R.disjoint_bucket_bound(2 * stats["n"] + (1 << R.CHUNK_BITS), bucket_bits)
    return matched.groupBy("start", "end").agg(*aggs), bound
