"""Address-range operators: the bucketed range join and disjoint range flattening.

Spark has no interval join: a plain ``ip BETWEEN lo AND hi`` condition plans as
a nested-loop or cartesian join. Here every range is exploded to the
``bucket_bits``-bit address buckets it touches, the join is an equality on the
bucket, and the range test runs only against ranges sharing the point's
bucket. An address falls in exactly one bucket, so no pair appears twice and
the result does not depend on ``bucket_bits``.

The range side is a dimension (network blocks). It is broadcast only after a
row count proves it fits ``max_broadcast_rows``; past that the join is a
shuffle join on the bucket, where adaptive execution splits a hot bucket.

Flattening turns possibly nested ranges into disjoint elementary intervals,
each with a winning value, so that later lookups match at most one interval.
Sorting windows run per ``CHUNK_BITS`` address chunk, never over the whole
table in one task; runs that cross a chunk edge are stitched in a final pass
over at most two rows per chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.network import MAX_IP

DEFAULT_BUCKET_BITS = 16
# A /0 range explodes to 2^bucket_bits rows; 16 bits bounds the exploded side by
# rows + 65536 x (nesting depth of the ranges), whatever the address spread.
MAX_BUCKET_BITS = 16
# About 64 bytes per exploded range row, so the default bounds a broadcast near 128 MB.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000

#: Without a broadcast, each bucket is joined in so many parts, so that a hot address is not one task's work.
SALTS = 16
CHUNK_BITS = 12
_CHUNK_SHIFT = 32 - CHUNK_BITS
_CHUNK_SIZE = 1 << _CHUNK_SHIFT


def _shr(c: Column, n: int | Column) -> Column:
    return F.call_function("shiftright", c, n if isinstance(n, Column) else F.lit(n))


def _shl(c: Column, n: int | Column) -> Column:
    return F.call_function("shiftleft", c, n if isinstance(n, Column) else F.lit(n))


def bucket_rows(ranges: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> int:
    """Rows ``bucketed`` would produce, summed from the bucket spans without exploding."""
    shift = 32 - bucket_bits
    span = _shr(F.col("ip_hi"), shift) - _shr(F.col("ip_lo"), shift) + 1
    return ranges.agg(F.sum(span)).first()[0] or 0


def disjoint_bucket_bound(intervals: int, bucket_bits: int = DEFAULT_BUCKET_BITS) -> int:
    """Upper bound of bucketed rows for ``intervals`` disjoint ranges: each bucket
    boundary splits at most one of them."""
    return intervals + (1 << bucket_bits)


def bucketed(ranges: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """One row per (range, bucket it touches), bucket in column ``_bucket``."""
    shift = 32 - bucket_bits
    return ranges.select(
        "*",
        F.explode(F.sequence(_shr(F.col("ip_lo"), shift), _shr(F.col("ip_hi"), shift))).alias("_bucket"),
    )


def range_join(
    points: DataFrame,
    ip: str,
    ranges: DataFrame,
    how: str = "inner",
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    exploded_rows: int | None = None,
) -> DataFrame:
    """Join each point to every range with ``ip_lo <= points[ip] <= ip_hi``.

    ``ranges`` needs BIGINT ``ip_lo`` and ``ip_hi``; its other columns must not
    clash with the point columns. ``how`` is ``inner``, ``left``, ``left_semi``
    or ``left_anti``. NULL addresses match nothing. ``exploded_rows`` is a known
    upper bound of the bucketed range rows; without it they are counted.
    """
    if not 1 <= bucket_bits <= MAX_BUCKET_BITS:
        raise ValueError(f"bucket_bits must be between 1 and {MAX_BUCKET_BITS}")
    shift = 32 - bucket_bits
    right = bucketed(ranges, bucket_bits)
    left = points.withColumn("_pbucket", _shr(F.col(ip), shift))
    exploded = exploded_rows
    if max_broadcast_rows > 0 and exploded is None:
        exploded = bucket_rows(ranges, bucket_bits)
    if max_broadcast_rows > 0 and exploded <= max_broadcast_rows:
        right = F.broadcast(right)
        same = left["_pbucket"] == right["_bucket"]
    else:
        # Rows of one hot address (or of none) differ in their other columns, which spread them.
        left = left.withColumn("_psalt", F.pmod(F.xxhash64(*points.columns), F.lit(SALTS)).cast("int"))
        right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        same = (left["_pbucket"] == right["_bucket"]) & (left["_psalt"] == right["_salt"])
    joined = left.join(right, same & left[ip].between(right["ip_lo"], right["ip_hi"]), how)
    keeps_right = how not in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti")
    return joined.drop("_pbucket", "_psalt", *(["_bucket", "_salt"] if keeps_right else []))


def elementary_intervals(ranges: DataFrame) -> DataFrame:
    """Split the whole address space at every range edge and every chunk edge.

    Returns disjoint ``(start, end)`` intervals covering 0 .. 2^32-1 such that
    every input range is a union of whole intervals.
    """
    spark = ranges.sparkSession
    edges = (
        ranges.select(F.explode(F.array(F.col("ip_lo"), F.col("ip_hi") + 1)).alias("b"))
        .where(F.col("b") <= MAX_IP)
        .unionByName(spark.range(1 << CHUNK_BITS).select(_shl(F.col("id"), _CHUNK_SHIFT).alias("b")))
        .distinct()
    )
    chunk = _shr(F.col("b"), _CHUNK_SHIFT)
    w = Window.partitionBy(chunk).orderBy("b")
    chunk_end = _shl(chunk + 1, _CHUNK_SHIFT) - 1
    return edges.select(
        F.col("b").alias("start"),
        F.coalesce(F.lead("b").over(w) - 1, chunk_end).alias("end"),
    )


def winner_intervals(
    ranges: DataFrame,
    order: list[Column],
    value: str,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    range_bucket_rows: int | None = None,
) -> DataFrame:
    """Disjoint ``(start, end, value)`` intervals taking the best containing range.

    For each elementary interval, the containing range that sorts first by
    ``order`` (expressions over the range columns) gives ``value``.
    Intervals contained in no range are left out. There are at most
    ``2 * ranges + 2^CHUNK_BITS`` of them.
    """
    intervals = elementary_intervals(ranges)
    matched = range_join(
        intervals, "start", ranges, "inner", bucket_bits, max_broadcast_rows, exploded_rows=range_bucket_rows
    )
    best = F.min(F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)], F.col(value).alias("_v")))
    return matched.groupBy("start", "end").agg(best.alias("_best")).select(
        "start", "end", F.col("_best._v").alias(value)
    )


def _merge_in_chunks(intervals: DataFrame, value: str, partition: Column | None) -> DataFrame:
    w = Window.partitionBy(partition).orderBy("start") if partition is not None else Window.orderBy("start")
    prev_end = F.lag("end").over(w)
    prev_val = F.lag(value).over(w)
    new_run = (
        prev_end.isNull() | (prev_end + 1 != F.col("start")) | ~prev_val.eqNullSafe(F.col(value))
    ).cast("int")
    with_run = intervals.withColumn("_new", new_run).withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    keys = ["_chunk", "_run"] if partition is not None else ["_run"]
    return with_run.groupBy(*keys).agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.first(value).alias(value)
    ).select("start", "end", value)


def merge_adjacent(intervals: DataFrame, value: str) -> DataFrame:
    """Merge touching ``(start, end, value)`` intervals with equal values into maximal runs.

    ``intervals`` must be disjoint and must not cross a chunk edge (as produced
    by ``elementary_intervals``).
    """
    chunk = _shr(F.col("start"), _CHUNK_SHIFT)
    local = _merge_in_chunks(intervals.withColumn("_chunk", chunk), value, F.col("_chunk"))
    touches_edge = (F.col("start") % _CHUNK_SIZE == 0) | ((F.col("end") + 1) % _CHUNK_SIZE == 0)
    inner = local.where(~touches_edge)
    # At most two edge runs per chunk, so this single-partition window is bounded
    # by 2 * 2^CHUNK_BITS rows whatever the table size.
    edge = _merge_in_chunks(local.where(touches_edge), value, None)
    return inner.unionByName(edge)
