"""Near-duplicate documents found with min-max hashing.

A document is its set of distinct five-word shingles. Each permutation of the
shingle hashes gives two signature values, the smallest and the largest, so a
signature costs half the hash evaluations. Values are banded; documents that
share a band are candidates, and candidates are compared on their full sets.

Only one copy of equal sets takes part. Candidates that hang together form a
unit, whose texts meet in one task and are compared there as a matrix: links
leave the task, pairs never do. Groups too large for one task are taken apart
by band, and a band's documents into blocks that meet two at a time, so a hot
group spreads over many tasks and no pair of it is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.components import connected_components
from basketflow.llm.hashed_words import mixed, odd_numbers, shingle_sets, text_slices
from basketflow.llm.storage import written
from basketflow.sources.tables import read_table

#: Two sets are linked when they share this many hundredths of their union, unless the caller says otherwise.
SIMILARITY = 85

#: Most values in a signature, and how often a pair at the threshold may share no band.
VALUES = 160
MISSED = 5e-6
_TURNS = odd_numbers(11, VALUES // 2)
_BAND = odd_numbers(12, VALUES)

#: Documents compared in one task at a time.
UNIT = 800

SIGNATURE = "key long, n_shingles long, digest binary, bands array<long>"


def band_rows(similarity: int) -> int:
    """Signature values per band: as many as still find all but MISSED of the pairs at ``similarity`` hundredths."""
    fitting = [n for n in range(1, VALUES + 1) if (1 - (similarity / 100) ** n) ** (VALUES // n) <= MISSED]
    if not fitting or similarity > 100:
        raise ValueError(f"similarity must be from 8 to 100 hundredths, not {similarity}")
    return fitting[-1]


def band_keys(sets: list[np.ndarray], similarity: int = SIMILARITY) -> np.ndarray:
    """One row of band keys per non-empty set: bands of smallest values, then of largest."""
    rows = band_rows(similarity)
    used = VALUES // rows * rows
    turns = _TURNS[: (used + 1) // 2]
    values = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    low = np.empty((len(turns), len(sets)), dtype=np.uint64)
    high = np.empty_like(low)
    for i, turn in enumerate(turns):
        turned = values * turn
        turned ^= turned >> np.uint64(32)
        np.minimum.reduceat(turned, starts, out=low[i])
        np.maximum.reduceat(turned, starts, out=high[i])
    both = np.concatenate([low, high])[:used].reshape(-1, rows, len(sets))
    keys = (both * _BAND[None, :rows, None]).sum(axis=1, dtype=np.uint64)
    return mixed(keys + np.arange(len(keys), dtype=np.uint64)[:, None]).T


def _signatures(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_slices(batch.column(1)):
            sets = shingle_sets(data, offsets)
            full = [s for s in sets if len(s)]
            keys = iter(band_keys(full, similarity).view(np.int64)) if full else iter(())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, end - first),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                names=["key", "n_shingles", "digest", "bands"],
            )


def linked_sets(sets: list[np.ndarray], similarity: int = SIMILARITY, columns: int = 4096) -> np.ndarray:
    """Which sets are linked with which, from their exact intersections.

    Shingles that only one set has cannot be shared and are left out; the
    others are counted as products of 0-1 matrices, some columns at a time.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    fresh = np.ones(len(values), dtype=bool)
    fresh[1:] = values[1:] != values[:-1]
    column = np.cumsum(fresh) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    column = np.unique(column, return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        a, b = np.searchsorted(column, (start, start + columns))
        held = np.zeros((len(sets), min(columns, int(column[-1]) + 1 - start)), dtype=np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        common += held @ held.T
    common = common.astype(np.int64)
    return 100 * common >= similarity * (sizes[:, None] + sizes[None, :] - common)


def _groups(linked: np.ndarray) -> Iterator[np.ndarray]:
    """The connected groups of two or more in a symmetric matrix of links."""
    left = np.ones(len(linked), dtype=bool)
    for i in range(len(linked)):
        if left[i]:
            inside = np.zeros(len(linked), dtype=bool)
            edge = np.array([i])
            while len(edge):
                inside[edge] = True
                edge = np.flatnonzero(linked[edge].any(axis=0) & ~inside)
            left &= ~inside
            if inside.sum() > 1:
                yield np.flatnonzero(inside)


def _links(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    """Links inside each unit, from rows of (unit, key, text) in order of unit: one per document and unit at most."""
    unit, keys, sets = None, [], []

    def found() -> Iterator[pa.RecordBatch]:
        a, b = [], []
        if len(sets) > 1:
            for group in _groups(linked_sets(sets, similarity)):
                least = min(keys[i] for i in group)
                a += [keys[i] for i in group]
                b += [least] * len(group)
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    for batch in batches:
        units, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for first, _, data, offsets in text_slices(batch.column(2)):
            for i, shingles in enumerate(shingle_sets(data, offsets), first):
                if units[i] != unit:
                    yield from found()
                    unit, keys, sets = units[i], [], []
                keys.append(ids[i])
                sets.append(shingles)
    yield from found()


def _units(nodes: DataFrame) -> DataFrame:
    """``unit`` and ``key``: which documents have to be compared with each other.

    ``nodes`` has ``key`` and ``bands``. Every two documents that share a band
    meet in some unit of at most UNIT documents.
    """
    banded = nodes.select("key", F.explode("bands").alias("band"))
    crowded = banded.groupBy("band").agg(F.min("key").alias("least"), F.count("*").alias("size")).where("size > 1")
    shared = written(banded.join(crowded, "band"), "shared-bands")
    groups = written(connected_components(shared.select("key", "least")).toDF("key", "group"), "candidate-groups")
    large = groups.groupBy("group").agg(F.count("*").alias("size")).where(F.col("size") > UNIT).select("group")
    small = groups.join(large, "group", "left_anti").select(F.col("group").alias("unit"), "key")
    blocks = F.ceil(F.col("size") * 2 / UNIT).cast("int")
    own = F.pmod(F.xxhash64("key", "band"), F.col("blocks")).cast("int")
    others = F.transform(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: i != F.col("own")),
        lambda i: F.xxhash64("band", F.least(i, F.col("own")), F.greatest(i, F.col("own"))),
    )
    split = (
        shared.join(groups.join(large, "group", "left_semi"), "key")
        .withColumn("blocks", F.when(F.col("size") > UNIT, blocks).otherwise(1))
        .withColumn("own", own)
        .select(F.explode(F.when(F.col("blocks") == 1, F.array("band")).otherwise(others)).alias("unit"), "key")
    )
    return small.union(split)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked when they share ``similarity`` hundredths of their
    shingles. ``component_id`` is the smallest key that can be reached over links, the
    document itself included; the document with that key is ``kept``. Texts
    without words (null, empty) have no shingles and no links. Rows with one
    key are one document; rows without a key join the group of their equals,
    and form none of their own (null).
    """
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    signed = written(texts.mapInArrow(lambda batches: _signatures(batches, similarity), SIGNATURE), "signatures")
    distinct = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("key").alias("key"), F.first("bands").alias("bands"))
    distinct = written(distinct.where("key IS NOT NULL"), "distinct-sets")
    units = _units(distinct.select("key", "bands"))
    links = (
        units.join(texts, "key")
        .select("unit", "key", "text")
        .repartition("unit")
        .sortWithinPartitions("unit")
        .mapInArrow(lambda batches: _links(batches, similarity), "a long, b long")
    )
    joined = connected_components(links).withColumnRenamed("node", "key")
    classes = distinct.join(joined, "key", "left").select("digest", F.coalesce("component", "key").alias("component"))
    return signed.drop("bands").join(classes, "digest", "left").select(
        F.col("key").alias(key),
        "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("key")).otherwise(F.col("component")).alias("component_id"),
        F.coalesce(F.when(F.col("n_shingles") == 0, True).otherwise(F.col("key") == F.col("component")), F.lit(False)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents: see ``near_duplicates``."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
