"""Vectors stored as short codes: one codebook entry for each part of a vector, found by ball k-means.

The parts that an entry holds form a ball around it, whose radius is the
distance of the farthest. Only entries no farther than twice the radius are
neighbours that could take a part away. A part in the stable core, closer than
half the way to the nearest neighbour, keeps its entry without looking at any
other; the rest lie in rings, and each part is compared with just the
neighbours within its ring. All arithmetic is on whole numbers small
enough for 64-bit floats, so results are exact.

Each round reads the vectors with their codes so far and stores them with new
ones. Sums per entry travel in the same table, one set for each slice of rows,
so the next codebook takes no second pass over the vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from basketflow.llm.joins import join_facts
from basketflow.llm.storage import written
from basketflow.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 8, 16, 6

#: Components are rounded down to this fraction of one.
STEPS = 4096

#: Most that squared components may add up to, so that distances are exact in 64-bit floats.
LARGEST = 1 << 50

#: Numbers of a batch worked on together; it bounds the memory of a task.
SLICE = 1 << 20


def whole_vectors(vectors: DataFrame, vector: str, parts: int = PARTS) -> DataFrame:
    """``vectors`` with the column ``vector`` in whole steps; rows that cannot be coded are left out.

    These are null and empty vectors, vectors with a null or non-finite
    component, and those whose length is no multiple of ``parts``.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    usable = vectors.where((F.size(vector) > 0) & (F.size(vector) % parts == 0) & finite)
    return usable.withColumn(vector, F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS).cast("int")))


def nearest_entries(points: np.ndarray, book: np.ndarray, held: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point's codebook, ties to the lower index, and its squared distance.

    ``codebook`` has the shape (books, entries, width), and ``points`` belong
    to the books in ``book``. ``held`` are their entries so far; any are
    right, good ones are quick.
    """
    books, entries, _ = codebook.shape
    balls = book * entries + held
    members = np.argsort(balls, kind="stable")
    edges = np.searchsorted(balls[members], np.arange(books * entries + 1))
    best, least = held.copy(), np.zeros(len(points))
    for ball in np.flatnonzero(np.diff(edges)).tolist():
        inside, (number, own) = members[edges[ball] : edges[ball + 1]], divmod(ball, entries)
        shifted = codebook[number] - codebook[number, own]  # seen from the ball's centre
        x = points[inside] - codebook[number, own]
        reach = np.einsum("ij,ij->i", x, x)
        least[inside] = reach
        gaps = np.einsum("ij,ij->i", shifted, shifted)
        near = np.argsort(gaps + (np.arange(entries) != own), kind="stable")
        near = near[: 1 + np.searchsorted(gaps[near[1:]], 4 * reach.max(), "right")]  # the ball's neighbours, itself first
        ring = np.searchsorted(gaps[near[1:]], 4 * reach, "right")
        ring = np.frexp(ring)[1]  # rings of 1, 2 to 3, 4 to 7 ... neighbours; the core, ring 0, keeps its entry
        for i in range(1, int(ring.max()) + 1):
            some = np.flatnonzero(ring == i)
            others = np.sort(near[: 1 << i])
            closer = gaps[others] - 2 * (x[some] @ shifted[others].T)
            pick = closer.argmin(axis=1)
            best[inside[some]] = others[pick]
            least[inside[some]] += closer[np.arange(len(some)), pick]
    return best, least


def _sums(points: np.ndarray, cells: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` cells, the sum of its points and their number. All stay below 2 ** 53, so floats are exact."""
    ones = np.ones(len(points))
    return np.stack([np.bincount(cells, column, n) for column in (*points.T, ones)], axis=1).astype(np.int64)


def assigned(vectors: DataFrame, vector: str, codebook: np.ndarray) -> DataFrame:
    """``vectors`` with new values in ``code`` (the number of each part's nearest entry, a byte each), ``error`` and ``sums``.

    The error is the squared distance, summed over the parts. The first row of
    each slice of rows holds the slice's sums and counts by part and entry.
    """
    kept = [c for c in vectors.columns if c not in (vector, "code", "error", "sums")]
    parts, entries, width = codebook.shape
    length, step = parts * width, max(1, SLICE // (parts * width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, step) for b in batches for i in range(0, b.num_rows, step)):
            rows, numbers = batch.num_rows, batch.column(len(kept))
            flat = numbers.flatten().to_numpy().astype(float)
            if length * max(flat.max(), -flat.min()) ** 2 > LARGEST:
                raise ValueError("components are too large for exact distances")
            points, book = flat.reshape(-1, width), np.tile(np.arange(parts), rows)
            old = b"".join(batch.column(len(kept) + 1).to_pylist())
            held, distance = nearest_entries(points, book, np.frombuffer(old, dtype=np.uint8).astype(np.int64), codebook)
            offsets = np.arange(0, parts * (rows + 1), parts, dtype=np.int32)
            code = pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(offsets), pa.py_buffer(held.astype(np.uint8))])
            error = pa.array(distance.reshape(-1, parts).sum(axis=1).astype(np.int64))
            sums = pa.array([_sums(points, book * entries + held, parts * entries).ravel()] + [None] * (rows - 1), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept) + 1], code, error, sums], names=[*kept, vector, "code", "error", "sums"])

    schema = vectors.select(*kept, vector).schema.add("code", "binary").add("error", "long").add("sums", ArrayType(LongType()))
    return vectors.select(*kept, vector, "code").mapInArrow(run, schema)


def _moved(codebook: np.ndarray, vectors: DataFrame) -> np.ndarray:
    """``codebook`` with each entry at the mean of its parts, rounded down; an entry without parts stays."""
    parts, entries, width = codebook.shape
    total = np.zeros(parts * entries * (width + 1), dtype=np.int64)
    summed = vectors.where("sums IS NOT NULL").select(F.posexplode("sums").alias("place", "total")).groupBy("place").agg(F.sum("total"))
    for place, value in summed.collect():  # one row per number of the codebook
        total[place] = value
    total = total.reshape(parts, entries, width + 1)
    count = total[:, :, -1:]
    return np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), codebook).astype(float)


def vector_codes(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """The rows of ``vectors`` with ``code`` and ``error`` (see ``assigned``) in place of ``vector``, and the codebook.

    The codebook has the shape (parts, entries, width) and holds the vectors'
    components in steps of 1 / STEPS. Its first entries are the parts of the
    vectors with the smallest keys (a null key comes last).

    Rows that ``whole_vectors`` leaves out get no code and no row, and neither
    do vectors whose length differs from that of the smallest key's. Repeated
    rows are vectors of their own. Other columns stay, but for any named
    ``code``, ``error`` or ``sums``. An empty table gives an empty codebook.
    """
    if not 1 <= entries <= 256:
        raise ValueError("an entry's number must fit a byte")
    named = vectors.drop(*[c for c in ("code", "error", "sums") if c not in (key, vector)])
    start = F.unhex(F.lit("00" * parts))
    whole = written(whole_vectors(named, vector, parts).withColumn("code", start), "whole-vectors")
    smallest = whole.orderBy(F.col(key).asc_nulls_last(), vector)
    length = smallest.select(F.size(vector)).first()
    if length is None:
        return whole.drop(vector).withColumn("error", F.lit(None).cast("long")), np.zeros((parts, 0, 0))
    state = whole.where(F.size(vector) == length[0])
    first = np.array([r[0] for r in smallest.where(F.size(vector) == length[0]).select(vector).limit(entries).collect()], dtype=float)
    codebook = first.reshape(len(first), parts, -1).transpose(1, 0, 2)
    stored = whole
    for _ in range(rounds):
        state = stored = written(assigned(state, vector, codebook), "vector-round", replaces=stored)
        codebook = _moved(codebook, state)
    final = written(assigned(state, vector, codebook).drop(vector, "sums"), "vector-codes", replaces=stored)
    return final, codebook


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's code and error, the error of all embeddings with its label, and a digest of the codebook."""
    codes, codebook = vector_codes(read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding"))
    numbers = ",".join(map(str, codebook.ravel().astype(int).tolist()))
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    return join_facts(codes, by_label, "label").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )
