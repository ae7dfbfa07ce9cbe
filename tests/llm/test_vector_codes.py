from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.llm.vector_codes import nearest_entries, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, sums int"
PARTS, ENTRIES, ROUNDS = 4, 6, 5


def made_up(n, length=12):
    """Vectors around a few centres, some with ties, and rows that cannot be coded."""
    draw = random.Random(3)
    centres = [[draw.uniform(-1, 1) for _ in range(length)] for _ in range(9)]
    rows = [(i, [x + draw.gauss(0, 0.2) for x in draw.choice(centres)]) for i in range(n)]
    rows += [(n, [0.0] * length), (n + 1, [0.0] * length), (n + 1, [0.0] * length), (None, [0.5] * length)]
    odd = [(-5, None), (-4, []), (-3, [None] + [0.0] * (length - 1)), (-2, [float("nan")] * length), (-1, [float("inf")] * length), (n + 2, [1.0] * (length - 1)), (n + 3, [1.0] * length * 2)]
    return rows, odd


def by_hand(rows):
    """Plain k-means in whole numbers over every entry."""
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0]))
    x = np.floor(np.array([v for _, v in rows], dtype=np.float32).astype(float) * 4096).astype(int).reshape(len(rows), PARTS, -1)
    book = x[:ENTRIES].copy()
    for left in range(ROUNDS, -1, -1):
        distance = ((x[:, None] - book[None]) ** 2).sum(axis=3)
        pick = distance.argmin(axis=1)
        for p in range(PARTS if left else 0):
            for e in range(ENTRIES):
                if (pick[:, p] == e).any():
                    book[e, p] = x[pick[:, p] == e, p].sum(axis=0) // (pick[:, p] == e).sum()
    return [(i, bytes(c.tolist()), int(d)) for (i, _), c, d in zip(rows, pick, distance.min(axis=1).sum(axis=1))], book


@pytest.mark.parametrize("n", [400, 3])
def test_equals_plain_k_means(spark, n):
    rows, odd = made_up(n)
    table = spark.createDataFrame([(i, v, 1, "taken name", 2) for i, v in rows + odd], SCHEMA).repartition(5)
    codes, book = vector_codes(table, parts=PARTS, entries=ENTRIES, rounds=ROUNDS)
    want, want_book = by_hand(rows)
    assert codes.columns == ["vec_id", "label", "code", "error"]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted([(r.vec_id, bytes(r.code), r.error) for r in codes.collect()], key=key) == sorted(want, key=key)
    assert np.array_equal(book, want_book.transpose(1, 0, 2))


def test_any_entry_is_a_right_start():
    draw = np.random.default_rng(1)
    book, points = draw.integers(-50, 50, (2, 9, 3)).astype(float), draw.integers(-60, 60, (500, 3)).astype(float)
    book[:, 4] = book[:, 2]  # entries at one place: the lower index wins
    number = draw.integers(0, 2, 500)
    distance = ((points[:, None] - book[number]) ** 2).sum(axis=2)
    for held in (np.zeros(500, dtype=int), draw.integers(0, 9, 500)):
        best, least = nearest_entries(points, number, held, book)
        assert np.array_equal(best, distance.argmin(axis=1)) and np.array_equal(least, distance.min(axis=1))


def test_nothing_to_code(spark):
    table = spark.createDataFrame([(1, None, 1, "", 2)], SCHEMA)
    for df in (table, table.limit(0)):
        codes, book = vector_codes(df)
        assert codes.collect() == [] and book.size == 0 and codes.columns == ["vec_id", "label", "code", "error"]


def test_limits(spark):
    table = spark.createDataFrame([(1, [1e6] * 8, 1, "", 2)], SCHEMA)
    with pytest.raises(ValueError):
        vector_codes(table, entries=300)
    with pytest.raises(Exception, match="too large"):
        vector_codes(table.withColumn("embedding", F.transform("embedding", lambda x: x / 4)))
