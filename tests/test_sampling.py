"""Weighted samples: repeatable, without replacement, with the right chances."""

from __future__ import annotations

import random
from collections import Counter

from basketflow.operators.sampling import weighted_sample
from basketflow.plans.sales import audit_sample
from tests.conftest import data_dir

SCHEMA = "kind STRING, price INT, name INT"


def test_same_seed_same_rows_however_split(spark):
    first = Counter(map(tuple, audit_sample(spark, data_dir("odd"), n=20, seed=3).collect()))
    rows = spark.createDataFrame([(random.Random(i).choice("ab"), 1 + i % 9, i // 3) for i in range(2_000)], SCHEMA)
    a, b = (Counter(map(tuple, weighted_sample(df, "kind", "price", 50, 1).collect())) for df in (rows, rows.orderBy("price").repartition(7)))
    assert a == b and sum(a.values()) == 100 and sum(first.values()) > 0
    assert a != Counter(map(tuple, weighted_sample(rows, "kind", "price", 50, 2).collect()))


def test_never_more_copies_than_there_are(spark):
    rows = [("a", 5, 1)] * 40 + [("a", 1, 2)] * 3 + [("b", 1, 3)] * 2
    df = spark.createDataFrame(rows, SCHEMA)
    assert Counter(map(tuple, weighted_sample(df, "kind", "price", 100, 1).collect())) == Counter(rows)
    some = Counter(map(tuple, weighted_sample(df, "kind", "price", 10, 1).collect()))
    assert some <= Counter(rows) and sum(some.values()) == 12


def test_chances_follow_the_weights(spark):
    """Rows of weight 1 to 10, of which many are equal: the mean weight drawn is sum of squares / sum."""
    rows = [("a", 1 + i % 10, 0 if i % 2 else i) for i in range(20_000)]
    df = spark.createDataFrame(rows, SCHEMA).cache()
    drawn = [r.price for seed in range(12) for r in weighted_sample(df, "kind", "price", 200, seed).collect()]
    assert abs(sum(drawn) / len(drawn) - 7.0) < 0.2  # 385 / 55
