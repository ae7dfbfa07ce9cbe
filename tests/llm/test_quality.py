from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from basketflow.llm.quality import fitted_weights, held_out, score_column
from tests.llm.odd_rows import documents, empty, sentence


def made_up(n):
    """Made-up documents: plain ones are good; stuttering, shouting and symbol-ridden ones are bad."""
    rows = []
    for i in range(n):
        text, draw = sentence(i, 60 + i % 50), random.Random(i)
        bad = i % 4 == 0
        if bad:
            text = [text.upper(), " ".join(w + " " + w + " " + w for w in text.split()), text.replace(" ", "### ")][draw.randrange(3)]
        rows.append((i, text, 0 if bad else 1))
    return rows


def test_held_out_accuracy(spark):
    table = spark.createDataFrame(made_up(600), "doc_id long, text string, quality int")
    weights = fitted_weights(table.drop("quality"), table.drop("text"))
    scored = table.select("quality", held_out(F.col("doc_id")), score_column(spark, weights, F.col("text"))).collect()
    unseen = [(q, s) for q, h, s in scored if h]
    assert len(unseen) > 80
    assert np.mean([(s >= 0.3) == bool(q) for q, s in unseen]) > 0.95


def test_odd_rows_and_no_labels(spark):
    docs = documents(spark)
    none = docs.select("doc_id", F.lit(None).cast("int").alias("quality"))
    weights = fitted_weights(docs, none)
    assert not weights.any()
    scores = [r[0] for r in docs.select(score_column(spark, weights, F.col("text"))).collect()]
    assert scores == [0.5] * docs.count()
    weights = fitted_weights(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert all(0 <= r[0] <= 1 for r in docs.select(score_column(spark, weights, F.col("text"))).collect())
    assert empty(spark).select(score_column(spark, weights, F.col("text"))).collect() == []
