"""Text quality scores: logistic regression over hashed word n-grams.

Words and word pairs are hashed to a fixed number of weights, which
follow-the-regularised-leader updates fit to labelled documents; most weights
stay exactly 0. A score is a sparse dot product, so whole texts of any length
are scored while they are read.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.hashed_words import FOLD, SPACE, byte_table, mixed, odd_numbers, text_slices, word_hashes
from basketflow.sources.tables import read_table

BITS = 18

#: Most labelled documents used for training, chosen by a hash of their id. Their texts meet in one task.
SAMPLE_ROWS = 8_000
#: Updates of the weights: a small sample is visited more often, at most MOST_VISITS times.
UPDATES, MOST_VISITS = 16_000, 30

#: A document is accepted from this score on.
ACCEPTED = 0.3

#: 1: part of a word, 2: punctuation; words and runs of punctuation are separate tokens.
_TOKENS = byte_table(lambda b: 0 if b in SPACE else 1 if b > 127 or chr(b).isalnum() else 2)
_UPPER = byte_table(lambda b: 65 <= b <= 90)
_LOWER = byte_table(lambda b: 97 <= b <= 122 or b > 127)
_AGAIN, _CAPITALS, _PAIR = odd_numbers(21, 3)


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per row, the hashed words and word pairs in it (sorted) and their values.

    A word that repeats the one before it, and a word in capitals, count as
    one token each whatever the word, so that both habits carry over to words
    never seen in training. Values are damped counts scaled to length 1.
    """
    tokens, firsts, starts = word_hashes(FOLD[data], offsets, _TOKENS)
    if len(tokens):
        capital = (np.add.reduceat(_UPPER[data], starts, dtype=np.int64) > 1) & (np.add.reduceat(_LOWER[data], starts, dtype=np.int64) == 0)
        again = np.zeros(len(tokens), dtype=bool)
        again[1:] = tokens[1:] == tokens[:-1]
        again[firsts[:-1][firsts[:-1] < len(tokens)]] = False
        tokens = np.where(again, _AGAIN, np.where(capital, _CAPITALS, tokens))
    pairs = mixed(tokens[:-1] * _PAIR + tokens[1:])
    shift = np.uint64(64 - BITS)
    words, pairs = (mixed(tokens) >> shift).astype(np.int64), (pairs >> shift).astype(np.int64)
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        at, counts = np.unique(np.concatenate([words[a:b], pairs[a : max(a, b - 1)]]), return_counts=True)
        values = np.log1p(counts)
        yield at, values / max(1e-9, float(np.sqrt((values * values).sum())))


@dataclass
class Learner:
    """FTRL-proximal for logistic loss; ``bias`` is a weight that every document has."""

    alpha: float = 5.0
    beta: float = 1.0
    l1: float = 0.005
    l2: float = 0.01

    def __post_init__(self) -> None:
        self.z = np.zeros((1 << BITS) + 1)
        self.n = np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, at: np.ndarray, values: np.ndarray, label: float, weight: float) -> None:
        at, values = np.append(at, 1 << BITS), np.append(values, 1.0)
        w = self.weights(at)
        step = (1 / (1 + np.exp(-float(w @ values))) - label) * weight * values
        old = self.n[at]
        self.n[at] = old + step * step
        self.z[at] += step - (np.sqrt(self.n[at]) - np.sqrt(old)) / self.alpha * w


def _train(rows: pd.DataFrame) -> pd.DataFrame:
    """The weights that are not 0, learnt from the whole sample."""
    rows = rows.sort_values(["order", "text"])
    labels = rows["label"].to_numpy(dtype=float)
    good = min(max(labels.mean(), 0.01), 0.99)
    examples = [x for _, _, data, offsets in text_slices(pa.array(rows["text"], pa.string())) for x in features(data, offsets)]
    learner = Learner()
    for _ in range(min(MOST_VISITS, max(1, UPDATES // len(rows)))):
        for (at, values), label in zip(examples, labels):
            learner.learn(at, values, label, 0.5 / (good if label else 1 - good))
    weights = learner.weights()
    at = np.flatnonzero(weights)
    return pd.DataFrame({"at": at, "weight": weights[at]})


def train(labelled: DataFrame) -> np.ndarray:
    """Weights from rows of ``key``, ``text`` and ``label`` (0 or 1); rows without a label are left out.

    The caller bounds the number of rows. Both labels weigh the same in total.
    Without any row all weights are 0 and every score is 0.5.
    """
    sample = labelled.where("label IS NOT NULL").select(
        F.xxhash64("key").alias("order"), F.coalesce("text", F.lit("")).alias("text"), "label"
    )
    learnt = sample.groupBy().applyInPandas(_train, "at int, weight double").toPandas()
    weights = np.zeros((1 << BITS) + 1)
    weights[learnt["at"].to_numpy(dtype=np.int64)] = learnt["weight"]
    return weights


def score_column(spark: SparkSession, weights: np.ndarray, text: Column) -> Column:
    """Scores between 0 and 1 of whole texts; a null text counts as empty."""
    packed = io.BytesIO()
    np.savez_compressed(packed, weights=weights.astype(np.float32))
    shared = spark.sparkContext.broadcast(packed.getvalue())
    loaded: list[np.ndarray] = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not loaded:
            loaded.append(np.load(io.BytesIO(shared.value))["weights"].astype(float))
        w = loaded[0]
        sums = [w[at] @ values + w[-1] for _, _, data, offsets in text_slices(texts) for at, values in features(data, offsets)]
        return pa.array(1 / (1 + np.exp(-np.array(sums, dtype=float))), pa.float64())

    return score(text)


def held_out(key: Column) -> Column:
    """A fifth of all documents, by their id, that training never sees."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))


def fitted_weights(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Train on ``docs`` with ``labels`` (doc_id, quality), of which at most ``sample_rows`` that are not held out."""
    chosen = (
        labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1))
        .select(F.col("doc_id").alias("key"), F.col("quality").alias("label"))
        .orderBy(F.xxhash64("key"), "key", "label")
        .limit(sample_rows)
    )
    texts = docs.select(F.col("doc_id").alias("key"), "text")
    return train(texts.join(F.broadcast(chosen), "key"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learnt from the labels of documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    weights = fitted_weights(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score_column(spark, weights, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
