"""Small made-up documents with the oddities every text operator must bear."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, key string, words int"


def sentence(seed: int, n: int) -> str:
    """Made-up words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abdeilmnorstu") for _ in range(draw.randint(2, 8))) for _ in range(n))


def documents(spark, texts=()):
    """Rows of (doc_id, text) with null and empty texts, a null id, a repeated row, a very long text and clashing extra columns."""
    long = sentence(1, 30_000)
    rows = [
        (0, None), (1, ""), (2, " \n\t "), (3, "one"), (None, "no id here"), (4, long), (5, long),
        (6, "twice the same row"), (6, "twice the same row"), (7, "été ▁ \U0001f600 ␛ \x00 end"),
        *((100 + i, t) for i, t in enumerate(texts)),
    ]
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
