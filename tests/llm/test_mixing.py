from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from basketflow.llm.mixing import mixed, source_targets, word_count
from tests.llm.odd_rows import documents, empty, sentence

SOURCES = {"a": 1, "b": 5, "hot": 2, "tiny": 4, None: 1, "wordless": 1}


def made_up(spark):
    draw = random.Random(8)
    rows = [(i, sentence(i, draw.randint(1, 40)), draw.choice(["hot"] * 6 + ["a", "b", None])) for i in range(3_000)]
    rows += [(9_001, "only one here", "tiny"), (9_002, None, "wordless"), (9_003, " \t", "wordless"), (9_004, "left out", "unknown")]
    return spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, source string, size int")


def targets_by_hand(sizes, weights, total, most):
    """Share by weight, cap, and share what is left over again until nobody is above the cap."""
    left, free, targets = total * sum(sizes.values()), set(sizes), {}
    while free:
        unit = left / sum(weights[s] for s in free)
        over = {s for s in free if unit * weights[s] > most * sizes[s]}
        for s in over or free:
            targets[s] = most * sizes[s] if over else unit * weights[s]
            left -= targets[s]
        free -= over or set(free)
    return targets


@pytest.mark.parametrize("total", [0.3, 1.5, 2.0])
def test_sources_meet_their_targets(spark, total):
    docs = made_up(spark)
    weights = spark.createDataFrame(list(SOURCES.items()), "source string, weight int")
    got = mixed(docs, weights, total=total)
    assert got.columns == ["doc_id", "size", "source_size", "target", "taken"]
    rows = {r.doc_id: r for r in got.collect()}
    source, size = {}, {}
    for r in docs.collect():
        if r.source in SOURCES:
            source[r.doc_id], size[r.doc_id] = r.source, len((r.text or "").split())
    assert {i: r.size for i, r in rows.items()} == size
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for i, s in source.items():
        sizes[s] += size[i]
        taken[s] += rows[i].taken
        longest[s] = max(longest[s], size[i])
        assert rows[i].taken in (0, size[i], 2 * size[i])
    want = targets_by_hand(sizes, SOURCES, total, 2)
    for i, s in source.items():
        assert rows[i].source_size == sizes[s] and rows[i].target == pytest.approx(want[s])
    assert all(abs(taken[s] - want[s]) <= longest[s] / 2 + 1e-6 for s in sizes)


def test_larger_mixes_hold_smaller_ones_and_reruns_agree(spark):
    docs = made_up(spark)
    weights = spark.createDataFrame(list(SOURCES.items()), "source string, weight int")
    small, large = [{r.doc_id: r.taken for r in mixed(d, weights, total=t).collect()} for d, t in ((docs, 0.4), (docs.repartition(7), 0.9))]
    assert all(large[i] >= n for i, n in small.items())
    assert small == {r.doc_id: r.taken for r in mixed(docs.orderBy(F.desc("text")), weights, total=0.4).collect()}
    assert small != {r.doc_id: r.taken for r in mixed(docs, weights, total=0.4, seed=1).collect()}


def test_word_count(spark):
    texts = ["", " ", "one", " a\tb\nc\x0bd\x0ce\rf ", "no-break space", "x " * 50_000, None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    want = [len([w for w in re.split("[ \t-\r]+", t or "") if w]) for t in texts]
    assert [r[0] for r in rows.select(word_count(F.col("text"))).collect()] == want


def test_odd_rows_and_nothing(spark):
    weights = spark.createDataFrame([("x", 1)], "source string, weight int")
    rows = mixed(documents(spark), weights, source="key").collect()
    assert len(rows) == documents(spark).count() and sum(r.taken for r in rows) > 0
    assert mixed(empty(spark), weights, source="key").collect() == []
    assert mixed(documents(spark), weights.limit(0), source="key").collect() == []
    with pytest.raises(ValueError):
        source_targets(weights, total=3.0)
