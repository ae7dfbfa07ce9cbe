from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from basketflow.llm.exact_dedup import content_chunks, exact_duplicates
from tests.llm.odd_rows import documents, empty, sentence


def test_matches_grouping_by_text(spark):
    long = sentence(5, 3_000)
    docs = documents(spark, [long, long + "x", "x" + long, long, long[:-1]])
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    groups = defaultdict(list)
    for i, t in rows:
        groups[t].append(i)
    want = []
    for i, t in rows:
        keep = max((x for x in groups[t] if x is not None), default=None)
        want.append((i, keep, len(groups[t]), i == keep, hashlib.sha256(t.encode()).hexdigest()))
    got = exact_duplicates(docs)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_chunks_concatenate_and_align(spark):
    text = sentence(7, 4_000)
    df = spark.createDataFrame([(text,), ("moved " * 50 + text,), ("",), ("\n" * 40_000,)], "text string")
    chunks = [r[0] for r in df.select(content_chunks(F.col("text"))).collect()]
    assert ["".join(c) for c in chunks] == [text, "moved " * 50 + text, "", "\n" * 40_000]
    assert len(set(chunks[0]) & set(chunks[1])) > len(chunks[0]) // 2


def test_empty_table(spark):
    assert exact_duplicates(empty(spark)).collect() == []
