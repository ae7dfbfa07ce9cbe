from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.llm.odd_rows import sentence
from tests.llm.test_quality import made_up

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files here")


def test_each_stage_drops_what_it_should(spark, tmp_path):
    rows = [(i, t, "en") for i, t, _ in made_up(400)]
    good = sentence(9_001, 100)
    leak = sentence(9_002, 40)
    extra = [
        (1_000, good, "en"), (1_001, good, "en"), (1_002, good + " more", "en"),
        (1_003, sentence(9_003, 60) + " " + leak + " " + sentence(9_004, 60), "en"), (1_004, sentence(9_005, 80), None), (None, sentence(9_006, 80), "en"),
    ]
    folder = str(tmp_path)
    spark.createDataFrame(rows + extra, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, q, 0) for i, _, q in made_up(400)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    result = corpus_pipeline.run(spark, folder).collect()
    left = {r.doc_id for r in result}
    assert {1_001, 1_004, None} <= left and not {1_000, 1_002, 1_003} & left
    plain = {i for i, _, q in made_up(400) if q}
    assert len(left & plain) > 0.98 * len(plain) and len(left & (set(range(400)) - plain)) < 15
    assert all(r.lossless for r in result)


def test_near_copies_from_four_fifths_on_go(spark, tmp_path):
    words = sentence(9_010, 204).split()
    near = [f"new{i}" if i in (30, 80, 130, 180) else w for i, w in enumerate(words)]  # shares 180 of 220 shingles
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(near))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path)).collect()] == [1]


def test_one_row_for_each_text(spark, tmp_path):
    """Reused and missing ids, repeated rows, and near copies under one id."""
    a, b, c, d, e = (sentence(9_020 + i, 60) for i in range(5))
    rows = [(1, a), (1, b), (2, a), (3, c), (3, c), (3, c), (None, d), (None, d), (None, e), (4, e), (5, None), (6, ""), (5, None)]
    docs = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, lang string")
    exact = corpus_pipeline.drop_copies(spark, docs, str(tmp_path))
    assert sorted(exact.collect(), key=str) == sorted([(1, b, "en"), (2, a, "en"), (3, c, "en"), (None, d, "en"), (4, e, "en"), (6, "", "en")], key=str)
    near = [(7, a), (7, b), (7, a + " more"), (None, b + " more"), (None, c)]
    docs = spark.createDataFrame(near, "doc_id long, text string")
    left = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path)).collect()
    assert len(left) == 3 and {t.removesuffix(" more") for _, t in left} == {a, b, c} and (7, b) in left
    leaks = spark.createDataFrame([(1, b)], "item_id long, text string")
    leaks.write.parquet(str(tmp_path / "benchmark.parquet"))
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert {t for _, t in left} == {a, a + " more", c}
