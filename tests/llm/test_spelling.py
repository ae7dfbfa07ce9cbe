from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketflow.llm import spelling
from basketflow.llm.spelling import spelling_variants, thinned, with_roots, word_counts
from tests.llm.odd_rows import documents, empty, sentence


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_hand(n):
    """Every word against every other."""
    near = {w: [x for x in n if x != w and one_edit(w, x)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return rows


def made_up_counts():
    draw, n = random.Random(5), {}
    for base in ("planet", "mississippi", "garçon", "ÀÉÎõü", "aaaaaa", "stream", "master", "x" * 3_000):
        n[base] = draw.randint(200, 900)
        for _ in range(25):
            word = base
            for _ in range(draw.randint(1, 3)):
                i, c = draw.randrange(len(word)), draw.choice("aeimst")
                word = draw.choice([word[:i] + c + word[i + 1 :], word[:i] + word[i + 1 :], word[:i] + c + word[i:]])
            n.setdefault(word, draw.choice([3, 3, 10, 40, 150]))
    return n


@pytest.mark.parametrize("block", [12_000, 60])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    n = made_up_counts()
    got = spelling_variants(spark.createDataFrame(list(n.items()), "word string, n long")).collect()
    assert len(got) == len(n) and {tuple(r) for r in got} == by_hand(n)
    assert any(r.form and r.root != r.form for r in got)


def test_counts_words_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SLICE", 50)
    monkeypatch.setattr(spelling, "COUNTED", 40)
    texts = [sentence(i, 300).replace(" ", ", ").title() for i in range(5)] * 2 + ["ÉTÉ été Été ÷÷÷÷÷ word_word word9word " * 40]
    docs = documents(spark, texts)
    want = Counter()
    for r in docs.collect():
        word = ""
        for c in (r.text or "") + " ":
            if "a" <= c.lower() <= "z" and c.isascii() or "À" <= c <= "ÿ":
                word += c.lower() if c.isascii() else c
            elif word:
                want[thinned("" if r.doc_id is None else str(r.doc_id), word)] += 1
                word = ""
    got = {r.word: r.n for r in word_counts(docs).collect()}
    assert got == {w: c for w, c in want.items() if len(w) >= 5 and c >= 3}


def test_thinning_drops_the_letter_that_the_hash_names():
    changed = [(k, thinned(str(k), "spelling")) for k in range(5_000)]
    changed = [(k, w) for k, w in changed if w != "spelling"]
    assert 30 < len(changed) < 75 and all(one_edit(w, "spelling") and len(w) == 7 for _, w in changed)


def test_long_chains(spark):
    forms = [(str(i), str(i + 1) if i < 40 else None) for i in range(41)]
    assert {r.root for r in with_roots(spark.createDataFrame(forms, "word string, form string")).collect()} == {"40"}


def test_nothing_to_group(spark):
    assert spelling_variants(word_counts(empty(spark))).collect() == []
    one = spark.createDataFrame([("alone", 3)], "word string, n long")
    assert [tuple(r) for r in spelling_variants(one).collect()] == [("alone", None, "alone", 3, 0, None)]
    assert word_counts(documents(spark).select(F.col("doc_id"), F.lit(None).cast("string").alias("text"))).collect() == []
