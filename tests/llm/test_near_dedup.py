from __future__ import annotations

import random

import pytest

from basketflow.llm import near_dedup
from basketflow.llm.components import connected_components
from basketflow.llm.near_dedup import near_duplicates
from tests.llm.odd_rows import documents, empty, sentence


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_hand(rows, similarity=85):
    """Components by comparing every pair."""
    sets = [(i, shingles(t)) for i, t in rows]
    parent = {i: i for i, _ in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= similarity * len(a | b):
                x, y = sorted((top(i), top(j)))
                parent[y] = x
    return {i: (len(s), top(i)) for i, s in sets}


def edited(text, edits, seed):
    words, draw = text.split(" "), random.Random(seed)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"w{draw.random()}"
    return " ".join(words)


@pytest.mark.parametrize("unit", [800, 20])
def test_matches_all_pairs(spark, monkeypatch, unit):
    monkeypatch.setattr(near_dedup, "UNIT", unit)
    base, other = sentence(1, 300), sentence(2, 60)
    texts = [edited(base, i % 9, i) for i in range(90)] + [edited(other, i % 3, i) for i in range(30)]
    texts += [other.upper(), other.replace(" ", "\n\n "), "one two", "ONE  two", "one"]
    docs = documents(spark, texts).where("doc_id IS NOT NULL")
    want = by_hand([(r.doc_id, r.text) for r in docs.collect()])
    got = near_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_lower_similarity_links_more(spark):
    bases = [sentence(50 + i, 200) for i in range(40)]
    texts = bases + [edited(t, 4, i) for i, t in enumerate(bases)]
    docs = documents(spark, texts).where("doc_id IS NOT NULL")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, similarity=80).collect()}
    assert got == by_hand(rows, 80) != by_hand(rows)


def test_bands_suit_the_similarity():
    assert [near_dedup.band_rows(s) for s in (85, 80)] == [6, 5]
    with pytest.raises(ValueError):
        near_dedup.band_rows(5)


def test_rows_without_id_and_empty_table(spark):
    got = near_duplicates(documents(spark)).where("doc_id IS NULL").collect()
    assert [(r.component_id, r.kept) for r in got] == [(None, False)]
    assert near_duplicates(empty(spark)).collect() == []


def test_components_of_a_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(60)] + [(500, i) for i in range(501, 700)] + [(9, 9), (None, 4)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(61)} | {i: 500 for i in range(500, 700)}
    assert len(got) == 61 + 200
