from __future__ import annotations

import os
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from basketflow.llm import pieces
from basketflow.llm.pieces import Vocabulary, decode, encode, encode_texts, model_path
from tests.llm.odd_rows import documents, empty, sentence

TEXTS = ["  two  spaces ", "▁marked▁ ▁", "x" * 5_000, "tab\tline\n\n\nend\n", "漢字 \U0001f600 é", "<s> </s> <0x41>"]

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files here")


def test_round_trip_whatever_the_order(spark):
    docs = documents(spark, TEXTS)
    rows = encode(docs, "doc_id", "text", model_path())
    got = sorted(((r.doc_id, r.pieces, r.lossless) for r in rows.collect()), key=str)
    assert len(got) == docs.count() and all(x[2] for x in got)
    again = encode(docs.orderBy("text").repartition(5), "doc_id", "text", model_path())
    assert sorted(((r.doc_id, r.pieces, r.lossless) for r in again.collect()), key=str) == got
    back = sorted(((r.doc_id, r.text) for r in decode(rows, "doc_id", model_path()).collect()), key=str)
    assert back == sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=str)
    assert encode(empty(spark), "doc_id", "text", model_path()).collect() == []


def paths(vocabulary, names, word):
    """Every segmentation of a word with its weight, by trying all cuts."""
    if not word:
        return {(): 1.0}
    found = {}
    for n in range(1, len(word) + 1):
        if (piece := names.get(word[:n])) is not None:
            for rest, weight in paths(vocabulary, names, word[n:]).items():
                found[(piece[0], *rest)] = piece[1] * weight
    return found


def test_samples_follow_the_weights(spark):
    vocabulary = Vocabulary.load(model_path())
    by_id = dict(zip(vocabulary.ids[vocabulary.ids >= 0].tolist(), vocabulary.weights[vocabulary.ids >= 0].tolist()))
    names = {vocabulary.surfaces[i].decode(): (i, w) for i, w in by_id.items()}
    weights = paths(vocabulary, names, " onder")
    drawn = Counter(tuple(x.tolist()) for x in encode_texts(vocabulary, ["onder"] * 20_000, list(range(20_000))))
    total = sum(weights.values())
    assert set(drawn) <= set(weights)
    assert all(abs(drawn[p] / 20_000 - w / total) < 0.02 for p, w in weights.items())


def test_long_text_equals_its_parts(spark):
    vocabulary = Vocabulary.load(model_path())
    text = sentence(1, 2_000)
    alone = encode_texts(vocabulary, [text], [5])[0]
    together = encode_texts(vocabulary, ["other", text, ""], [1, 5, 2])
    assert np.array_equal(alone, together[1]) and len(together[2]) == 0


# Made-up runs: one letter repeated, and Chinese characters without any space.
LONG_RUNS = ["x" * 9_000, "".join(chr(0x4E00 + i * 7919 % 3000) if i % 5 else "的" for i in range(3_000)), sentence(2, 3_000)]


@pytest.mark.parametrize("name, value", [("SLICE", 6_000), ("LONG_WORD", 20)])
def test_cuts_change_no_draw(monkeypatch, name, value):
    """A text gets the same pieces whether it is encoded whole or in slices, and wherever long words are cut."""
    vocabulary = Vocabulary.load(model_path())
    whole = encode_texts(vocabulary, LONG_RUNS, [1, 2, 3])
    monkeypatch.setattr(pieces, name, value)
    assert all(np.array_equal(a, b) for a, b in zip(whole, encode_texts(vocabulary, LONG_RUNS, [1, 2, 3])))
    assert [vocabulary.decode(x).decode() for x in whole] == LONG_RUNS


def test_pieces_cross_any_place_in_a_long_word():
    """Made-up word of 200 letters without a space: some draws must have a piece over its 48th letter."""
    vocabulary = Vocabulary.load(model_path())
    word = "internationale" * 14
    crossed = 0
    for ids in encode_texts(vocabulary, [word] * 50, list(range(50))):
        ends = np.cumsum([len(vocabulary.surfaces[i]) for i in ids])
        crossed += 48 not in ends
    assert crossed


def test_memory_does_not_grow_with_a_text():
    vocabulary = Vocabulary.load(model_path())
    text = sentence(3, 50_000) * 12
    encode_texts(vocabulary, [text[:600_000]], [1])
    tracemalloc.start()
    ids = encode_texts(vocabulary, [text], [1])[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert vocabulary.decode(ids) == text.encode() and peak < 150_000_000
