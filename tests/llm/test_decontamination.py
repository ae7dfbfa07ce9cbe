from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from basketflow.llm.decontamination import RADIUS, benchmark_leaks, short_items, simhash
from tests.llm.odd_rows import documents, empty, sentence

ITEMS = [(i, sentence(1_000 + i, 20 + i)) for i in range(30)] + [(90, None), (91, ""), (92, "too short"), (93, ITEM := sentence(7, 300))]


def changed(text, words, seed):
    parts, draw = text.split(" "), random.Random(seed)
    for _ in range(words):
        parts[draw.randrange(len(parts))] = "new" + str(draw.random())
    return " ".join(parts)


def shingles(text):
    words = (text or "").lower().split()
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def by_hand(rows):
    """The best share of each item's shingles over every window of each document."""
    items = {i: shingles(t) for i, t in ITEMS if shingles(t)}
    spread = Counter(s for x in items.values() for s in set(x))
    found = {}
    for doc, text in rows:
        there = shingles(text)
        for item, own in items.items():
            if set(own).isdisjoint(there):
                continue
            want = Counter(own)
            for start in range(max(1, len(there) - len(own) + 1)):
                have = Counter(there[start : start + len(own)])
                share = sum(min(n, have[s]) / spread[s] for s, n in want.items()) / sum(n / spread[s] for s, n in want.items())
                if share >= 0.8:
                    found[doc, item] = max(found.get((doc, item), 0), round(share, 6))
    return found


def test_matches_all_windows(spark):
    around = [sentence(2_000 + i, 80) for i in range(70)]
    texts = [f"{around[i]}\n{t} {around[i + 30]}" for i, t in ITEMS[:30]]
    texts += [ITEMS[3][1].upper() + " " + ITEMS[4][1], changed(ITEM, 3, 1) + " " + around[0], changed(ITEM, 40, 2), ITEM[: len(ITEM) // 2], ITEMS[29][1] + " end"]
    docs = documents(spark, texts)
    items = spark.createDataFrame(ITEMS + ITEMS[:3], "item_id long, text string")
    got = benchmark_leaks(docs, items).collect()
    want = by_hand([(r.doc_id, r.text) for r in docs.distinct().collect()])
    assert {(r.doc_id, r.item_id): r.similarity for r in got} == want and len(got) == len(want) >= 33
    assert {r.first_word for r in got if r.doc_id == 105} == {80}


def weighed(hashes):
    return [(h, 1.0) for h in hashes]


def test_fingerprints_of_near_sets_are_near(spark):
    base = [random.Random(i).getrandbits(63) for i in range(40)]
    other = base[8:] + [random.Random(-i - 1).getrandbits(63) for i in range(8)]
    rows = spark.createDataFrame([(weighed(base),), (weighed(other),), ([(base[0], 50.0), *weighed(base[1:])],)], "h array<struct<shingle: long, weight: double>>")
    a, b, c = (r[0] & (2**64 - 1) for r in rows.select(simhash(F.col("h"))).collect())
    assert (a ^ b).bit_count() <= RADIUS
    bits = [sum(h >> k & 1 for h in base) * 2 > 40 for k in range(64)]
    assert a == sum(2 ** (63 - k) for k in range(64) if bits[k])
    assert c == sum((base[0] >> k & 1) << (63 - k) for k in range(64))


def test_items_that_share_wording_are_found(spark):
    """200 items are half template; documents hold an item's own wording with other text, or other items, in place of the template."""
    template = sentence(70, 40)
    own = [sentence(3_000 + i, 44) for i in range(200)]
    items = [(i, f"{template} {t}") for i, t in enumerate(own)]
    texts = [f"{sentence(4_000 + i, 60)} {t} {sentence(5_000 + i, 5)}" for i, t in enumerate(own)] + [sentence(6_000 + i, 100) for i in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(200)}


def test_short_items_are_named(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert {r.item_id for r in short_items(items).collect()} == {90, 91, 92}


def test_empty_tables(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert benchmark_leaks(empty(spark), items).collect() == []
    assert benchmark_leaks(documents(spark), items.limit(0)).collect() == []
