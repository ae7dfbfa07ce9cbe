from __future__ import annotations

import re

from basketflow.llm.license_scan import NOTICES, PHRASES, scan_licenses
from tests.llm.odd_rows import documents, empty, sentence

TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "CC BY-NC CC-by/nc nc. Released UNDER the MIT License! under the mit license",
    "cc by",
    "apache licenseé version 2",
    sentence(3, 400) + " " + next(iter(NOTICES)) + " " + sentence(4, 400),
    next(iter(NOTICES)).replace(" copy of", " full copy of").upper(),
    "This work is licensed under the GNU General Public License, version 3.",
]


def by_hand(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places, labels = [], set()
    for phrase, label in PHRASES.items():
        p = phrase.split()
        at = [i for i in range(len(words)) if words[i : i + len(p)] == p]
        places += at
        labels |= {label} if at else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_phrases_match_plain_search(spark):
    docs = documents(spark, TEXTS)
    got = scan_licenses(docs).collect()
    want = sorted(((r.doc_id, *by_hand(r.text)) for r in docs.collect()), key=str)
    assert sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got), key=str) == want
    labels = {r.doc_id: r.labels for r in got}
    assert labels[104] == labels[105] == "mit" and labels[106] == "gpl-3" and labels[102] == ""
    assert all(0 <= r.score <= 1 for r in got)


def test_empty_table(spark):
    assert scan_licenses(empty(spark)).collect() == []


def test_wordings_of_the_caller(spark):
    """Made-up terms, once word for word and once with small changes allowed."""
    terms = "this data may be used for research at schools and universities only"
    wordings = spark.createDataFrame(
        [("Research use only", "research", True), (terms, "schools", False), (terms, "schools", False), ("too short", "never", True), (None, "none", True)],
        "wording string, label string, exact boolean",
    )
    texts = ["For RESEARCH use only, research-use-only!", "Note: " + terms.replace("schools", "all schools"), "under the MIT license", "too short"]
    got = {r.doc_id: r for r in scan_licenses(documents(spark, texts), wordings=wordings).collect()}
    assert [got[100 + i].labels for i in range(4)] == ["research", "schools", "", ""]
    assert (got[100].n_base, got[100].first_word, got[100].last_word) == (2, 1, 4)
    assert got[101].n_base == 0 and got[101].score == 0.8  # 8 of 10 word triples
