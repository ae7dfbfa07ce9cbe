"""Spelling variants: words one edit apart, grouped under the spelling that is far more common.

One edit changes few letter counts: two words one edit apart have count
vectors at a squared distance of at most 2. Words are laid out in blocks of
one length and one count per group of letters, so that a word's near words lie
in its own block or an adjacent one. A matrix product gives all squared
distances between two blocks; the pairs within 2 are then verified letter by letter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.joins import join_facts
from basketflow.llm.storage import written
from basketflow.sources.tables import read_table

LETTERS = r"A-Za-zÀ-ÿ"
_RUN, _END = re.compile(f"[{LETTERS}]+"), re.compile(f"[^{LETTERS}]")
_LOWER = {c: c + 32 for c in range(65, 91)}

SHORTEST, FEWEST = 5, 3

#: One in so many runs of letters (by a hash of the document's id and the run) loses a letter, so that rare spellings occur.
THINNING = 97

#: A form occurs at least so many times as often as its variant.
MORE_COMMON = 2

#: Letters fall into so many groups by code point. More groups make smaller blocks: fewer pairs, but more copies of each word.
GROUPS = 5
_ALPHABET = [chr(c) for c in (*range(97, 123), *range(0xC0, 0x100))]

#: Letters in a block; it bounds the matrices.
BLOCK = 12_000

#: Characters of a text searched at a time, and distinct words counted together in a task.
SLICE, COUNTED = 1 << 20, 200_000


def _runs(text: str) -> Counter[str]:
    """How often each longest run of letters occurs."""
    found, at = Counter(), 0
    while at < len(text):
        end = _END.search(text, min(len(text), at + SLICE))
        stop = end.start() if end else len(text)
        found.update(_RUN.findall(text, at, stop))
        at = stop + 1
    return found


def thinned(key: str, run: str) -> str:
    """``run``, or for one in THINNING runs what is left of it without the letter that the hash names."""
    h = zlib.crc32(f"{key}:{run}".encode())
    return run if h % THINNING else run[: h % len(run)] + run[h % len(run) + 1 :]


def word_counts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``word`` and ``n`` (occurrences) of all words in whole texts, of SHORTEST letters and FEWEST occurrences at least.

    Words are the longest runs of letters, with A to Z in lower case, after
    ``thinned``. A null text has none; a null key counts as an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flushed() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for name, body in zip(batch.column(0), batch.column(1)):
                name = name.as_py()
                for found, n in _runs(body.as_py()).items():
                    word = thinned(name, found.translate(_LOWER))
                    if len(word) >= SHORTEST:
                        counts[word] += n
                if len(counts) >= COUNTED:
                    yield flushed()
        yield flushed()

    rows = docs.where(F.col(text).isNotNull()).select(F.coalesce(F.col(key).cast("string"), F.lit("")), text)
    return rows.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= FEWEST)


def letter_counts(word: Column) -> list[Column]:
    """How many letters of each group ``word`` has."""
    groups = ["".join(c for c in _ALPHABET if ord(c) % GROUPS == g) for g in range(GROUPS)]
    return [F.length(word) - F.length(F.translate(word, g, "")) for g in groups]


def _word_blocks(words: DataFrame) -> DataFrame:
    """``counts``, ``block``, the ``letters`` of the block's words in one text, and each word's ``n``; counts held by many words have several blocks."""
    placed = words.select("word", "n", F.array(*letter_counts(F.col("word"))).alias("counts"))
    size = placed.groupBy("counts").agg(F.ceil(F.sum(F.length("word")) / BLOCK).alias("blocks"))
    dealt = join_facts(placed, size, "counts").withColumn("block", F.pmod(F.xxhash64("word"), "blocks"))
    listed = dealt.groupBy("counts", "block").agg(F.collect_list(F.struct("word", "n")).alias("listed"))
    return listed.select("counts", "block", F.array_join("listed.word", "").alias("letters"), "listed.n")


def _adjacent(counts: Column) -> Column:
    """The counts that a block is compared with as the other side: its own, one letter less, or one moved to an earlier group.

    Of two adjacent blocks, only one has the other in its list.
    """
    steps = [{}] + [{g: -1} for g in range(GROUPS)] + [{g: 1, h: -1} for h in range(GROUPS) for g in range(h)]
    return F.array(*[F.array(*[F.get(counts, F.lit(i)) + F.lit(step.get(i, 0)) for i in range(GROUPS)]) for step in steps])


def _codes(letters: str, words: int) -> np.ndarray:
    return np.frombuffer(letters.encode("utf-32-le"), dtype=np.uint32).reshape(words, -1)


def _words(codes: np.ndarray) -> list[str]:
    text, length = codes.tobytes().decode("utf-32-le"), codes.shape[1]
    return [text[i : i + length] for i in range(0, len(text), length)]


def _distance_factors(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two matrices for each block; one block's first times another's second gives all squared distances of letter counts.

    Letters are counted by code point modulo 32, which never makes a distance larger.
    """
    rows = np.repeat(np.arange(len(codes)), codes.shape[1])
    counts = np.bincount(rows * 32 + (codes % 32).ravel(), minlength=32 * len(codes)).reshape(-1, 32).astype(np.float32)
    squares, ones = (counts * counts).sum(axis=1, keepdims=True), np.ones((len(codes), 1), dtype=np.float32)
    return np.hstack([counts, squares, ones]), np.hstack([-2 * counts, ones, squares])


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` and ``b`` (as long, or one letter longer) differ by exactly one replaced or inserted letter."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    start = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return start + end >= a.shape[1]


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every ordered pair of ``words`` (``word``, ``n``) one edit apart."""
    blocks = written(_word_blocks(words), "word-blocks")
    other = blocks.select("block", "letters", "n", F.explode(_adjacent(F.col("counts"))).alias("at"), (F.col("counts") == F.col("at")).alias("own"))
    mine = blocks.select(F.col("counts").alias("at"), F.col("block").alias("my_block"), F.col("letters").alias("my_letters"), F.col("n").alias("my_n"))
    meeting = mine.join(other, "at").where("NOT own OR my_block <= block").select(
        "my_letters", "my_n", "letters", "n", (F.col("own") & (F.col("my_block") == F.col("block"))).alias("same")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a_letters, a_n, b_letters, b_n, same in zip(*batch.columns):
                a, b = _codes(a_letters.as_py(), len(a_n)), _codes(b_letters.as_py(), len(b_n))
                i, j = np.nonzero(_distance_factors(a)[0] @ _distance_factors(b)[1].T <= 2)
                near = _one_edit(a[i], b[j]) & ((i < j) | (not same.as_py()))
                i, j = i[near], j[near]
                if len(i):
                    left, right = _words(a[i]), _words(b[j])
                    n = np.concatenate([b_n.values.to_numpy()[j], a_n.values.to_numpy()[i]])
                    yield pa.RecordBatch.from_arrays([pa.array(left + right), pa.array(right + left), pa.array(n)], names=["word", "near", "near_n"])

    return meeting.mapInArrow(run, "word string, near string, near_n long")


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (``word``, ``form``) plus ``root``: where following forms from the word ends.

    Forms must not lead in a circle. Each pass doubles the steps taken.
    """
    steps = written(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = join_facts(steps, ahead, "root", "left")
        moved = written(longer.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots", replaces=steps)
        steps = moved
        if moved.where("moved").isEmpty():
            break
    return forms.join(steps.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """For each of ``words`` (distinct ``word`` with its ``n``), the more common spelling it is a variant of.

    ``n_near`` counts the words one edit apart. ``form`` is the most common of
    them (then the first by code point) if it is MORE_COMMON times as common
    at least, ``form_n`` its count, and ``root`` the end of the chain of forms.
    """
    words = written(words, "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    common = -F.col("best.n") >= MORE_COMMON * F.col("n")
    found = words.join(best, "word", "left").select(
        "word",
        F.when(common, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.n")).alias("form_n"),
    )
    return with_roots(written(found, "word-forms")).select("word", "form", "root", "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents: see ``spelling_variants``."""
    return spelling_variants(word_counts(read_table(spark, data_dir, "documents")))
