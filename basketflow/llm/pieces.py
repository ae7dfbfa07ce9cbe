"""Sampled SentencePiece segmentations that decode to exactly the same text.

All ways to cut a word into pieces form a lattice. A forward pass sums the
weight of every path to every position, and a backward pass draws one path in
proportion to its weight. Draws depend only on the row's key and the place in
the text, so a row gets the same pieces on any cluster and in any order. Both
passes run over all words of many texts at once.

A place that no piece crosses lies on every path, so long runs without spaces,
as in Chinese or Japanese, are cut there without changing any draw. Long texts
are encoded a slice at a time, each ending at such a place.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.hashed_words import mixed, mixed_number, odd_numbers, powers
from basketflow.sources.tables import read_table

MODEL = "piece_bpe_32k.model"

SPACE, LITERAL = 0x2581, 0x110000
#: Longer words are first cut wherever no piece crosses.
LONG_WORD = 48
#: Characters per lattice. Only a run that pieces cross at every place, such as one letter repeated, can be longer; it is cut there.
LONGEST_LATTICE = 1 << 12
#: Characters segmented together.
SLICE = 1 << 18
#: Every edge is scaled by this per character, alike for all paths, which keeps sums near 1.
SCALE = 30.0

_PLACE, _CHAR = odd_numbers(31, 2)
#: The table has 2 ** _TABLE_BITS rows; a row without an id is free, or holds the start of a longer piece.
_TABLE_BITS = 18
FREE, START = -2, -1

OUTPUT = "key long, pieces array<int>, lossless boolean"


@dataclass
class Vocabulary:
    """Pieces and starts of pieces by a hash of their characters, with weights, and the bytes that each id stands for."""

    hashes: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    longest: int
    byte_ids: np.ndarray
    byte_weight: float
    surfaces: list[bytes]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Weights are the model's probabilities, or fall with the rank by Zipf's law in a model that has merge ranks (whole numbers)."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        normal = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        scores = np.array([model.get_score(i) for i in normal])
        weights = 1 / (10 - scores) if np.all(scores == np.round(scores)) else np.exp(scores)
        names = [model.id_to_piece(i) for i in normal]
        grown = [_growing_hashes(x) for x in names]
        weights = (weights / weights.sum()).tolist()
        entries = {h: (START, 0.0) for hashes in grown for h in hashes}
        entries |= {hashes[-1]: (i, w) for hashes, i, w in zip(grown, normal, weights)}
        table_hash = np.zeros(1 << _TABLE_BITS, dtype=np.uint64)
        table_id = np.full(1 << _TABLE_BITS, FREE, dtype=np.int32)
        table_weight = np.zeros(1 << _TABLE_BITS)
        for h, (i, w) in entries.items():
            at = h >> (64 - _TABLE_BITS)
            while table_id[at] != FREE:
                at = (at + 1) % len(table_id)
            table_hash[at], table_id[at], table_weight[at] = h, i, w
        byte_ids = np.zeros(256, dtype=np.int32)
        surfaces = [b""] * n
        for i, x in zip(normal, names):
            surfaces[i] = x.replace("▁", " ").encode()
        for i in range(n):
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:5], 16)
                byte_ids[value], surfaces[i] = i, bytes([value])
        return cls(table_hash, table_id, table_weight, max(map(len, names)), byte_ids, min(weights), surfaces)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's place in the table, or -1."""
        at = (hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int32)
        left = np.flatnonzero((self.hashes[at] != hashes) & (self.ids[at] != FREE))
        while len(left):
            at[left] = (at[left] + 1) % len(self.ids)
            left = left[(self.hashes[at[left]] != hashes[left]) & (self.ids[at[left]] != FREE)]
        at[self.ids[at] == FREE] = -1
        return at

    def edges(self, chars: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All pieces inside some words: where they begin, their sizes, ids (START for a character spelt in bytes) and weights.

        ``left`` is the number of characters from each place to the end of its word.
        """
        at, hashes = np.arange(len(chars)), np.zeros(len(chars), dtype=np.uint64)
        found = []
        for size in range(1, min(self.longest, int(left.max())) + 1):
            inside = left[at] >= size
            at, hashes = at[inside], hashes[inside]
            hashes = mixed(hashes * _CHAR + chars[at + size - 1] + np.uint64(1))
            row = self.find(hashes)
            known = row >= 0
            ids = np.where(known, self.ids[row], START)
            whole = ids >= 0
            found.append((at[whole], np.full(int(whole.sum()), size), ids[whole], self.weights[row[whole]] * SCALE**size))
            if size == 1:
                spelt = at[~whole]
                found.append((spelt, np.ones(len(spelt), dtype=np.int64), ids[~whole], np.full(len(spelt), self.byte_weight * SCALE)))
            at, hashes = at[known], hashes[known]
        begins, sizes, ids, weights = map(np.concatenate, zip(*found))
        return begins, sizes, ids, weights

    def decode(self, ids: np.ndarray) -> bytes:
        """The text that ``ids`` came from, without the space that encoding puts before it."""
        parts = (ids[i : i + SLICE].tolist() for i in range(0, len(ids), SLICE))
        return b"".join([b"".join([self.surfaces[i] for i in part]) for part in parts])[1:]


def _growing_hashes(text: str) -> list[int]:
    """Hashes of the text's first character, first two, and so on, as the lattice grows them."""
    grown = accumulate(text, lambda h, c: mixed_number((h * int(_CHAR) + ord(c) + 1) % 2**64), initial=0)
    return list(grown)[1:]


@cache
def vocabulary_of(path: str) -> Vocabulary:
    """The model in a file, loaded once per Python process."""
    return Vocabulary.load(path)


def _distinct_words(chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place in the text for each distinct word, and for each word which of them it is."""
    up, down = powers(len(chars) + 1)
    sums = np.zeros(len(chars) + 1, dtype=np.uint64)
    np.cumsum(mixed(chars * _CHAR) * up[: len(chars)], out=sums[1:])
    hashes = mixed((sums[starts + lengths] - sums[starts]) * down[starts] + lengths.astype(np.uint64))
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    return first, which


@dataclass
class Lattices:
    """For each position of some words, the pieces that may end there, with running shares of the paths through them."""

    starts: np.ndarray
    first_edge: np.ndarray
    last_edge: np.ndarray
    sizes: np.ndarray
    ids: np.ndarray
    shares: np.ndarray

    @classmethod
    def build(cls, vocabulary: Vocabulary, chars: np.ndarray, lengths: np.ndarray) -> Lattices:
        """``chars`` holds the words one after another."""
        n = len(chars)
        starts = np.cumsum(lengths) - lengths
        place = np.arange(n) - np.repeat(starts, lengths)
        left = np.repeat(lengths, lengths) - place  # characters to the end of the word
        begins, sizes, ids, weights = vocabulary.edges(chars, left)
        ends = begins + sizes - 1
        order = np.argsort(place[ends] * n + ends, kind="stable")
        begins, ends, sizes, ids, weights = begins[order], ends[order], sizes[order], ids[order], weights[order]
        nodes = np.flatnonzero(np.append(True, ends[1:] != ends[:-1]))
        bounds = np.append(nodes, len(ends))
        reached = ends[nodes]
        # Forward: before[i] sums the weights of all paths from the word's start to just before i.
        before, shares = np.ones(n + 1), np.empty(len(ends))
        steps = np.searchsorted(place[reached], np.arange(int(lengths.max()) + 1))
        for step, (low, high) in enumerate(zip(steps[:-1], steps[1:])):
            if step and step % LONG_WORD == 0:
                # Sums would leave the range of floats: divide all that pieces can still reach by a power of two.
                reach = reached[low:high] - np.arange(min(vocabulary.longest, step + 1))[:, None]
                before[reach] = np.ldexp(before[reach], -np.frexp(before[reach[0]])[1])
            a, b = bounds[low], bounds[high]
            paths = before[begins[a:b]] * weights[a:b]
            total = np.add.reduceat(paths, nodes[low:high] - a)
            inner = left[reached[low:high]] > 1
            before[reached[low:high][inner] + 1] = total[inner]
            shares[a:b] = paths / np.repeat(total, np.diff(bounds[low : high + 1]))
        first_edge, last_edge = np.empty(n, dtype=np.int64), np.empty(n, dtype=np.int64)
        first_edge[reached], last_edge[reached] = nodes, bounds[1:] - 1
        return cls(starts, first_edge, last_edge, sizes, ids, np.cumsum(shares))


def segment(vocabulary: Vocabulary, chars: np.ndarray, fresh: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sample pieces for running ``chars``; ``fresh`` marks where words begin, ``draws`` seeds each place.

    Returns where pieces begin and their ids, -1 for a character spelt in bytes.
    """
    starts = np.flatnonzero(fresh)
    lengths = np.diff(np.append(starts, len(chars)))
    first, which = _distinct_words(chars, starts, lengths)
    sizes = lengths[first]
    places = np.arange(int(sizes.sum())) + np.repeat(starts[first] - (np.cumsum(sizes) - sizes), sizes)
    lattices = Lattices.build(vocabulary, chars[places], sizes)
    begins = np.zeros(len(chars), dtype=bool)
    ids = np.full(len(chars), -1, dtype=np.int32)
    # Backward: from each word's end, draw the piece that leads there until the start is reached.
    ends, nodes, left = starts + lengths, lattices.starts[which] + lengths, lengths
    while len(ends):
        low, high = lattices.first_edge[nodes - 1], lattices.last_edge[nodes - 1]
        passed = np.where(low > 0, lattices.shares[low - 1], 0.0)
        goal = passed + (draws[ends - 1] >> np.uint64(11)).astype(float) / (1 << 53) * (lattices.shares[high] - passed)
        edge = np.clip(np.searchsorted(lattices.shares, goal, "right"), low, high)
        size = lattices.sizes[edge]
        ends, nodes, left = ends - size, nodes - size, left - size
        begins[ends] = True
        ids[ends] = lattices.ids[edge]
        more = left > 0
        ends, nodes, left = ends[more], nodes[more], left[more]
    return np.flatnonzero(begins), ids[begins]


def _words(chars: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Marks the places where words begin; texts begin at ``firsts``."""
    space, line = chars == SPACE, chars == 10
    fresh = np.ones(len(chars), dtype=bool)
    fresh[1:] = space[1:] & ~space[:-1] | line[1:] | line[:-1]
    fresh[firsts] = True
    return fresh


def _cut_long_words(vocabulary: Vocabulary, chars: np.ndarray, fresh: np.ndarray) -> None:
    """Mark further beginnings inside long words: each place that no piece crosses, and lattices of LONGEST_LATTICE at most."""
    starts = np.flatnonzero(fresh)
    lengths = np.diff(np.append(starts, len(chars)))
    starts, lengths = starts[lengths > LONG_WORD], lengths[lengths > LONG_WORD]
    if not len(starts):
        return
    ends = np.cumsum(lengths)
    places = np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)
    begins, sizes, _, _ = vocabulary.edges(chars[places], np.repeat(ends, lengths) - np.arange(ends[-1]))
    crossing = np.bincount(begins + 1, minlength=ends[-1] + 1) - np.bincount(begins + sizes, minlength=ends[-1] + 1)
    fresh[places[np.cumsum(crossing)[:-1] == 0]] = True
    starts = np.flatnonzero(fresh)
    fresh |= (np.arange(len(chars)) - np.repeat(starts, np.diff(np.append(starts, len(chars))))) % LONGEST_LATTICE == 0


def _sampled(vocabulary: Vocabulary, texts: list[str], seeds: list[int], first: int = 0, more: bool = False) -> tuple[list[np.ndarray], int]:
    """The sampled piece ids of non-empty texts that are ``first`` characters into their documents, and the characters used.

    With ``more`` to follow, the last characters are left for the next call
    from the last place on that no piece crosses.
    """
    parts = [np.frombuffer(t.encode("utf-32-le"), dtype=np.uint32) for t in texts]
    sizes = np.array([len(p) for p in parts])
    raw = np.concatenate(parts).astype(np.uint64)
    firsts = np.cumsum(sizes) - sizes
    chars = np.where(raw == 32, SPACE, np.where(raw == SPACE, LITERAL, raw)).astype(np.uint64)
    fresh = _words(chars, firsts)
    _cut_long_words(vocabulary, chars, fresh)
    used = len(raw)
    if more:
        # Pieces that begin in the last characters may end beyond them.
        used = int(np.flatnonzero(fresh[: used - vocabulary.longest])[-1])
        raw, chars, fresh, sizes = raw[:used], chars[:used], fresh[:used], np.array([used])
    place = np.arange(first, first + used) - np.repeat(firsts, sizes)
    draws = mixed(np.repeat(np.array(seeds, dtype=np.int64).view(np.uint64), sizes) + place.astype(np.uint64) * _PLACE)
    at, ids = segment(vocabulary, chars, fresh, draws)
    spelt = np.flatnonzero(ids < 0)
    if len(spelt):
        spellings = [chr(int(raw[i])).encode() for i in at[spelt]]
        counts = np.ones(len(ids), dtype=np.int64)
        counts[spelt] = [len(s) for s in spellings]
        at, ids = np.repeat(at, counts), np.repeat(ids, counts)
        ids[ids < 0] = vocabulary.byte_ids[np.frombuffer(b"".join(spellings), dtype=np.uint8)]
    return np.split(ids, np.searchsorted(at, firsts[1:])), used


def _sampled_slices(vocabulary: Vocabulary, text: str, seed: int) -> Iterator[np.ndarray]:
    """The piece ids of one long text, a slice at a time."""
    at = 0
    while at < len(text):
        (ids,), used = _sampled(vocabulary, [text[at : at + SLICE]], [seed], at, at + SLICE < len(text))
        yield ids
        at += used


def encode_texts(vocabulary: Vocabulary, texts: list[str], seeds: list[int]) -> list[np.ndarray]:
    """The sampled piece ids of each text; an empty text has none."""
    found = [np.zeros(0, dtype=np.int32)] * len(texts)
    short = [i for i, t in enumerate(texts) if 0 < len(t) < SLICE]
    if short:
        ids, _ = _sampled(vocabulary, [" " + texts[i] for i in short], [seeds[i] for i in short])
        for i, x in zip(short, ids):
            found[i] = x
    for i, text in enumerate(texts):
        if len(text) >= SLICE:
            found[i] = np.concatenate(list(_sampled_slices(vocabulary, " " + text, seeds[i])))
    return found


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    first, part, size = 0, [], 0
    for i, text in enumerate(texts):
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= SLICE:
            yield first, part
            first, part, size = i + 1, [], 0
    if part:
        yield first, part


def encode(docs: DataFrame, key: str, text: str, model: str) -> DataFrame:
    """``key``, its text's ``pieces`` (ids) and whether they decode to the text again (``lossless``).

    ``model`` is the path of a SentencePiece model with byte pieces, sent to
    every executor. A null text counts as empty; rows with one key draw alike.
    """
    docs.sparkSession.sparkContext.addFile(model)
    name = os.path.basename(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(SparkFiles.get(name))
        for batch in batches:
            seeds = batch.column(1).to_pylist()
            for first, texts in _slices(batch.column(2)):
                ids = encode_texts(vocabulary, texts, seeds[first : first + len(texts)])
                offsets = np.cumsum([0] + [len(x) for x in ids]).astype(np.int32)
                same = [vocabulary.decode(x) == t.encode() for x, t in zip(ids, texts)]
                pieces = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids), pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pieces, pa.array(same)], names=["key", "pieces", "lossless"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(key).alias("seed"), F.col(text).alias("text"))
    return rows.mapInArrow(run, OUTPUT).withColumnRenamed("key", key)


def decode(encoded: DataFrame, key: str, model: str) -> DataFrame:
    """``key`` and the ``text`` that its ``pieces`` stand for. Null pieces give an empty text."""
    encoded.sparkSession.sparkContext.addFile(model)
    name = os.path.basename(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(SparkFiles.get(name))
        for batch in batches:
            texts = [vocabulary.decode(x.values.to_numpy()).decode() if x.is_valid else "" for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["key", "text"])

    return encoded.select(F.col(key).alias("key"), "pieces").mapInArrow(run, "key long, text string").withColumnRenamed("key", key)


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def encode_documents(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Sampled pieces of every document's whole text, with their number."""
    encoded = encode(read_table(spark, data_dir, "documents"), "doc_id", "text", model or model_path())
    return encoded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "lossless")
