"""Word hashes of many texts at once, straight from Arrow's text buffers.

A word's hash is a polynomial over its bytes, taken from running sums over
the whole buffer, so no Python object is made for any word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed together; it bounds the memory of the working arrays.
SLICE_BYTES = 1 << 20

_DRAW = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _DRAW.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}

SPACE = frozenset(b" \t\n\r\x0b\x0c")


def byte_table(value) -> np.ndarray:
    return np.array([value(b) for b in range(256)], dtype=np.uint8)


#: Lower case for A to Z only.
FOLD = byte_table(lambda b: b + 32 if 65 <= b <= 90 else b)
#: 0 for white space, 1 for everything else.
WORDS = byte_table(lambda b: b not in SPACE)


def odd_numbers(seed: int, n: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    return np.random.Generator(np.random.PCG64(seed)).integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def mixed_number(x: int) -> int:
    """``mixed`` for one Python number."""
    x = (x ^ (x >> 30)) * 0xBF58476D1CE4E5B9 % 2**64
    x = (x ^ (x >> 27)) * 0x94D049BB133111EB % 2**64
    return x ^ (x >> 31)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash's base, and of its inverse."""
    if len(_POWERS.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps)
    return _POWERS["up"], _POWERS["down"]


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows with at most about SLICE_BYTES of text: first row, end row, bytes, and offsets of the rows in them.

    Null texts are empty.
    """
    texts = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words in order, the first word of each row (and the end), and each word's first byte.

    A word is a longest run of bytes of one class other than 0.
    """
    n = len(data)
    kind = classes[data]
    fresh = np.ones(n + 1, dtype=bool)
    fresh[1:n] = kind[1:] != kind[:-1]
    fresh[offsets] = True
    runs = np.flatnonzero(fresh)
    starts, ends = runs[:-1], runs[1:]
    real = kind[starts] != 0
    starts, ends = starts[real], ends[real]
    up, down = powers(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:n], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, offsets), starts


_SHINGLE = 5
_PLACES = odd_numbers(5, _SHINGLE)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Each row's distinct five-word shingles as sorted hashes.

    Upper-case A to Z count as lower case. A row with fewer words has all of
    them as its one shingle, a row without words none.
    """
    words, firsts, _ = word_hashes(FOLD[data], offsets)
    longest = max(0, len(words) - _SHINGLE + 1)
    rolling = np.zeros(longest, dtype=np.uint64)
    for j in range(_SHINGLE):
        rolling += words[j : j + longest] * _PLACES[j]
    rolling = mixed(rolling)
    sets = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if b - a >= _SHINGLE:
            sets.append(np.unique(rolling[a : b - _SHINGLE + 1]))
        elif b > a:
            whole = (words[a:b] * _PLACES[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(mixed(np.array([whole], dtype=np.uint64)))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets
