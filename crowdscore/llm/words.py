"""Hashed words and word shingles of many texts at once, on numpy byte arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, with A-Z lower-cased. In UTF-8 none of those bytes occurs inside another
character, so cutting bytes cuts the same words as cutting characters.

A word's hash is a polynomial over its bytes, taken from one running sum over the whole
buffer, so the cost per byte does not depend on the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed in one go. Eight-byte temporaries are made for each, so this bounds memory.
PIECE = 1 << 17

_SEPARATORS = np.zeros(256, dtype=bool)
_SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[ord("A") : ord("Z") + 1] += np.uint64(32)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64; kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, PIECE), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x + np.uint64((seed * 0xD1B54A32D192ED03 + 0x9E3779B97F4A7C15) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_piece(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word of data, where a word also ends at every position in cuts."""
    n = len(data)
    inside = ~_SEPARATORS[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.empty(n + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(_LOWER[data] * _power_table(_BASE, n), out=sums[1:])
    return mix((sums[stop] - sums[start]) * _power_table(_INVERSE, n)[start]), start


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the len + 1 offsets of its texts; null reads as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return (np.frombuffer(data, dtype=np.uint8) if data and data.size else np.zeros(0, np.uint8)), at


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's position and the hashes of its words, in order."""
    data, at = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(at, at[first] + PIECE, side="right")) - 1
        if last > first:
            last = min(last, len(texts))
            words, start = _hash_piece(data[at[first] : at[last]], at[first:last] - at[first])
            split = np.searchsorted(start, at[first : last + 1] - at[first])
            for i in range(first, last):
                yield i, words[split[i - first] : split[i - first + 1]]
            first = last
        else:
            yield first, _hash_long(data[at[first] : at[first + 1]])
            first += 1


def _hash_long(data: np.ndarray) -> np.ndarray:
    """Word hashes of one text longer than a piece, cut between words."""
    parts, start = [], 0
    while start < len(data):
        stop = min(start + PIECE, len(data))
        while stop < len(data) and not _SEPARATORS[data[stop]]:
            stop += 1
        parts.append(_hash_piece(data[start:stop], np.zeros(0, np.int64))[0])
        start = stop
    return np.concatenate(parts)


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of k words, repeats included.

    Fewer than k words give one shingle of the whole sequence; no word gives none.
    """
    if not len(words):
        return words
    k = min(k, len(words))
    total = words[: len(words) - k + 1].copy()
    for j in range(1, k):
        total = total * np.uint64(0xC2B2AE3D27D4EB4F) + words[j : len(words) - k + 1 + j]
    return mix(total, k)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different values, in ascending order."""
    ordered = np.sort(hashes)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered
