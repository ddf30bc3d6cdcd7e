"""Hashes of words and word shingles of whole texts, by array operations on their bytes."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

CHUNK = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_WEIGHTS = np.random.default_rng(8).integers(1, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % (1 << 64), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_BASE, CHUNK + 1)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), CHUNK + 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scattering of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def raw_bytes(text: str | None, lower: bool = False) -> np.ndarray:
    """The UTF-8 bytes of a text, with A-Z in lower case if wanted."""
    raw = (text or "").encode()
    return np.frombuffer(raw.lower() if lower else raw, np.uint8)


def word_edges(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text (between ASCII white space) start and end, in bytes."""
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = (raw != 32) & (raw - np.uint8(9) > 4)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(raw: np.ndarray, edges: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """A 64-bit hash of each word.

    Works through long texts in chunks that end between words, so that memory
    stays near that of the text.
    """
    starts, ends = edges or word_edges(raw)
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + CHUNK, "right")))
        at, to = starts[i], ends[j - 1]
        if to - at > CHUNK:  # one word of more than a chunk
            out[i] = int.from_bytes(blake2b(raw[at:to].tobytes(), digest_size=8).digest(), "little")
        else:
            sums = np.zeros(to - at + 1, np.uint64)
            # A byte counts for one more than its value, and the length is added, so that NUL bytes tell words apart.
            np.add.accumulate((raw[at:to].astype(np.uint64) + np.uint64(1)) * _POWER[: to - at], out=sums[1:])
            out[i:j] = (sums[ends[i:j] - at] - sums[starts[i:j] - at]) * _INVERSE[starts[i:j] - at] + (ends[i:j] - starts[i:j]).astype(np.uint64)
        i = j
    return mixed(out)


def range_hashes(units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each given range of at most a chunk of units."""
    sums = np.zeros(len(units) + 1, np.uint64)
    np.add.accumulate((units.astype(np.uint64) + np.uint64(1)) * _POWER[: len(units)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _INVERSE[starts] + (ends - starts).astype(np.uint64))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` consecutive words (none if there are fewer)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:n] * _WEIGHTS[0]
    for k in range(1, size):
        total = total + hashes[k : k + n] * _WEIGHTS[k]
    return mixed(total)


def distinct(x: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    x = np.sort(x)
    new = np.ones(len(x), bool)
    new[1:] = x[1:] != x[:-1]
    return x[new]


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """The sorted distinct shingles of a text; a shorter text is one shingle, one without words none."""
    words = word_hashes(raw_bytes(text, lower=True))
    if 0 < len(words) < size:
        return windows(words, len(words)) + np.uint64(len(words))
    return distinct(windows(words, size))
