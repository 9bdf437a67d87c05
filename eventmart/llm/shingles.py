"""Distinct word shingles of a text as 64-bit numbers."""

from __future__ import annotations

import string

import numpy as np

WORDS = 5
_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_rng = np.random.default_rng(20)
_BYTES = _rng.integers(0, 2**64, 256, np.uint64)
_BYTES[[32, *range(9, 14)]] = 0  # white space adds nothing to a word
_PLACES = _rng.integers(0, 2**63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers modulo 2^64; the table grows to the longest text seen."""
    if len(_powers[base]) < n:
        steps = np.full(2 * n, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of every five words in a row.

    Words are separated by ASCII white space and compared without regard to
    the case of A-Z. A text of fewer words is one shingle; one without words,
    or null, has none.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "replace").translate(_LOWER), np.uint8)
    inside = (raw != 32) & ((raw < 9) | (raw > 13))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = np.add.reduceat(_BYTES[raw] * _powers_of(_BASE, len(raw)), starts)
    words = _mixed(sums * _powers_of(_INVERSE, len(raw))[starts])
    width = min(WORDS, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total += words[i:i + count] * _PLACES[i]
    return np.unique(_mixed(total))
