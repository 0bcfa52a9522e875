"""Hashes of words and of runs of words, computed for a whole text at once."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_rng = np.random.default_rng(20240601)
_LETTERS = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_LETTERS[65:91] = _LETTERS[97:123]  # upper and lower case of A-Z are alike
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTERS[_IS_SPACE] = 0
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _up_to(n: int) -> list[np.ndarray]:
    """Powers 0..n-1 of the step and of its inverse."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_STEP, _BACK)):
            factors = np.full(1 << n.bit_length(), base, np.uint64)
            factors[0] = 1
            _powers[i] = np.multiply.accumulate(factors)
    return _powers


def words(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start, in bytes, of each word between ASCII white space; case is ignored for A-Z."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    inside = ~_IS_SPACE[data]
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1]))) if len(data) else np.zeros(0, np.int64)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    up, back = _up_to(len(data))
    return mix(np.add.reduceat(_LETTERS[data] * up[:len(data)], starts) * back[starts]), starts


def shingles(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of each run of ``size`` words; a text with fewer words is one run, one without words has none."""
    n = min(size, len(hashes))
    if not n:
        return hashes
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        total = total * np.uint64(_STEP) + hashes[i:len(hashes) - n + 1 + i]
    return mix(total)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The distinct hashes in ascending order; sorting is faster here than what ``np.unique`` does."""
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])] if len(hashes) else hashes
