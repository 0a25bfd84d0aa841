"""Content-chosen anchors in byte strings.

An anchor is a place whose next bytes hash lowest among all places of some
window.  Any string as long as ``LENGTH`` holds an anchor, and equal strings
hold theirs at the same offsets, so repeats can be found from anchors alone.
"""

from __future__ import annotations

import numpy as np

#: Length of the repeated strings that anchors must find.
LENGTH = 200
#: Places of which the lowest is an anchor; a power of two.
PLACES = 128
#: Bytes that are hashed at a place.
GRAM = LENGTH - PLACES + 1

_random = np.random.default_rng(11)
BYTE_CODES = _random.integers(0, 1 << 64, 256, np.uint64)
BASE = np.uint64(0xD1342543DE82EF95)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for later calls."""
    if len(_powers[base]) < n:
        steps = np.full(2 * n, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running hashes from which ``range_hashes`` reads that of any range."""
    return np.concatenate([[np.uint64(0)], np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)))])


def range_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes between ``start`` and ``end``."""
    found = (prefix[end] - prefix[start]) * powers(INVERSE, len(prefix))[start]
    found ^= found >> np.uint64(29)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    return found ^ (found >> np.uint64(32))


def anchors(prefix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and gram hashes of the anchors of a string of ``LENGTH`` or more."""
    n = len(prefix) - GRAM
    grams = (prefix[GRAM:] - prefix[:-GRAM]) * powers(INVERSE, n)
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(32)
    low, step = grams, 1
    while step < PLACES:
        low, step = np.minimum(low[:-step], low[step:]), 2 * step
    # A place is an anchor if it is the lowest of any window that holds it.
    edge = np.zeros(PLACES - 1, np.uint64)
    high, step = np.concatenate([edge, low, edge]), 1
    while step < PLACES:
        high, step = np.maximum(high[:-step], high[step:]), 2 * step
    at = np.flatnonzero(grams == high)
    return at, grams[at]
