"""Words of many texts at once: where they lie in the bytes, and 64-bit hashes of them."""

from __future__ import annotations

import numpy as np

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Powers that a worker keeps; longer texts get tables of their own.
KEPT_POWERS = 1 << 21
_kept: list[np.ndarray] = []


def _powers(n: int) -> list[np.ndarray]:
    found = []
    for base in (_BASE, _INVERSE):
        steps = np.full(n, base, np.uint64)
        steps[:1] = 1
        found.append(np.cumprod(steps))
    return found


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash's base and of its inverse."""
    if n > KEPT_POWERS:
        return tuple(_powers(n))
    if not _kept or len(_kept[0]) < n:
        _kept[:] = _powers(min(2 * n, KEPT_POWERS))
    return _kept[0][:n], _kept[1][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values, one to one."""
    x = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and past-the-last byte of every word, and the index of each text's first word (with the end)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges + 1]
    last[edges - 1] = inside[edges]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which the hash of any span follows, and the factor for each start:
    ``mixed((sums[end] - sums[start]) * factor[start])``."""
    power, inverse = _power(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1], out=sums[1:])
    return sums, inverse


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of every span, the same wherever they lie."""
    sums, factor = prefix_sums(data)
    return mixed((sums[ends] - sums[starts]) * factor[starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words (fewer rows than words by size - 1)."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + words[i : i + n]
    return mixed(out)
