"""Vectorised hashes of word and byte runs.

A run's hash is a polynomial over 64-bit item hashes, modulo 2**64. With the
prefix sums of a text, the hash of any run costs one subtraction and one
multiplication, so all windows of a text are hashed in a few numpy passes.
"""

from __future__ import annotations

import numpy as np
import xxhash

BASE = 0x9E3779B97F4A7C15
_U = np.uint64
_powers = np.ones(1, _U)
_inverses = np.ones(1, _U)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return h ^ (h >> _U(32))


BYTE_HASHES = mix(np.arange(1, 257, dtype=_U) * _U(BASE))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), _U, len(words))


def _scales(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        steps = np.full(size, BASE, _U)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=_U)
        steps[1:] = pow(BASE, -1, 2**64)
        _inverses = np.cumprod(steps, dtype=_U)
    return _powers, _inverses


class Runs:
    """Hashes of any run of consecutive items, given the items' own hashes."""

    def __init__(self, items: np.ndarray):
        n = len(items)
        powers, self._inverse = _scales(n + 1)
        self._sums = np.zeros(n + 1, _U)
        np.cumsum(items * powers[:n], dtype=_U, out=self._sums[1:])

    def all_of(self, length: int) -> np.ndarray:
        """The hash of every run of ``length`` items, by its start."""
        sums = self._sums
        n = len(sums) - length
        return mix((sums[length:] - sums[:n]) * self._inverse[:n])

    def at(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The hashes of the runs with these starts and lengths."""
        raw = (self._sums[start + length] - self._sums[start]) * self._inverse[start]
        return mix(raw + length.astype(_U))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    size, low = 1, values
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    rest = width - size
    return np.minimum(low[:-rest], low[rest:]) if rest else low


_POSITION_BITS = _U(22)
_POSITION = _U((1 << 22) - 1)
_CHUNK = 1 << 20


def anchored_spans(items: np.ndarray, width: int, k: int) -> dict[str, np.ndarray]:
    """Group all windows of ``width`` items by their anchor.

    A window's anchor is its run of ``k`` items with the smallest hash (the
    first of equals), so equal windows have equal anchors at equal offsets,
    wherever they stand. Neighbouring windows mostly share their anchor: a
    text of n items has about 2n / (width - k + 2) anchors. Each row of the
    result is a group of ``n_windows`` windows starting at ``start`` and the
    following items: the hash of the anchor, and that of the span of items
    that these windows cover together.
    """
    found = []
    for begin in range(0, max(0, len(items) - width + 1), _CHUNK):
        part = items[begin : begin + _CHUNK + width - 1]
        runs = Runs(part)
        keys = runs.all_of(k)
        order = (keys & ~_POSITION) | np.arange(len(keys), dtype=_U)
        anchor = (sliding_min(order, width - k + 1) & _POSITION).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
        count = np.diff(np.append(first, len(anchor)))
        found.append((keys[anchor[first]], runs.at(first, count + (width - 1)), first + begin, count))
    if not found:
        found = [(np.zeros(0, _U), np.zeros(0, _U), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    names = ("anchor", "span", "start", "n_windows")
    return {name: np.concatenate([part[i] for part in found]) for i, name in enumerate(names)}


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans [start, end) with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out
