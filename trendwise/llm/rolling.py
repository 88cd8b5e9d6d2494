"""Hashes of every substring or word window of a text, computed from prefix sums.

With an odd base B, the sum of (symbol + 1) * B**i over a span, divided by
B**start modulo 2**64, depends on the span's symbols alone. One cumulative sum
therefore gives the hash of any span in constant time.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, 2 * len(_powers["up"]), 1 << 16)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = x ^ (x >> np.uint64(33))
        x *= np.uint64(factor)
    x ^= x >> np.uint64(33)
    return x


def prefix_sums(symbols: np.ndarray) -> np.ndarray:
    """Prefix sums of a sequence of symbols, for ``span_hashes``."""
    up, _ = _power_tables(len(symbols) + 1)
    out = np.zeros(len(symbols) + 1, np.uint64)
    values = symbols.astype(np.uint64)
    values += np.uint64(1)
    values *= up[:len(symbols)]
    np.cumsum(values, out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the symbols in [start, end) for each pair; equal spans hash alike."""
    _, down = _power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def gram_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` symbols that start at each position, as far as they fit."""
    count = max(0, len(sums) - length)
    _, down = _power_tables(len(sums))
    return mix((sums[length:] - sums[:count]) * down[:count])


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes that are no ASCII white space."""
    white = np.ones(len(data) + 2, bool)
    white[1:-1] = WHITE[data]
    edges = np.flatnonzero(white[1:] != white[:-1])
    return edges[::2], edges[1::2]


def word_hashes(texts: list[bytes], chunk: int = 1 << 18) -> list[np.ndarray]:
    """One hash for each word of each text; short texts are hashed together."""
    out: list[np.ndarray] = []
    first = 0
    while first < len(texts):
        size, end = 0, first
        while end < len(texts) and (end == first or size + len(texts[end]) <= chunk):
            size += len(texts[end]) + 1
            end += 1
        data = np.frombuffer(b"\n".join(texts[first:end]), np.uint8)
        starts, ends = word_bounds(data)
        hashes = span_hashes(prefix_sums(data), starts, ends)
        limits = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts[first:end]]))
        out += [hashes[a:b] for a, b in zip([0, *limits[:-1].tolist()], limits.tolist())]
        first = end
    return out


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the leftmost smallest value in each run of ``width`` values.

    The choice depends on a run's values alone, so equal runs choose alike.
    """
    if len(values) < width:
        return np.zeros(0, np.int64)
    best = values.copy()
    at = np.arange(len(values))
    span = 1
    while span < width:                    # the minimum of 2 * span from two of span
        step = min(span, width - span)
        left, right = best[:-step], best[step:]
        later = right < left
        at = np.where(later, at[step:], at[:-step])
        best = np.where(later, right, left)
        span += step
    return at
