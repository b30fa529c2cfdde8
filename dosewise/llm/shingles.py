"""Hashed word shingles of whole texts, computed on the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed at once; a longer text is hashed alone.
_BLOCK = 1 << 21
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES[65:91] = _VALUES[97:123]  # A-Z count as a-z


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_up = _powers(_BASE, _BLOCK + 1)
_down = _powers(pow(_BASE, -1, 1 << 64), _BLOCK + 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word and, per text, the number of words up to its end.

    Words are runs of bytes other than ASCII white space. A running polynomial sum
    gives the hash of any stretch by one subtraction.
    """
    global _up, _down
    n = len(data)
    if n >= len(_up):
        _up, _down = _powers(_BASE, n + 1), _powers(pow(_BASE, -1, 1 << 64), n + 1)
    solid = np.concatenate([[False], ~_SPACE[data], [False]])
    border = np.zeros(n + 1, bool)
    border[ends] = True
    border[0] = True
    first = np.flatnonzero(solid[1:] & (~solid[:-1] | border))
    last = np.flatnonzero(solid[:-1] & (~solid[1:] | border))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[data] * _up[:n], out=total[1:])
    hashes = mixed((total[last] - total[first]) * _down[first] + (last - first).astype(np.uint64))
    return hashes, np.searchsorted(first, ends)


def text_shingles(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``size``-word shingles.

    A text of fewer words has one shingle, its whole sequence; one without words,
    or null, has none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    factors = _powers(0xD6E8FEB86659FD93, size + 1)[1:]
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _BLOCK, "right")) - 1)
        block = data[offsets[at]: offsets[to]]
        words, ends = _words(block, offsets[at + 1: to + 1] - offsets[at])
        joined = np.zeros(max(len(words) - size + 1, 0), np.uint64)
        for i, f in enumerate(factors):
            joined += words[i: i + len(joined)] * f
        joined = mixed(joined)
        start = 0
        for end in ends.tolist():
            if end - start >= size:
                yield np.unique(joined[start: end - size + 1])
            elif end > start:
                yield mixed(np.array([np.sum(words[start:end] * factors[: end - start]) + np.uint64(end - start)], np.uint64))
            else:
                yield np.empty(0, np.uint64)
            start = end
        at = to
