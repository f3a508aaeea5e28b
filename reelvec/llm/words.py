"""Words of whole text columns as 64-bit hashes, computed on Arrow buffers.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
Its hash is a polynomial in its bytes modulo 2**64, read off one running sum
over the buffer, so no Python object is made for any word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Bytes count from 1, so that a zero byte changes a word's hash too.
_VALUE = np.array([b + 33 if 65 <= b <= 90 else b + 1 for b in range(256)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(factor: int, n: int) -> np.ndarray:
    steps = np.full(n, factor, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_TABLES: list[np.ndarray] = []


def _tables(n: int) -> list[np.ndarray]:
    if not _TABLES or len(_TABLES[0]) < n:
        _TABLES[:] = [_powers(_FACTOR, n), _powers(_INVERSE, n)]
    return _TABLES


def prefix_hashes(codes: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Hashes of any parts of an array of integers, given their starts and sizes."""
    power, inverse = _tables(len(codes) + 1)
    total = np.append(np.uint64(0), np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * power[:len(codes)],
                                              dtype=np.uint64))
    return lambda start, size: (total[start + size] - total[start]) * inverse[start]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each begins; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, chunk: int = 1 << 18) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and the first word of each text.

    The second array has one entry more than there are texts. Working memory
    beyond the result is bounded by ``chunk`` bytes of text or the longest word.
    """
    data, offsets = text_buffer(texts)
    hashes, starts, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        end = min(len(data), at + chunk)
        while end < len(data) and not _SPACE[data[end - 1]]:
            ahead = np.flatnonzero(_SPACE[data[end:end + chunk]])
            end = end + int(ahead[0]) + 1 if len(ahead) else min(len(data), end + chunk)
        part = data[at:end]
        word = ~_SPACE[part]
        cut = np.zeros(len(part) + 1, bool)
        cut[offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end, "right")] - at] = True
        cut[0] = cut[-1] = True
        before, after = np.append(False, word), np.append(word, False)
        first = np.flatnonzero(after & (~before | cut))
        last = np.flatnonzero(before & (~after | cut))
        power, inverse = _tables(len(part))
        total = np.append(np.uint64(0), np.cumsum(_VALUE[part] * power[:len(part)], dtype=np.uint64))
        hashes.append(mix((total[last] - total[first]) * inverse[first]))
        starts.append(first + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def slices(texts: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text each, or of one longer text."""
    sizes = np.cumsum(text_sizes(texts))
    low = 0
    while low < len(texts):
        base = sizes[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(sizes, base + limit, "right")))
        yield low, high
        low = high


def text_sizes(texts: pa.Array) -> np.ndarray:
    return np.diff(text_buffer(texts)[1])
