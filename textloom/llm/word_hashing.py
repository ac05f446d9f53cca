"""Vectorised word hashing of Arrow text columns inside Spark tasks.

Words are runs of anything but ASCII white space, with A-Z lower-cased.
Texts are worked on in slices of bounded size, always in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 20


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, row offsets in them); null is empty."""
    texts = pa.compute.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + SLICE_BYTES, "right")) - 1)
        stop = min(stop, len(texts))
        yield row, stop, raw[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def word_bounds(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in ``raw``; no word spans two rows."""
    blank = np.ones(len(raw) + 2, bool)
    np.logical_or(raw == 32, (raw >= 9) & (raw <= 13), out=blank[1:-1])
    first = np.zeros(len(raw) + 1, bool)
    first[offsets] = True
    word = ~blank[1:-1]
    starts = np.flatnonzero(word & (blank[:-2] | first[:-1]))
    ends = np.flatnonzero(word & (blank[2:] | first[1:])) + 1
    return starts, ends


def lower_ascii(raw: np.ndarray) -> np.ndarray:
    return np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, word hashes, row offsets in them) per slice."""
    powers = inverse = np.ones(1, np.uint64)
    for row, stop, raw, offsets in text_slices(texts):
        if len(powers) <= len(raw):
            n = max(len(raw), SLICE_BYTES) + 1
            powers = np.cumprod(np.full(n, _BASE, np.uint64))
            inverse = np.cumprod(np.full(n, pow(_BASE, -1, 1 << 64), np.uint64))
        starts, ends = word_bounds(raw, offsets)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((lower_ascii(raw).astype(np.uint64) + np.uint64(1)) * powers[:len(raw)], out=sums[1:])
        hashes = mix64((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
        yield row, stop, hashes, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words, one for each starting word; those of
    the last ``n - 1`` words wrap around and are for the caller to leave out."""
    out = np.zeros_like(words)
    for k in range(n):
        out = out * np.uint64(0xC2B2AE3D27D4EB4F) + np.roll(words, -k)
    return mix64(out)
