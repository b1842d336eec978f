"""Helpers for work on whole Arrow batches of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array, limit: int = 1 << 21) -> Iterator[pa.Array]:
    """Cut a column into runs of rows of about ``limit`` bytes; a longer text stands alone."""
    if not len(texts):
        return
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def flat(texts: pa.Array, pad: int, fill: int = 10) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, ``pad`` filler bytes before each and after the last.

    Returns the bytes, and where each text starts and ends. A null text is empty.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    lengths = np.diff(offsets)
    starts = offsets[:-1] - offsets[0] + pad * np.arange(1, len(texts) + 1)
    out = np.full(int(lengths.sum()) + pad * (len(texts) + 1), fill, np.uint8)
    for start, length, offset in zip(starts.tolist(), lengths.tolist(), offsets.tolist()):
        out[start : start + length] = raw[offset : offset + length]
    return out, starts, starts + lengths
