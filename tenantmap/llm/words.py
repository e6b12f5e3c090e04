"""Words of UTF-8 texts as numbers, for vectorized work inside Arrow tasks.

A word is a run of bytes other than the six ASCII white-space characters, which is what
``bytes.split`` gives.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``most`` bytes in each (one row at least).

    Sizes come from the batch's own offsets, so only one slice at a time is copied into Python objects.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        group = np.cumsum(sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """A text column as UTF-8 bytes; null is empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def number_words(docs: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Number of each word in text order, words per document, and the distinct words by number."""
    codes: dict[bytes, int] = defaultdict()
    codes.default_factory = codes.__len__
    parts, counts = [], np.zeros(len(docs), np.int64)
    for i, text in enumerate(docs):
        found = text.split()
        counts[i] = len(found)
        parts.append(np.fromiter(map(codes.__getitem__, found), np.int64, len(found)))
    codes.default_factory = None  # it refers to the dictionary, which would stay in memory with all words until a garbage collection
    return (np.concatenate(parts) if parts else np.zeros(0, np.int64)), counts, list(codes)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finalizer of a multiplicative hash)."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values; empty if there are fewer."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * np.uint64(0xD6E8FEB86659FD93) + values[i:i + n]
    return mix(out)


def starts(counts: np.ndarray) -> np.ndarray:
    """Offset of each document's first element, given elements per document."""
    return np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64) if len(counts) else np.zeros(0, np.int64)
