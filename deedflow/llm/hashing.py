"""Word hashes of whole Arrow batches, computed on the bytes of all texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
# Each byte takes some 30 bytes of working memory.
CHUNK_BYTES = 512 << 10


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the SplitMix64 finisher)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, text offsets) of runs of whole texts of about ``CHUNK_BYTES``; nulls are empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8) if texts.buffers()[2] is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def token_hashes(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, counts per text) of the tokens in ``data``.

    ``classes`` gives each byte a class.  A token is a longest run of bytes of
    one class within one text; class 0 separates.  The hash is a polynomial
    over the bytes, so equal tokens hash alike wherever they stand.
    """
    n = len(data)
    if n == 0:
        return np.empty(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    kind = classes[data]
    edge = np.ones(n + 1, dtype=bool)
    edge[1:n] = kind[1:] != kind[:-1]
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    real = kind[starts] != 0
    starts, ends = starts[real], ends[real]
    powers = np.full(n, MULTIPLIER, dtype=np.uint64)
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(n + 1, dtype=np.uint64)
    sums[1:] = data
    sums[1:] += np.uint64(1)
    sums[1:] *= powers
    np.cumsum(sums, out=sums)
    powers[:] = INVERSE
    np.multiply.accumulate(powers, out=powers)
    hashes = mix((sums[ends] - sums[starts]) * powers[starts])
    return hashes, np.diff(np.searchsorted(starts, offsets))
