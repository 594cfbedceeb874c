"""Vectorised word hashing over Arrow string columns, for operators that run in Python workers.

A word's 64-bit hash depends on its bytes alone, so equal words hash alike in
every task. A batch is worked through in chunks of about 256 KB, so memory
follows the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Words(NamedTuple):
    """The words of the texts ``first`` to ``last`` (exclusive) of a batch, in order."""

    first: int
    last: int
    row: np.ndarray  # text of each word, counted from ``first``
    start: np.ndarray  # byte offsets within that text
    end: np.ndarray
    hash: np.ndarray


def lower_ascii() -> np.ndarray:
    """Byte table that lower-cases A-Z."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def white_space() -> np.ndarray:
    """Byte table that is true for space, tab and the line and page breaks."""
    table = np.zeros(256, dtype=bool)
    table[[32, 9, 10, 11, 12, 13]] = True
    return table


def not_letters() -> np.ndarray:
    """Byte table that is true for every ASCII byte but letters and digits."""
    table = np.zeros(256, dtype=bool)
    table[:128] = True
    for first, last in ((48, 58), (65, 91), (97, 123)):
        table[first:last] = False
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def hash_words(texts: pa.Array, separators: np.ndarray) -> Iterator[Words]:
    """Split lower-cased texts at ``separators`` (a byte table) and hash every word; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    codes = lower_ascii().astype(np.uint64) + np.uint64(1)
    up = down = np.zeros(0, np.uint64)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        last = min(last, len(texts))
        chunk = data[offsets[first] : offsets[last]]
        if len(up) <= len(chunk):
            size = max(CHUNK_BYTES, len(chunk)) + 1
            up, down = _powers(_BASE, size), _powers(_INVERSE, size)
        inside = np.zeros(len(chunk) + 2, dtype=bool)
        inside[1:-1] = ~separators[chunk]
        # A word also ends where its text does.
        text_starts = offsets[first:last] - offsets[first]
        begins = inside[1:] & ~inside[:-1]
        cuts = text_starts[text_starts < len(chunk)]
        begins[cuts] = inside[1:][cuts]
        start = np.flatnonzero(begins)
        ends = inside[:-1] & ~inside[1:]
        ends[cuts] = inside[:-1][cuts]
        end = np.flatnonzero(ends)
        sums = np.zeros(len(chunk) + 1, dtype=np.uint64)
        np.cumsum(codes[chunk] * up[: len(chunk)], out=sums[1:])
        hashes = mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))
        row = np.searchsorted(text_starts, start, "right") - 1
        yield Words(first, last, row, start - text_starts[row], end - text_starts[row], hashes)
        first = last


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words is one shingle as a whole; one without words has none.
    Words are lower-cased (A-Z) and split at white space.
    """
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for words in hash_words(texts, white_space()):
        h = words.hash
        n = np.bincount(words.row, minlength=words.last - words.first)
        bounds = np.concatenate([[0], np.cumsum(n)]).tolist()
        whole = max(len(h) - size + 1, 0)
        sums = np.zeros(whole, dtype=np.uint64)
        for k, factor in enumerate(factors):
            sums += h[k : k + whole] * factor
        hashes = mix(sums)
        for a, b in zip(bounds, bounds[1:]):
            if b - a >= size:
                own = np.sort(hashes[a : b - size + 1])
                new = np.ones(len(own), dtype=bool)
                np.not_equal(own[1:], own[:-1], out=new[1:])
                yield own[new]
            elif b > a:
                yield mix((h[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
