"""Words of whole Arrow columns of texts as 64-bit hashes, without a Python loop over words.

A text is handled as its UTF-8 bytes.  The hash of a word is a polynomial in its
bytes modulo 2**64, read off one running sum over all texts, so that the cost is a
few numpy passes over the bytes however many words there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes with A-Z lowered.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SAME = np.arange(256, dtype=np.uint8)

#: Bytes of words between white space: all but the space and 0x09 to 0x0D.
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
#: Bytes of words of letters and digits; every character beyond ASCII counts as a letter.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = True

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        n = max(n, 1 << 20)
        _powers = np.full(n, _BASE, dtype=np.uint64)
        _inverses = np.full(n, _INVERSE, dtype=np.uint64)
        _powers[0] = _inverses[0] = 1
        np.cumprod(_powers, out=_powers)
        np.cumprod(_inverses, out=_inverses)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has at most ``limit`` bytes of text, or one row.
    A null text becomes an empty one."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        if batch.column(at).null_count:
            batch = batch.set_column(at, column, pc.fill_null(batch.column(at), ""))
        ends = np.cumsum(pc.binary_length(batch.column(at)).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array without nulls, and where each text starts, with the end at last."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of starts and ends that returns a 64-bit hash for each byte range of ``data``."""
    _grow(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[:len(data)], out=total[1:])
    return lambda starts, ends: mix((total[ends] - total[starts]) * _inverses[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each byte range."""
    return span_hasher(data)(starts, ends)


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A plain polynomial for each string of ``size`` bytes, joined from strings of 1, 2, 4, ... bytes."""
    part = data.astype(np.uint64) + np.uint64(1)
    count = len(data) - size + 1
    total, done, width = np.zeros(count, dtype=np.uint64), 0, 1
    while done < size:
        factor = np.uint64(pow(_BASE, width, 1 << 64))
        if size & width:
            total = total * factor + part[done:done + count]
            done += width
        part = part[:-width] * factor + part[width:]
        width *= 2
    return total


def word_spans(data: np.ndarray, bounds: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of bytes that ``kinds`` allows, cut at ``bounds``."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = kinds[data]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    first[cuts] = inside[cuts + 1]
    last[cuts - 1] = inside[cuts]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(texts: pa.Array, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lowered, and where each text's words start, with the end at last."""
    data, bounds = raw(texts)
    data = LOWER[data]
    starts, ends = word_spans(data, bounds, kinds)
    return span_hashes(data, starts, ends), np.searchsorted(starts, bounds)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` values; there are ``len(hashes) - size + 1``."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k:k + n]
    return mix(out)
