"""64-bit hashes of the words and shingles of whole Arrow text columns.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D.
Texts are read straight from the column's UTF-8 buffer in chunks of a
megabyte, so memory stays bounded however many texts a batch holds; one very
long text is a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct stay distinct)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    if lower:
        values[65:91] = values[97:123]
    values[SPACE] = 0
    return values


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}
_powers = np.ones(1, np.uint64)


def _power_table(n: int) -> np.ndarray:
    """Powers of an odd multiplier, one for each position in a word."""
    global _powers
    if len(_powers) < n:
        factors = np.full(max(n, 256), 0x9E3779B97F4A7C15, np.uint64)
        factors[0] = 1
        _powers = np.cumprod(factors)
    return _powers


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's bounds in them; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    buffers = texts.buffers()
    bounds = np.frombuffer(buffers[1], wide, len(texts) + 1, texts.offset * np.dtype(wide).itemsize).astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None and buffers[2].size else np.zeros(0, np.uint8)
    return data, bounds


def chunks(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``CHUNK_BYTES`` of text, or of one row that is longer."""
    row, rows = 0, len(bounds) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, "right")) - 1)
        yield row, min(end, rows)
        row = min(end, rows)


def word_hashes(texts: pa.Array, lower: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes of all words of some rows, where each row's words begin and end)."""
    data, bounds = text_buffers(texts)
    for first, last in chunks(bounds):
        part, at = data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        space = SPACE[part]
        begins = np.ones(len(part), bool)
        begins[1:] = space[:-1]
        begins[at[:-1][at[:-1] < len(part)]] = True
        starts = np.flatnonzero(begins & ~space)
        if not len(starts):
            yield first, np.zeros(0, np.uint64), np.zeros(last - first + 1, np.int64)
            continue
        place = np.arange(starts[0], len(part)) - np.repeat(starts, np.diff(np.append(starts, len(part))))
        terms = _VALUES[lower][part[starts[0] :]] * _power_table(int(place.max()) + 1)[place]
        yield first, mix(np.add.reduceat(terms, starts - starts[0])), np.searchsorted(starts, at)


def byte_grams(texts: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes of all runs of ``n`` UTF-8 bytes of some rows, the row of each)."""
    data, bounds = text_buffers(texts)
    for first, last in chunks(bounds):
        part = data[bounds[first] : bounds[last]].astype(np.uint64)
        code = np.zeros(max(0, len(part) - n + 1), np.uint64)
        for i in range(n):
            code = code * np.uint64(257) + part[i : len(code) + i] + np.uint64(1)
        row = np.repeat(np.arange(last - first), np.diff(bounds[first : last + 1]))
        inside = row[: len(code)] == row[n - 1 :]
        yield first, mix(code[inside] + np.uint64(n << 56)), row[: len(code)][inside]


def windows(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of the ``k`` words from each position on; shorter than ``words`` by k - 1."""
    n = max(0, len(words) - k + 1)
    total = np.full(n, k, np.uint64)
    for i, factor in enumerate(mix(np.arange(1, k + 1, dtype=np.uint64)) | np.uint64(1)):
        total += words[i : n + i] * factor
    return mix(total)


def shingle_sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """Each row's distinct k-word shingles, sorted; a text of fewer words is one shingle, none gives none."""
    for _, words, at in word_hashes(texts, lower=True):
        whole = windows(words, k)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if b - a >= k:
                yield np.unique(whole[a : b - k + 1])
            else:
                yield windows(words[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def list_column(arrays: list[np.ndarray]) -> pa.Array:
    """An Arrow list column of 64-bit integers."""
    ends = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.astype(np.uint64).view(np.int64)))
