"""Vectorised text kernels: words and shingles of many documents at once.

Executors get texts as Arrow batches.  These helpers view a batch as one UTF-8
byte array with row offsets, so a whole batch is split, hashed and counted with
array operations and no per-word Python work.  White space is ASCII
(``\\x20 \\x09-\\x0D``), which never occurs inside a multi-byte character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = 2**64 - 1
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse, modulo 2**64."""
    if len(_POWERS["up"]) < n:
        size = max(n, 1 << 20)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row and the offsets of each text (nulls are empty)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    body = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return body[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 2 << 20, most_rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """Cut batches so that working memory stays bounded; one longer text goes alone."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(lengths), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = min(max(int(np.searchsorted(ends, before + most_bytes, "right")), start + 1), start + most_rows)
            yield batch.slice(start, stop - start)
            start = stop


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each text's range in that list."""
    inside = np.empty(len(data) + 1, bool)
    inside[:-1] = ~SPACE[data]
    inside[-1] = False
    starts = inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    ends = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes; equal bytes give equal hashes anywhere."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def runs(hashes: np.ndarray, ranges: np.ndarray, size: int, whole_if_short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of ``size`` words.

    A text with fewer words gives its whole sequence as one run, or nothing
    when ``whole_if_short`` is off; a text without words gives nothing.
    """
    n, counts = len(hashes), np.diff(ranges)
    owner = np.repeat(np.arange(len(counts)), counts)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        part = hashes[j:] * np.uint64(pow(_BASE, 2 * j + 3, 2**64))
        total[: len(part)] += part
    full = np.zeros(n, bool)
    if n >= size:
        full[: n - size + 1] = owner[size - 1 :] == owner[: n - size + 1]
    values, owners = mix(total[full]), owner[full]
    if whole_if_short:
        short = np.flatnonzero((counts > 0) & (counts < size))
        if len(short):
            extra = np.zeros(len(short), np.uint64)
            for j in range(size - 1):
                has = counts[short] > j
                extra[has] += hashes[ranges[short[has]] + j] * np.uint64(pow(_BASE, 2 * j + 3, 2**64))
            extra = mix(extra + counts[short].astype(np.uint64))
            values, owners = np.concatenate([values, extra]), np.concatenate([owners, short])
    return values, owners


def distinct_runs(column: pa.Array, size: int, letters: np.ndarray = LOWER) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word runs of each text: their 54-bit names, sorted, and each text's range.

    ``letters`` maps bytes before words are found; by default it lower-cases A-Z.

    At most 1024 texts go in one call, so that a text's number and a run's
    name share one sortable 64-bit value.
    """
    data, offsets = utf8(column)
    data = letters[data]
    starts, ends, ranges = word_spans(data, offsets)
    values, owners = runs(span_hashes(data, starts, ends), ranges, size)
    keys = (owners.astype(np.uint64) << np.uint64(54)) | (values >> np.uint64(10))
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    bounds = np.searchsorted(keys, np.arange(len(offsets), dtype=np.uint64) << np.uint64(54)) if len(offsets) <= 1024 else None
    if bounds is None:
        bounds = np.concatenate([np.searchsorted(keys, np.arange(len(offsets) - 1, dtype=np.uint64) << np.uint64(54)), [len(keys)]])
    return keys & np.uint64((1 << 54) - 1), bounds


def segment_sums(values: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Sum of each range of ``values`` (0 for an empty one)."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else values.dtype if values.dtype == np.uint64 else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[ranges[1:]] - sums[ranges[:-1]]


def segment_minima(values: np.ndarray, ranges: np.ndarray, empty) -> np.ndarray:
    """Minimum over rows of each range of ``values`` along the first axis."""
    out = np.full((len(ranges) - 1, *values.shape[1:]), empty, values.dtype)
    filled = ranges[1:] > ranges[:-1]
    if filled.any():
        out[filled] = np.minimum.reduceat(values, ranges[:-1][filled], axis=0)
    return out
