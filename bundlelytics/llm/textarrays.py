"""Columns of texts as numpy arrays: symbols, words and hashes without a Python loop.

Workers receive texts as Arrow batches. The functions here look at a whole run of texts as
one array of bytes or code points, so that splitting and hashing cost a few nanoseconds a
character. A null text is an empty text everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in runs of about this many bytes, which bounds a worker's memory; a
#: longer text is a run of its own.
RUN_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges ``(first, end)`` whose texts hold about ``run_bytes`` together."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0), np.int64)
    first, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > first and total + size > run_bytes:
            yield first, i
            first, total = i, 0
        total += size
    if len(sizes) > first:
        yield first, len(sizes)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the bounds of each text in them."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def code_points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts and the bounds of each text in them."""
    data, bounds = text_bytes(column)
    before = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    return points, before[bounds]


def word_spans(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space, or runs of ``inside``: their starts, ends, and the
    first word of each text (one bound more than there are texts)."""
    if inside is None:
        inside = (data != 32) & ((data < 9) | (data > 13))
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    opens[first] = inside[first]
    starts = np.flatnonzero(opens)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    last = bounds[1:][bounds[:-1] < bounds[1:]] - 1
    closes[last] = inside[last]
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any bits of the result can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of symbols, equal for equal spans wherever they stand."""
    global _powers, _inverse
    if len(_powers) < len(symbols) + 1:
        n = max(len(symbols) + 1, 2 * RUN_BYTES)
        inverse = pow(int(_BASE), -1, 1 << 64)
        steps = np.full((2, n), [[_BASE], [np.uint64(inverse)]], np.uint64)
        steps[:, 0] = 1
        _powers, _inverse = np.multiply.accumulate(steps, axis=1)
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * _powers[:len(symbols)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverse[starts] + (ends - starts).astype(np.uint64))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values in order, a place of each, and for every value its number."""
    order = np.argsort(values)
    new = np.ones(len(values), bool)
    new[1:] = np.diff(values[order]) != 0
    number = np.empty(len(values), np.int64)
    number[order] = np.cumsum(new) - 1
    return values[order[new]], order[new], number


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``values[s:s + c]`` for every start and count, one after the other."""
    counts = np.asarray(counts, np.int64)
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - counts), counts) + np.arange(total)]
