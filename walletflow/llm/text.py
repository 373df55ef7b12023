"""Whole-column text kernels used inside Spark tasks: words, shingles and hashes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of this size, which bounds what a task holds.
SLICE_BYTES = 1 << 20
_LARGEST_TABLE = 4 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= _LARGEST_TABLE + 1:
            _powers[base] = table
    return table[:size]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Well-spread 64-bit values; different seeds give independent values."""
    x = values + np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) & (2**64 - 1))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def prefix_hashes(items: np.ndarray) -> np.ndarray:
    """Running sums of bytes or 64-bit values, from which :func:`span_hashes` takes any span's hash."""
    values = _BYTE_VALUE[items] if items.dtype == np.uint8 else items
    sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(values * _power_table(_BASE, len(items)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the items of each span, wherever the span stands."""
    inverse = _power_table(_BASE_INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """:func:`span_hashes` of every run of ``width`` items."""
    sums = prefix_hashes(data)
    return mix((sums[width:] - sums[:-width]) * _power_table(_BASE_INVERSE, len(data) - width + 1))


class Texts(NamedTuple):
    """UTF-8 bytes of many texts; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of many texts; those of text i are ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The bytes of a string column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about a megabyte of text, or one longer text each."""
    for batch in batches:
        sizes = np.diff(texts_of(batch.column(column)).offsets)
        part = np.cumsum(sizes) // SLICE_BYTES
        edges = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *edges], [*edges, len(sizes)], strict=True):
            if end > start:
                yield batch.slice(start, end - start)


def words_of(texts: Texts, lower: bool = False, plain: bool = False) -> Words:
    """Words as runs of anything but a space, tab, line break or other ASCII white space.

    ``lower`` lower-cases A-Z; ``plain`` also parts words at ASCII punctuation.
    """
    data = _LOWER[texts.data] if lower else texts.data
    inside = ~(_NOT_ALPHANUMERIC if plain else _SEPARATOR)[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[texts.offsets] = True
    cuts = np.flatnonzero(edge)
    if len(data) == 0:
        nothing = np.zeros(0, np.int64)
        return Words(nothing.astype(np.uint64), nothing, nothing, np.zeros(len(texts.offsets), np.int64))
    word = inside[cuts[:-1]]
    starts, ends = cuts[:-1][word], cuts[1:][word]
    hashes = span_hashes(prefix_hashes(data), starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, texts.offsets))


def lines_of(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row) of all lines, empty ones included; only a line feed ends a line."""
    feeds = np.flatnonzero(texts.data == 10)
    starts = np.sort(np.concatenate([texts.offsets[:-1], feeds + 1]), kind="stable")
    ends = np.sort(np.concatenate([texts.offsets[1:], feeds]), kind="stable")
    rows = np.repeat(np.arange(len(texts.offsets) - 1), 1 + np.diff(np.searchsorted(feeds, texts.offsets)))
    return starts, ends, rows


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """For each start of a window of ``width`` values, where its least value stands (the first, if equal)."""
    where = np.uint64((1 << 26) - 1)
    least = values & ~where | np.arange(len(values), dtype=np.uint64) & where
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[: len(least) - step], least[step:])
        reach += step
    return (least & where).astype(np.int64)


def row_of(offsets: np.ndarray) -> np.ndarray:
    """For each item, the row whose range of ``offsets`` holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside one text, and the first word of each."""
    count = len(words.hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + words.hashes[i : i + count]
    last = np.repeat(words.offsets[1:], np.diff(words.offsets))[:count]
    first = np.flatnonzero(np.arange(count) + width <= last)
    return mix(total[first]), first


def binary_column(values: list[np.ndarray]) -> pa.Array:
    return pa.array([np.ascontiguousarray(v).tobytes() for v in values], pa.binary())


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
