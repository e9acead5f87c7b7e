"""Vectorised access to the UTF-8 bytes, words and lines of Arrow text columns.

Everything here works on one bounded slice of rows inside a task, so that an operator's Python code costs
a few numpy passes per slice instead of a call per row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Slices hold about this many text bytes; a longer single text forms its own slice.
SLICE_BYTES = 4 << 20

#: ASCII white space: tab, line feed, vertical tab, form feed, carriage return and space.
WORD_BREAKS = b"\x09\x0a\x0b\x0c\x0d\x20"


def byte_table(members: bytes) -> np.ndarray:
    """A 256-entry lookup table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the n + 1 bounds of its rows; a null counts as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``size`` bytes of text, every row in exactly one slice."""
    for batch in batches:
        if not batch.num_rows:
            continue
        bounds = utf8(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds; 0 for an empty row."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


@dataclass
class Pieces:
    """The words (or lines) of a slice, in order, as codes into the slice's vocabulary."""

    codes: np.ndarray  # one per piece
    vocabulary: pa.Array  # binary, distinct
    bounds: np.ndarray  # n + 1 piece counts: row i holds pieces bounds[i]:bounds[i + 1]
    starts: np.ndarray  # byte position of each piece in the slice

    @property
    def rows(self) -> np.ndarray:
        """The row that each piece belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def piece_spans(data: np.ndarray, bounds: np.ndarray,
                breaks: bytes = WORD_BREAKS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each non-empty piece between the given bytes, and which bytes lie inside pieces."""
    inside = ~byte_table(breaks)[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    first[heads] = inside[heads]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    return np.flatnonzero(first), np.flatnonzero(last) + 1, inside


def split_pieces(column: pa.Array, breaks: bytes = WORD_BREAKS, longest: int | None = None) -> Pieces:
    """Split texts at the given bytes into non-empty pieces; ``longest`` cuts longer pieces further."""
    data, bounds = utf8(column)
    if not len(data):
        return Pieces(np.zeros(0, np.int64), pa.array([], pa.binary()), np.zeros(len(bounds), np.int64),
                      np.zeros(0, np.int64))
    starts, ends, inside = piece_spans(data, bounds, breaks)
    if not len(starts):
        return Pieces(np.zeros(0, np.int64), pa.array([], pa.binary()), np.zeros(len(bounds), np.int64), starts)
    lengths = ends - starts
    if longest is not None and lengths.max() > longest:
        parts = -(-lengths // longest)
        step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + step * longest
        lengths = np.minimum(longest, np.repeat(lengths, parts) - step * longest)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets),
                                                                   pa.py_buffer(np.ascontiguousarray(data[inside]))])
    coded = pieces.dictionary_encode()
    return Pieces(coded.indices.to_numpy().astype(np.int64), coded.dictionary, np.searchsorted(starts, bounds), starts)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit (splitmix64's finish)."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15  # odd, so that every power is invertible modulo 2 ** 64


def piece_bytes(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a non-empty vocabulary and the n + 1 bounds of its pieces."""
    vocabulary = vocabulary.cast(pa.large_binary())
    bounds = np.frombuffer(vocabulary.buffers()[1], np.int64)[vocabulary.offset:vocabulary.offset + len(vocabulary) + 1]
    return np.frombuffer(vocabulary.buffers()[2], np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def hash_pieces(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each distinct piece, equal in every process: a polynomial over its bytes, scrambled."""
    if not len(vocabulary):
        return np.zeros(0, np.uint64)
    data, bounds = piece_bytes(vocabulary)
    lengths = np.diff(bounds)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _BASE, np.uint64))
    at = np.arange(len(data)) - np.repeat(bounds[:-1], lengths)
    return mix(np.add.reduceat((data + np.uint64(1)) * powers[at], bounds[:-1]))


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts, as ``hash_pieces`` gives it, and the n + 1 word bounds of the rows."""
    data, bounds = utf8(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    starts, ends, _ = piece_spans(data, bounds)
    powers = np.multiply.accumulate(np.full(len(data), _BASE, np.uint64))
    # A word's sum is a difference of two running sums, shifted back to the word's own first byte.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers, out=sums[1:])
    back = powers[len(data) - 1 - starts] * np.uint64(pow(_BASE, -len(data), 1 << 64))
    return mix((sums[ends] - sums[starts]) * back), np.searchsorted(starts, bounds)


def window_hashes(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` consecutive pieces within a row; returns the hashes and their n + 1 row bounds.

    Window i of a row starts at its piece i. A row with fewer pieces has none.
    """
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    if not counts.sum():
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    # Runs of 1, 2, 4, ... pieces are put together to the wanted size.
    rolled, done, part, span = np.zeros(len(hashes) + 1, np.uint64), 0, hashes, 1
    while True:
        power = np.uint64(pow(_BASE, span, 1 << 64))
        if size & span:
            rolled = rolled[:len(part) - done] * power + part[done:]
            done += span
        if done == size:
            break
        part = part[:-span] * power + part[span:]
        span *= 2
    out = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(out[-1]) - np.repeat(out[:-1], counts) + np.repeat(bounds[:-1], counts)
    return mix(rolled[at]), out


def window_extremes(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The smallest (``np.minimum``) or largest (``np.maximum``) of every ``size`` consecutive values."""
    span = 1
    while span < size:
        step = min(span, size - span)
        values = pick(values[:-step], values[step:])
        span += step
    return values
