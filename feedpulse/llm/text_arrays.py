"""Texts of an Arrow batch as flat byte arrays: words, lines and their hashes without a loop per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

SLICE_BYTES = 2 << 20
# For steps that hold many arrays as long as the text at a time.
SHORT_SLICE_BYTES = 1 << 19
COMPRESSED = "doc_id long, text binary"

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
IS_NEWLINE = np.arange(256) == 10
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over all output bits."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = np.uint64(0xD6E8FEB86659FD93)


def powers(n: int) -> np.ndarray:
    """``BASE ** 0 .. BASE ** (n - 1)`` modulo 2**64."""
    out = np.full(max(n, 1), BASE, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column and the ``len + 1`` offsets of its rows; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        column = pc.fill_null(column.cast(pa.large_string()), "")
    else:
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, np.uint8)), offsets


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about ``limit`` bytes: first row, bytes, offsets from 0.

    A row is never cut: one longer than ``limit`` makes a run of its own.
    """
    if len(column) == 0:
        return
    data, offsets = utf8(column)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), row + 60_000, len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids and texts as ``COMPRESSED`` rows: a shuffle then moves less than half of the bytes."""
    pack = zstandard.ZstdCompressor(level=1, write_checksum=False).compress
    for batch in batches:
        packed = [pack(text.as_buffer() if text.is_valid else b"") for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["doc_id", "text"])


def compressed_slices(
    column: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """What ``slices`` gives, for a column of compressed texts."""
    unpack, at = zstandard.ZstdDecompressor().decompress, 0
    while at < len(column):
        texts, size, start = [], 0, at
        while at < len(column) and size < limit:
            texts.append(unpack(column[at].as_buffer()))
            size, at = size + len(texts[-1]), at + 1
        yield start, np.frombuffer(b"".join(texts), np.uint8), np.append(0, np.cumsum([len(t) for t in texts]))


class Segments:
    """Maximal runs of bytes between separators; runs never span two rows.

    ``row``: the row of each run; ``start``, ``length``: where it lies; ``hash``: 64 bits of its content.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separator: np.ndarray, hashed: bool = True):
        inside = ~separator[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        cuts = offsets[1:-1]
        cuts = cuts[cuts < len(data)]
        first[cuts] = inside[cuts]
        self.start = np.flatnonzero(first)
        at = np.cumsum(inside, dtype=np.int64)[self.start] - 1 if len(self.start) else self.start
        total = int(np.count_nonzero(inside))
        self.length = np.diff(np.append(at, total))
        self.row = np.searchsorted(offsets, self.start, side="right") - 1
        if hashed:
            self.hash = self._hash(data[inside], at)

    def _hash(self, kept: np.ndarray, at: np.ndarray) -> np.ndarray:
        if not len(at):
            return np.empty(0, np.uint64)
        within = np.arange(len(kept)) - np.repeat(at, self.length)
        value = BYTE_VALUES[kept]
        value *= powers(int(self.length.max()))[within]
        return mix64(np.add.reduceat(value, at) + self.length.astype(np.uint64))


def shingles(words: Segments, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every run of ``size`` consecutive words of one row."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    value = np.zeros(n, np.uint64)
    for i in range(size):
        value = (value ^ words.hash[i : i + n]) * BASE
        value ^= value >> np.uint64(32)
    first = np.flatnonzero(words.row[:n] == words.row[size - 1 :])
    return mix64(value[first]), first


def spread(values: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal values of the same row."""
    return mix64(values + mix64(row.astype(np.uint64) + np.uint64(1)))


def per_row(row: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Count, or sum of weights, for each of ``n`` rows."""
    return np.bincount(row, weights=weights, minlength=n)
