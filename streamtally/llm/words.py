"""Vectorised hashing of the words of a batch of texts, over the bytes of an Arrow string column.

A word is a run of bytes other than space and tab to carriage return (0x20, 0x09-0x0D). Those
bytes never occur inside a multi-byte UTF-8 character, so words can be cut without decoding.
Each word gets a 64-bit hash of its bytes; words, shingles and windows are then compared as
integers. All functions run inside tasks, on one batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every output bit depends on every input bit."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: ASCII characters other than letters: what parts the words of running text.
NOT_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=U64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, at least ``n`` of each."""
    if len(_tables.get("up", ())) < n:
        size = max(n, PIECE_BYTES + 1)
        _tables["up"] = _powers(_BASE, size)
        _tables["down"] = _powers(pow(_BASE, -1, 1 << 64), size)
    return _tables["up"], _tables["down"]


def sequence_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Order-dependent hashes of the slices ``values[starts:ends]``, equal for equal slices."""
    up, down = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=U64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; a null text is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batch: pa.RecordBatch, text: str = "text", most: int = 2 * PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` holding about ``most`` bytes of text each, or one longer text."""
    _, offsets = text_bytes(batch.column(batch.schema.get_field_index(text)))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def word_bounds(column: pa.Array, apart: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and past-the-last byte of every word of the column, and each text's word offsets.

    ``apart`` marks the bytes that part words.
    """
    data, offsets = text_bytes(column)
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    space = apart[data]
    inner = offsets[offsets < len(data)]
    first = np.concatenate(([True], space[:-1]))
    first[inner] = True
    starts = np.flatnonzero(~space & first)
    last = np.concatenate((space[1:], [True]))
    last[inner[inner > 0] - 1] = True
    ends = np.flatnonzero(~space & last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every text; ``lower`` reads A-Z as a-z.

    Returns the hashes in text order and the offsets (texts + 1) of each text's words. Long
    columns are hashed piece by piece, cut between words.
    """
    starts, ends, offsets = word_bounds(column)
    return byte_hashes(column, starts, ends, lower), offsets


def byte_hashes(column: pa.Array, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hashes of the column's byte runs ``starts`` to ``ends``, which must not overlap."""
    data, _ = text_bytes(column)
    table = _BYTE_LOWER if lower else _BYTE
    out = np.empty(len(starts), dtype=U64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + PIECE_BYTES, side="right")))
        low, high = starts[at], ends[to - 1]
        out[at:to] = sequence_sums(table[data[low:high]], starts[at:to] - low, ends[at:to] - low)
        at = to
    return out


def owners(offsets: np.ndarray) -> np.ndarray:
    """The row number each element belongs to, given row offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def windows(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` consecutive words inside one text, its text and its start.

    The start counts words from the beginning of the text. Shorter texts have no window.
    """
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    begin = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    return window_hashes(hashes, offsets[rows] + begin, size), rows, begin


def window_hashes(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words that begin at ``starts``."""
    if not len(starts):
        return np.empty(0, U64)
    return sequence_sums(hashes, starts, starts + size)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of lower-cased ``size``-word shingles, sorted, with the texts' offsets.

    A text with fewer words has its whole word sequence as one shingle; one without words has none.
    """
    hashes, offsets = word_hashes(column, lower=True)
    counts = np.diff(offsets)
    values, rows, _ = windows(hashes, offsets, size)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = sequence_sums(hashes, offsets[short], offsets[short + 1]) ^ mix(counts[short].astype(U64))
        values = np.concatenate((values, whole))
        rows = np.concatenate((rows, short))
        order = np.argsort(rows, kind="stable")
        values, rows = values[order], rows[order]
    bounds = np.searchsorted(rows, np.arange(len(counts) + 1))
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        values[low:high].sort()
    fresh = np.ones(len(values), dtype=bool)
    fresh[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return values[fresh], np.searchsorted(rows[fresh], np.arange(len(counts) + 1))
