"""Search for passages of benchmark items in documents, by shared q-grams in diagonal bands.

A copy of an item of n characters with at most e edits keeps at least ``n - q + 1 - q * e`` of the
item's q-grams (the q-gram lemma), and all of them lie within e diagonals of each other, a diagonal
being the position in the document less that in the item. So shared q-grams are counted in
overlapping bands of diagonals, only bands that reach the bound are kept, and each is verified by
an alignment that stays within the band. Items too short for a q-gram are looked up as they are,
between word boundaries.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.words import U64, chunks, mix, text_bytes
from streamtally.plans.tables import table_path

Q = 12
ITEM_BLOCK = 20_000
EDIT_PERCENT = 4
_TABLE_BITS = 22
_HIT = "doc_id long, item_id long, start int, end int, edits int"
_SPACE = " \t\n\v\f\r"
#: Code points of scripts that put no spaces between words: any two of their characters may part words.
_UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x2E80, 0xA4CF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))


def _fold_table() -> np.ndarray:
    """Byte values with A-Z as a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    return table


_FOLD = _fold_table()


def grams(data: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``Q`` bytes, one for each position but the last few."""
    if len(data) < Q:
        return np.empty(0, U64)
    total = data.astype(U64)
    width = 1
    out, done = np.zeros(len(data) - Q + 1, U64), 0
    while True:  # runs of 1, 2, 4, 8 ... bytes are joined into one of Q
        if Q & width:
            out = out * U64(0x9E3779B97F4A7C15) + total[done : done + len(out)]
            done += width
        if 2 * width > Q:
            return mix(out)
        total = total[:-width] * U64(pow(0x100000001B3, width, 1 << 64)) + total[width:]
        width *= 2


def one_character(data: np.ndarray) -> np.ndarray:
    """Whether each run of ``Q`` bytes repeats a single one."""
    if len(data) < Q:
        return np.empty(0, bool)
    changes = np.append(0, np.cumsum(data[1:] != data[:-1]))
    return changes[Q - 1 :] == changes[: len(data) - Q + 1]


@cache
def _word_characters() -> np.ndarray:
    """Whether each code point joins its neighbours to a word: letters, marks, digits and the underscore."""
    table = np.array([unicodedata.category(chr(c))[0] in "LMN" for c in range(0x110000)])
    table[ord("_")] = True
    for first, last in _UNSPACED:
        table[first : last + 1] = False
    return table


def word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether a word can begin or end before each byte of the texts, and after the last."""
    codes = np.frombuffer(data.tobytes().decode("utf-8", "surrogateescape").encode("utf-32-le", "surrogatepass"), np.uint32)
    width = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
    width[(codes >= 0xD800) & (codes < 0xE000)] = 1  # bytes that are no UTF-8
    inner = np.repeat(_word_characters()[codes], width)
    out = np.ones(len(data) + 1, bool)
    out[1:-1] = ~(inner[1:] & inner[:-1])
    out[offsets] = True
    return out


class Items:
    """Benchmark items of one block, with their q-grams sorted for lookup."""

    def __init__(self, ids: np.ndarray, texts: list[str], edit_percent: int):
        self.ids = ids
        self.texts = [_FOLD[np.frombuffer(t.encode(), np.uint8)] for t in texts]
        self.lengths = np.array([len(t) for t in self.texts])
        self.edits = self.lengths * edit_percent // 100
        self.needed = np.maximum(self.lengths - Q + 1 - Q * self.edits, 1)
        parts, places = [], []
        for i, text in enumerate(self.texts):
            # A blank to fill in, a run of one character, matches every such run at every shift. Its q-grams
            # are left out, and as many fewer are needed, unless the item would need none then.
            informative = np.flatnonzero(~one_character(text))
            needed = self.needed[i] - max(0, len(text) - Q + 1 - len(informative))
            if needed < 1:
                informative, needed = np.arange(max(0, len(text) - Q + 1)), self.needed[i]
            self.needed[i] = needed
            parts.append(grams(text)[informative])
            places.append(informative)
        keys = np.concatenate(parts)
        item = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        place = np.concatenate(places)
        order = np.argsort(keys, kind="stable")
        self.keys, self.item, self.place = keys[order], item[order], place[order]
        self.seen = np.zeros(1 << _TABLE_BITS, bool)
        self.seen[self.keys >> U64(64 - _TABLE_BITS)] = True
        self.short = {}  # by length: texts under Q bytes in order, and their items
        for size in np.unique(self.lengths[self.lengths < Q]):
            own = np.flatnonzero(self.lengths == size)
            texts = np.stack([self.texts[i] for i in own]).view(f"S{size}").ravel()
            order = np.argsort(texts, kind="stable")
            self.short[int(size)] = texts[order], own[order]

    def short_passages(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, start, end, 0) wherever an item of under ``Q`` bytes stands between word boundaries."""
        edge = word_boundaries(data, offsets) if self.short else None
        for size, (texts, items) in self.short.items():
            if len(data) < size:
                continue
            at = np.flatnonzero(edge[:-size] & edge[size:])
            text = np.searchsorted(offsets, at, side="right") - 1
            inside = at + size <= offsets[text + 1]
            at, text = at[inside], text[inside]
            runs = np.lib.stride_tricks.sliding_window_view(data, size)[at].view(f"S{size}").ravel()
            low = np.searchsorted(texts, runs, side="left")
            count = np.searchsorted(texts, runs, side="right") - low
            item = items[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
            text, start = np.repeat(text, count), np.repeat(at - offsets[text], count)
            yield from zip(text.tolist(), item.tolist(), start.tolist(), (start + size).tolist(), [0] * len(item), strict=True)

    def candidates(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, diagonal) of every band whose shared q-grams reach the item's bound."""
        found = grams(data)
        at = np.flatnonzero(self.seen[found >> U64(64 - _TABLE_BITS)])
        low = np.searchsorted(self.keys, found[at], side="left")
        count = np.searchsorted(self.keys, found[at], side="right") - low
        at, low, count = at[count > 0], low[count > 0], count[count > 0]
        index = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        at = np.repeat(at, count)
        text = np.searchsorted(offsets, at, side="right") - 1
        inside = at + Q <= offsets[text + 1]
        at, text, index = at[inside], text[inside], index[inside]
        item = self.item[index]
        place = self.place[index]
        diagonal = at - offsets[text] - place
        width = self.edits[item] + 1
        for shift in (0, 1):  # bands of twice the width, each starting in the middle of another
            band = (diagonal + shift * width) // (2 * width)
            order = np.lexsort((place, band, item, text))
            t, i, b, p = text[order], item[order], band[order], place[order]
            head = np.flatnonzero(np.concatenate(([True], (t[1:] != t[:-1]) | (i[1:] != i[:-1]) | (b[1:] != b[:-1]))) if len(t) else np.empty(0, bool))
            size = np.diff(np.append(head, len(t)))
            fresh = np.append(True, p[1:] != p[:-1])[: len(t)]
            fresh[head] = True  # each place of the item counts once in a band, however often the text repeats it
            shared = np.add.reduceat(fresh, head, dtype=np.int64) if len(head) else size
            for k in np.flatnonzero(shared >= self.needed[i[head]]):
                middle = diagonal[order[head[k] + size[k] // 2]]
                yield int(t[head[k]]), int(i[head[k]]), int(middle)

    def passages(self, column: pa.Array) -> list[tuple[int, int, int, int, int]]:
        """(text, item, start, end, edits) of every passage of the column that holds an item."""
        data, offsets = text_bytes(column)
        data = _FOLD[data]
        found = set(self.short_passages(data, offsets))
        for text, item, diagonal in self.candidates(data, offsets):
            hit = banded_alignment(self.texts[item], data[offsets[text] : offsets[text + 1]], diagonal, int(self.edits[item]))
            if hit:
                found.add((text, item, *hit))
        return sorted(found)


def banded_alignment(item: np.ndarray, text: np.ndarray, diagonal: int, most: int) -> tuple[int, int, int] | None:
    """Align all of ``item`` with a part of ``text`` at most ``2 * most`` diagonals from ``diagonal``.

    Returns the part's start, its end and the number of edits, or None beyond ``most`` edits.
    """
    if 0 <= diagonal and diagonal + len(item) <= len(text) and np.array_equal(item, text[diagonal : diagonal + len(item)]):
        return diagonal, diagonal + len(item), 0
    reach = 2 * most + 1
    shift = np.arange(-reach, reach + 1) + diagonal
    far = len(item) + len(text)
    cost = np.where((shift >= 0) & (shift <= len(text)), 0, far)
    start = shift.copy()
    steps = np.arange(len(shift))
    for row in range(len(item)):
        place = row + shift  # of the text's character beside the item's
        valid = (place >= 0) & (place < len(text))
        differs = text[np.clip(place, 0, len(text) - 1)] != item[row]
        over = np.where(valid, cost + differs, far)
        down_cost = np.append(cost[1:], far) + 1
        take = down_cost < over
        best, origin = np.where(take, down_cost, over), np.where(take, np.append(start[1:], 0), start)
        flat = best - steps  # then characters only the text has: running minimum along the row
        lead = np.maximum.accumulate(np.where(flat == np.minimum.accumulate(flat), steps, 0))
        cost, start = np.minimum(flat[lead] + steps, far), origin[lead]
        cost = np.where((place + 1 >= 0) & (place + 1 <= len(text)), cost, far)
        if cost.min() > most:
            return None
    k = int(np.argmin(cost))
    return int(start[k]), int(len(item) + shift[k]), int(cost[k])


def overlaps(docs: DataFrame, benchmark: DataFrame, edit_percent: int = EDIT_PERCENT) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that hold an item of ``benchmark`` (item_id, text).

    An item is found wherever a passage equals it up to edits of ``edit_percent`` of its bytes,
    ignoring the case of A-Z and spaces around the item. One of under ``Q`` bytes has to stand
    between word boundaries. Returns doc_id, item_id, the passage's bytes ``start`` to ``end`` in
    the UTF-8 text, and ``edits``, a row for each passage. Null texts and items, rows without
    doc_id and blank items give no rows; repeated rows each do; several items in
    one passage are all reported. Items go to the tasks in blocks of about ``ITEM_BLOCK``.
    """

    def report(items: Items, part: pa.RecordBatch) -> pa.RecordBatch:
        part = part.filter(part.column(0).is_valid())
        rows = np.array(items.passages(part.column(1)), dtype=np.int64).reshape(-1, 5)
        return pa.RecordBatch.from_arrays(
            [pa.array(part.column(0).to_numpy(zero_copy_only=False)[rows[:, 0]]), pa.array(items.ids[rows[:, 1]])]
            + [pa.array(rows[:, k].astype(np.int32)) for k in (2, 3, 4)],
            names=["doc_id", "item_id", "start", "end", "edits"],
        )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = [docs.mapInArrow(_each(block, edit_percent, report), _HIT) for block in _blocks(benchmark)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], _HIT)


def without_overlaps(docs: DataFrame, benchmark: DataFrame, edit_percent: int = EDIT_PERCENT) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns are kept as they are."""

    def clean(items: Items, part: pa.RecordBatch) -> pa.RecordBatch:
        keep = np.ones(part.num_rows, dtype=bool)
        keep[[p[0] for p in items.passages(part.column(part.schema.get_field_index("text")))]] = False
        return part.filter(pa.array(keep))

    for block in _blocks(benchmark):
        docs = docs.mapInArrow(_each(block, edit_percent, clean), docs.schema)
    return docs


def _blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """Benchmark items as broadcast blocks of (ids, texts)."""
    items = benchmark.select(F.col("item_id").cast("long"), F.trim("text", F.lit(_SPACE)).alias("text")).where(F.octet_length("text") > 0)
    blocks = max(1, -(-items.count() // ITEM_BLOCK))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        if rows.num_rows:
            yield benchmark.sparkSession.sparkContext.broadcast((rows.column(0).to_numpy(), rows.column(1).to_pylist()))


def _each(block: Broadcast, edit_percent: int, work: Callable[[Items, pa.RecordBatch], pa.RecordBatch]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(*block.value, edit_percent)
        for batch in batches:
            for part in chunks(batch):
                yield work(items, part)

    return run


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of a document that holds a benchmark item, with its place and its edits."""
    docs, benchmark = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark"))
    return overlaps(docs, benchmark)
