"""Removal of long passages that an earlier document already has, found by difference-cover anchors.

Positions whose remainder modulo ``PERIOD`` lies in ``COVER`` carry an anchor, the hash of the
``window - PERIOD + 1`` words that begin there. Every remainder is a difference of two members of
the cover, so wherever two documents share a whole window, one shift within the window falls on an
anchor in both. Only about a fifth of all positions are hashed and compared; the windows around
shared anchors are then hashed whole, so that a passage goes only where all of its words match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from streamtally.llm.words import U64, chunks, mix, owners, text_bytes, window_hashes, word_bounds, word_hashes
from streamtally.plans.tables import table_path

PERIOD = 31
#: Each remainder modulo 31 but 0 is the difference of exactly one pair of these.
COVER = (1, 5, 11, 24, 25, 27)
COUNTS = ("words_before", "words_removed")
_KEYS = "key long, doc_id long, start int, more array<int>, known boolean"


def without_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` without the words that lie in a passage which an earlier document has.

    A window is ``window`` (31 at least) consecutive words of one document. Each word covered by a
    window whose word sequence also occurs in a document with a smaller doc_id goes, judged on the
    texts as they come in. Returns the columns of ``docs`` with the shortened text, and
    ``words_before`` and ``words_removed``, in place of columns of these names. Kept text is left as it was, white space included. A
    null text stays null with no words; a row without doc_id stays whole; rows repeated under one
    doc_id are no repeats of each other. The largest passage shared by many documents costs one
    row a chunk of text in the task where it meets.
    """
    if window < PERIOD:
        raise ValueError(f"a window takes {PERIOD} words or more")
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rest = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.lit(None).cast("boolean")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), rest.alias("rest"))

    key = Window.partitionBy("key")
    anchors = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_anchors(window), _KEYS)
    shared = F.col("known") | (F.min("doc_id").over(key) < F.max("doc_id").over(key))
    marks = _starts(anchors.select("doc_id", "start", "more", shared.alias("hit")))

    candidates = rows.join(marks, "doc_id", "left").mapInArrow(_windows(window), _KEYS)
    repeated = F.col("known") | (F.min("doc_id").over(key) < F.col("doc_id"))
    repeats = _starts(candidates.select("doc_id", "start", "more", repeated.alias("hit")))

    joined = rows.join(repeats, "doc_id", "left")
    schema = T.StructType(
        [f for f in joined.schema.fields if f.name != "starts"]
        + [T.StructField("words_before", T.LongType()), T.StructField("words_removed", T.LongType())]
    )
    cut = joined.mapInArrow(_cut(window), schema)
    kept = [F.col(c) if c in ("doc_id", "text") else F.col("rest").getField(c).alias(c) for c in docs.columns if c not in COUNTS]
    return cut.select(*kept, *COUNTS)


def _starts(found: DataFrame) -> DataFrame:
    """The starts found in each document, at most one for each of its words."""
    starts = F.concat(F.array("start"), F.coalesce("more", F.array().cast("array<int>")))
    return found.where("hit").groupBy("doc_id").agg(F.flatten(F.collect_list(starts)).alias("starts"))


def _keyed(hashes: np.ndarray, ids: np.ndarray, start: np.ndarray, both: bool) -> pa.RecordBatch:
    """Rows of one chunk under their hash, combined before the shuffle.

    A passage repeated inside one document makes one row with all its starts. Of the documents that
    share a hash only the smallest keeps it; what is known of the others already comes out under a
    key of its own. With ``both`` the smallest is known as well.
    """
    order = np.lexsort((ids, hashes))
    hashes, ids, start = hashes[order], ids[order], start[order]
    row = np.ones(len(hashes), dtype=bool)
    row[1:] = (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1])
    first = np.flatnonzero(row)
    others = np.diff(np.append(first, len(start))) - 1
    ends = np.concatenate(([0], np.cumsum(others))).astype(np.int32)
    more = pa.ListArray.from_arrays(pa.array(ends), pa.array(start[~row].astype(np.int32)), mask=pa.array(others == 0))
    own = mix(ids[first].astype(U64) + mix(start[first].astype(U64)))
    hashes, ids = hashes[first], ids[first]
    head = np.ones(len(hashes), dtype=bool)
    head[1:] = hashes[1:] != hashes[:-1]
    known = ~head
    if both:
        known[:-1] |= ~head[1:]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.where(head, hashes, own).view(np.int64)), pa.array(ids), pa.array(start[first].astype(np.int32)), more, pa.array(known)],
        names=["key", "doc_id", "start", "more", "known"],
    )


def _anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cover = np.zeros(PERIOD, dtype=bool)
        cover[list(COVER)] = True
        for batch in batches:
            for part in chunks(batch.filter(batch.column(0).is_valid())):
                hashes, offsets = word_hashes(part.column(1))
                lengths = np.diff(offsets)
                start = np.arange(len(hashes)) - np.repeat(offsets[:-1], lengths)
                at = np.flatnonzero(cover[start % PERIOD] & (start + window - PERIOD + 1 <= np.repeat(lengths, lengths)))
                ids = part.column(0).to_numpy(zero_copy_only=False)[owners(offsets)[at]]
                yield _keyed(window_hashes(hashes, at, window - PERIOD + 1), ids, start[at], both=True)

    return run


def _covered(starts: pa.Array, offsets: np.ndarray, before: int, after: int) -> np.ndarray:
    """Marks the words from ``before`` words ahead of each start to ``after`` words behind it."""
    lengths = np.diff(offsets)
    row = np.repeat(np.arange(len(starts)), starts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    at = starts.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    low = offsets[row] + np.clip(at - before, 0, lengths[row])
    high = offsets[row] + np.clip(at + after, 0, lengths[row])
    size = int(offsets[-1]) + 1
    return (np.cumsum(np.bincount(low, minlength=size) - np.bincount(high, minlength=size)) > 0)[:-1]


def _windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.filter(batch.column("starts").is_valid())):
                hashes, offsets = word_hashes(part.column("text"))
                near = _covered(part.column("starts"), offsets, PERIOD - 1, 1)
                lengths = np.diff(offsets)
                start = np.arange(len(hashes)) - np.repeat(offsets[:-1], lengths)
                at = np.flatnonzero(near & (start + window <= np.repeat(lengths, lengths)))
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)[owners(offsets)[at]]
                yield _keyed(window_hashes(hashes, at, window), ids, start[at], both=False)

    return run


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                text = part.column("text")
                begin, _, offsets = word_bounds(text)
                gone = _covered(part.column("starts"), offsets, 0, window)
                removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[offsets])
                if removed.any():
                    text = _shortened(text, begin, offsets, gone, removed)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), text, part.column("rest"), pa.array(np.diff(offsets)), pa.array(removed)],
                    names=["doc_id", "text", "rest", "words_before", "words_removed"],
                )

    return run


def _shortened(text: pa.Array, begin: np.ndarray, offsets: np.ndarray, gone: np.ndarray, removed: np.ndarray) -> pa.Array:
    """The texts without the words that are gone and the white space that follows each of them."""
    data, bounds = text_bytes(text)
    out = text.to_pylist()
    for i in np.flatnonzero(removed):
        low, high = offsets[i], offsets[i + 1]
        edges = np.flatnonzero(np.diff(gone[low:high], prepend=False, append=False)).reshape(-1, 2)
        places = np.append(begin[low:high], bounds[i + 1])
        kept, at = [], bounds[i]
        for a, b in edges:
            kept.append(data[at : places[a]].tobytes())
            at = places[b]
        kept.append(data[at : bounds[i + 1]].tobytes())
        out[i] = b"".join(kept).decode()
    return pa.array(out, text.type)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one has, as digests."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return without_repeated_passages(docs).select(
        "doc_id",
        F.col("words_before").alias("n_words"),
        F.col("words_removed").alias("n_removed"),
        F.sha2(words.cast("binary"), 256).alias("kept_sha256"),
    )
