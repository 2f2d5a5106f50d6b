"""Languages of documents as mixtures, by expectation-maximisation over n-gram likelihoods.

Every language has a table of byte n-gram frequencies. A document is taken as a mixture whose
words each come from one language; EM estimates the proportions. It is run for every number of
languages, the least likely one left out each time, and the set with the best likelihood after a
penalty for its size is the document's language set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.samples import bounded_sample, held_out
from streamtally.llm.words import NOT_LETTER, U64, chunks, mix, owners, text_bytes, word_bounds
from streamtally.plans.tables import table_path

FIT_ROWS = 20_000
BUCKETS = 1 << 16
#: EM passes for each language set; a document's proportions settle within a few.
PASSES = 6
#: Weight of the penalty on a further language, in units of the Bayesian information criterion's.
PENALTY = 4.0


def _letters() -> np.ndarray:
    """Byte values with A-Z as a-z and other ASCII characters as 0."""
    table = np.where(NOT_LETTER, 0, np.arange(256)).astype(np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    return table


_LETTER = _letters()


def word_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the 3-byte n-grams of every word with its edges, word offsets, and text offsets.

    A word of b bytes has b n-grams, from the one that begins with the break before it.
    """
    data, _ = text_bytes(column)
    starts, ends, offsets = word_bounds(column, NOT_LETTER)
    if not len(starts):
        return np.empty(0, np.int64), np.zeros(1, np.int64), offsets
    letter = np.concatenate(([0], _LETTER[data], [0])).astype(U64)
    lengths = ends - starts
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    at = np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])
    before, after = letter[at], letter[at + 2]
    before[bounds[:-1]] = 0  # neighbouring texts touch in the column
    after[bounds[1:] - 1] = 0
    code = before << U64(16) | letter[at + 1] << U64(8) | after
    return (mix(code) >> U64(48)).astype(np.int64), bounds, offsets


def gram_tables(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``labelled`` (text, lang), and the log frequency of each n-gram bucket in each, by row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in chunks(batch):
                grams, bounds, offsets = word_grams(part.column(0))
                lang = part.column(1).dictionary_encode()
                own = np.repeat(lang.indices.to_numpy(), np.diff(bounds[offsets]))
                for k, name in enumerate(lang.dictionary.to_pylist()):
                    totals[name] = totals.get(name, 0) + np.bincount(grams[own == k], minlength=BUCKETS)
        for name, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen.astype(np.int64)), pa.array(counts[seen].astype(np.int64))],
                names=["lang", "bucket", "n"],
            )

    # Summed before they are collected: at most BUCKETS rows a language, however many tasks there are.
    counted = labelled.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = counted.toArrow()
    names = rows.column("lang").combine_chunks()
    langs = sorted(names.unique().to_pylist())
    tables = np.full((len(langs), BUCKETS), 0.1)
    own = pc.index_in(names, pa.array(langs, pa.string())).to_numpy(zero_copy_only=False).astype(np.int64)
    tables[own, rows.column("bucket").to_numpy()] += rows.column("n").to_numpy()
    return langs, np.log(tables / tables.sum(axis=1, keepdims=True)).astype(np.float32)


def mixtures(likelihood: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Language proportions of each document, a row for each language.

    ``likelihood`` has a row for each language and a column for each word, ``offsets`` the words of
    each document, none of them empty.
    """
    words = np.diff(offsets)
    langs, docs = len(likelihood), len(words)
    chance = np.exp(likelihood - likelihood.max(axis=0)) + np.float32(1e-12)
    allowed = np.ones((langs, docs), dtype=bool)
    best, best_score = np.zeros((langs, docs)), np.full(docs, -np.inf)
    share = np.full((langs, docs), 1 / langs, dtype=np.float32)
    for size in range(langs, 0, -1):
        for _ in range(PASSES if size > 1 else 0):
            part = chance * np.repeat(share, words, axis=1)
            part /= part.sum(axis=0)
            share = np.add.reduceat(part, offsets[:-1], axis=1) / words.astype(np.float32)
        fit = np.log((chance * np.repeat(share, words, axis=1)).sum(axis=0))
        score = np.add.reduceat(fit.astype(np.float64), offsets[:-1]) - PENALTY * (size - 1) * np.log(words + 1) / 2
        better = score > best_score
        best[:, better], best_score[better] = share[:, better], score[better]
        if size > 1:
            allowed[np.where(allowed, share, np.inf).argmin(axis=0), np.arange(docs)] = False
            share = np.where(allowed, np.maximum(share, 1e-6), 0).astype(np.float32)
            share /= share.sum(axis=0)
    return best


def with_languages(docs: DataFrame, langs: list[str], tables: np.ndarray) -> DataFrame:
    """Per document: doc_id, lang_pred, score and ``languages``, its language set with proportions.

    ``lang_pred`` is the language with the largest share and ``score`` that share. A text that is
    null or has no letters gets ``und``, 0 and an empty map. Ties go to the first name; repeated
    rows each get a row; other columns of ``docs`` are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast((langs, tables))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = sent.value
        for batch in batches:
            for part in chunks(batch):
                grams, bounds, offsets = word_grams(part.column(1))
                shares = np.zeros((part.num_rows, len(names)))
                full = np.flatnonzero(np.diff(offsets))
                odd = [i for i in full if not any(c.isalpha() for c in part.column(1)[int(i)].as_py())]
                full = np.setdiff1d(full, odd)
                if len(full) and names:
                    likelihood = np.stack([np.add.reduceat(column[grams], bounds[:-1]) for column in table])
                    if len(odd):
                        likelihood = likelihood[:, ~np.isin(owners(offsets), odd)]
                    shares[full] = mixtures(likelihood, np.concatenate(([0], np.cumsum(np.diff(offsets)[full])))).T
                first = shares.argmax(axis=1) if names else np.zeros(part.num_rows, int)
                score = shares.max(axis=1, initial=0)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([names[k] if s else "und" for k, s in zip(first, score, strict=True)], pa.string()),
                        pa.array(np.minimum(score, 1)),
                        pa.array([[(n, float(s)) for n, s in zip(names, row, strict=True) if s > 0.001] for row in shares], _MAP),
                    ],
                    names=["doc_id", "lang_pred", "score", "languages"],
                )

    schema = "doc_id long, lang_pred string, score double, languages map<string,double>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


_MAP = pa.map_(pa.string(), pa.float64())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from at most ``FIT_ROWS`` labelled ones that are not held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang")
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    chosen = bounded_sample(known.select("doc_id"), "doc_id", FIT_ROWS)
    langs, tables = gram_tables(known.join(F.broadcast(chosen), "doc_id", "left_semi").select("text", "lang"))
    return with_languages(docs, langs, tables).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
