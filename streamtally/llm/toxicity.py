"""Toxicity of documents by a chain of linear models.

Each category has a logistic model over the telling terms in a text (words, and the first letters
of words, so that new inflections count). The models stand in a chain: a later one also sees the
probabilities of all earlier categories. Those are unknown when it is applied, so it is trained on
out-of-fold predictions: each training row's come from models that did not see the row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.llm.samples import bounded_sample
from streamtally.llm.words import NOT_LETTER, byte_hashes, chunks, owners, word_bounds
from streamtally.plans.tables import table_path
from streamtally.workarea import stored

FIT_ROWS = 12_000
TERMS = 500
FOLDS = 3
PREFIXES = (4, 5)


@dataclass
class Chain:
    """Fitted chain: hashes of the terms, and for each category a weight per term and earlier category."""

    categories: list[str]
    terms: np.ndarray
    weights: list[np.ndarray]
    intercepts: list[float]

    def probabilities(self, found: np.ndarray) -> np.ndarray:
        """Probability of each category for rows of 0/1 term indicators."""
        seen = found
        for weight, intercept in zip(self.weights, self.intercepts, strict=True):
            chance = 1 / (1 + np.exp(-np.clip(seen @ weight + intercept, -500, 500)))
            seen = np.column_stack((seen, chance))
        return seen[:, found.shape[1] :]


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in a string column, lower-cased, and the text each belongs to."""
    starts, ends, offsets = word_bounds(column, NOT_LETTER)
    row = owners(offsets)
    found, whose = [byte_hashes(column, starts, ends, lower=True)], [row]
    for length in PREFIXES:
        long = ends - starts > length
        found.append(~byte_hashes(column, starts[long], starts[long] + length, lower=True))
        whose.append(row[long])
    return np.concatenate(found), np.concatenate(whose)


def indicators(column: pa.Array, terms: np.ndarray) -> np.ndarray:
    """A row for each text and a column for each of the sorted ``terms``, 1 where the text has it."""
    found, row = term_hashes(column)
    place = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
    hit = terms[place] == found
    out = np.zeros((len(column), len(terms)), dtype=np.float32)
    out[row[hit], place[hit]] = 1
    return out


def fit_chain(labelled: DataFrame, categories: list[str]) -> Chain:
    """Fit a chain on ``labelled``: text and a 0/1 column for each category, in the chain's order.

    Callers bound the number of rows: their term indicators, a few hundred bytes a row, are
    brought together for the fit. Rows with a null category or text are left out.
    """
    rows = labelled.select(F.col("text"), *[F.col(c).cast("double").alias(c) for c in categories]).dropna()
    rows = stored(rows.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int")), "labelled")
    terms = _telling_terms(rows, categories)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                seen = np.packbits(indicators(part.column(0), terms).astype(bool), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], pa.array([row.tobytes() for row in seen], pa.binary())], names=[*part.schema.names[1:], "seen"]
                )

    fields = [f for f in rows.schema.fields if f.name != "text"]
    table = rows.mapInArrow(features, T.StructType([*fields, T.StructField("seen", T.BinaryType())])).toArrow()
    chain = Chain(categories, terms, [], [])
    if not table.num_rows:
        chain.weights = [np.zeros(len(terms) + k) for k in range(len(categories))]
        chain.intercepts = [-10.0] * len(categories)
        return chain
    bits = np.frombuffer(b"".join(table["seen"].to_pylist()), np.uint8).reshape(table.num_rows, -1)
    seen = np.unpackbits(bits, axis=1, count=len(terms)).astype(np.float64)
    fold = table["fold"].to_numpy()
    for category in categories:
        label = table[category].to_numpy()
        weight, intercept = logistic(seen, label)
        chain.weights.append(weight)
        chain.intercepts.append(intercept)
        unseen = np.zeros(len(label))
        for f in range(FOLDS):
            weight, intercept = logistic(seen[fold != f], label[fold != f])
            unseen[fold == f] = 1 / (1 + np.exp(-(seen[fold == f] @ weight + intercept)))
        seen = np.column_stack((seen, unseen))
    return chain


def logistic(rows: np.ndarray, label: np.ndarray, penalty: float = 0.5, steps: int = 12) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression with an L2 penalty, by Newton's method."""
    inputs = np.column_stack((rows, np.ones(len(rows))))
    ridge = np.diag(np.append(np.full(rows.shape[1], penalty), 1e-3))
    weight = np.zeros(inputs.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weight, -30, 30)))
        slope = inputs.T @ (label - chance) - ridge @ weight
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + ridge
        step = np.linalg.solve(curve, slope)
        weight += step
        if np.abs(step).max() < 1e-4:
            break
    return weight[:-1], float(weight[-1])


def _telling_terms(rows: DataFrame, categories: list[str]) -> np.ndarray:
    """Hashes of the ``TERMS`` terms whose texts differ most in any category from the others."""

    def per_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                found, row = term_hashes(part.column(0))
                found = found[np.argsort(row, kind="stable")]
                own = [np.unique(f) for f in np.split(found, np.cumsum(np.bincount(row, minlength=part.num_rows))[:-1])]
                row = pa.array(np.repeat(np.arange(len(own)), [len(f) for f in own]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(own).view(np.int64)), pa.array(np.ones(len(row), np.int64)), *[c.take(row) for c in part.columns[1:]]],
                    names=["term", "texts", *categories],
                )

    schema = "term long, texts long, " + ", ".join(f"`{c}` double" for c in categories)
    counts = rows.select("text", *categories).mapInArrow(per_text, schema).groupBy("term")
    counts = counts.agg(F.sum("texts").alias("texts"), *[F.sum(c).alias(c) for c in categories]).where("texts >= 5")
    total = rows.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    scores = []
    for c in categories:
        expected = F.col("texts") * ((total[c] or 0) / max(total["n"], 1))
        scores.append((F.col(c) - expected) * F.abs(F.col(c) - expected) / (expected + 0.5))
    best = counts.select("term", F.greatest(*scores, F.lit(0.0)).alias("score")).orderBy(F.desc("score"), "term").limit(TERMS)
    terms = np.array([r.term for r in best.collect()], dtype=np.int64).view(np.uint64)
    return np.sort(terms) if len(terms) else np.zeros(1, np.uint64)


def with_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """Per document: doc_id, the probability of each category, and ``toxic``, whether the last one is likely.

    Null and empty texts have no terms and so the base rate of clean text. Repeated rows each get
    a row; other columns of ``docs`` are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            for part in chunks(batch):
                chance = model.probabilities(indicators(part.column(1), model.terms))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *[pa.array(c) for c in chance.T], pa.array(chance[:, -1] >= 0.5)],
                    names=["doc_id", *[f"{c}_probability" for c in model.categories], "toxic"],
                )

    schema = "doc_id long, " + ", ".join(f"`{c}_probability` double" for c in chain.categories) + ", toxic boolean"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


CATEGORIES = ["toxic_junk", "toxic_prose", "toxicity"]


def document_chain(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Chain:
    """The chain for documents, fitted on at most ``fit_rows`` of the labelled ones.

    ``labels`` has doc_id, toxic and quality (0/1). They give three categories: abuse in junk, abuse in text
    that is otherwise worth keeping, and toxicity at large. A text without a quality label counts as junk.
    """
    known = labels.where("toxic is not null").select("doc_id", "toxic", F.coalesce("quality", F.lit(0)).alias("quality"))
    rows = docs.select("doc_id", "text").join(F.broadcast(bounded_sample(known, "doc_id", fit_rows)), "doc_id")
    toxic, good = F.col("toxic"), F.col("quality") == 1
    kinds = F.when(good, 0).otherwise(toxic), F.when(good, toxic).otherwise(0), toxic
    return fit_chain(rows.select("text", *[kind.alias(c) for c, kind in zip(CATEGORIES, kinds, strict=True)]), CATEGORIES)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity categories of every document."""
    docs, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    return with_toxicity(docs, document_chain(docs, labels))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the chain finds toxic; all columns are kept as they are."""
    sent = docs.sparkSession.sparkContext.broadcast(document_chain(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            for part in chunks(batch):
                text = part.column(part.schema.get_field_index("text"))
                yield part.filter(pa.array(model.probabilities(indicators(text, model.terms))[:, -1] < 0.5))

    return docs.mapInArrow(run, docs.schema)
