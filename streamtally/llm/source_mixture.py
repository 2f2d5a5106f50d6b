"""Mixes documents of several sources to target shares of the words that a model is trained on.

A source whose target exceeds its size is repeated as a whole as often as it fits; the rest of the
target is drawn without replacement (Efraimidis and Spirakis): every document gets an exponential
key divided by its weight, and documents are taken by rising key until the words are reached.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.llm.words import chunks, text_bytes, word_bounds
from streamtally.plans.tables import table_path
from streamtally.workarea import stored

#: Ranges of keys whose words are summed before the range that holds the target's end is sorted.
KEY_RANGES = 4096
#: Weights of the sources in order of their names, repeated.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
#: Chance of good, unlabelled and poor documents to be drawn, relative to each other.
GOOD, UNKNOWN, POOR = 2.0, 1.0, 0.5


def with_word_counts(docs: DataFrame, text: str = "text", size: str = "size") -> DataFrame:
    """``docs`` with the number of words of each text in place of the text; 0 for null."""
    kept = [f for f in docs.schema.fields if f.name not in (text, size)]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                _, _, offsets = word_bounds(part.column(part.schema.get_field_index(text)))
                own = [part.column(part.schema.get_field_index(n)) for n in names]
                yield pa.RecordBatch.from_arrays([*own, pa.array(np.diff(offsets), pa.int64())], names=[*names, size])

    return docs.mapInArrow(run, T.StructType([*kept, T.StructField(size, T.LongType())]))


def source_targets(sources: DataFrame, most_copies: int = 3, share: float = 1.0) -> DataFrame:
    """Add ``target``: how many words the mix takes of each source.

    ``sources`` has (source, source_size, source_weight), weights above 0. Targets share ``share`` of all
    words by weight. None exceeds ``most_copies`` times its source's size; what is above goes to the other
    sources by weight, until none is above. In order of size over weight the capped sources come first,
    so the level that all others share is the highest one that leaving out the sources before gives.
    """
    everything = Window.partitionBy(F.lit(0))
    by_need = everything.orderBy(F.col("source_size") / F.col("source_weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("source_size").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights = F.sum("source_weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - most_copies * capped) / weights
    return (
        sources.withColumn("__level", level)
        .withColumn("__level", F.max("__level").over(everything))
        .withColumn("target", F.least(F.col("source_size") * float(most_copies), F.col("source_weight") * F.col("__level")))
        .drop("__level")
    )


def mixture(docs: DataFrame, source_weights: DataFrame, most_copies: int = 3, share: float = 1.0, seed: int = 0) -> DataFrame:
    """How many words a mix takes of each document.

    ``docs`` has (doc_id, source, size, weight), ``source_weights`` (source, source_weight), a row for every
    source. Returns (doc_id, size, source_size, target, copies, part_words, taken): complete copies, then
    the words at the start of one more copy, and both together. Only the last document drawn of a source
    is taken in part, so each source gives its target, rounded to a word. Keys depend on ``seed`` and
    doc_id only, so a rerun takes the same; ties go by doc_id, then size. A document whose weight is null
    or not above 0 is drawn after all others. Null is a source of its own. Nothing is drawn of a source
    without words.

    A source of any size is spread over all tasks: only the key range in which its target ends is sorted.
    """
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    key = F.coalesce(-F.log(unit) / F.when(F.col("weight") > 0, F.col("weight")), F.lit(float("inf")))
    place = F.least(F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES), F.lit(KEY_RANGES - 1)).cast("int")
    keyed = stored(docs.select("doc_id", "source", "size", key.alias("key")).withColumn("range", place), "keyed-documents")

    ranges = stored(keyed.groupBy("source", "range").agg(F.sum("size").alias("words")), "key-ranges")
    sources = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(_joined(sources, source_weights.select("source", "source_weight")), most_copies, share)
    copies = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    rest = F.round(F.col("target") - F.col("copies") * F.col("source_size")).cast("long")
    targets = targets.withColumn("copies", copies).withColumn("rest", rest)

    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("words").over(earlier), F.lit(0))
    last = F.max(F.when(F.col("before") < F.col("rest"), F.struct("range", "before")))
    plan = (
        _joined(ranges.withColumn("before", before), targets)
        .groupBy("source", "source_size", "target", "copies", "rest")
        .agg(last.alias("last"))
        .select("source", "source_size", "target", "copies", "rest", F.col("last.range").alias("last_range"), F.col("last.before").alias("before"))
    )
    # One row a source. Written first, so that Spark knows its size before it chooses how to join.
    planned = _joined(keyed, stored(plan, "source-plan"))
    in_last = F.coalesce(F.col("range") == F.col("last_range"), F.lit(False))
    so_far = Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(so_far), F.lit(0))
    drawn = planned.where(in_last).withColumn("part_words", F.greatest(F.lit(0), F.least("size", left)))
    whole = F.when(F.col("range") < F.col("last_range"), F.col("size")).otherwise(F.lit(0))
    return (
        planned.where(~in_last)
        .withColumn("part_words", whole)
        .unionByName(drawn)
        .select(
            "doc_id", "size", "source_size", "target", "copies", "part_words",
            (F.col("copies") * F.col("size") + F.col("part_words")).alias("taken"),
        )
    )


def _joined(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source, null being a source as well."""
    named = sources.withColumnRenamed("source", "__source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")


def mixed_texts(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The texts of a :func:`mixture`: one row (doc_id, copy, text) for each copy, the last cut to its first words."""
    amounts = mix.where("taken > 0").select("doc_id", "copies", "part_words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                texts = part.column(2)
                data, bytes_at = text_bytes(texts)
                _, ends, words_at = word_bounds(texts)
                last = words_at[:-1] + part.column(3).to_numpy() - 1
                cut = [data[a : ends[w]].tobytes() for a, w in zip(bytes_at[:-1], last, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(cut, pa.binary())], names=["doc_id", "copy", "text"])

    rows = docs.select("doc_id", "text").join(amounts, "doc_id")
    whole = rows.where("copies > 0").select("doc_id", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"), "text")
    started = rows.where("part_words > 0").select("doc_id", (F.col("copies") + 1).cast("int").alias("copy"), "text", "part_words")
    kind = docs.schema["doc_id"].dataType.simpleString()
    cut = started.mapInArrow(run, f"doc_id {kind}, copy int, text binary")
    return whole.unionByName(cut.withColumn("text", F.col("text").cast("string")))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents takes of each, labelled quality making a draw likelier."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "source", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    weight = F.when(F.col("quality") == 1, GOOD).when(F.col("quality") == 0, POOR).otherwise(UNKNOWN)
    sized = with_word_counts(docs).join(labels, "doc_id", "left").withColumn("weight", weight)
    number = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last()))
    weights = docs.select("source").distinct().withColumn(
        "source_weight", F.lit(list(SOURCE_WEIGHTS))[(number - 1) % len(SOURCE_WEIGHTS)]
    )
    return mixture(sized, weights).select("doc_id", "size", "source_size", "target", "taken")
