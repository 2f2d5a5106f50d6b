"""Cleans a corpus of documents for language-model training, step by step.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps; the last one returns
their token ids. Every stage's result is written to shared storage and read back by the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.benchmark_overlap import without_overlaps
from streamtally.llm.jaccard_join import one_of_each_group
from streamtally.llm.repeated_passages import without_repeated_passages
from streamtally.llm.token_ids import with_token_ids
from streamtally.llm.toxicity import without_toxic
from streamtally.plans.tables import table_path
from streamtally.workarea import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity chain does not reject."""
    return without_toxic(docs, spark.read.parquet(table_path(data_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return one_of_each_group(docs, words=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier one has; emptied ones go."""
    others = {c: F.col("rest").getField(c) for c in docs.columns if c not in ("doc_id", "text")}
    cut = without_repeated_passages(docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in others]).alias("rest")))
    left = cut.where((F.col("words_removed") == 0) | (F.col("words_removed") < F.col("words_before")))
    chars = F.when(F.col("words_removed") > 0, F.length("text")).otherwise(others["n_chars"])
    others["n_chars"] = chars.cast(docs.schema["n_chars"].dataType)
    return left.select(*[others[c].alias(c) if c in others else c for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_overlaps(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def to_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    whole = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return with_token_ids(docs, rank_file).select("doc_id", "lang", "source", "token_ids", whole.alias("decodes_to_text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("token_ids", to_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
