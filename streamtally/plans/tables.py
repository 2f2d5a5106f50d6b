"""The landed tables of a data folder, read under their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from streamtally.sources.envelopes import read_envelopes

OFFSET_COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)
MINUTE_COUNTS_SCHEMA = T.StructType(
    [T.StructField("log_time", T.TimestampNTZType()), T.StructField("log_count", T.LongType())]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def payment_messages(spark: SparkSession, data_dir: str, topics=None) -> DataFrame:
    """Envelopes of the payment topics."""
    return read_envelopes(spark, table_path(data_dir, "payment_messages"), topics)


def log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes of the log topic."""
    return read_envelopes(spark, table_path(data_dir, "log_messages"))


def offset_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of stored consumer positions, one row per partition per committed batch."""
    return spark.read.schema(OFFSET_COMMITS_SCHEMA).parquet(table_path(data_dir, "offset_commits"))


def error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored per-minute line counts, keyed by minute."""
    return spark.read.schema(MINUTE_COUNTS_SCHEMA).parquet(table_path(data_dir, "error_log"))
