"""Log queries over a data folder: parsing, per-minute counts and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators import health, logs
from streamtally.plans import tables


def log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.log_table(tables.log_messages(spark, data_dir))


def rejected_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.rejected_log_lines(tables.log_messages(spark, data_dir))


def error_lines(spark: SparkSession, data_dir: str, level: str = logs.ERROR) -> DataFrame:
    return logs.error_lines(tables.log_messages(spark, data_dir), level)


def lines_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.counts_per_minute(tables.log_messages(spark, data_dir))


def errors_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.counts_per_minute(tables.log_messages(spark, data_dir), logs.ERROR)


def counts_per_minute_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.counts_per_minute_by_level(tables.log_messages(spark, data_dir))


def error_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.error_rate_per_minute(tables.log_messages(spark, data_dir))


def late_log_lines(spark: SparkSession, data_dir: str, bound_seconds: int = 600) -> DataFrame:
    return logs.late_log_lines(tables.log_messages(spark, data_dir), bound_seconds)


def trailing_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute line counts over what arrived in each trailing 60 s, every 5 s."""
    return logs.trailing_counts(tables.log_messages(spark, data_dir))


def trailing_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.trailing_counts(tables.log_messages(spark, data_dir), level=logs.ERROR)


def payment_health_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected payment messages beside log lines and errors of the same minute."""
    return health.payment_health(tables.payment_messages(spark, data_dir), tables.log_messages(spark, data_dir))
