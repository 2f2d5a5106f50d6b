"""Position queries over a data folder: stored positions, ranges, lag and resuming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import offsets
from streamtally.plans import tables
from streamtally.sources import positions
from streamtally.sources.envelopes import LOG_TOPIC


def stored_positions(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    return positions.stored_positions(tables.offset_commits(spark, data_dir), topic)


def offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-open offset range per partition over both message tables."""
    both = tables.log_messages(spark, data_dir).unionByName(tables.payment_messages(spark, data_dir))
    return offsets.offset_ranges(both)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return offsets.consumer_lag(
        tables.log_messages(spark, data_dir),
        positions.stored_positions(tables.offset_commits(spark, data_dir), LOG_TOPIC),
    )


def resume_log_topic_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows from stored positions on partitions that have one; bad positions raise."""
    return positions.resume_from(
        tables.log_messages(spark, data_dir),
        positions.stored_positions(tables.offset_commits(spark, data_dir), LOG_TOPIC),
        strict=True,
    )


def resume_log_topic_all_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows from stored positions; partitions without one from their first offset."""
    return positions.resume_from(
        tables.log_messages(spark, data_dir),
        positions.stored_positions(tables.offset_commits(spark, data_dir), LOG_TOPIC),
        strict=False,
    )


def log_start_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the log-count job starts in each partition, and whether that position can be read."""
    return positions.resume_positions(
        positions.offset_bounds(tables.log_messages(spark, data_dir).where(F.col("topic") == LOG_TOPIC)),
        positions.stored_positions(tables.offset_commits(spark, data_dir), LOG_TOPIC),
    )


def skipped_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset numbers missing inside the partitions of all topics, payments and logs."""
    landed = tables.log_messages(spark, data_dir).unionByName(tables.payment_messages(spark, data_dir))
    return offsets.skipped_offsets(landed)


# Reference SQL (DuckDB dialect) over the tables registered as views under their names.
STORED_POSITIONS_SQL = """
SELECT topic, "partition", max("offset") AS "offset"
FROM (
  SELECT topic, "partition", "offset", committed_at,
         max(committed_at) OVER (PARTITION BY topic, "partition") AS latest
  FROM offset_commits
)
WHERE committed_at = latest
GROUP BY topic, "partition"
"""

OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset
FROM (SELECT topic, "partition", "offset" FROM log_messages
      UNION ALL SELECT topic, "partition", "offset" FROM payment_messages)
GROUP BY topic, "partition"
"""

_LOG_POSITIONS = STORED_POSITIONS_SQL.replace(
    "FROM offset_commits", "FROM offset_commits WHERE topic = 'service-logs'"
)

CONSUMER_LAG_SQL = f"""
WITH pos AS ({_LOG_POSITIONS}),
ids AS (SELECT DISTINCT topic, "partition", "offset" FROM log_messages)
SELECT ids.topic, ids."partition",
       max(ids."offset") + 1 AS end_offset,
       max(pos."offset") AS stored_offset,
       count(*) FILTER (WHERE pos."offset" IS NULL OR ids."offset" >= pos."offset") AS messages_behind
FROM ids LEFT JOIN pos ON ids.topic = pos.topic AND ids."partition" = pos."partition"
GROUP BY ids.topic, ids."partition"
"""

RESUME_LOG_TOPIC_STRICT_SQL = f"""
WITH pos AS ({_LOG_POSITIONS})
SELECT m.* FROM log_messages m
JOIN pos ON m.topic = pos.topic AND m."partition" = pos."partition"
WHERE m."offset" >= pos."offset"
"""

RESUME_LOG_TOPIC_ALL_PARTITIONS_SQL = f"""
WITH pos AS ({_LOG_POSITIONS})
SELECT m.* FROM log_messages m
LEFT JOIN pos ON m.topic = pos.topic AND m."partition" = pos."partition"
WHERE pos."offset" IS NULL OR m."offset" >= pos."offset"
"""

LOG_START_OFFSETS_SQL = f"""
WITH pos AS ({_LOG_POSITIONS}),
held AS (SELECT "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset
         FROM log_messages WHERE topic = 'service-logs' GROUP BY "partition")
SELECT coalesce(held."partition", pos."partition") AS "partition", first_offset, end_offset,
       coalesce(pos."offset", first_offset) AS start_offset,
       first_offset IS NULL OR pos."offset" IS NULL
         OR (pos."offset" >= first_offset AND pos."offset" <= end_offset) AS available
FROM held FULL JOIN pos ON held."partition" = pos."partition"
"""

SKIPPED_OFFSETS_SQL = """
WITH ids AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_messages
             UNION SELECT topic, "partition", "offset", "timestamp" FROM payment_messages),
pairs AS (SELECT *, lead("offset") OVER w AS next_offset, lead("timestamp") OVER w AS time_after
          FROM ids WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset"))
SELECT topic, "partition", "offset" + 1 AS from_offset, next_offset AS until_offset,
       next_offset - "offset" - 1 AS missing_count, "timestamp" AS time_before, time_after
FROM pairs WHERE next_offset > "offset" + 1
"""
