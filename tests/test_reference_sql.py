"""Queries that have reference SQL, compared with DuckDB over the same Parquet tables."""

from collections import Counter

import duckdb
import pytest

from streamtally.plans import offsets, payments, streams

CASES = [
    ("stored_positions", offsets.stored_positions, offsets.STORED_POSITIONS_SQL),
    ("offset_ranges", offsets.offset_ranges, offsets.OFFSET_RANGES_SQL),
    ("consumer_lag", offsets.consumer_lag, offsets.CONSUMER_LAG_SQL),
    ("log_start_offsets", offsets.log_start_offsets, offsets.LOG_START_OFFSETS_SQL),
    ("resume_log_topic_strict", offsets.resume_log_topic_strict, offsets.RESUME_LOG_TOPIC_STRICT_SQL),
    ("resume_log_topic_all_partitions", offsets.resume_log_topic_all_partitions, offsets.RESUME_LOG_TOPIC_ALL_PARTITIONS_SQL),
    ("skipped_offsets", offsets.skipped_offsets, offsets.SKIPPED_OFFSETS_SQL),
    ("duplicate_deliveries", payments.duplicate_deliveries, payments.DUPLICATE_DELIVERIES_SQL),
    ("repeated_payment_payloads", payments.repeated_payment_payloads, payments.REPEATED_PAYMENT_PAYLOADS_SQL),
    ("replay_payment_topics", streams.replay_payment_topics, payments.REPLAY_PAYMENT_TOPICS_SQL),
    ("tail_payment_topic", streams.tail_payment_topic, payments.TAIL_PAYMENT_TOPIC_SQL),
]


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        import datetime as dt

        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("payment_messages", "log_messages", "offset_commits", "error_log"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, name, query, sql):
    df = query(spark, data_dir)
    cols, want = duck(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    assert got == Counter(tuple(_norm(v) for v in r) for r in want)
