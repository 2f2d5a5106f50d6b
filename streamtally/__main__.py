"""Command-line entry point: start one of the streaming jobs.

    python -m streamtally sliding-totals  --brokers host:9092 --topics payments-card,payments-wallet --out DIR
    python -m streamtally trailing-totals --brokers host:9092 --topics payments-card,payments-wallet --out DIR
    python -m streamtally log-counts      --brokers host:9092 --topics service-logs --out DIR \\
                                          [--errors-only] [--seed-counts PATH] [--seed-positions PATH]
    python -m streamtally payment-load    --brokers ... --out DIR
    python -m streamtally payments-archive --brokers ... --out DIR [--start 2025-03-06T00:00:00Z]
    python -m streamtally log-archive     --brokers ... --out DIR

``--files PATH`` reads landed Parquet envelopes instead of Kafka. ``--once`` processes what
is available and stops (a backfill); otherwise the job runs at its cadence until stopped.
Restarting with the same ``--out`` continues from the committed results and positions.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from streamtally.plans.tables import MINUTE_COUNTS_SCHEMA, OFFSET_COMMITS_SCHEMA
from streamtally.session import configured_session
from streamtally.sources import envelopes
from streamtally.sources.envelopes import LOG_TOPIC
from streamtally.sources.positions import offset_bounds, tail_from
from streamtally.streaming import jobs

# Cadence of each job when running live, as the service's consumers were configured.
CADENCE = {
    "sliding-totals": "5 seconds",
    "trailing-totals": "4 seconds",
    "log-counts": "5 seconds",
    "payment-load": "4 seconds",
    "payments-archive": "5 seconds",
    "log-archive": "5 seconds",
}


def _parse(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="streamtally")
    p.add_argument("job", choices=sorted(CADENCE))
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--brokers", help="Kafka bootstrap servers")
    src.add_argument("--files", help="folder of landed Parquet envelopes")
    p.add_argument("--topics", default=None, help="comma-separated topic names")
    p.add_argument("--out", required=True, help="job folder: results, positions and checkpoint")
    p.add_argument("--start", default=None, help="tail from this UTC instant (ISO 8601)")
    p.add_argument("--errors-only", action="store_true", help="log-counts: count ERROR lines only")
    p.add_argument("--seed-counts", default=None, help="log-counts: existing per-minute table (Parquet)")
    p.add_argument("--seed-positions", default=None, help="log-counts: existing position history (Parquet)")
    p.add_argument("--max-offsets-per-trigger", type=int, default=None, help="most Kafka messages of one batch")
    p.add_argument("--max-files-per-trigger", type=int, default=100, help="most landed files of one batch")
    p.add_argument("--once", action="store_true", help="process what is available, then stop")
    return p.parse_args(argv)


def _messages(
    spark: SparkSession, a: argparse.Namespace, default_topics, start: dt.datetime | None, folder: jobs.JobFolder
):
    topics = a.topics.split(",") if a.topics else list(default_topics)
    if a.brokers:
        kw = {}
        if start is not None:
            kw["starting_timestamp_ms"] = int(start.timestamp() * 1000)
        return envelopes.kafka_stream(
            spark, brokers=a.brokers, topics=topics, max_offsets_per_trigger=a.max_offsets_per_trigger, **kw
        )
    stream = envelopes.stream_envelopes(spark, a.files, topics, a.max_files_per_trigger)
    if start is None:
        return stream
    return jobs.tail_landed(stream, envelopes.read_envelopes(spark, a.files, topics), start, folder)


def _log_messages(spark: SparkSession, a: argparse.Namespace, folder: jobs.JobFolder) -> DataFrame:
    """The log topic from the stored position of each partition on; an error if it no longer holds one."""
    results = folder.results(spark)
    counts = spark.read.schema(MINUTE_COUNTS_SCHEMA).parquet(a.seed_counts) if a.seed_counts else None
    commits = spark.read.schema(OFFSET_COMMITS_SCHEMA).parquet(a.seed_positions) if a.seed_positions else None
    jobs.seed_minute_counts(results, counts, commits)
    if a.files:
        landed = envelopes.read_envelopes(spark, a.files, (LOG_TOPIC,))
        starts = jobs.log_starts(results, lambda: offset_bounds(landed), folder)
        return tail_from(envelopes.stream_envelopes(spark, a.files, (LOG_TOPIC,), a.max_files_per_trigger), starts)
    starts = jobs.log_starts(results, lambda: envelopes.kafka_bounds(spark, a.brokers, LOG_TOPIC), folder)
    return envelopes.kafka_stream(
        spark,
        brokers=a.brokers,
        topics=(LOG_TOPIC,),
        starting={LOG_TOPIC: {r.partition: r.start_offset for r in starts.collect()}},
        fail_on_data_loss=True,
        max_offsets_per_trigger=a.max_offsets_per_trigger,
    )


def main(argv=None) -> None:
    a = _parse(argv)
    spark = configured_session(f"streamtally-{a.job}")
    trigger = jobs.AVAILABLE_NOW if a.once else {"processingTime": CADENCE[a.job]}
    folder = jobs.JobFolder(a.out)
    start = None
    if a.start:
        start = dt.datetime.fromisoformat(a.start.replace("Z", "+00:00"))
    elif a.job in ("sliding-totals", "payments-archive"):
        start = dt.datetime.now(dt.timezone.utc)
    pay, log = envelopes.PAYMENT_TOPICS, (LOG_TOPIC,)
    if a.job == "sliding-totals":
        q = jobs.sliding_merchant_totals(_messages(spark, a, pay, start, folder), folder, trigger)
    elif a.job == "trailing-totals":
        q = jobs.trailing_merchant_totals(_messages(spark, a, pay, None, folder), folder, trigger)
    elif a.job == "log-counts":
        level = "ERROR" if a.errors_only else None
        q = jobs.running_log_counts(_log_messages(spark, a, folder), folder, level, trigger)
    elif a.job == "payment-load":
        q = jobs.payment_load(_messages(spark, a, pay, None, folder), folder, trigger)
    elif a.job == "payments-archive":
        q = jobs.payments_archive(_messages(spark, a, pay, start, folder), folder, trigger)
    else:
        q = jobs.log_table_archive(_messages(spark, a, log, None, folder), folder, trigger)
    q.awaitTermination()


if __name__ == "__main__":
    main()
