"""The streaming jobs run over a data folder, to completion, with their stored result.

Each function streams the folder's landed envelopes with an ``availableNow`` trigger into
a new job folder under the session's shared checkpoint folder, waits for the end of the
input, and returns what the job stored, read back as a batch DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators import logs, payments, windows
from streamtally.plans import tables
from streamtally.sources.envelopes import PAYMENT_TOPICS, read_envelopes, stream_envelopes
from streamtally.sources.positions import offset_bounds, resume_from, tail_from
from streamtally.streaming import jobs
from streamtally.streaming.results import StoreBatch
from streamtally.workarea import new_run_dir

# Default start instant of jobs that tail a topic: 2025-03-06 00:00:00 UTC.
TAIL_START = dt.datetime(2025, 3, 6, tzinfo=dt.timezone.utc)

# First minute that a repair of the per-minute counts recounts: 2025-03-03 00:00:00.
REPAIR_START = dt.datetime(2025, 3, 3)

# An amount is readable if its text is a number in JSON notation.
ARCHIVE_REPORT_SQL = r"""
SELECT merchant_id, count(*) AS message_count, count(*) - count(number) AS unreadable_count, sum(number) AS total_amount
FROM (
  SELECT merchant_id,
         CASE WHEN amount RLIKE r'\A-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?\z' THEN CAST(amount AS DOUBLE) END AS number
  FROM {archive}
)
GROUP BY merchant_id
"""


def _folder(spark: SparkSession, name: str) -> jobs.JobFolder:
    return jobs.JobFolder(new_run_dir(spark, name))


def _payments_stream(spark: SparkSession, data_dir: str, topics=None) -> DataFrame:
    return stream_envelopes(spark, tables.table_path(data_dir, "payment_messages"), topics)


def _logs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_envelopes(spark, tables.table_path(data_dir, "log_messages"))


def _tail(spark: SparkSession, data_dir: str, start: dt.datetime, folder: jobs.JobFolder) -> DataFrame:
    """Payment stream from the positions current at ``start``."""
    path = tables.table_path(data_dir, "payment_messages")
    return jobs.tail_landed(stream_envelopes(spark, path), read_envelopes(spark, path), start, folder)


def _run(query) -> None:
    query.awaitTermination()


# -- exactly-once jobs ------------------------------------------------------------------------
def _logs_from_stored_positions(spark: SparkSession, data_dir: str, folder: jobs.JobFolder) -> DataFrame:
    """Stream of the log topic from the positions that earlier runs have stored."""
    results = folder.results(spark)
    jobs.seed_minute_counts(results, tables.error_log(spark, data_dir), tables.offset_commits(spark, data_dir))
    starts = jobs.log_starts(results, lambda: offset_bounds(tables.log_messages(spark, data_dir)), folder)
    return tail_from(_logs_stream(spark, data_dir), starts)


def running_log_counts_job(spark: SparkSession, data_dir: str, level: str | None = None) -> DataFrame:
    """error_log after resuming the log topic from stored positions and adding its counts."""
    folder = _folder(spark, "running-log-counts")
    _run(jobs.running_log_counts(_logs_from_stored_positions(spark, data_dir, folder), folder, level=level))
    return jobs.minute_counts(folder.results(spark))


def running_error_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_log_counts_job(spark, data_dir, level=logs.ERROR)


def sliding_merchant_totals_job(spark: SparkSession, data_dir: str, start: dt.datetime = TAIL_START) -> DataFrame:
    folder = _folder(spark, "sliding-merchant-totals")
    _run(jobs.sliding_merchant_totals(_tail(spark, data_dir, start, folder), folder))
    return jobs.window_totals(folder.results(spark))


def trailing_merchant_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = _folder(spark, "trailing-merchant-totals")
    _run(jobs.trailing_merchant_totals(_payments_stream(spark, data_dir, PAYMENT_TOPICS), folder))
    return jobs.window_totals(folder.results(spark), jobs.WINDOW_TOTALS_DOUBLE)


def payments_archive_job(spark: SparkSession, data_dir: str, start: dt.datetime = TAIL_START) -> DataFrame:
    """The archive of decoded payments after the run, read through its SQL view."""
    folder = _folder(spark, "payments-archive")
    _run(jobs.payments_archive(_tail(spark, data_dir, start, folder), folder))
    jobs.register_archive(folder.results(spark), "rows", jobs.PAYMENTS_TEXT, "payments_archive")
    return spark.sql("SELECT * FROM payments_archive")


def log_table_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = _folder(spark, "log-table-archive")
    _run(jobs.log_table_archive(_logs_stream(spark, data_dir), folder))
    return jobs.archived(folder.results(spark), "rows", jobs.LOG_ROWS)


def payment_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = _folder(spark, "payment-load")
    _run(jobs.payment_load(_payments_stream(spark, data_dir, PAYMENT_TOPICS), folder))
    return jobs.archived(folder.results(spark), "payments", jobs.PAYMENTS_TABLE)


def merchant_settlement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily settlement statements of all merchants, with running balances."""
    folder = _folder(spark, "merchant-settlement")
    _run(jobs.merchant_settlement(_payments_stream(spark, data_dir, PAYMENT_TOPICS), folder))
    return jobs.settlement_statements(folder.results(spark))


def payments_without_resends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment message once, without what producers sent again within 24 hours."""
    folder = _folder(spark, "payments-without-resends")
    _run(jobs.payments_without_resends(_payments_stream(spark, data_dir, PAYMENT_TOPICS), folder))
    return jobs.passed_on(folder.results(spark))


def silent_merchants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants silent for more than twice their longest pause of the last 24 hours."""
    folder = _folder(spark, "silent-merchants")
    _run(jobs.silent_merchants(_payments_stream(spark, data_dir), folder))
    return jobs.silence_alerts(folder.results(spark))


def error_incidents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error lines of one pattern, gathered across hosts until a pause of more than 15 minutes."""
    folder = _folder(spark, "error-incidents")
    _run(jobs.error_incidents(_logs_stream(spark, data_dir), folder))
    return jobs.stored_incidents(folder.results(spark))


def merchant_identity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merchant id with the id under which its merchant's results add up."""
    results = _folder(spark, "merchant-identity").results(spark)
    return jobs.store_identities(results, tables.payment_messages(spark, data_dir))


def payment_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payments that were unusable in the payments table and have been put right in it."""
    folder = _folder(spark, "payment-recovery")
    _run(jobs.payment_load(_payments_stream(spark, data_dir, PAYMENT_TOPICS), folder))
    results = folder.results(spark)
    jobs.recover_payments(results)
    return jobs.archived(results, "recovered", jobs.PAYMENTS_TABLE)


def error_log_repair_job(spark: SparkSession, data_dir: str, first_minute: dt.datetime = REPAIR_START) -> DataFrame:
    """Counts per minute before and after the stored table was repaired from ``first_minute`` on."""
    results = _folder(spark, "error-log-repair").results(spark)
    jobs.seed_minute_counts(results, tables.error_log(spark, data_dir), tables.offset_commits(spark, data_dir))
    return jobs.repair_minute_counts(results, tables.log_messages(spark, data_dir), first_minute)


def archive_merchant_report(spark: SparkSession, data_dir: str, start: dt.datetime = TAIL_START) -> DataFrame:
    """Messages, unreadable amounts and total per merchant, by SQL over the archive's table in a new session."""
    folder = _folder(spark, "merchant-report")
    table = folder.root.rsplit("/", 1)[1].replace("-", "_")
    _run(jobs.payments_archive(_tail(spark, data_dir, start, folder), folder, table=table))
    return spark.newSession().sql(ARCHIVE_REPORT_SQL.format(archive=table))


# -- other streams ------------------------------------------------------------------------------
def live_trailing_merchant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = _folder(spark, "live-trailing-totals")
    _run(jobs.live_trailing_merchant_totals(_payments_stream(spark, data_dir), folder, jobs.AVAILABLE_NOW))
    return jobs.latest_window_totals(spark, folder)


def stream_merchant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = _folder(spark, "stream-merchant-totals")
    _run(jobs.stream_merchant_totals(_payments_stream(spark, data_dir), folder))
    return jobs.merchant_totals_table(spark, folder)


def stream_lines_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream-lines-per-minute")
    _run(jobs.stream_lines_per_minute(_logs_stream(spark, data_dir), out))
    return jobs.folded_batch_deltas(spark, out)


def stream_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream-offset-ranges")
    _run(jobs.stream_offset_ranges(_logs_stream(spark, data_dir), out))
    return spark.read.schema(
        "topic string, partition int, from_offset bigint, until_offset bigint, batch_id bigint"
    ).parquet(out)


def _to_parquet(stream: DataFrame, out: str, mode: str = "append") -> None:
    q = (
        stream.writeStream.format("parquet")
        .outputMode(mode)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start(f"{out}/data")
    )
    q.awaitTermination()


def tail_payment_topic(spark: SparkSession, data_dir: str, start: dt.datetime = TAIL_START) -> DataFrame:
    """Envelopes delivered to a consumer started at ``start``, as landed by a file sink."""
    out = new_run_dir(spark, "tail-payment-topic")
    _to_parquet(_tail(spark, data_dir, start, jobs.JobFolder(out)), out)
    return spark.read.parquet(f"{out}/data")


def replay_payment_topics(spark: SparkSession, data_dir: str, topics=PAYMENT_TOPICS) -> DataFrame:
    """Every envelope of the named topics, read as one stream from the earliest offset."""
    out = new_run_dir(spark, "replay-payment-topics")
    _to_parquet(_payments_stream(spark, data_dir, topics), out)
    return spark.read.parquet(f"{out}/data")


def merchant_sliding_totals_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding totals in append mode with a 10-minute watermark: rows too late are dropped."""
    typed = payments.payments_typed(_payments_stream(spark, data_dir)).withWatermark("record_time", "10 minutes")
    out = new_run_dir(spark, "sliding-totals-watermarked")
    _to_parquet(windows.windowed_sums(typed, "record_time", **jobs.SLIDING), out)
    return spark.read.parquet(f"{out}/data")


# -- single batches added to stored results -----------------------------------------------------
def merge_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """error_log after adding lines_per_minute of every log message in one write."""
    results = _folder(spark, "merge-minute-counts").results(spark)
    jobs.seed_minute_counts(results, tables.error_log(spark, data_dir), None)
    results.write({"counts": logs.counts_per_minute(tables.log_messages(spark, data_dir))}, "merge", 0)
    return jobs.minute_counts(results)


def commit_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored positions after reading the log topic from them and storing what was read."""
    results = _folder(spark, "commit-offsets").results(spark)
    jobs.seed_minute_counts(results, None, tables.offset_commits(spark, data_dir))
    batch = resume_from(tables.log_messages(spark, data_dir), results.positions(), strict=False)
    StoreBatch(results, lambda fresh: {"counts": logs.counts_per_minute(fresh)})(batch, 0)
    return results.positions()
