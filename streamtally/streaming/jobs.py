"""The streaming jobs. Each takes a streaming DataFrame of envelopes (from Kafka or from
landed files, see ``streamtally.sources.envelopes``) and an output folder, and returns the
started query. Outputs and checkpoints live together under the output folder, so a restart
with the same folder continues where the last run committed.

Triggers: ``{"availableNow": True}`` for backfills and replays, ``{"processingTime":
"5 seconds"}`` for a live cadence.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from streamtally.operators import deliveries, identities, incidents, logs, payments, recovery, settlement, silence, windows
from streamtally.operators.offsets import offset_ranges
from streamtally.plans.tables import MINUTE_COUNTS_SCHEMA
from streamtally.sources.envelopes import ENVELOPE_SCHEMA, LOG_TOPIC
from streamtally.sources.positions import resume_positions, start_positions_at, stored_positions, tail_from
from streamtally.streaming.results import MESSAGE_ID, READ, BatchResults, StoreBatch, latest_of, sum_of
from streamtally.workarea import file_system

AVAILABLE_NOW = {"availableNow": True}

SLIDING = dict(size="10 minutes", slide="5 minutes", offset="2 minutes")
TRAILING_SECONDS = dict(size=60, slide=4)
TRAILING = {name: f"{seconds} seconds" for name, seconds in TRAILING_SECONDS.items()}

WINDOW_TOTALS_INT = T.StructType(
    [
        T.StructField("merchant_id", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("total_amount", T.LongType()),
    ]
)
WINDOW_TOTALS_DOUBLE = T.StructType(
    [*WINDOW_TOTALS_INT.fields[:3], T.StructField("total_amount", T.DoubleType())]
)
SLOT_TOTALS = T.StructType(
    [WINDOW_TOTALS_INT["merchant_id"], T.StructField("slot", T.LongType()), WINDOW_TOTALS_DOUBLE["total_amount"]]
)
WINDOW_KEY = ["merchant_id", "window_start", "window_end"]
PAYMENTS_TEXT = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("amount", T.StringType()),
    ]
)
PAYMENTS_TABLE = T.StructType(
    [
        *PAYMENTS_TEXT.fields[:3],
        T.StructField("element", T.IntegerType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
    ]
)
LOG_ROWS = T.StructType(
    [
        *PAYMENTS_TEXT.fields[:3],
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("level", T.StringType()),
    ]
)
REJECTED_ROWS = T.StructType([*PAYMENTS_TEXT.fields[:3], T.StructField("value", T.BinaryType())])
MERCHANT_TOTALS = T.StructType(
    [T.StructField("merchant_id", T.StringType()), T.StructField("total_amount", T.DoubleType())]
)
DAILY_AMOUNTS = T.StructType(
    [
        T.StructField("merchant_id", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("payment_count", T.LongType()),
        T.StructField("paid", T.DecimalType(38, 2)),
        T.StructField("refund_count", T.LongType()),
        T.StructField("refunded", T.DecimalType(38, 2)),
    ]
)
SENDINGS = T.StructType([DAILY_AMOUNTS["day"], T.StructField("sending", T.StringType())])
PASSED_ON = T.StructType([*ENVELOPE_SCHEMA.fields, SENDINGS["sending"]])
CLOCKS = T.StructType([*PAYMENTS_TEXT.fields[:2], T.StructField("clock", T.LongType())])
QUARANTINE = T.StructType([*PAYMENTS_TEXT.fields[:3], T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())])
REPAIRS = T.StructType([MINUTE_COUNTS_SCHEMA["log_time"], T.StructField("stored_count", T.LongType()), MINUTE_COUNTS_SCHEMA["log_count"]])
MOMENTS = T.StructType([MERCHANT_TOTALS["merchant_id"], T.StructField("moment", T.LongType())])
NEWEST = T.StructType([CLOCKS["clock"]])
ERROR_SLOTS = T.StructType(
    [
        T.StructField("pattern", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("slot", T.LongType()),
        T.StructField("first_time", T.TimestampNTZType()),
        T.StructField("last_time", T.TimestampNTZType()),
        T.StructField("line_count", T.LongType()),
    ]
)
IDENTITIES = T.StructType(
    [
        T.StructField("merchant_id", T.StringType()),
        T.StructField("canonical_id", T.StringType()),
        T.StructField("payment_count", T.LongType()),
        T.StructField("total_amount", T.DecimalType(38, 2)),
    ]
)


@dataclass(frozen=True)
class JobFolder:
    """Results and checkpoint of one job, kept side by side."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def results(self, spark: SparkSession) -> BatchResults:
        return BatchResults(spark, f"{self.root}/results")

    def run(self, spark: SparkSession) -> str:
        """Id of the query that the checkpoint belongs to; a new checkpoint gets another one."""
        return spark.read.schema("id string").json(f"{self.checkpoint}/metadata").first().id


def _start(stream: DataFrame, sink, folder: JobFolder, trigger: dict, mode: str = "append") -> StreamingQuery:
    return (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", folder.checkpoint)
        .trigger(**trigger)
        .start()
    )


START_POSITIONS = T.StructType([*PAYMENTS_TEXT.fields[:2], T.StructField("start_offset", T.LongType())])


def first_start(spark: SparkSession, folder: JobFolder, positions: Callable[[], DataFrame]) -> DataFrame:
    """(topic, partition, start_offset) from which the job's checkpoint reads on.

    ``positions`` is asked at the first start only and its answer kept with the checkpoint, so that a
    restart goes on with the same messages.
    """
    path = f"{folder.checkpoint}/start"
    fs, done = file_system(spark, f"{path}/_SUCCESS")
    if not fs.exists(done):
        positions().select(*START_POSITIONS.fieldNames()).write.mode("overwrite").parquet(path)
    return spark.read.schema(START_POSITIONS).parquet(path)


def tail_landed(stream: DataFrame, landed: DataFrame, start: dt.datetime, folder: JobFolder) -> DataFrame:
    """Messages of ``stream`` from the positions current at ``start``.

    The job's first start takes the positions from ``landed``, the same messages as a batch.
    """
    return tail_from(stream, first_start(stream.sparkSession, folder, lambda: start_positions_at(landed, start)))


# -- per-minute log counts, exactly once ------------------------------------------------------
SEED = ("seed", 0)


def seed_minute_counts(results: BatchResults, counts: DataFrame | None, commits: DataFrame | None) -> None:
    """Take over a count table and the history of its consumer's positions, once for each job."""
    tables = {}
    if counts is not None:
        tables["counts"] = counts.select("log_time", "log_count")
    if commits is not None:
        tables[READ] = stored_positions(commits).withColumnRenamed("offset", "next_offset")
    if tables and not results.is_finished(*SEED):
        results.write(tables, *SEED)


def minute_counts(results: BatchResults) -> DataFrame:
    """(log_time, log_count): the stored table. A minute whose count was corrected to 0 has no row."""
    return sum_of(results.read("counts", MINUTE_COUNTS_SCHEMA), ["log_time"], "log_count").where("log_count > 0")


def log_starts(results: BatchResults, bounds: Callable[[], DataFrame], folder: JobFolder) -> DataFrame:
    """(topic, partition, start_offset) at which the log-count job reads each partition of its topic.

    That is the stored position, or the first offset of a partition without one. ``bounds`` tells what
    the topic holds now. Raises ValueError if it does not hold a stored position: then messages were
    lost before they were counted, or the positions belong to another topic.
    """

    def positions() -> DataFrame:
        topic = F.col("topic") == LOG_TOPIC
        starts = resume_positions(bounds().where(topic), results.positions().where(topic))
        lost = starts.where("not available").sort("partition").limit(5).collect()
        if lost:
            shown = ", ".join(f"partition {r.partition} at {r.start_offset}, holds {r.first_offset} to {r.end_offset}" for r in lost)
            raise ValueError(f"{LOG_TOPIC} does not hold the stored position: {shown}")
        return starts.where("start_offset is not null").withColumn("topic", F.lit(LOG_TOPIC))

    return first_start(results.spark, folder, positions)


def running_log_counts(
    messages: DataFrame, folder: JobFolder, level: str | None = None, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Count valid log lines per minute (of one level, if given) into the stored counts.

    ``messages`` starts at the :func:`log_starts`. Each batch stores its counts together with the
    messages it has read.
    """
    sink = StoreBatch(folder.results(messages.sparkSession), lambda fresh: {"counts": logs.counts_per_minute(fresh, level)})
    return _start(messages.where(F.col("topic") == LOG_TOPIC), sink, folder, trigger)


# -- window totals, exactly once --------------------------------------------------------------
def window_totals(results: BatchResults, schema: T.StructType = WINDOW_TOTALS_INT) -> DataFrame:
    """(merchant_id, window_start, window_end, total_amount), partial sums folded.

    Trailing totals are stored as sums of slots, each of which is in many windows. A job that began before
    that has totals of whole windows as well.
    """
    whole, slots = results.read("window_totals", schema), results.read("slot_totals", SLOT_TOTALS)
    if slots.isEmpty():
        return sum_of(whole, WINDOW_KEY, "total_amount")
    totals = windows.sums_of_slots(slots, **TRAILING_SECONDS)
    if whole.isEmpty():
        return totals
    return sum_of(whole.select(*schema.fieldNames()).unionByName(totals), WINDOW_KEY, "total_amount")


def sliding_merchant_totals(messages: DataFrame, folder: JobFolder, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Integer merchant totals in 10-minute windows every 5, 2 minutes past, on record time.

    Each batch stores what it adds to every merchant and window; a rerun replaces it. A late
    message still lands in its old window; no streaming state is kept.
    """

    def compute(fresh: DataFrame) -> dict[str, DataFrame]:
        return {"window_totals": windows.windowed_sums(payments.payments_typed(fresh), "record_time", **SLIDING)}

    return _start(messages, StoreBatch(folder.results(messages.sparkSession), compute), folder, trigger)


def trailing_merchant_totals(messages: DataFrame, folder: JobFolder, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Double merchant totals in 60-second windows every 4 seconds on message time.

    Every landed row counts, repeats included; a rerun batch is not added twice. A batch stores what it adds
    to each slot of 4 seconds, from which :func:`window_totals` has the totals of all windows.
    """

    def compute(batch: DataFrame) -> dict[str, DataFrame]:
        rows = payments.payments_table(batch, "timestamp")
        return {"slot_totals": windows.slot_sums(windows.slotted(rows, "timestamp", TRAILING_SECONDS["slide"]))}

    return _start(messages, StoreBatch(folder.results(messages.sparkSession), compute, repeats=True), folder, trigger)


def live_trailing_merchant_totals(
    messages: DataFrame, folder: JobFolder, trigger: dict | None = None
) -> StreamingQuery:
    """Trailing 60-second totals every 4 seconds on the wall clock at arrival.

    Arrival is the batch time, so nothing is ever late and a zero-delay watermark bounds
    the window state. Each tick replaces the totals of the windows it changed.
    """
    rows = payments.payments_table(messages.withColumn("arrival", F.current_timestamp()), "arrival")
    totals = windows.windowed_sums(rows.withWatermark("arrival", "0 seconds"), "arrival", **TRAILING)
    sink = StoreBatch(folder.results(messages.sparkSession), lambda changed: {"window_totals": changed}, repeats=True)
    return _start(totals, sink, folder, trigger or {"processingTime": "4 seconds"}, "update")


def latest_window_totals(spark: SparkSession, folder: JobFolder) -> DataFrame:
    """(merchant_id, window_start, window_end, total_amount) as the job's checkpoint has them."""
    rows = folder.results(spark).read("window_totals", WINDOW_TOTALS_DOUBLE).where(F.col("run") == folder.run(spark))
    return latest_of(rows, WINDOW_KEY, "total_amount")


# -- running merchant totals with streaming state --------------------------------------------
def stream_merchant_totals(messages: DataFrame, folder: JobFolder, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Running total per merchant, kept in streaming state and checkpointed.

    State holds one row per merchant. Each batch's changed totals replace the stored ones;
    a rerun batch writes the same totals again, which changes nothing.
    """
    totals = payments.merchant_totals(payments.payments_table(messages))
    sink = StoreBatch(folder.results(messages.sparkSession), lambda changed: {"totals": changed}, repeats=True)
    return _start(totals, sink, folder, trigger, "update")


def merchant_totals_table(spark: SparkSession, folder: JobFolder) -> DataFrame:
    """(merchant_id, total_amount) as the job's checkpoint has them; a new checkpoint totals anew."""
    rows = folder.results(spark).read("totals", MERCHANT_TOTALS).where(F.col("run") == folder.run(spark))
    return latest_of(rows, ["merchant_id"], "total_amount")


# -- per-batch deltas, replaced on rerun -------------------------------------------------------
def stream_lines_per_minute(messages: DataFrame, out: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Per-minute counts of each batch written to ``out/batch_id=N``, replaced if rerun."""

    def write(batch: DataFrame, batch_id: int) -> None:
        logs.counts_per_minute(batch).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return (
        messages.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def folded_batch_deltas(spark: SparkSession, out: str) -> DataFrame:
    """(log_time, log_count): the per-batch deltas under ``out`` summed per minute."""
    deltas = spark.read.schema("log_time timestamp_ntz, log_count bigint, batch_id bigint").parquet(out)
    return deltas.groupBy("log_time").agg(F.sum("log_count").alias("log_count"))


def stream_offset_ranges(messages: DataFrame, out: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """After every batch, the offset range it read per partition, in ``out/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        offset_ranges(batch).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return (
        messages.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


# -- repairing the stored counts ----------------------------------------------------------------
def repair_minute_counts(results: BatchResults, messages: DataFrame, first_minute: dt.datetime) -> DataFrame:
    """Correct the stored counts from ``first_minute`` on by recounting what was read of the topic.

    ``messages`` are all messages that the topic holds; those below their partition's stored position
    count. What each minute lacks, or has too much, is added in one write, so all minutes change together
    and positions stay; a second run finds nothing to add. Returns (log_time, stored_count, log_count), the
    counts before and after, null where a minute has none.
    """
    stored = minute_counts(results).withColumnRenamed("log_count", "stored_count")
    topic = F.col("topic") == LOG_TOPIC
    read = messages.where(topic).join(results.positions().withColumnRenamed("offset", "next_offset"), ["topic", "partition"])
    recount = logs.counts_per_minute(read.where("offset < next_offset").dropDuplicates(MESSAGE_ID)).where(F.col("log_time") >= first_minute)
    repaired = (
        stored.join(recount, "log_time", "full")
        .withColumn("log_count", F.when(F.col("log_time") < first_minute, F.col("stored_count")).otherwise(F.col("log_count")))
        .select("log_time", "stored_count", "log_count")
    )
    repair = f"repair-{uuid.uuid4().hex}"
    results.write({"repairs": repaired}, f"{repair}-found", 0)
    found = results.read("repairs", REPAIRS).where(F.col("run") == f"{repair}-found").select(*REPAIRS.fieldNames())
    missing = F.coalesce("log_count", F.lit(0)) - F.coalesce("stored_count", F.lit(0))
    results.write({"counts": found.select("log_time", missing.alias("log_count")).where("log_count != 0")}, repair, 0)
    return found


# -- settlement -----------------------------------------------------------------------------------
def merchant_settlement(messages: DataFrame, folder: JobFolder, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Daily amounts per merchant; a message that a producer sends again, at any later offset, counts once.

    A resend has the timestamp of the first sending, so only the sendings of a batch's own days are looked up.
    """
    results = folder.results(messages.sparkSession)

    def compute(fresh: DataFrame) -> dict[str, DataFrame]:
        days = [r.day for r in fresh.select(settlement.utc_day().alias("day")).distinct().collect()]
        known = results.read("sendings", SENDINGS, sink.own).where(F.col("day").isin(days)).select("day", "sending")
        new = settlement.sendings(fresh).join(known, ["day", "sending"], "left_anti")
        return {"amounts": settlement.daily_amounts(new), "sendings": new.select("day", "sending")}

    sink = StoreBatch(results, compute)
    return _start(messages, sink, folder, trigger)


def settlement_statements(results: BatchResults) -> DataFrame:
    """(merchant_id, day, payment_count, paid, refund_count, refunded, balance)."""
    return settlement.statements(results.read("amounts", DAILY_AMOUNTS))


# -- messages without resends ---------------------------------------------------------------------
def payments_without_resends(
    messages: DataFrame, folder: JobFolder, trigger: dict = AVAILABLE_NOW, memory_hours: int = 24
) -> StreamingQuery:
    """Pass on each message once although producers send it again, remembering ``memory_hours`` of them.

    A partition's time is its greatest timestamp so far. A message further behind is passed on each time it
    comes, so none is ever lost. Resends have the timestamp of the first sending: what is older than the
    memory of the partitions in a batch cannot match and is not looked up again. Partitions arrive in the
    order of their offsets, as Kafka delivers them; then neither batches nor restarts change the result.
    """
    spark = messages.sparkSession
    results = folder.results(spark)
    clocks: dict[tuple[str, int], int] = {}  # one entry a partition

    def compute(fresh: DataFrame) -> dict[str, DataFrame]:
        part = ["topic", "partition"]
        if not clocks:
            stored = results.read("clocks", CLOCKS, sink.own).groupBy(*part).agg(F.max("clock").alias("clock"))
            clocks.update({(r.topic, r.partition): r.clock for r in stored.collect()})
        newest = fresh.groupBy(*part).agg(F.max(F.unix_micros("timestamp")).alias("clock")).collect()
        known = [clocks[r.topic, r.partition] for r in newest if (r.topic, r.partition) in clocks]
        before = spark.createDataFrame([(*key, clock) for key, clock in clocks.items()], CLOCKS)
        passed = deliveries.without_resends(deliveries.with_clock(fresh, before), memory_hours)
        if known:
            oldest = F.timestamp_micros(F.lit(min(known) - memory_hours * 3_600_000_000))
            seen = results.read("passed_on", PASSED_ON, sink.own).where(F.col("sending").isNotNull() & (F.col("timestamp") >= oldest))
            passed = passed.join(seen.select("sending"), "sending", "left_anti")
        for r in newest:
            key = r.topic, r.partition
            clocks[key] = max(r.clock, clocks.get(key, r.clock))
        return {"passed_on": passed, "clocks": spark.createDataFrame(newest, CLOCKS)}

    sink = StoreBatch(results, compute)
    return _start(messages, sink, folder, trigger)


def passed_on(results: BatchResults) -> DataFrame:
    """The envelopes that were passed on, unchanged."""
    return results.read("passed_on", PASSED_ON).select(*ENVELOPE_SCHEMA.fieldNames())


# -- alerts and incidents -------------------------------------------------------------------------
def silent_merchants(messages: DataFrame, folder: JobFolder, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Store when each merchant paid, and how far time has come, for :func:`silence_alerts`.

    A moment counts once however often it is stored, so no message needs to be told from its copies.
    """

    def compute(batch: DataFrame) -> dict[str, DataFrame]:
        return {"moments": silence.payment_moments(batch), "newest": batch.agg(F.max(F.unix_micros("timestamp")).alias("clock"))}

    return _start(messages, StoreBatch(folder.results(messages.sparkSession), compute, repeats=True), folder, trigger)


def silence_alerts(results: BatchResults) -> DataFrame:
    """(merchant_id, silent_since, alert_time, resumed_at) as of the newest message.

    An alert is there while its merchant is still silent; resumed_at is filled in once it pays again.
    """
    now = results.read("newest", NEWEST).agg(F.max("clock")).first()[0]
    return silence.silences(results.read("moments", MOMENTS).select(*MOMENTS.fieldNames()), now or 0)


def error_incidents(messages: DataFrame, folder: JobFolder, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Sum up the error lines of each batch for :func:`stored_incidents`; each message counts once."""
    sink = StoreBatch(folder.results(messages.sparkSession), lambda fresh: {"slots": incidents.error_slots(fresh)})
    return _start(messages.where(F.col("topic") == LOG_TOPIC), sink, folder, trigger)


def stored_incidents(results: BatchResults) -> DataFrame:
    """(pattern, first_time, last_time, line_count, host_count)."""
    return incidents.incidents(results.read("slots", ERROR_SLOTS))


# -- merchant identities ----------------------------------------------------------------------------
def store_identities(results: BatchResults, messages: DataFrame) -> DataFrame:
    """Find the merchant behind every id and store the mapping in place of the one before."""
    results.write({"identities": identities.merchant_identities(messages)}, "identities", 0)
    return archived(results, "identities", IDENTITIES)


# -- archives ------------------------------------------------------------------------------------
def payments_archive(
    messages: DataFrame, folder: JobFolder, trigger: dict = AVAILABLE_NOW, table: str | None = None
) -> StreamingQuery:
    """Decoded payments (text fields) archived once per message id.

    With ``table`` the archive is a table of that name in the catalog, which every session can query; it
    has each batch as soon as that is stored.
    """
    results = folder.results(messages.sparkSession)
    store = StoreBatch(results, lambda fresh: {"rows": payments.payments_text(fresh)})

    def sink(batch: DataFrame, batch_id: int) -> None:
        store(batch, batch_id)
        if table:
            results.publish("rows", PAYMENTS_TEXT, table, store.own)

    return _start(messages, sink, folder, trigger)


def log_table_archive(messages: DataFrame, folder: JobFolder, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Parsed log rows archived once per message id; dropped lines kept apart."""

    def compute(fresh: DataFrame) -> dict[str, DataFrame]:
        return {"rows": logs.log_table(fresh), "rejected": logs.rejected_log_lines(fresh)}

    sink = StoreBatch(folder.results(messages.sparkSession), compute)
    return _start(messages.where(F.col("topic") == LOG_TOPIC), sink, folder, trigger)


def archived(results: BatchResults, name: str, schema: T.StructType) -> DataFrame:
    return results.read(name, schema).select(*schema.fieldNames())


def register_archive(results: BatchResults, name: str, schema: T.StructType, view: str) -> DataFrame:
    """Expose the archived rows to this session's SQL as ``view``."""
    df = archived(results, name, schema)
    df.createOrReplaceTempView(view)
    return df


def payment_load(messages: DataFrame, folder: JobFolder, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Decoded payments stored once per (topic, partition, offset, element).

    Messages with a payment that lacks its merchant or amount are kept in quarantine as well.
    """

    def compute(fresh: DataFrame) -> dict[str, DataFrame]:
        return {"payments": payments.payments_table(fresh), "quarantine": recovery.unusable_messages(fresh)}

    return _start(messages, StoreBatch(folder.results(messages.sparkSession), compute), folder, trigger)


def recover_payments(results: BatchResults) -> None:
    """Read the quarantined messages of a payment load again and store what can be used now.

    Each run stores all that is recovered in place of what the run before had, so a second run changes nothing.
    """
    quarantined = results.read("quarantine", QUARANTINE).select(*QUARANTINE.fieldNames())
    results.write({"recovered": recovery.recovered_payments(quarantined)}, "recovery", 0)


def loaded_payments(results: BatchResults) -> DataFrame:
    """The payments table, with recovered payments in place of their unusable rows."""
    recovered = archived(results, "recovered", PAYMENTS_TABLE)
    key = [*MESSAGE_ID, "element"]
    return archived(results, "payments", PAYMENTS_TABLE).join(recovered.select(*key), key, "left_anti").unionByName(recovered)


def quarantined_messages(results: BatchResults) -> DataFrame:
    """Messages with a payment that is still unusable."""
    left = loaded_payments(results).where("merchant_id is null or amount is null").select(*MESSAGE_ID)
    return archived(results, "quarantine", QUARANTINE).join(left, MESSAGE_ID, "left_semi")
