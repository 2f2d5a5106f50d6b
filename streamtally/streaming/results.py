"""Stored results of streaming jobs: one Parquet write for each micro-batch, folded on read.

A micro-batch writes everything it has to say in one go, results as well as the messages it has
read, to ``run=<query>/batch_id=<number>/table=<name>`` under the job's results. Spark reruns a failed
micro-batch with the same query id, number and rows, so the rerun replaces what the first try left.
A write counts once it is finished, which Spark marks with a ``_SUCCESS`` file; only the newest
batch of a run can be unfinished. Tables are read as the sum, or the latest, of all batches' rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.operators.offsets import offset_ranges
from streamtally.workarea import file_system

MESSAGE_ID = ["topic", "partition", "offset"]
POSITION = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("bucket", T.LongType()),
        T.StructField("read_bits", T.BinaryType()),
    ]
)
_BATCH = [T.StructField("run", T.StringType()), T.StructField("batch_id", T.LongType()), T.StructField("table", T.StringType())]
READ = "read_messages"


class BatchResults:
    """The results that the micro-batches of one job have written under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, tables: Mapping[str, DataFrame], run: str, batch_id: int) -> None:
        """Store all tables of a batch together, in place of what an earlier try of it has stored."""
        named = [df.withColumn("table", F.lit(name)) for name, df in tables.items()]
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)
        rows.write.mode("overwrite").partitionBy("table").parquet(f"{self.root}/run={run}/batch_id={batch_id}")

    def read(self, table: str, schema: T.StructType, without: tuple[str, int] | None = None) -> DataFrame:
        """Rows of a table in all finished batches, with their ``run`` and ``batch_id``.

        ``without`` leaves out one batch. A job that has stored nothing gives no rows.
        """
        fs, path = file_system(self.spark, self.root)
        full = T.StructType([*schema.fields, *_BATCH])
        if not fs.exists(path):
            return self.spark.createDataFrame([], full).drop("table")
        rows = self.spark.read.schema(full).parquet(self.root).where(F.col("table") == table)
        for run, batch_id in [*self._unfinished(), *([without] if without else [])]:
            rows = rows.where((F.col("run") != run) | (F.col("batch_id") != batch_id))
        return rows.drop("table")

    def is_finished(self, run: str, batch_id: int) -> bool:
        fs, path = file_system(self.spark, f"{self.root}/run={run}/batch_id={batch_id}/_SUCCESS")
        return fs.exists(path)

    def _batches(self) -> list[tuple[str, int]]:
        fs, pattern = file_system(self.spark, f"{self.root}/run=*/batch_id=*")
        names = (found.getPath().toString().rsplit("/run=", 1)[1].split("/batch_id=") for found in fs.globStatus(pattern))
        return [(run, int(number)) for run, number in names]

    def _unfinished(self) -> list[tuple[str, int]]:
        newest: dict[str, int] = {}
        for run, number in self._batches():
            newest[run] = max(number, newest.get(run, 0))
        return [(run, number) for run, number in newest.items() if not self.is_finished(run, number)]

    def publish(self, table: str, schema: T.StructType, name: str, *batches: tuple[str, int]) -> None:
        """Make a table known to the catalog as ``name``, so that SQL of any session finds it.

        Each finished batch is a partition of it. The first call takes in all that is stored, later ones
        the given ``batches``; readers see a batch as soon as it is added.
        """
        if not self.spark.catalog.tableExists(name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(
                f"CREATE TABLE {name} ({columns}, run STRING, batch_id BIGINT) USING parquet "
                f"PARTITIONED BY (run, batch_id) LOCATION '{self.root}'"
            )
            unfinished = self._unfinished()
            batches = tuple(b for b in self._batches() if b not in unfinished)
        for run, number in batches:
            place = f"{self.root}/run={run}/batch_id={number}/table={table}"
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (run='{run}', batch_id={number}) LOCATION '{place}'")

    def positions(self, without: tuple[str, int] | None = None) -> DataFrame:
        """(topic, partition, offset): the next offset to read of every partition that was read."""
        read = self.read(READ, POSITION, without)
        return read.groupBy("topic", "partition").agg(F.max("next_offset").alias("offset"))


def sum_of(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Additive table: per key, the sum of what every batch has added."""
    return rows.groupBy(*keys).agg(F.sum(value).alias(value))


def latest_of(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Replacing table: per key, the value of the last batch that had one."""
    return rows.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))


# -- which messages were read --------------------------------------------------------------------
def read_messages(messages: DataFrame) -> DataFrame:
    """The offsets of ``messages`` as bitmaps, about one bit a message, with the next offset to read."""
    bucket = F.bitmap_bucket_number("offset").alias("bucket")
    bits = F.bitmap_construct_agg(F.bitmap_bit_position("offset"))
    return messages.groupBy("topic", "partition", bucket).agg((F.max("offset") + 1).alias("next_offset"), bits.alias("read_bits"))


def _bit_is_set(bits: Column, place: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return F.getbit(byte, (place % 8).cast("int")) == 1


def unread(messages: DataFrame, read: DataFrame) -> DataFrame:
    """The ``messages`` whose offset is in none of the bitmaps ``read``.

    A bucket has 32,768 offsets, so a busy partition is spread over many tasks.
    """
    key = ["topic", "partition", "bucket"]
    known = read.where("read_bits is not null").groupBy(*key).agg(F.bitmap_or_agg("read_bits").alias("read_bits"))
    was_read = _bit_is_set(F.col("read_bits"), F.bitmap_bit_position("offset"))
    rows = messages.withColumn("bucket", F.bitmap_bucket_number("offset")).join(known, key, "left")
    return rows.where(~F.coalesce(was_read, F.lit(False))).select(messages.columns)


class StoreBatch:
    """A ``foreachBatch`` function that stores the tables ``compute(messages)`` of each micro-batch.

    Each message (topic, partition, offset) counts once, even if it landed in several files, in
    whatever order they land and however they are batched. What earlier batches have read is looked
    up only if a partition goes back behind its position, so a batch costs the same however many came
    before it. With ``repeats`` every landed row counts, and no positions are kept.
    """

    def __init__(self, results: BatchResults, compute: Callable[[DataFrame], dict[str, DataFrame]], repeats: bool = False):
        self.results = results
        self.compute = compute
        self.repeats = repeats
        self.own: tuple[str, int] | None = None  # the batch that is being stored
        self._next: dict[tuple[str, int], int] | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        run = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
        own = self.own = (run, batch_id)
        if self.repeats:
            self.results.write(self.compute(batch), run, batch_id)
            return
        if self._next is None:
            self._next = {(r.topic, r.partition): r.offset for r in self.results.positions(own).collect()}
        ranges = offset_ranges(batch).collect()  # one row a partition
        fresh = batch.dropDuplicates(MESSAGE_ID)
        if any(r.from_offset < self._next.get((r.topic, r.partition), 0) for r in ranges):
            fresh = unread(fresh, self.results.read(READ, POSITION, own))
        self.results.write({**self.compute(fresh), READ: read_messages(fresh)}, run, batch_id)
        for r in ranges:
            key = (r.topic, r.partition)
            self._next[key] = max(r.until_offset, self._next.get(key, 0))
