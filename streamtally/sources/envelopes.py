"""Kafka-style message envelopes, read from Kafka or from landed Parquet files.

Every source yields the fixed connector schema (``ENVELOPE_SCHEMA``), so the transforms
downstream do not care where messages come from. Kafka is the production source; a folder
(or single file) of Parquet envelopes serves for backfills, replays and tests.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.workarea import file_system

# The Kafka source's fixed schema; schemas are applied on read, never inferred.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]

PAYMENT_TOPICS = ("payments-card", "payments-wallet")
LOG_TOPIC = "service-logs"


def _topics_filter(df: DataFrame, topics: Iterable[str] | None) -> DataFrame:
    if topics is None:
        return df
    return df.where(F.col("topic").isin(list(topics)))


def read_envelopes(spark: SparkSession, path: str, topics: Iterable[str] | None = None) -> DataFrame:
    """Batch read of landed envelopes; ``topics`` keeps only those topics (pushed to the scan)."""
    return _topics_filter(spark.read.schema(ENVELOPE_SCHEMA).parquet(path), topics)


def stream_envelopes(
    spark: SparkSession,
    path: str,
    topics: Iterable[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of landed envelopes: each new Parquet file is new messages.

    ``path`` may be a folder or a single file.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if path.endswith(".parquet") and not path.endswith("/") and _is_file(spark, path):
        # The file source watches folders; a single file is its folder filtered by name.
        folder, name = path.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return _topics_filter(reader.parquet(path), topics)


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def kafka_options(
    brokers: str,
    topics: Iterable[str] | None = None,
    assign: Mapping[str, Mapping[int, int]] | None = None,
    starting: str | Mapping[str, Mapping[int, int]] = "earliest",
    starting_timestamp_ms: int | None = None,
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int | None = None,
    client_options: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Options for ``readStream.format("kafka")``.

    ``topics`` subscribes to several topics as one stream; ``assign`` reads only the listed
    partitions, each from its stored offset (``{topic: {partition: offset}}``). With
    ``starting_timestamp_ms`` every partition starts at its earliest offset whose record
    time is at or after that instant, and a partition without one starts at its end.
    Kafka client settings go in ``client_options`` and are passed with the ``kafka.``
    prefix the connector requires.
    """
    opts: dict[str, str] = {"kafka.bootstrap.servers": brokers}
    if assign is not None:
        opts["assign"] = json.dumps({t: sorted(int(p) for p in ps) for t, ps in assign.items()})
        opts["startingOffsets"] = json.dumps(
            {t: {str(p): int(o) for p, o in ps.items()} for t, ps in assign.items()}
        )
    else:
        if not topics:
            raise ValueError("name topics to subscribe to, or partitions to assign")
        opts["subscribe"] = ",".join(topics)
        if starting_timestamp_ms is not None:
            opts["startingTimestamp"] = str(int(starting_timestamp_ms))
            opts["startingOffsetsByTimestampStrategy"] = "latest"
        elif isinstance(starting, str):
            opts["startingOffsets"] = starting
        else:
            opts["startingOffsets"] = json.dumps(
                {t: {str(p): int(o) for p, o in ps.items()} for t, ps in starting.items()}
            )
    opts["failOnDataLoss"] = "true" if fail_on_data_loss else "false"
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    for k, v in (client_options or {}).items():
        opts[k if k.startswith("kafka.") else f"kafka.{k}"] = str(v)
    return opts


def kafka_stream(spark: SparkSession, **options) -> DataFrame:
    """Streaming read of Kafka topics with :func:`kafka_options`; needs the Kafka connector."""
    return spark.readStream.format("kafka").options(**kafka_options(**options)).load()


def kafka_bounds(spark: SparkSession, brokers: str, topic: str, client_options: Mapping[str, str] | None = None) -> DataFrame:
    """(topic, partition, from_offset, until_offset) that Kafka holds of a topic right now.

    Asks the brokers through the client that comes with the Kafka connector; reads no message.
    """
    jvm = spark.sparkContext._jvm
    settings = jvm.java.util.Properties()
    for k, v in (client_options or {}).items():
        settings.setProperty(k.removeprefix("kafka."), str(v))
    settings.setProperty("bootstrap.servers", brokers)
    for part in ("key", "value"):
        settings.setProperty(f"{part}.deserializer", "org.apache.kafka.common.serialization.ByteArrayDeserializer")
    consumer = jvm.org.apache.kafka.clients.consumer.KafkaConsumer(settings)
    try:
        partitions = jvm.java.util.ArrayList()
        for info in consumer.partitionsFor(topic):
            partitions.add(jvm.org.apache.kafka.common.TopicPartition(topic, info.partition()))
        first, end = consumer.beginningOffsets(partitions), consumer.endOffsets(partitions)
        rows = [(topic, p.partition(), first.get(p), end.get(p)) for p in partitions]
    finally:
        consumer.close()
    return spark.createDataFrame(rows, "topic string, partition int, from_offset long, until_offset long")
