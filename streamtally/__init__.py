"""streamtally: payment and log message analytics on Spark.

Reads Kafka-style message envelopes (from Kafka or from landed Parquet), decodes JSON
payments and text log lines into typed tables, aggregates them per merchant over sliding
time windows and per minute, and stores results together with consumer positions so that
a restart neither loses nor double-counts a message.

Every transform is a plain ``DataFrame -> DataFrame`` function that works on batch and
streaming input alike.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
