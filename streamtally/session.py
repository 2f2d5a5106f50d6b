"""Session settings the jobs are designed for.

Applied by the command-line launcher; callers building their own session can pass
``CLUSTER_SETTINGS`` to the builder. Settings already given on the command line or in the
cluster's defaults win.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_SETTINGS = {
    # Times are stored and windowed in UTC; log times are zoneless and never converted.
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: coalesce small shuffle partitions, split skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Scan splits of about 128 MiB keep decode tasks short and spill-free.
    "spark.sql.files.maxPartitionBytes": "134217728",
    # Streaming state (running merchant totals, live windows) in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configured_session(app_name: str) -> SparkSession:
    """Get or create a session with ``CLUSTER_SETTINGS`` for keys not already set."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.getOrCreate()
    conf = spark.sparkContext.getConf()
    for k, v in CLUSTER_SETTINGS.items():
        if not conf.contains(k) and k.startswith("spark.sql."):
            spark.conf.set(k, v)
    return spark
