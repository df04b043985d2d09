"""Session settings every job relies on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Splits of a large scan for each core: parsing is slow, and with one each a late one leaves the others idle.
SPLITS_PER_CORE = 4
# Times in the raw files carry no zone and are read as UTC wall-clock.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Stream state grows with the trips seen, so it lives on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Counting the stored keys would look each one up once more before it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Parsing a line makes long methods, which the JVM interprets from this many bytes of code on;
    # beyond it Spark is to generate shorter ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC, keep adaptive execution on and spread scans over the cores."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    splits = SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.files.minPartitionNum", str(splits))
    return spark


def state_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Taken from ``spark.checkpoint.dir``; the session must set it, since job
    state has to outlive any single executor or machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder"
        )
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")
