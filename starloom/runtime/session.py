"""Spark session configuration that the jobs depend on."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    # Tables that can grow have no broadcast hints. Adaptive query execution picks the join strategy from runtime
    # sizes and splits skewed partitions, even at the cost of an extra shuffle. With few partitions, a key that
    # holds a third of the rows stays below Spark's default of five times the median, hence the lower factor.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
    # List up to ten years of monthly partitions on the driver; a parallel listing job only pays off beyond that.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "120",
    # Streaming state retains every payment seen, so store it on disk in RocksDB rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Task startup overhead is low in local mode, so much smaller partitions are worthwhile.
LOCAL_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

KEY_ONLY_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
}

# Static settings that can only be set at application startup. A load runs a few hundred small query plans, which
# overflows the default codegen cache, and capturing the Python call site of each column slows down plan construction.
APPLICATION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for the few shuffles whose cost cannot be estimated from their byte size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default job settings without overriding values that the caller has set."""
    settings = JOB_SETTINGS
    if is_local(spark):
        default_parallelism = str(spark.sparkContext.defaultParallelism)
        settings = {
            **JOB_SETTINGS,
            **LOCAL_SETTINGS,
            "spark.sql.shuffle.partitions": default_parallelism,
        }
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def create_key_only_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration but lower skew thresholds, for shuffles of key columns only.

    Repeated values of a hot key compress so well that a skewed partition is barely larger than the others.
    """
    child_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if child_session.conf.isModifiable(key):
            child_session.conf.set(key, value)
    for key, value in KEY_ONLY_SETTINGS.items():
        child_session.conf.set(key, value)
    return child_session


def get_or_create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. On a cluster, master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**APPLICATION_SETTINGS, **(settings or {})}
    )
    return apply_defaults(SparkSession.getActiveSession() or builder.getOrCreate())
