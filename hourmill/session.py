"""Spark session configuration and helpers for running actions."""

import secrets
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Required by the jobs: dates are in UTC, timestamp filter pushdown needs Parquet statistics (which
# INT96 timestamps lack), and JSON parsing must tolerate type mismatches and duplicate keys.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.json.enablePartialResults": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Use shuffled hash joins when one side's partitions are small, optimize skewed joins even at the
# cost of an extra shuffle, send small Arrow batches to Python, and keep streaming state off-heap.
DEFAULT_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise each partition's state store preallocates 4 MB of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

MAX_CONCURRENT_ACTIONS = 16


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def parallelism(spark: SparkSession) -> int:
    """Return the target number of parallel tasks.

    On a cluster, the shuffle partition count is the minimum, as executors may not have started yet.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings, and the tuning defaults that the caller has left unset."""
    defaults = dict(DEFAULT_SETTINGS)
    # The committer commits all task output under its application attempt id. With the default of
    # 0, that includes output left by a killed application, so a retried load would duplicate rows.
    defaults["mapreduce.job.application.attempt.id"] = str(
        1 + secrets.randbelow(2**31 - 1)
    )
    if is_local(spark):
        cores = str(parallelism(spark))
        defaults["spark.sql.shuffle.partitions"] = cores
        defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = cores
        defaults["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "32k"
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "hourmill") -> SparkSession:
    """Get a configured session; the master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return configure(SparkSession.getActiveSession() or builder.getOrCreate())


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, if any.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(min(len(actions), MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()
