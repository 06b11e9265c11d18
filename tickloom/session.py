"""Spark session settings that the library depends on."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

REQUIRED_SETTINGS = {
    # Dates, hours and wire timestamps are all defined in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Messages may contain duplicate JSON keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike the default INT96, this encoding has the statistics that let time filters skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let AQE coalesce a small cached batch into one task instead of one per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Split skewed join keys across tasks, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every column is a large part of a small batch's latency.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch has more distinct stages than fit in the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Ticks compress so well that the default of 1 MB leaves most cores idle on a small batch.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tickloom")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def one_partition_per_local_core(spark: SparkSession) -> Iterator[None]:
    """In local mode, temporarily cap the number of shuffle partitions at the core count.

    A streaming query permanently keeps one state store per partition; Spark never coalesces them.
    """
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    parallelism = spark.sparkContext.defaultParallelism
    if runs_in_one_process(spark):
        spark.conf.set(SHUFFLE_PARTITIONS, min(int(original_partitions), parallelism))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, original_partitions)


def register_pickle_by_value() -> None:
    """Pickle this package's code by value, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
