"""SparkSession factories. Every job also accepts a caller-provided session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_BASE_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Output has at most three partitions, so a task can write them all without sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Jobs share most of their stages, so cache the generated code under a single class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing a Python call site for every column slows query planning for wide feature tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CLUSTER_CONFIG = {
    # Streaming state has one row per account, so store it on disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_LOCAL_CONFIG = {
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    # Tune GC for batch throughput. A fixed-size young generation reuses resident memory pages.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -Xmn768m",
    # Parallelise across all cores even when files and shuffles are only a few megabytes.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Gradient boosting sends three small broadcasts per tree level, each allocating a full block.
    "spark.broadcast.blockSize": "256k",
}


def _get_or_create_session(config: Mapping[str, str]) -> SparkSession:
    return (
        SparkSession.builder.appName("ebbcast")
        .config(map=_BASE_CONFIG | config)
        .getOrCreate()
    )


def cluster_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session that takes its master and resources from ``spark-submit``."""
    return _get_or_create_session({**_CLUSTER_CONFIG, **(overrides or {})})


def get_local_session(
    cores: int, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session configured for the given number of cores."""
    core_config = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return _get_or_create_session({**_LOCAL_CONFIG, **core_config, **(overrides or {})})
