"""Spark session setup, configurable size thresholds, and concurrent job execution."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A size threshold at which an operator switches strategy. Set `key` in the session config to override it."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))

    def is_set(self, spark: SparkSession) -> bool:
        return spark.conf.get(self.key, None) is not None


# Row count above which a key is treated as hot and spread across tasks. Scales with table size unless set.
HOT_KEY_ROWS = Limit("spark.tillwright.hotKeyRows", 100_000)
# Maximum rows in a summary, such as a histogram or a contracted graph, to finish processing on a single node.
SUMMARY_ROWS = Limit("spark.tillwright.maxSummaryRows", 100_000)
# Maximum rows to broadcast, assuming a few small columns.
BROADCAST_ROWS = Limit("spark.tillwright.maxBroadcastRows", 200_000)
# Approximate maximum rows for one task to sort or group, assuming a few small columns.
TASK_ROWS = Limit("spark.tillwright.maxTaskRows", 1_000_000)
# Maximum vectors to broadcast, or to hold on one side of a scoring task: 6 MB at 389 floats each.
BLOCK_VECTORS = Limit("spark.tillwright.maxBlockVectors", 4_096)


def build_session(
    app_name: str = "tillwright",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the one passed to spark-submit is used."""
    settings = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # A micro-batch generates more classes than the default cache size of 100, so each batch would recompile them.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Recording the Python call site of every column expression takes longer than planning the query.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **(conf or {}),
    }
    builder = SparkSession.builder.appName(app_name).config(map=settings)
    return apply_defaults((builder.master(master) if master else builder).getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply defaults for SQL options that are not already set. They affect performance only, never results."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    defaults = {
        # Optimize skewed joins even when that introduces an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # JSON parsing and writing one file per day are expensive per byte, so keep small shuffles parallel.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        # Sketches and vector sums per subcategory and year use a few hundred small buffers, so avoid the sort fallback.
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
        # The JVM never JIT-compiles methods above this size, so Spark should split such generated code instead.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # Start partition discovery and limit scans with one task per core.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        "spark.sql.limit.initialNumPartitions": parallelism,
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as each job in the block ends, instead of waiting for garbage collection.

    Use for steps that write out their results, so only one step's shuffle files are on disk at a time.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all jobs to finish before raising the first failure, so no writes continue in the background.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
