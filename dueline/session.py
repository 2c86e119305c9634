"""Spark session creation and tuning for these jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Lets adaptive execution split skewed join partitions even if that requires an extra shuffle.
FORCE_OPTIMIZE_SKEWED_JOIN = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# Without this, shuffle files stay on disk until their query is garbage collected.
SHUFFLE_FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Spark sizes tasks by compressed bytes. Factory rows compress well and then fan out, so its defaults would spill.
PARTITION_SIZE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
}
INPUT_BYTES_PER_TASK = 8 << 20

_INITIAL_PARTITION_NUM = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Records the initial partition count last set by this module, to distinguish it from a user override.
_TUNED_PARTITION_NUM = "spark.dueline.fittedShuffleWidth"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    FORCE_OPTIMIZE_SKEWED_JOIN: "true",
    # Prefer shuffled hash join to sort-merge join when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming state grows with the number of open lines, so it is kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording a Python call site for every column expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Most jobs share their first stages. These three settings let them reuse the compiled code as well.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. These settings affect only performance, never results."""
    builder = SparkSession.builder.appName("dueline").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization on an externally created session, unless it is already configured."""
    if spark.conf.get(FORCE_OPTIMIZE_SKEWED_JOIN, None) is None:
        spark.conf.set(FORCE_OPTIMIZE_SKEWED_JOIN, "true")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, unless it is already configured."""
    if spark.conf.get(SHUFFLE_FILE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_FILE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_FILE_CLEANUP)


def tune_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the partition count with the input size to keep tasks small. User overrides are preserved."""
    for key, size in PARTITION_SIZE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)
    num_partitions = input_bytes // INPUT_BYTES_PER_TASK
    if num_partitions > get_shuffle_partitions(spark) and spark.conf.get(
        _INITIAL_PARTITION_NUM, None
    ) == spark.conf.get(_TUNED_PARTITION_NUM, None):
        for key in (_INITIAL_PARTITION_NUM, _TUNED_PARTITION_NUM):
            spark.conf.set(key, num_partitions)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's target partition count for a large shuffle."""
    partition_counts = (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get(_INITIAL_PARTITION_NUM, None) or 0,
    )
    return max(*map(int, partition_counts), spark.sparkContext.defaultParallelism)
