"""Spark session setup for the CLI, and library settings read from any session's configuration."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# A skewed group is split only if its row count exceeds both this value and the average per shuffle task.
MIN_TASK_ROWS = "spark.ledgerspark.minTaskRows"
# Target rows per task for sorts and window functions over large tables.
MAX_TASK_ROWS = "spark.ledgerspark.maxTaskRows"
# Maximum measured size at which the small side of a join is broadcast.
MAX_BROADCAST_BYTES = "spark.ledgerspark.maxBroadcastBytes"
# Maximum keyword rules inlined in one expression. Longer lists use a join to stay within JIT compiler limits.
MAX_INLINE_RULES = "spark.ledgerspark.maxInlineRules"
# Approximate number of rows from each side (documents and requests) per vector search task.
SEARCH_TILE_ROWS = "spark.ledgerspark.searchTileRows"
# Maximum input files per micro-batch. Set a limit only if files arrive in row order.
MAX_BATCH_FILES = "spark.ledgerspark.maxBatchFiles"
# Target rows per account range, the unit in which a stored table is read and rewritten.
RANGE_ROWS = "spark.ledgerspark.rangeRows"
# JSON writes with more records than this are gzip-compressed.
MAX_PLAIN_RECORDS = "spark.ledgerspark.maxPlainRecords"

_SETTING_DEFAULTS = {
    MIN_TASK_ROWS: 200_000,
    MAX_TASK_ROWS: 500_000,
    MAX_BROADCAST_BYTES: 32 * 1024 * 1024,
    MAX_INLINE_RULES: 64,
    SEARCH_TILE_ROWS: 10_000,
    MAX_BATCH_FILES: 2**31 - 1,
    RANGE_ROWS: 1_000_000,
    MAX_PLAIN_RECORDS: 100_000,
}

_SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows are expensive to process relative to their size, so spread even small inputs across the cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "512k",
    # State tables have one directory per month, too few to justify a parallel file listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Streaming and multi-stage jobs repeatedly reuse the same generated code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Delivered email IDs stay in the state store indefinitely, so it must be off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str, options: dict[str, str] | None = None) -> SparkSession:
    """Start or reuse a session. Master, memory and ``spark.checkpoint.dir`` are left to the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SESSION_OPTIONS, **(options or {})})
        .getOrCreate()
    )


def get_setting(spark: SparkSession, key: str) -> int:
    """Return a library setting from the session configuration, falling back to its default."""
    return int(spark.conf.get(key, str(_SETTING_DEFAULTS[key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed for ``row_count`` rows, as a multiple of the core count.

    Adaptive query execution sizes tasks by compressed input size, which is a poor proxy for sort cost.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores * (row_count // (cores * get_setting(spark, MAX_TASK_ROWS)) + 1)


def run_concurrently(spark: SparkSession, *writes: Callable[[], object]) -> list:
    """Run independent writes concurrently so straggler tasks do not leave cores idle, and return their results.

    Waits for all writes to finish before raising the first failure.
    """
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    return [future.result() for future in futures]
