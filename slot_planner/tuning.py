"""Size thresholds for choosing between an operator's simple and skew-resistant implementations.

Thresholds are read from the Spark session config. Both implementations return the same result.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SMALL_ROWS_SETTING = "spark.slot_planner.smallRows"
BROADCAST_BYTES_SETTING = "spark.slot_planner.broadcastBytes"

DEFAULT_SMALL_ROWS = 50_000
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
SUMMARY_ROWS_PER_ROW = 10
BATCH_BYTES_PER_PARTITION = 256 * 1024 * 1024

# Caps every list of oversized groups or hot keys so that it stays small enough to broadcast.
MAX_SPLITS = 65_536


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def small_rows(spark: SparkSession) -> int:
    """Return the row count up to which a single task is faster than distributing the work."""
    return int(spark.conf.get(SMALL_ROWS_SETTING, str(DEFAULT_SMALL_ROWS)))


def small_summary_rows(spark: SparkSession) -> int:
    """Return the single-task threshold for narrow rows of one or two keys, such as group counts or graph edges."""
    return SUMMARY_ROWS_PER_ROW * small_rows(spark)


def task_share(spark: SparkSession, total_rows: int) -> int:
    """Return the maximum number of rows from one group assigned to a single task, given ``total_rows``.

    Fewer than ``MAX_SPLITS`` groups can exceed this limit.
    """
    num_splits = min(shuffle_partitions(spark), MAX_SPLITS)
    return max(small_rows(spark), total_rows // num_splits + 1)


def batch_limit_options(
    spark: SparkSession, files_per_batch: int | None
) -> dict[str, int]:
    """Return file stream options that split a backlog into batches, sized by shuffle partition count by default."""
    if files_per_batch is not None:
        return {"maxFilesPerTrigger": files_per_batch}
    return {"maxBytesPerTrigger": shuffle_partitions(spark) * BATCH_BYTES_PER_PARTITION}


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))
