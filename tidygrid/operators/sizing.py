"""Estimate partition counts from the in-memory size of rows.

Spark sizes tasks by compressed bytes and never exceeds the configured number of shuffle partitions.
Cells and readings expand to a hundred times their stored size in a sort or a hash table.
"""

import math

from pyspark.sql import SparkSession

# Session config: target in-memory size of the rows in one task, in bytes.
TASK_BYTES_CONF = "spark.tidygrid.taskBytes"
DEFAULT_TASK_BYTES = 128 * 2**20

# Maximum multiple of the target size that a task may reach to avoid a sort-based shuffle.
MAX_TASK_SIZE_FACTOR = 12


def get_rows_per_task(spark: SparkSession, row_bytes: int) -> int:
    """Return the target number of rows per task, given an in-memory row size of `row_bytes`."""
    return max(
        int(spark.conf.get(TASK_BYTES_CONF, str(DEFAULT_TASK_BYTES))) // row_bytes, 1
    )


def estimate_num_partitions(spark: SparkSession, num_rows: int, row_bytes: int) -> int:
    """Return a partition count that uses all cores and bounds per-task memory for any `num_rows`.

    Up to the bypass merge threshold, Spark streams rows directly to shuffle files. Above it, every
    input split is buffered and sorted first, so tasks may grow by up to `MAX_TASK_SIZE_FACTOR`
    before the partition count exceeds the threshold.
    """
    sc = spark.sparkContext
    bypass_threshold = int(
        sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    target_partitions = math.ceil(num_rows / get_rows_per_task(spark, row_bytes))
    return max(
        sc.defaultParallelism,
        min(target_partitions, bypass_threshold),
        math.ceil(target_partitions / MAX_TASK_SIZE_FACTOR),
    )
