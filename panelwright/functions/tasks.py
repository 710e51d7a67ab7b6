"""Scale shuffle partition counts with the size of the input files.

Spark sizes a task by its compressed shuffle input and never creates more tasks than the session's shuffle partitions.
Daily bars expand to many times that size in a chain of sorts and windows, so task size would grow with the table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from panelwright.session import get_shuffle_partitions

# About a million daily bars as Parquet.
TASK_SOURCE_BYTES = 16 * 1024 * 1024

_UNKNOWN_SIZE = 2**63 - 1


def choose_partition_count(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, doubled until the input per task fits the target size.

    Doubling gives stages of similar size the same partition count.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    min_partitions = _estimate_task_count(rows)
    while num_partitions < min_partitions:
        num_partitions *= 2
    return num_partitions


def repartition_if_large(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a large input by ``key``, replacing the next step's shuffle. Return a small input unchanged."""
    spark = rows.sparkSession
    if _estimate_task_count(rows) <= min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return rows
    return rows.repartition(choose_partition_count(rows), key)


def _estimate_task_count(rows: DataFrame) -> int:
    """Estimate the task count from distinct file scans only, as checkpoint size estimates can be off by any factor."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    sizes = {
        scan.semanticHash(): int(str(scan.stats().sizeInBytes())) for scan in scans
    }
    return math.ceil(
        sum(size for size in sizes.values() if size < _UNKNOWN_SIZE) / TASK_SOURCE_BYTES
    )
