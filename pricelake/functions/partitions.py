"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few short columns that every task may hold: some tens of megabytes.
BROADCAST_ROWS = 200_000

#: Rows of a few short texts that one task sorts in memory: some hundreds of megabytes.
ROWS_PER_TASK = 500_000


def task_count(df: DataFrame) -> int:
    """How many tasks to deal the rows of ``df`` to, so that each can sort its own in memory.
    Adaptive execution goes by compressed sizes, and rows that compress well fill its tasks
    many times over. The rows of a stored table are counted by its files' footers."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a small input over all cores when it arrives in fewer
    partitions than the cluster can run at once (a few large text rows in one
    Parquet row group). Inputs that are already split are left as they are."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def broadcast_small(rows: DataFrame) -> DataFrame:
    """``rows`` (a stored table of short keys) to be broadcast in a join, if they are few enough.
    With more rows the join shuffles both sides."""
    return F.broadcast(rows) if rows.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else rows
