"""Small shared helpers for join strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calibra.session import checkpointer

# p-value rows a task compares at once.
PVALUES_PER_TASK = 500_000
# Most bytes a side may have to be broadcast, measured as JSON text.
BROADCAST_MAX_BYTES = 256 << 20


def tasks_for(table: DataFrame, rows_per_task: int) -> int:
    """How many tasks give each about ``rows_per_task`` rows, so that a task's memory doesn't grow with the table.

    Adaptive execution deals shuffled rows out by their compressed size, which says little about
    the memory they take.  Counting is cheap for Parquet tables, which store their row counts.
    """
    return table.count() // rows_per_task + 1


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Store a side in the checkpoint folder and broadcast it only when its measured size is within bounds.

    Beyond the bound the join stays a shuffle join (adaptive execution may still split
    skewed partitions).
    """
    stored = checkpointer(df.sparkSession)(df)
    size = stored.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(stored) if size <= max_bytes else stored
