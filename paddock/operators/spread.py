"""How many tasks rows are dealt to when those of a key have to meet.

Spark joins small shuffle partitions by their compressed size.  Result rows
compress so well that a task may get many times that size to sort or group in
memory, and spills it.  Where the number of rows is known, it decides instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 250_000


def tasks_for(spark: SparkSession, rows: int) -> int | None:
    """Enough tasks for about ``ROWS_PER_TASK`` rows each; None if the rows are so few that Spark may choose."""
    tasks = -(-rows // ROWS_PER_TASK)
    return tasks if tasks > spark.sparkContext.defaultParallelism else None


def meet_by_key(df: DataFrame, keys: Sequence[str], rows: int = 0) -> DataFrame:
    """Deal out about ``rows`` rows (0: unknown) so that those of a key meet in one task."""
    tasks = tasks_for(df.sparkSession, rows)
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)
