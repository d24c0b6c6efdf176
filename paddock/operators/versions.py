"""Keyed rows kept as an append-only table of versions, with a view that shows the current row of each key.

Replacing stored rows costs as much as the table is large, however few rows
arrive, so many small arrivals would cost their number times the table.  Here
an arrival only appends its rows, and a reader of the view picks the current
ones.  The view shows what a version-guarded upsert of every arrival gives: a
key's greatest version, and of equal ones the last to arrive.  An arrival that
is appended twice therefore changes no value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.operators.spread import tasks_for

VERSIONS = "__versions"
ARRIVED = "arrived_at"


def current_rows_sql(table: str, keys: Sequence[str], columns: Sequence[str], version: str = "batch_id", tasks: int | None = None) -> str:
    """SQL for the current row of each key: the keys, ``version``, ``columns`` and both audit times.

    Only these columns are read.  Rows meet by key before they are compared, as few keys repeat,
    in as many ``tasks`` as given or as Spark chooses.
    """
    names = ", ".join(keys)
    values = [c for c in columns if c not in keys and c != version]
    dealt = f"{tasks}, {names}" if tasks else names
    shown = ", ".join(f"latest.{c}" for c in [version, *values])
    return (
        f"SELECT {names}, {shown}, created_timestamp, latest.{ARRIVED} AS updated_timestamp FROM ("
        f"SELECT {names}, max(struct({', '.join([version, ARRIVED, *values])})) AS latest, min({ARRIVED}) AS created_timestamp "
        f"FROM (SELECT /*+ REPARTITION({dealt}) */ {', '.join([*keys, version, ARRIVED, *values])} FROM {table}{VERSIONS}) GROUP BY {names})"
    )


def create_versions(spark: SparkSession, table: str, schema: StructType, keys: Sequence[str], version: str = "batch_id") -> None:
    """Create the empty table of versions and ``table``, the view of its current rows, unless they exist."""
    if not spark.catalog.tableExists(table + VERSIONS):
        spark.createDataFrame([], schema).withColumn(ARRIVED, F.current_timestamp()).write.format("parquet").saveAsTable(table + VERSIONS)
    spark.sql(f"CREATE VIEW IF NOT EXISTS {table} AS {current_rows_sql(table, keys, schema.fieldNames(), version)}")


def append_versions(rows: DataFrame, table: str) -> None:
    """Add one arrival, which holds one row per key and no NULL key part."""
    stored = rows.sparkSession.table(table + VERSIONS).columns
    rows.withColumn(ARRIVED, F.current_timestamp()).select(*stored).write.insertInto(table + VERSIONS)


def reading_tasks(spark: SparkSession, table: str) -> int | None:
    """How many tasks a reader of the stored versions needs, or None if Spark may choose."""
    return tasks_for(spark, spark.table(table + VERSIONS).count())


def fit_view(spark: SparkSession, table: str, keys: Sequence[str], version: str = "batch_id") -> None:
    """Let the view deal the versions to as many tasks as their present number asks for; its rows stay the same."""
    columns = [c for c in spark.table(table + VERSIONS).columns if c != ARRIVED]
    spark.sql(f"ALTER VIEW {table} AS {current_rows_sql(table, keys, columns, version, reading_tasks(spark, table))}")
