"""Table sinks on plain Parquet catalog tables.

* ``write_table``    - replace all rows; the old rows stay readable until the new ones are complete
* ``replace_batch``  - replace only one batch of a table partitioned by ``batch_id``
* ``replace_batches`` - the same for several batches in one write
* ``upsert``         - insert new keys, update matched keys from a batch that is not older, delete nothing

Parquet tables have no MERGE and ignore ``replaceWhere``, so the sinks are
built from what the session catalog does support: dynamic partition overwrite
(set when a partitioned table is created), staging tables and renames.  One
writer per table at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.operators.spread import tasks_for
from paddock.session import discard, stored
from paddock.sources.files import check_batch_id

STAGING = "__staging"
PREVIOUS = "__previous"


class SchemaConflict(ValueError):
    """Rows written to an existing table do not have the table's columns and types."""


def schema_differences(have: StructType, want: StructType) -> list[str]:
    """Differences in column names and types, ignoring order and nullability."""
    a = {f.name: f.dataType for f in have.fields}
    b = {f.name: f.dataType for f in want.fields}
    out = [f"extra column {n}" for n in a if n not in b]
    out += [f"missing column {n}" for n in b if n not in a]
    out += [
        f"{n}: {a[n].simpleString()} is not {b[n].simpleString()}"
        for n in a
        if n in b and a[n] != b[n]
    ]
    return out


def check_fits(df: DataFrame, table: str) -> None:
    """Raise ``SchemaConflict`` unless ``df`` has exactly the table's columns and types."""
    diff = schema_differences(df.schema, df.sparkSession.table(table).schema)
    if diff:
        raise SchemaConflict(f"{table}: " + "; ".join(diff))


def _exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def _recover(spark: SparkSession, table: str) -> None:
    """Finish a swap that stopped between its two renames."""
    if not _exists(spark, table) and _exists(spark, table + PREVIOUS):
        spark.sql(f"ALTER TABLE {table}{PREVIOUS} RENAME TO {table}")


def write_table(df: DataFrame, table: str, overwrite_schema: bool = False) -> None:
    """Create ``table`` or replace all its rows.

    An existing table only takes rows of its own schema unless
    ``overwrite_schema`` is set.  The new rows are written to a staging table
    first and swapped in by two renames, so a failed write leaves the old rows
    in place, and ``df`` may itself read ``table``.
    """
    spark = df.sparkSession
    _recover(spark, table)
    if not _exists(spark, table):
        df.write.format("parquet").saveAsTable(table)
        return
    if not overwrite_schema:
        check_fits(df, table)
    staging, previous = table + STAGING, table + PREVIOUS
    spark.sql(f"DROP TABLE IF EXISTS {staging}")
    df.write.format("parquet").saveAsTable(staging)
    spark.sql(f"DROP TABLE IF EXISTS {previous}")
    spark.sql(f"ALTER TABLE {table} RENAME TO {previous}")
    spark.sql(f"ALTER TABLE {staging} RENAME TO {table}")
    spark.sql(f"DROP TABLE IF EXISTS {previous}")


def _dynamic_overwrite(spark: SparkSession, table: str) -> bool:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    props = " ".join(str(r["data_type"]) for r in rows if r["col_name"] == "Storage Properties")
    return "partitionOverwriteMode=dynamic" in props


def _rebalanced(df: DataFrame, columns: list[str]) -> DataFrame:
    """Group rows of one partition value into few, evenly sized write tasks.

    The REBALANCE hint lets adaptive execution split a partition value that
    holds many rows into several tasks and merge small ones, so a hot batch or
    season neither lands in one task nor leaves hundreds of tiny files.
    """
    return df.hint("rebalance", *columns)


def create_partitioned(df: DataFrame, table: str, column: str, grouped: bool = False) -> None:
    """Create a table partitioned by ``column`` whose overwrites replace only the partitions written.

    With ``grouped`` the rows are written by the tasks that hold them: each
    partition value already lies in few tasks, so moving rows again gains nothing.
    """
    (
        (df if grouped else _rebalanced(df, [column])).write.format("parquet")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .saveAsTable(table)
    )


def overwrite_partitions(df: DataFrame, table: str, grouped: bool = False) -> None:
    """Replace the partitions present in ``df``; the others stay as they are (``grouped`` as in ``create_partitioned``)."""
    spark = df.sparkSession
    if not _dynamic_overwrite(spark, table):
        raise SchemaConflict(f"{table} was not created for partition-level overwrite")
    check_fits(df, table)
    parts = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    rows = df.select(*spark.table(table).columns)
    (rows if grouped else _rebalanced(rows, parts)).write.insertInto(table, overwrite=True)


def replace_batch(df: DataFrame, table: str, batch_id: str, column: str = "batch_id") -> None:
    """Stamp ``batch_id`` on the rows and replace that batch of ``table`` only.

    A new batch id adds rows, a replay of a batch replaces its rows (no
    duplicates), other batches survive, and a failed load leaves the old batch
    readable.  An empty delivery removes the batch.
    """
    check_batch_id(batch_id)
    spark = df.sparkSession
    stamped = df.withColumn(column, F.lit(batch_id))
    # All rows go to one partition, so each task writes one file at most.
    if not _exists(spark, table):
        create_partitioned(stamped, table, column, grouped=True)
        return
    if stamped.isEmpty():
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({column} = '{batch_id}')")
        return
    overwrite_partitions(stamped, table, grouped=True)


def replace_batches(df: DataFrame, table: str, batch_ids: Sequence[str], column: str = "batch_id") -> None:
    """Replace the listed batches of ``table`` by the rows of ``df``, which carry their batch, in one write.

    As with ``replace_batch``, other batches survive and a listed batch without
    rows is removed.  Rows of a batch that is not listed are refused.
    """
    for batch_id in batch_ids:
        check_batch_id(batch_id)
    delivered = set(_values(df, column))
    if not delivered <= set(batch_ids):
        raise ValueError(f"{table}: rows of batches that are not to be replaced: {sorted(map(str, delivered - set(batch_ids)))}")
    spark = df.sparkSession
    if not _exists(spark, table):
        create_partitioned(df, table, column)
        return
    if delivered:
        overwrite_partitions(df, table)
    for batch_id in sorted(set(batch_ids) - delivered):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({column} = '{batch_id}')")


def _values(df: DataFrame, column: str) -> list:
    """Distinct values of a partition column in ``df`` (one per partition, so a short list)."""
    return [r[0] for r in df.select(column).distinct().collect()]


def in_key_order(df: DataFrame, keys: Sequence[str], partition_by: str, rows: int = 0) -> DataFrame:
    """Deal rows out in ranges of their key, the partition column first.

    All rows of a key meet in one task, so grouping by the key moves no row
    again, and a partition value lies in few tasks, so neither does writing.
    ``rows`` is about how many there are (0: unknown); each task gets a bounded share of them.
    """
    order = [partition_by, *[k for k in keys if k != partition_by]]
    tasks = tasks_for(df.sparkSession, rows)
    return df.repartitionByRange(tasks, *order) if tasks else df.repartitionByRange(*order)


def _all_newer(delivered: DataFrame, present: DataFrame, version: str) -> bool:
    """Whether no delivered version is missing or less than any stored one; reads no keys."""
    least, missing = delivered.agg(F.min(version), F.count_if(F.col(version).isNull())).first()
    greatest = present.agg(F.max(version)).first()[0]
    return not missing and (greatest is None or least is None or least >= greatest)


def merged_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str], version: str, partition_by: str | None, created: str, updated: str, rows: int = 0
) -> DataFrame:
    """The stored rows as they are after an upsert of ``source``, in the columns of ``target``.

    Stored and delivered rows of a key are put side by side by one grouping,
    which moves each row once; a join and the write after it would take two moves.
    ``rows`` is about how many both have (0: unknown).
    """
    now, new = F.current_timestamp(), F.col("s__new")
    values = [c for c in source.columns if c not in keys]
    both = target.withColumn("s__new", F.lit(False)).unionByName(source.withColumn("s__new", F.lit(True)), allowMissingColumns=True)
    if partition_by:
        both = in_key_order(both, keys, partition_by, rows)
    pairs = both.groupBy(*keys).agg(
        F.first(F.when(new, F.struct(*values)), ignorenulls=True).alias("s"),
        F.first(F.when(~new, F.struct(*values, created, updated)), ignorenulls=True).alias("t"),
    )
    take = F.col("s").isNotNull() & (F.col("t").isNull() | (F.col(f"s.{version}") >= F.col(f"t.{version}")))
    return pairs.select(
        *keys,
        *[F.when(take, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in values],
        F.when(F.col("t").isNull(), now).otherwise(F.col(f"t.{created}")).alias(created),
        F.when(take, now).otherwise(F.col(f"t.{updated}")).alias(updated),
    ).select(*target.columns)


def upsert(
    source: DataFrame,
    table: str,
    keys: Sequence[str],
    version: str = "batch_id",
    partition_by: str | None = None,
    created: str = "created_timestamp",
    updated: str = "updated_timestamp",
    grouped: bool = False,
) -> None:
    """Version-guarded keyed upsert of ``source`` into ``table`` (created on first use).

    ``source`` must hold one row per key and no NULL key part.  A new key is
    inserted; a stored key takes every non-key column of the source row, NULLs
    included, only when the source ``version`` is greater than or equal to the
    stored one (as text); otherwise, and for keys missing from the source, the
    stored row is kept.  Nothing is deleted.  ``created`` is set on insert and
    kept on update; ``updated`` is set whenever the source row is taken.

    With ``partition_by`` (a key column) only the partitions holding rows
    that change are read, merged and rewritten; a delivery that changes no
    row writes nothing.  ``grouped`` says that ``source`` comes ``in_key_order``.
    """
    spark = source.sparkSession
    keys = list(keys)
    now = F.current_timestamp()
    _recover(spark, table)
    if not _exists(spark, table):
        first = source.withColumns({created: now, updated: now})
        if partition_by:
            create_partitioned(first, table, partition_by, grouped)
        else:
            write_table(first, table)
        return

    target = spark.table(table)
    expected = StructType([f for f in target.schema.fields if f.name not in (created, updated)])
    diff = schema_differences(source.schema, expected)
    if diff:
        raise SchemaConflict(f"{table}: " + "; ".join(diff))

    # Only delivered rows that change something are merged: new keys, or
    # versions not older than the stored one.  A delivery newer than all that
    # is stored changes something with every row; for others, finding the rows
    # reads just the key and version columns of the partitions the delivery
    # names.  Only the partitions holding changes are rewritten, so a stale
    # delivery rewrites nothing.
    # The delivery and its changing rows are written once each, as both are read again.
    source = stored(source)
    present = target
    if partition_by:
        present = present.where(F.col(partition_by).isin(_values(source, partition_by)))
    if not _all_newer(source, present, version):
        delivered, known = source, present.select(*keys, F.col(version).alias("t__version"))
        source = stored(
            delivered.join(known, keys, "left")
            .where(F.col("t__version").isNull() | (F.col(version) >= F.col("t__version")))
            .drop("t__version")
        )
        discard(delivered)
    if partition_by:
        touched = _values(source, partition_by)
        target = target.where(F.col(partition_by).isin(touched))
    changing = source.count()
    if not changing:
        discard(source)
        return

    merged = merged_rows(target, source, keys, version, partition_by, created, updated, rows=target.count() + changing)
    if partition_by:
        # New files only take the place of the old ones once all are written, so the table can be read meanwhile.
        overwrite_partitions(merged, table, grouped=True)
    else:
        write_table(merged, table)
    discard(source)
