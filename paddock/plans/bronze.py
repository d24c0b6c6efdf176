"""Bronze: delivered rows kept as read, plus lineage.

Rows arrive either as landing files (``read_landing``: CSV, JSON lines or
JSON-array documents read strictly against the declared schema) or from a
landing table of already delivered rows (``feed_batch``).  Either way the
bronze row is the declared fields, ``source_file`` and ``ingestion_timestamp``;
text, case, white space, NULLs and repeated rows are kept untouched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.sinks import replace_batch, write_table
from paddock.plans.entities import ENTITIES, Entity
from paddock.session import Lakehouse
from paddock.sources.feeds import deliveries, delivered_rows, read_feed
from paddock.sources.files import batch_path, read_csv_by_name, read_json, with_lineage


def stamp_load(delivered: DataFrame) -> DataFrame:
    """Bronze rows of one load: the delivered rows and the load's run time."""
    return delivered.withColumn("ingestion_timestamp", F.current_timestamp())


def landing_path(entity: Entity, root: str, batch_id: str) -> str:
    """Where a delivery of ``entity`` lies: its file or a folder of files named like the entity."""
    names = sorted({entity.landing, entity.name})
    return batch_path(root, batch_id, names[0] if len(names) == 1 else "{" + ",".join(names) + "}")


def read_landing(spark: SparkSession, entity: Entity, root: str, batch_id: str) -> DataFrame:
    """Read one delivery of ``entity`` from ``<root>/<batch_id>/`` strictly, with lineage.

    ``source_file`` is the file's path relative to the parent of ``root``.
    """
    path = landing_path(entity, root, batch_id)
    if entity.fmt == "csv":
        scans = read_csv_by_name(spark, path, entity.schema)
    else:
        scans = [read_json(spark, path, entity.schema, multiline=entity.fmt != "json")]
    parent = root.rstrip("/").rsplit("/", 1)[0]
    return reduce(DataFrame.unionByName, [
        with_lineage(df, relative_to=parent).select(*entity.schema.fieldNames(), "source_file", "ingestion_timestamp") for df in scans
    ])


def feed_batch(feed: DataFrame, entity: Entity, batch_id: str) -> DataFrame:
    """Bronze rows of one delivery taken from a landing table."""
    return stamp_load(delivered_rows(feed, entity.schema, batch_id))


def load_full(lh: Lakehouse, entity: Entity, rows: DataFrame) -> str:
    """Replace the whole bronze table of ``entity`` with one delivery."""
    table = lh.table("bronze", entity.name)
    write_table(rows, table)
    return table


def load_batch(lh: Lakehouse, entity: Entity, rows: DataFrame, batch_id: str, table: str | None = None) -> str:
    """Replace one batch of the ``batch_id``-partitioned bronze table of ``entity``."""
    table = table or lh.table("bronze", batch_table(entity))
    replace_batch(rows, table, batch_id)
    return table


def batch_table(entity: Entity) -> str:
    """Bronze name of the batch-partitioned table (circuits are always loaded by batch)."""
    return entity.name if entity.name == "circuits" else f"{entity.name}_by_batch"


def load_all_batches(lh: Lakehouse, entity: Entity, feed: DataFrame) -> str:
    """Load every delivery of a landing table, one batch at a time in landing order."""
    table = lh.table("bronze", batch_table(entity))
    for batch_id, _ in deliveries(feed):
        load_batch(lh, entity, feed_batch(feed, entity, batch_id), batch_id, table)
    return table


def _by_batch_columns(entity: Entity) -> list[str]:
    return ["batch_id", *entity.schema.fieldNames(), "source_file", "ingestion_timestamp"]


def _full_columns(entity: Entity) -> list[str]:
    return [*entity.schema.fieldNames(), "source_file", "ingestion_timestamp"]


def _one_delivery(spark: SparkSession, tables_dir: str, name: str, batch_id: str) -> DataFrame:
    entity = ENTITIES[name]
    lh = Lakehouse.fresh(spark, f"bronze_{name}")
    feed = read_feed(spark, tables_dir, entity.feed)
    table = load_full(lh, entity, feed_batch(feed, entity, batch_id))
    return spark.table(table).select(*_full_columns(entity))


def bronze_circuits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every circuit delivery into the batch-partitioned bronze circuits table."""
    entity = ENTITIES["circuits"]
    lh = Lakehouse.fresh(spark, "bronze_circuits")
    table = load_all_batches(lh, entity, read_feed(spark, tables_dir, entity.feed))
    return spark.table(table).select(*_by_batch_columns(entity))


def bronze_results_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every results delivery into a batch-partitioned bronze results table."""
    entity = ENTITIES["results"]
    lh = Lakehouse.fresh(spark, "bronze_results_by_batch")
    table = load_all_batches(lh, entity, read_feed(spark, tables_dir, entity.feed))
    return spark.table(table).select(*_by_batch_columns(entity))


def bronze_races(spark: SparkSession, tables_dir: str, batch_id: str = "2025-01") -> DataFrame:
    """Replace the bronze races table with one delivery of ``races.csv``."""
    return _one_delivery(spark, tables_dir, "races", batch_id)


def bronze_constructors(spark: SparkSession, tables_dir: str, batch_id: str = "2025-01") -> DataFrame:
    """Replace the bronze constructors table with one delivery of ``constructors.json``."""
    return _one_delivery(spark, tables_dir, "constructors", batch_id)


def bronze_drivers(spark: SparkSession, tables_dir: str, batch_id: str = "2025-01") -> DataFrame:
    """Replace the bronze drivers table with one delivery of ``drivers.json`` (nested name kept)."""
    return _one_delivery(spark, tables_dir, "drivers", batch_id)


def bronze_results(spark: SparkSession, tables_dir: str, batch_id: str = "2025-01") -> DataFrame:
    """Replace the bronze results table with one delivery of the ``results/`` folder."""
    return _one_delivery(spark, tables_dir, "results", batch_id)


def bronze_sprints(spark: SparkSession, tables_dir: str, batch_id: str = "2025-01") -> DataFrame:
    """Replace the bronze sprints table with one delivery of the ``sprints/`` folder."""
    return _one_delivery(spark, tables_dir, "sprints", batch_id)
