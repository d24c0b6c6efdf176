"""The history of race results: every version a keyed upsert has stored, with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.conform import drop_null_keys, keep_one_per_key
from paddock.operators.sinks import write_table
from paddock.plans import silver
from paddock.plans.entities import ENTITIES
from paddock.session import Lakehouse
from paddock.sources.feeds import read_feed


def result_versions(feed: DataFrame) -> DataFrame:
    """One row per key and delivery that inserted or updated it.

    Deliveries apply in the order in which their last files landed.  One older
    than what a key already holds leaves that key alone and makes no version.
    The versions of a key are at most as many as there are deliveries.
    """
    entity = ENTITIES["results"]
    applied = feed.groupBy("batch_id").agg(F.max("landed_at").alias("valid_from"))
    rows = silver.renamed(entity, feed.select(*entity.schema.fieldNames(), "source_file", "batch_id"))
    delivered = keep_one_per_key(drop_null_keys(rows, entity.keys), [*entity.keys, "batch_id"])
    in_order = Window.partitionBy(*entity.keys).orderBy("valid_from", "batch_id")
    stored = F.max("batch_id").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    versions = delivered.join(applied, "batch_id").withColumn("stored", stored).where("stored is null or batch_id >= stored")
    return versions.withColumn("valid_to", F.lead("valid_from").over(in_order)).select(
        *entity.keys, "batch_id", "valid_from", "valid_to", "points", "final_position", "status")


def result_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the history table from every delivery, so that a repeated delivery adds no version."""
    lh = Lakehouse.fresh(spark, "result_history")
    table = lh.table("silver", "results_history")
    write_table(result_versions(read_feed(spark, tables_dir, "result_feed")), table)
    return spark.table(table)
