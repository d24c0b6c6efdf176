"""Drivers' season totals kept current delivery by delivery, with a feed of what each delivery changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.sinks import create_partitioned, overwrite_partitions, replace_batch
from paddock.plans import bronze, silver
from paddock.plans.analytics import standings_of
from paddock.plans.entities import ENTITIES
from paddock.session import Lakehouse, discard, stored
from paddock.sources.feeds import read_feed

SESSIONS = ("results", "sprints")
TOTALS = ["season", "driver_id", "points", "wins", "starts"]
CHANGES = ["season", "driver_id", "change", "points", "wins", "starts", "points_change"]


def _stored_sessions(lh: Lakehouse, name: str) -> DataFrame:
    """The silver rows of races or sprints, none before their first delivery."""
    entity = ENTITIES[name]
    table = lh.table("silver", silver.current_table(entity))
    if lh.spark.catalog.tableExists(table):
        return lh.spark.table(table).select(*entity.keys, "points", "final_position", "batch_id")
    return lh.spark.createDataFrame(
        [], "season int, round int, constructor_id string, driver_id string, points float, final_position int, batch_id string")


def changed_totals(lh: Lakehouse, batch_id: str) -> DataFrame:
    """Totals that differ from the totals table now that a delivery has been applied.

    A silver row carries the delivery it came from, so the rows of this one
    name the drivers to count again, and only their seasons are read.
    """
    results, sprints = (_stored_sessions(lh, name) for name in SESSIONS)
    touched = results.unionByName(sprints).where(F.col("batch_id") == F.lit(batch_id)).select("season", "driver_id").distinct()
    seasons = [r["season"] for r in touched.select("season").distinct().collect()]
    again = lambda rows: rows.where(F.col("season").isin(seasons)).join(touched, ["season", "driver_id"], "left_semi")
    now = standings_of(again(results), again(sprints), "driver_id").select(*TOTALS)
    table = lh.table("gold", "driver_totals")
    if not lh.spark.catalog.tableExists(table):
        return now.select("season", "driver_id", F.lit("added").alias("change"), "points", "wins", "starts", F.col("points").alias("points_change"))
    old = lh.spark.table(table).where(F.col("season").isin(seasons)).select(
        "season", "driver_id", *[F.col(c).alias(f"old_{c}") for c in TOTALS[2:]])
    # Sums of floats can differ in their last digits when the same rows are added in another order.
    same = (F.abs(F.col("points") - F.col("old_points")) < 1e-6) & (F.col("wins") == F.col("old_wins")) & (F.col("starts") == F.col("old_starts"))
    new = F.col("old_points").isNull()
    return now.join(old, ["season", "driver_id"], "left").where(new | ~same).select(
        "season", "driver_id", F.when(new, "added").otherwise("changed").alias("change"), "points", "wins", "starts",
        (F.col("points") - F.coalesce("old_points", F.lit(0.0))).alias("points_change"))


def publish_changes(lh: Lakehouse, batch_id: str) -> int:
    """Publish what a delivery changed, bring the totals up to date and return the number of changes.

    The changes are published first.  If a run stops in between, the next one
    finds the same changes and replaces them.  A delivery that changes nothing,
    such as a repeated one, leaves both tables as they are; only seasons with a
    change are rewritten.
    """
    changes = stored(changed_totals(lh, batch_id).select(*CHANGES))
    count = changes.count()
    if count:
        replace_batch(changes, lh.table("gold", "driver_total_changes"), batch_id)
        table = lh.table("gold", "driver_totals")
        if lh.spark.catalog.tableExists(table):
            seasons = [r["season"] for r in changes.select("season").distinct().collect()]
            kept = lh.spark.table(table).where(F.col("season").isin(seasons)).join(changes, ["season", "driver_id"], "left_anti")
            overwrite_partitions(kept.select(*TOTALS).unionByName(changes.select(*TOTALS)), table)
        else:
            create_partitioned(changes.select(*TOTALS), table, "season")
    discard(changes)
    return count


def apply_delivery(lh: Lakehouse, feeds: dict[str, DataFrame], batch_id: str) -> int:
    """Take one delivery of races and sprints through bronze and silver, then publish what it changed."""
    for name, feed in feeds.items():
        rows = bronze.feed_batch(feed, ENTITIES[name], batch_id)
        if not rows.isEmpty():
            silver.apply_batch(lh, ENTITIES[name], rows, batch_id)
    return publish_changes(lh, batch_id)


def in_landing_order(feeds: dict[str, DataFrame]) -> list[str]:
    """The delivery ids of all feeds by their latest landing time, ties by id."""
    landed = [feed.select("batch_id", "landed_at") for feed in feeds.values()]
    rows = landed[0].unionByName(landed[1]).groupBy("batch_id").agg(F.max("landed_at").alias("last")).orderBy("last", "batch_id").collect()
    return [r["batch_id"] for r in rows]


def standings_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every delivery added to or changed in drivers' season totals."""
    lh = Lakehouse.fresh(spark, "standings_changes")
    feeds = {name: read_feed(spark, tables_dir, ENTITIES[name].feed) for name in SESSIONS}
    for batch_id in in_landing_order(feeds):
        apply_delivery(lh, feeds, batch_id)
    return spark.table(lh.table("gold", "driver_total_changes")).select("batch_id", *CHANGES)
