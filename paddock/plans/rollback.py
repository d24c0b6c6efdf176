"""Taking a faulty delivery of results and sprints back out of every layer.

``roll_back`` puts each stored row that came from the delivery back to what
the other deliveries say of its key, or removes it if they say nothing.  All
rows are worked out and written aside before any table changes, and silver is
put back if a later step fails.  The delivery leaves bronze and the log of
applied deliveries last, so a mended one can be applied again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.sinks import overwrite_partitions, replace_batch, write_table
from paddock.plans import bronze, gold, silver
from paddock.plans.concurrency import run_all
from paddock.plans.entities import ENTITIES, Entity
from paddock.session import Lakehouse, discard, stored
from paddock.sources.feeds import read_feed

SESSIONS = {"results": "RACE", "sprints": "SPRINT"}
CHANGES = ("points", "final_position")


@dataclass
class SilverChange:
    """The seasons of one silver table that a rollback touches, before and after, and the rows that change."""

    table: str
    seasons: list[int]
    before: DataFrame
    after: DataFrame
    changes: DataFrame


def prepare(lh: Lakehouse, entity: Entity, batch_id: str) -> SilverChange:
    """Work out the silver rows without one delivery; no table changes yet."""
    spark, keys = lh.spark, list(entity.keys)
    table = lh.table("silver", silver.current_table(entity))
    from_batch = F.col("batch_id") == F.lit(batch_id)
    seasons = [r["season"] for r in spark.table(table).where(from_batch).select("season").distinct().collect()]
    before = stored(spark.table(table).where(F.col("season").isin(seasons)))
    faulty = before.where(from_batch)

    delivered = faulty.select(*[F.col(k).alias(d) for k, d in zip(keys, entity.delivered_keys, strict=True)])
    others = spark.table(lh.table("bronze", bronze.batch_table(entity))).where(~from_batch & F.col("season").isin(seasons))
    earlier = silver.conform(
        entity, others.join(delivered, list(entity.delivered_keys), "left_semi"), key_filter=True, dedup="key", number=faulty.count())
    restored = stored(earlier.join(faulty.select(*keys, "created_timestamp"), keys).withColumn("updated_timestamp", F.current_timestamp()))
    after = stored(before.where(~from_batch).unionByName(restored))
    changes = stored(faulty.select(*keys, *[F.col(c).alias(f"{c}_before") for c in CHANGES]).join(
        restored.select(*keys, F.col("batch_id").alias("batch_id_after"), *[F.col(c).alias(f"{c}_after") for c in CHANGES]), keys, "left"))
    discard(restored)
    return SilverChange(table, seasons, before, after, changes)


def put_seasons(rows: DataFrame, table: str, seasons: list[int]) -> None:
    """Make ``rows`` all that the table holds of these seasons."""
    if not seasons:
        return
    overwrite_partitions(rows, table)
    filled = {r["season"] for r in rows.select("season").distinct().collect()}
    for season in set(seasons) - filled:
        rows.sparkSession.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (season = {season})")


def write_fact(lh: Lakehouse) -> str:
    """Rebuild the gold session fact from the silver results and sprints."""
    current = {n: lh.spark.table(lh.table("silver", silver.current_table(ENTITIES[n]))) for n in SESSIONS}
    table = lh.table("gold", "fact_session_results_current")
    write_table(gold.session_fact(current["results"], current["sprints"], keep=("batch_id",)), table)
    return table


def roll_back(lh: Lakehouse, batch_id: str) -> DataFrame:
    """Take one delivery of results and sprints back; returns the rows that changed.

    A row is ``restored`` to the values of the greatest other delivery that
    holds its key, or ``removed``.  Rows that a later delivery had already
    replaced stay as they are.
    """
    found = {name: prepare(lh, ENTITIES[name], batch_id) for name in SESSIONS}
    try:
        for change in found.values():
            put_seasons(change.after, change.table, change.seasons)
        write_fact(lh)
    except Exception:
        for change in found.values():
            put_seasons(change.before, change.table, change.seasons)
        raise
    for name, change in found.items():
        table = lh.table("bronze", bronze.batch_table(ENTITIES[name]))
        replace_batch(lh.spark.table(table).drop("batch_id").limit(0), table, batch_id)
        silver.forget_batch(lh, ENTITIES[name], batch_id)
        discard(change.before)
        discard(change.after)
    races, sprints = (found[n].changes.withColumn("session_type", F.lit(s)) for n, s in SESSIONS.items())
    return races.unionByName(sprints).select(
        "season", "round", "constructor_id", "driver_id", "session_type",
        F.when(F.col("batch_id_after").isNull(), "removed").otherwise("restored").alias("action"),
        "points_before", "final_position_before", "batch_id_after", "points_after", "final_position_after")


def apply_all(lh: Lakehouse, results: DataFrame, sprints: DataFrame) -> str:
    """Apply every delivery not applied yet, then rebuild the session fact."""
    feeds = {"results": results, "sprints": sprints}
    run_all({n: (lambda n=n: silver.apply_batches(lh, ENTITIES[n], feeds[n])) for n in SESSIONS})
    return write_fact(lh)


def rollback_delivery(spark: SparkSession, tables_dir: str, batch_id: str = "2025-02") -> DataFrame:
    """Apply every delivery of results and sprints, take one back out, and list what that changed."""
    lh = Lakehouse.fresh(spark, "rollback")
    for layer in lh.LAYERS:
        lh.database(layer)
    apply_all(lh, read_feed(spark, tables_dir, "result_feed"), read_feed(spark, tables_dir, "sprint_feed"))
    return roll_back(lh, batch_id)
