"""Previewing what a raw results delivery would do to the championship before it is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans import lines, silver
from paddock.plans.analytics import STANDINGS_RESULT_COLUMNS, STANDINGS_SPRINT_COLUMNS, standings_of
from paddock.plans.entities import ENTITIES
from paddock.session import Lakehouse
from paddock.sources.feeds import read_feed


def changed_standings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Drivers whose points or rank differ between two standings, or who are only in the second."""
    old = before.select("season", "driver_id", F.col("points").alias("points_before"), F.col("rank").alias("rank_before"))
    new = after.select("season", "driver_id", F.col("points").alias("points_after"), F.col("rank").alias("rank_after"))
    same = F.col("points_before").eqNullSafe(F.col("points_after")) & F.col("rank_before").eqNullSafe(F.col("rank_after"))
    return new.join(old, ["season", "driver_id"], "left").where(~same).select(
        "season", "driver_id", "points_before", "points_after", "rank_before", "rank_after")


def delivery_standings_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the good lines of a raw delivery would change the driver standings; stored results stay as they are."""
    results = ENTITIES["results"]
    lh = Lakehouse.fresh(spark, "standings_impact")
    _, good = lines.split_lines(lh, read_feed(spark, tables_dir, "result_lines"))
    wanted = [*silver.delivered_columns(results, [*results.keys, *STANDINGS_RESULT_COLUMNS]), "batch_id"]
    feed = read_feed(spark, tables_dir, results.feed).select(*wanted)
    sprints = silver.current_feed_rows(spark, tables_dir, "sprints", STANDINGS_SPRINT_COLUMNS)

    def standings(delivered: DataFrame) -> DataFrame:
        return standings_of(silver.current_rows(results, delivered, STANDINGS_RESULT_COLUMNS), sprints, "driver_id")

    return changed_standings(standings(feed), standings(feed.unionByName(spark.table(good).select(*wanted))))
