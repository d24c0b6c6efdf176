"""When each season's championship was decided.

After round r of a season the leader can no longer be caught when the gap
to the best other driver exceeds what one driver can still score: the rounds
left times the most points any driver scored in a single round (race and
sprint together) of that season.  The clinch round is the earliest round
where that holds; it is NULL when the season ends level at the top.

Points are never negative, so a driver's running total never falls.  Whoever
is among the season's best two after a round was therefore among the best two
of the drivers entered in their own latest round.  Only those two rows per
round are kept; the standing after a round is read from the rows up to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans import silver
from paddock.session import ensure_checkpoint_dir


def clinch_rounds_of(results: DataFrame, sprints: DataFrame) -> DataFrame:
    cols = ["season", "round", "driver_id", F.col("points").cast("double").alias("pts")]
    rows = results.select(*cols).unionByName(sprints.select(*cols)).where(
        F.col("season").isNotNull() & F.col("round").isNotNull()
    )
    ensure_checkpoint_dir(results.sparkSession)
    # Round totals are far smaller than the result rows and are read several
    # times below; a reliable checkpoint keeps them from being recomputed.
    per_round = rows.groupBy("season", "round", "driver_id").agg(
        F.coalesce(F.sum("pts"), F.lit(0.0)).alias("round_points")
    ).checkpoint()
    calendar = results.where(F.col("season").isNotNull() & F.col("round").isNotNull()).select("season", "round").union(
        per_round.select("season", "round")
    ).distinct()
    calendar = calendar.withColumn(
        "idx", F.row_number().over(Window.partitionBy("season").orderBy("round"))
    ).checkpoint()
    seasons = calendar.groupBy("season").agg(F.max("idx").alias("rounds"))
    best_round = per_round.groupBy("season").agg(F.max("round_points").alias("max_round_points"))

    by_driver = Window.partitionBy("season", "driver_id").orderBy("idx")
    totals = per_round.join(calendar, ["season", "round"]).withColumn(
        "total", F.sum("round_points").over(by_driver.rowsBetween(Window.unboundedPreceding, 0)))
    best_first = Window.partitionBy("season", "idx").orderBy(F.desc("total"), F.desc("driver_id"))
    best_two = totals.withColumn("place", F.row_number().over(best_first)).where("place <= 2").groupBy("season", "idx").agg(
        F.collect_list(F.struct("total", "driver_id")).alias("best"))
    so_far = F.flatten(F.collect_list("best").over(Window.partitionBy("season").orderBy("idx")))
    lead = (
        calendar.join(best_two, ["season", "idx"], "left")
        .select("season", "idx", so_far.alias("best"))
        .withColumn("top", F.array_max("best"))
        .withColumn("next", F.array_max(F.filter("best", lambda x: x["driver_id"] != F.col("top.driver_id"))))
        .select("season", "idx", F.col("top.total").alias("leader_points"), F.col("top.driver_id").alias("leader"),
                F.col("next.total").alias("runner_up_points"))
    )
    table = (
        lead.join(seasons, "season")
        .join(best_round, "season")
        .join(calendar, ["season", "idx"])
        .withColumn("rounds_left", F.col("rounds") - F.col("idx"))
        .withColumn(
            "decided",
            (F.col("leader_points") - F.coalesce(F.col("runner_up_points"), F.lit(0.0)))
            > F.col("rounds_left") * F.col("max_round_points"),
        )
    )
    first = table.where("decided").groupBy("season").agg(
        F.min(F.struct("idx", "round", "leader", "leader_points", "runner_up_points", "rounds_left")).alias("c")
    )
    return seasons.join(first, "season", "left").select(
        "season",
        F.col("c.round").alias("clinch_round"),
        F.col("c.leader").alias("champion"),
        F.col("c.leader_points").alias("points_at_clinch"),
        F.col("c.runner_up_points").alias("runner_up_points"),
        F.col("c.rounds_left").alias("rounds_left"),
        F.col("rounds").cast("int").alias("rounds_in_season"),
    )


def championship_clinch_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each season, the earliest round after which the points leader could not be caught."""
    return clinch_rounds_of(
        silver.current_feed_rows(spark, tables_dir, "results", ["points"]),
        silver.current_feed_rows(spark, tables_dir, "sprints", ["points"]),
    )
