"""How much of a result is the driver's, and how much the car's."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.two_way import two_way_effects
from paddock.plans import silver


def driver_effects_of(results: DataFrame) -> DataFrame:
    """(driver_id, entries, effect) from classified race results; a negative effect is better than the car.

    A finish is measured as its place's share of the last classified place in
    that race, so fields of any size compare.
    """
    placed = results.where(F.col("final_position") >= 1)
    last = placed.groupBy("season", "round").agg(F.max("final_position").alias("last"))
    shares = placed.join(last, ["season", "round"]).withColumn("share", F.col("final_position") / F.col("last"))
    observed = shares.groupBy(F.col("driver_id").alias("a"), F.struct("season", "constructor_id").alias("b")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("share").alias("total"))
    return two_way_effects(observed).select(F.col("a").alias("driver_id"), F.col("n").alias("entries"), "effect")


def driver_effect_beyond_car(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much better or worse each driver finishes than their team's car of the season explains."""
    return driver_effects_of(silver.current_feed_rows(spark, tables_dir, "results", ["final_position"]))
