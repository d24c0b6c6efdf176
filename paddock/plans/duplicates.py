"""Drivers who are probably recorded twice under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.dates import parse_mixed_date
from paddock.operators.similar import similar_texts
from paddock.plans import silver
from paddock.session import stored


def duplicate_candidates_of(drivers: DataFrame, most: int = 2) -> DataFrame:
    """Pairs of drivers (driver_id, driver_name, date_of_birth) whose names differ by at most ``most`` edits.

    Case and outer spaces don't count; drivers without a name are left out.
    Similar names are found among the different names, and only then stand for
    all drivers that bear them.
    """
    named = stored(drivers.select("driver_id", F.trim(F.lower("driver_name")).alias("text"), parse_mixed_date("date_of_birth").alias("born")).where("text != ''"))
    names = similar_texts(named, most)
    side = lambda s: named.select(F.col("driver_id").alias(f"id_{s}"), F.col("text").alias(s), F.col("born").alias(f"born_{s}"))
    equal = side("a").join(side("b").withColumnRenamed("b", "a"), "a").where("id_a < id_b").withColumn("distance", F.lit(0))
    both = names.join(side("a"), "a").join(side("b"), "b")
    columns = ["id_a", "id_b", "distance", "born_a", "born_b"]
    return equal.select(*columns).unionByName(both.select(*columns)).select(
        F.least("id_a", "id_b").alias("driver_a"), F.greatest("id_a", "id_b").alias("driver_b"), "distance",
        (F.col("born_a") == F.col("born_b")).alias("same_birth_date"))


def duplicate_driver_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of current drivers with equal or nearly equal names."""
    return duplicate_candidates_of(silver.current_feed_rows(spark, tables_dir, "drivers", ["driver_name", "date_of_birth"]))
