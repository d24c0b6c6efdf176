"""Driver strength from who beat whom.

In every race that a driver lost to someone, the driver hands strength on to
those ahead.  A driver's strength is a small fixed part plus most of what the
beaten drivers hand on, so it counts more to beat a strong driver.  Finding it
means repeating the handing on until nothing changes any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans import silver
from paddock.session import Lakehouse, discard, stored

RACE = ["season", "round"]
# Strengths of up to this many drivers travel to every task (some 80 bytes each), so that the races stay where they are.
FEW_DRIVERS = 4_000_000
BUCKETS = 64


def write_race_places(results: DataFrame, table: str) -> None:
    """One row per race and driver: ``place`` and ``ahead``, the number of drivers with a smaller place.

    The rows of a race lie in one bucket, so later sums over a race move no row.
    """
    places = results.where(F.col("final_position") >= 1).groupBy(*RACE, "driver_id").agg(F.min("final_position").alias("place"))
    better = Window.partitionBy(*RACE).orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    places.repartition(BUCKETS, *RACE).withColumn("ahead", F.count(F.lit(1)).over(better)).write.bucketBy(BUCKETS, *RACE).saveAsTable(table)


def handed_on(places: DataFrame, drivers: DataFrame) -> DataFrame:
    """(driver_id, got): what each driver is handed by those they beat.

    In a race each one gives the same to all ahead, so a running sum over the
    places tells what each one gets.  No pair of drivers is ever listed.
    """
    worse = Window.partitionBy(*RACE).orderBy(F.desc("place")).rangeBetween(Window.unboundedPreceding, -1)
    given = places.join(drivers.select("driver_id", (F.col("strength") / F.col("lost")).alias("per_race")), "driver_id").select(
        *RACE, "place", "driver_id", F.when(F.col("ahead") > 0, F.col("per_race") / F.col("ahead")).otherwise(0.0).alias("given"))
    return given.withColumn("got", F.coalesce(F.sum("given").over(worse), F.lit(0.0))).groupBy("driver_id").agg(F.sum("got").alias("got"))


def strength_of(results: DataFrame, part: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """(driver_id, races, strength) from classified race results; the average strength is 1.

    Unbeaten drivers hand their strength to everyone alike, so the sum of all
    strengths stays the same in every round.  Changes shrink at least by
    ``part`` from round to round, and much faster where drivers of all seasons
    are linked by many races.  If no value changes by more than ``tolerance``
    times the fixed part, none is further than ``tolerance`` times itself from
    its exact value.
    """
    spark = results.sparkSession
    table = Lakehouse.fresh(spark, "strength").table("ops", "race_places")
    write_race_places(results, table)
    places = spark.table(table)
    now = stored(places.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("races"), F.nullif(F.count_if(F.col("ahead") > 0), F.lit(0)).alias("lost"), F.lit(1.0).alias("strength"), F.lit(1.0).alias("change")))
    while True:
        n, unbeaten, change = now.agg(
            F.count(F.lit(1)), F.coalesce(F.sum(F.when(F.col("lost").isNull(), F.col("strength"))), F.lit(0.0)), F.coalesce(F.max("change"), F.lit(0.0))).first()
        if change <= tolerance * (1 - part):
            break
        got = handed_on(places, F.broadcast(now) if n <= FEW_DRIVERS else now)
        strength = 1 - part + part * (F.col("got") + unbeaten / n)
        after = stored(now.join(got, "driver_id").select("driver_id", "races", "lost", strength.alias("strength"), F.abs(strength - F.col("strength")).alias("change")))
        discard(now)
        now = after
    spark.sql(f"DROP TABLE {table}")
    return now.select("driver_id", "races", "strength")


def driver_strength_from_defeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers of all seasons rated by whom they beat."""
    return strength_of(silver.current_feed_rows(spark, tables_dir, "results", ["final_position"]))
