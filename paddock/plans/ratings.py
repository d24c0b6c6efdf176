"""Driver ratings updated from head-to-head finishing order, season after season.

An Elo-style rating with rating periods: seasons are applied in order; within
a season every race is scored against the ratings at the start of the season
and the changes are summed.  A race with ``n`` entrants gives each entrant the
share of the other ``n - 1`` it finished ahead of (ties and mutual
non-classification count half), and an expected share from its rating
against the average rating of the rest of the field.  The change is
``K * (actual - expected)`` per race.

Scores depend only on finishing order, so they are computed once for every
race and stored partitioned by season; each rating period then reads one
partition, joins the current ratings and aggregates, with no driver pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.sinks import create_partitioned
from paddock.plans import silver
from paddock.session import Lakehouse, discard, stored

START_RATING = 1500.0
K_FACTOR = 24.0
SCALE = 400.0


def race_scores_of(results: DataFrame) -> DataFrame:
    """Per race entry: the share of the other entrants it finished ahead of, and the field size."""
    rows = results.where(F.col("season").isNotNull() & F.col("round").isNotNull()).select(
        "season", "round", "driver_id",
        F.coalesce(F.col("final_position"), F.lit(1 << 30)).alias("place"),
    )
    race = Window.partitionBy("season", "round")
    same = Window.partitionBy("season", "round", "place")
    ahead_of_me = F.rank().over(race.orderBy("place")) - 1
    tied = F.count(F.lit(1)).over(same) - 1
    n = F.count(F.lit(1)).over(race)
    scored = rows.select(
        "season", "round", "driver_id", n.alias("n"), ahead_of_me.alias("ahead"), tied.alias("tied")
    )
    return scored.where(F.col("n") >= 2).select(
        "season", "round", "driver_id", "n",
        ((F.col("n") - 1 - F.col("ahead") - F.col("tied") + 0.5 * F.col("tied")) / (F.col("n") - 1)).alias("actual"),
    )


def rate_season(scores: DataFrame, ratings: DataFrame) -> DataFrame:
    """Apply one season's races to ``ratings`` (driver_id, rating, races, last_season)."""
    entries = scores.join(ratings.select("driver_id", "rating"), "driver_id", "left").withColumn(
        "rating", F.coalesce(F.col("rating"), F.lit(START_RATING))
    )
    field_sum = F.sum("rating").over(Window.partitionBy("season", "round"))
    others = (field_sum - F.col("rating")) / (F.col("n") - 1)
    expected = 1.0 / (1.0 + F.pow(F.lit(10.0), (others - F.col("rating")) / SCALE))
    changes = entries.select(
        "driver_id",
        F.lit(None).cast("double").alias("rating"),
        (K_FACTOR * (F.col("actual") - expected)).alias("change"),
        F.lit(1).cast("bigint").alias("races"),
        F.col("season").alias("last_season"),
    )
    current = ratings.select("driver_id", "rating", F.lit(0.0).alias("change"), "races", "last_season")
    merged = current.unionByName(changes).groupBy("driver_id").agg(
        (F.coalesce(F.max("rating"), F.lit(START_RATING)) + F.sum("change")).alias("rating"),
        F.sum("races").alias("races"),
        F.max("last_season").alias("last_season"),
    )
    return merged


def ratings_of(lh: Lakehouse, results: DataFrame) -> DataFrame:
    spark = lh.spark
    table = lh.table("ops", "race_scores")
    create_partitioned(race_scores_of(results), table, "season")
    scores = spark.table(table)
    seasons = [r.season for r in scores.select("season").distinct().orderBy("season").collect()]
    ratings = spark.createDataFrame([], "driver_id string, rating double, races bigint, last_season int")
    for season in seasons:
        # The ratings feed two branches of the next period (scoring and the
        # merge), so they are written after every period, which keeps plans flat.
        before, ratings = ratings, stored(rate_season(scores.where(F.col("season") == season), ratings))
        discard(before)
    return ratings


def driver_season_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's rating after every season of current race results, with races rated and last season."""
    lh = Lakehouse.fresh(spark, "ratings")
    results = silver.current_feed_rows(spark, tables_dir, "results", ["final_position"])
    return ratings_of(lh, results)
