"""Approximate summaries and sampling over every delivered result row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.sampling import stratified_exact_sample
from paddock.sources.feeds import read_feed

# Relative standard deviation of the distinct-count sketch (HyperLogLog++);
# the stated bound of 5% is five standard deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Shares at or above this are reported as heavy.
HEAVY_SHARE = 0.05


def approx_distinct_drivers_of(results: DataFrame) -> DataFrame:
    rows = results.where(F.col("season").isNotNull() & F.col("driverId").isNotNull())
    return rows.groupBy("season").agg(
        F.approx_count_distinct("driverId", rsd=DISTINCT_RSD).cast("double").alias("drivers_estimate")
    )


def approx_distinct_drivers_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct drivers entered per season, estimated with a mergeable HyperLogLog++ sketch."""
    return approx_distinct_drivers_of(read_feed(spark, tables_dir, "result_feed"))


def approx_points_quantiles_of(results: DataFrame) -> DataFrame:
    rows = results.where(F.col("season").isNotNull() & F.col("points").isNotNull())
    q = F.percentile_approx("points", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("season").agg(q.alias("q")).select(
        "season", F.col("q")[0].cast("float").alias("p50"), F.col("q")[1].cast("float").alias("p90")
    )


def approx_points_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of points per season from a mergeable quantile sketch."""
    return approx_points_quantiles_of(read_feed(spark, tables_dir, "result_feed"))


def heavy_constructors_of(results: DataFrame, threshold: float = HEAVY_SHARE) -> DataFrame:
    """Constructors holding at least ``threshold`` of all rows with a constructor.

    Counts are pre-aggregated per partition before the shuffle, so the
    exchange carries one row per constructor and partition; the shares are
    therefore exact, which meets any stated error bound.
    """
    rows = results.where(F.col("constructorId").isNotNull())
    per = rows.groupBy("constructorId").agg(F.count(F.lit(1)).alias("n"))
    total = rows.agg(F.count(F.lit(1)).alias("total")).first()["total"]
    shares = per.select(
        F.col("constructorId").alias("constructor_id"), (F.col("n") / F.lit(max(total, 1))).alias("share_estimate")
    )
    return shares.where(F.col("share_estimate") >= threshold)


def approx_heavy_constructors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constructors entering a large share of all delivered result rows."""
    return heavy_constructors_of(read_feed(spark, tables_dir, "result_feed"))


def sample_results_by_season(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A uniform sample of exactly ceil(fraction * n) delivered result rows from each season."""
    feed = read_feed(spark, tables_dir, "result_feed").drop("landed_at")
    return stratified_exact_sample(feed, "season", fraction, seed)
