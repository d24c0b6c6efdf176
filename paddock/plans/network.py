"""Teammate networks: drivers linked by driving for the same constructor in the same season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.graph import membership_components
from paddock.sources.feeds import read_feed


def teammate_components_of(results: DataFrame, sprints: DataFrame) -> DataFrame:
    cols = ["season", "constructorId", "driverId"]
    rows = results.select(*cols).unionByName(sprints.select(*cols)).where(
        F.col("season").isNotNull() & F.col("constructorId").isNotNull() & F.col("driverId").isNotNull()
    )
    comps = membership_components(rows, "driverId", ["season", "constructorId"])
    return comps.select(F.col("driverId").alias("driver_id"), "component", "size")


def teammate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's connected teammate network over all result and sprint deliveries."""
    return teammate_components_of(read_feed(spark, tables_dir, "result_feed"), read_feed(spark, tables_dir, "sprint_feed"))
