"""How few shared races lead from one driver to another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.steps import steps_from
from paddock.sources.feeds import read_feed

SESSION = ["series", "season", "round", "session"]


def separation_of(results: DataFrame, starts: Sequence[str] | None = None) -> DataFrame:
    """(start_id, driver_id, steps) for every start driver and every driver of ``results``.

    Two drivers are one step apart if they took part in the same session.
    ``steps`` is null where no chain of sessions connects them.  Without
    ``starts``, the first and the last driver id are the start drivers.
    """
    if starts is None:
        starts = [d for d in results.agg(F.min("driverId"), F.max("driverId")).first() if d is not None]
    starts = list(dict.fromkeys(starts))
    drivers = results.where(F.col("driverId").isNotNull()).select(F.col("driverId").alias("member")).distinct()
    pairs = drivers.withColumn("start", F.explode(F.array(*map(F.lit, starts)).cast("array<string>")))
    return pairs.join(steps_from(results, "driverId", SESSION, starts), ["start", "member"], "left").select(
        F.col("start").alias("start_id"), F.col("member").alias("driver_id"), "steps")


def driver_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps of shared sessions from the first and the last driver to every driver of the support series."""
    return separation_of(read_feed(spark, tables_dir, "series_results"))
