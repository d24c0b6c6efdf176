"""Exact-size stratified sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Strata up to this number travel to every task with their sizes (tens of bytes each); more are joined by key.
SMALL_STRATA = 100_000


def stratified_exact_sample(df: DataFrame, stratum: str, fraction: float, seed: int = 7) -> DataFrame:
    """Exactly ``ceil(fraction * n)`` rows from each stratum of ``n`` rows, uniformly without replacement.

    Every row draws a uniform key; a stratum's sample is its rows with the
    smallest keys.  The wanted size says within a few standard deviations
    where the last of them lies, so rows clearly below are taken unranked and
    only the narrow band around that place is ranked.  A stratum whose band
    misses the place is ranked whole, so the size is always exact.  NULL is
    one stratum.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    keyed = df.withColumn("_u", F.rand(seed)).withColumn("_s", F.coalesce(F.col(stratum).cast("string"), F.lit("\u0000null")))
    size, wanted = F.col("_n"), F.col("_k")
    slack = 4 * F.sqrt(wanted) + 16
    sizes = (
        keyed.groupBy("_s").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_k", F.ceil(size * F.lit(fraction)).cast("long"))
        .withColumns({"_low": (wanted - slack) / size, "_high": (wanted + slack) / size})
        .checkpoint()
    )
    sized = F.broadcast(sizes) if sizes.count() <= SMALL_STRATA else sizes
    pool = keyed.join(sized, "_s").where(F.col("_u") < F.col("_high")).checkpoint()
    below = F.col("_u") < F.col("_low")

    tally = pool.groupBy("_s").agg(F.count_if(below).alias("_below"), F.count(F.lit(1)).alias("_c"))
    places = sizes.select("_s", "_k").join(tally, "_s", "left").na.fill(0).select(
        "_s", (wanted - F.col("_below")).alias("_left"), wanted.between(F.col("_below"), F.col("_c")).alias("_hit")).checkpoint()
    hit, missed = places.where("_hit").drop("_hit"), places.where("not _hit").select("_s")

    def smallest(rows: DataFrame, count: str) -> DataFrame:
        ranked = rows.withColumn("_r", F.row_number().over(Window.partitionBy("_s").orderBy("_u")))
        return ranked.where(F.col("_r") <= F.col(count)).select(*df.columns)

    taken = pool.where(below).join(hit, "_s", "left_semi").select(*df.columns)
    edge = smallest(pool.where(~below).join(hit, "_s"), "_left")
    if missed.isEmpty():
        return taken.unionByName(edge)
    return taken.unionByName(edge).unionByName(smallest(keyed.join(sized, "_s").join(missed, "_s", "left_semi"), "_k"))
