"""Effects of two crossed groupings, such as drivers and cars, on one measured value.

Every observation is explained as ``m + x[a] + z[b]``: a constant, a number for
its unit in the first grouping and one for its unit in the second.  The numbers
minimise the squared errors plus the sum of all squared ``x`` and ``z``, which
gives one sparse linear system with as many unknowns as there are units.

``z`` is eliminated, as its equations are independent of each other once ``x``
is known.  The rest is solved by conjugate gradients.  A matrix product is two
joins and two grouped sums over the observed (a, b) pairs.  The pairs are stored
twice, in buckets of ``a`` and of ``b``, so that no round moves them again: only
vectors and sums are shuffled, with numbers in place of the units' names.  All
vectors stay in DataFrames, and the driver only sees scalars.  As ``m`` is not known
beforehand, the system is solved for the measured values and for the constant 1
side by side; both solutions give ``m``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.spread import tasks_for
from paddock.session import Lakehouse, discard, stored

SIDES = ("y", "one")


def _in_buckets(cells: DataFrame, column: str, table: str, rows: int) -> DataFrame:
    """The pairs stored in buckets of one column, so that joins on it leave them where they are."""
    spark = cells.sparkSession
    buckets = tasks_for(spark, rows) or spark.sparkContext.defaultParallelism
    cells.repartition(buckets, column).write.format("parquet").bucketBy(buckets, column).sortBy(column).saveAsTable(table)
    return spark.table(table)


def _product(cells: DataFrame, vector: DataFrame) -> DataFrame:
    """(b, y, one): what the units of ``a`` add up to in each ``b``, divided by the weight of ``b``."""
    vector = vector.select("a", *[f"p_{s}" for s in SIDES])
    return cells.join(vector, "a").groupBy("b").agg(*[(F.sum(F.col("n") * F.col(f"p_{s}")) / F.first("b_weight")).alias(s) for s in SIDES])


def _next_step(product: DataFrame, tolerance: float) -> dict[str, tuple[float, float]] | None:
    """How far to go and how to turn for each side, or None if both residuals are small enough."""
    by_weight = lambda x, y: F.coalesce(F.sum(F.col(x) * F.col(y) / F.col("weight")), F.lit(0.0))
    row = product.agg(*[
        c.alias(f"{name}_{s}") for s in SIDES for name, c in {
            "rr": F.coalesce(F.sum(F.col(f"r_{s}") * F.col(f"r_{s}")), F.lit(0.0)),
            "pq": F.coalesce(F.sum(F.col(f"p_{s}") * F.col(f"q_{s}")), F.lit(0.0)),
            "rz": by_weight(f"r_{s}", f"r_{s}"), "rq": by_weight(f"r_{s}", f"q_{s}"), "qq": by_weight(f"q_{s}", f"q_{s}")}.items()]).first()
    if all(math.sqrt(row[f"rr_{s}"]) <= tolerance for s in SIDES):
        return None
    found = {}
    for s in SIDES:
        far = row[f"rz_{s}"] / row[f"pq_{s}"] if row[f"pq_{s}"] > 0 else 0.0
        left = row[f"rz_{s}"] - 2 * far * row[f"rq_{s}"] + far * far * row[f"qq_{s}"]
        found[s] = far, max(left, 0.0) / row[f"rz_{s}"] if row[f"rz_{s}"] > 0 else 0.0
    return found


def two_way_effects(observed: DataFrame, tolerance: float = 1e-6, most_rounds: int = 1000) -> DataFrame:
    """(a, n, effect) for every unit ``a`` of ``observed`` (a, b, n, total).

    ``observed`` has one row per pair of units that occur together, with the
    number and the sum of their values.  Rounds end when the residual's length
    is at most ``tolerance``.  No eigenvalue of the system is below 1, so the
    solution is then at most that far from the exact one.
    """
    observed = stored(observed)
    b_units = stored(observed.groupBy("b").agg((F.sum("n") + 1.0).alias("b_weight"), F.sum("total").alias("b_total")).withColumn(
        "b_number", F.monotonically_increasing_id()))
    a_units = stored(observed.select("a").distinct().withColumn("a_number", F.monotonically_increasing_id()))
    weights = b_units.select(F.col("b_number").alias("b"), "b_weight", "b_total")
    cells = stored(observed.join(b_units, "b").join(a_units, "a").select(
        F.col("a_number").alias("a"), F.col("b_number").alias("b"), "n", "total", "b_weight", "b_total"))
    discard(observed)
    lh, pairs = Lakehouse.fresh(observed.sparkSession, "effects"), cells.count()
    tables = [lh.table("ops", f"pairs_by_{c}") for c in ("a", "b")]
    by_a, by_b = (_in_buckets(cells.select("a", "b", "n", "b_weight"), c, t, pairs) for c, t in zip(("a", "b"), tables, strict=True))
    state = cells.groupBy("a").agg(
        F.sum("n").alias("n"), (F.sum("n") + 1.0).alias("weight"), F.sum("total").alias("total"),
        F.sum(F.col("total") - F.col("n") * F.col("b_total") / F.col("b_weight")).alias("r_y"),
        F.sum(F.col("n") / F.col("b_weight")).alias("r_one"),
    ).withColumns({f"x_{s}": F.lit(0.0) for s in SIDES} | {f"p_{s}": F.col(f"r_{s}") / F.col("weight") for s in SIDES})
    before = None
    for _ in range(most_rounds):
        shared = by_b.join(_product(by_a, state), "b").groupBy("a").agg(*[F.sum(F.col("n") * F.col(s)).alias(f"q_{s}") for s in SIDES])
        product = stored(state.join(shared, "a").withColumns({f"q_{s}": F.col("weight") * F.col(f"p_{s}") - F.col(f"q_{s}") for s in SIDES}))
        if before is not None:
            discard(before)
        before, step = product, _next_step(product, tolerance)
        if step is None:
            break
        residual = {s: F.col(f"r_{s}") - step[s][0] * F.col(f"q_{s}") for s in SIDES}
        state = product.select("a", "n", "weight", "total", *[c.alias(name) for s in SIDES for name, c in {
            f"x_{s}": F.col(f"x_{s}") + step[s][0] * F.col(f"p_{s}"),
            f"r_{s}": residual[s],
            f"p_{s}": residual[s] / F.col("weight") + step[s][1] * F.col(f"p_{s}")}.items()])
    else:
        raise RuntimeError(f"the residual is still above {tolerance} after {most_rounds} rounds")

    # The constant makes all errors add up to 0; b's numbers follow from the solutions for a.
    solved = product.select("a", *[F.col(f"x_{s}").alias(f"p_{s}") for s in SIDES])
    second = _product(by_a, solved).join(weights, "b").select(
        (F.col("b_total") / F.col("b_weight") - F.col("y")).alias("y"), (1 - 1 / F.col("b_weight") - F.col("one")).alias("one"), (F.col("b_weight") - 1).alias("n"))
    b_sums = second.agg(*[F.sum(F.col("n") * F.col(s)) for s in SIDES]).first()
    a_sums = product.agg(F.sum("total"), F.sum("n"), *[F.sum(F.col("n") * F.col(f"x_{s}")) for s in SIDES]).first()
    for table in tables:
        observed.sparkSession.sql(f"DROP TABLE {table}")
    discard(cells)
    discard(b_units)
    constant = 0.0 if a_sums[1] is None else (a_sums[0] - a_sums[2] - b_sums[0]) / (a_sums[1] - a_sums[3] - b_sums[1])
    found = product.select(F.col("a").alias("a_number"), "n", (F.col("x_y") - constant * F.col("x_one")).alias("effect"))
    return found.join(a_units, "a_number").select("a", "n", "effect")
