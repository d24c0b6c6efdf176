"""Driver effects against a dense solution of the same least squares problem."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from paddock.operators.two_way import _in_buckets, _product
from paddock.plans import effects, silver
from paddock.session import Lakehouse


def dense(rows) -> dict[str, tuple[int, float]]:
    last = {}
    for r in rows:
        last[r["season"], r["round"]] = max(last.get((r["season"], r["round"]), 0), r["final_position"])
    drivers = {d: i for i, d in enumerate(sorted({r["driver_id"] for r in rows}))}
    cars = {c: i for i, c in enumerate(sorted({(r["season"], r["constructor_id"]) for r in rows}))}
    size = len(drivers) + len(cars)
    left, right = np.diag([*[1.0] * size, 0.0]), np.zeros(size + 1)
    for r in rows:
        at = [drivers[r["driver_id"]], len(drivers) + cars[r["season"], r["constructor_id"]], size]
        left[np.ix_(at, at)] += 1
        right[at] += r["final_position"] / last[r["season"], r["round"]]
    solution, entries = np.linalg.solve(left, right), {}
    for r in rows:
        entries[r["driver_id"]] = entries.get(r["driver_id"], 0) + 1
    return {d: (entries[d], solution[i]) for d, i in drivers.items()}


def same(found, expected) -> bool:
    found = {r["driver_id"]: (r["entries"], r["effect"]) for r in found}
    return found.keys() == expected.keys() and all(found[d][0] == n and abs(found[d][1] - x) < 1e-5 for d, (n, x) in expected.items())


def test_effects_equal_the_dense_solution(spark, sf0001):
    results = silver.current_feed_rows(spark, sf0001, "results", ["final_position"]).checkpoint()
    rows = results.where("final_position >= 1").collect()
    assert same(effects.driver_effects_of(results).collect(), dense(rows))


def test_small_and_empty_fields(spark):
    data = [(2000, 1, "a", "x", 1), (2000, 1, "a", "y", 2), (2000, 1, "b", "z", None), (2000, 2, "b", "z", 0), (2001, 1, "c", "w", 7), (2001, 1, "c", "w", 7)]
    results = spark.createDataFrame(data, "season int, round int, constructor_id string, driver_id string, final_position int")
    placed = [r for r in results.collect() if r["final_position"]]
    assert same(effects.driver_effects_of(results).collect(), dense(placed))
    assert effects.driver_effects_of(results.where(F.lit(False))).isEmpty()


def test_rounds_leave_the_pairs_where_they_are(spark):
    """With vectors too large to send to every task, only the vector and the sums are shuffled."""
    before = {c: spark.conf.get(c) for c in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.shuffle.partitions")}
    try:
        for c, value in zip(before, ("-1", "200"), strict=True):
            spark.conf.set(c, value)
        pairs = spark.range(100).selectExpr("id % 10 AS a", "id % 7 AS b", "1L AS n", "2D AS b_weight")
        stored = _in_buckets(pairs, "a", Lakehouse.fresh(spark, "pairs").table("ops", "pairs"), 100)
        sums = _product(stored, spark.range(10).selectExpr("id AS a", "1D AS p_y", "1D AS p_one"))
        plan = sums._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 2, plan
        assert {r.b: r.y for r in sums.collect()} == {b: len(range(b, 100, 7)) / 2 for b in range(7)}
    finally:
        for c, value in before.items():
            spark.conf.set(c, value)
