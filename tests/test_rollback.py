"""A delivery taken back leaves the tables as if it had never arrived."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paddock.plans import rollback
from paddock.session import Lakehouse
from paddock.sources.feeds import read_feed

KEY = ["season", "round", "constructor_id", "driver_id", "session_type"]
BATCH = "2025-02"


def fact(spark, table) -> dict:
    return {tuple(r[k] for k in KEY): (r["batch_id"], r["points"], r["final_position"]) for r in spark.table(table).collect()}


def test_rollback_equals_never_delivered(spark, sf0001, monkeypatch):
    few = F.col("season").isNull() | F.col("season").isin(2012, 2017, 2020, 2024)  # few seasons keep the test short
    results, sprints = (read_feed(spark, sf0001, f).where(few).checkpoint() for f in ("result_feed", "sprint_feed"))
    # One driver of a season of their own, whom only this delivery holds.
    alone = results.where(F.col("batch_id") == BATCH).dropna(subset=["season", "round", "constructorId", "driverId"]).limit(1).withColumn("season", F.lit(1949))
    results = results.unionByName(alone).checkpoint()

    lh, never = Lakehouse.fresh(spark, "rolled_back"), Lakehouse.fresh(spark, "never")
    table = rollback.apply_all(lh, results, sprints)
    before = fact(spark, table)
    other = F.col("batch_id") != BATCH
    without = fact(spark, rollback.apply_all(never, results.where(other), sprints.where(other)))

    with monkeypatch.context() as m:
        m.setattr(rollback, "write_fact", lambda lh: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            rollback.roll_back(lh, BATCH)
    assert fact(spark, rollback.write_fact(lh)) == before

    changes = {tuple(r[k] for k in KEY): r for r in rollback.roll_back(lh, BATCH).collect()}
    after = fact(spark, table)
    keys_and_batches = lambda rows: {k: v[0] for k, v in rows.items()}
    assert keys_and_batches(after) == keys_and_batches(without)
    assert changes.keys() == {k for k, v in before.items() if v[0] == BATCH}
    for key, r in changes.items():
        assert (r.points_before, r.final_position_before) == before[key][1:]
        assert (r.batch_id_after, r.points_after, r.final_position_after) == after.get(key, (None, None, None))
        assert r.action == ("restored" if key in after else "removed")
    assert {r.action for r in changes.values()} == {"restored", "removed"}

    assert rollback.roll_back(lh, "1999-01").isEmpty()
    assert fact(spark, rollback.apply_all(lh, results, sprints)) == before
