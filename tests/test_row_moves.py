"""How often rows are moved between tasks, and that no reading task has to gather them first.

All rows are made up for the tests.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from paddock.operators.sinks import merged_rows, upsert
from paddock.plans import quality, silver
from paddock.plans.entities import ENTITIES
from paddock.session import Lakehouse
from paddock.sources.schemas import RESULTS

LINEAGE = "batch_id string, source_file string"


def _plan(df) -> str:
    """The physical plan before it runs, from the result down to the inputs."""
    return df._jdf.queryExecution().executedPlan().toString()


def _results(spark, *rows):
    """Delivered results given as (driver, points, batch)."""
    made = [(date(1999, 5, 2), "some race", 3, 1999, None, "team", d, 1, 50, 7, p, None, "R", "Engine", b, "file") for d, p, b in rows]
    names = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RESULTS.fields)
    return spark.createDataFrame(made, f"{names}, {LINEAGE}")


def test_conflicts_are_counted_with_one_move(spark):
    rows = _results(spark, ("a", 1.0, "2025-01"), ("a", 2.0, "2025-03"), ("a", 1.0, "2025-03"), ("a", 1.0, "2025-03"),
                    ("b", 0.0, "2025-01"), ("b", -0.0, "2025-02"), ("c", 1.0, "2025-01"), ("c", 2.0, "2025-01"))
    found = quality.conflicting_results_of(rows)
    assert _plan(found).count("Exchange") == 1
    assert [tuple(r)[3:] for r in found.collect()] == [("a", 2, 2, "2025-01", "2025-03")]


def test_exact_copies_are_removed_after_rows_met_by_key(spark):
    rows = _results(spark, ("a", 1.0, "2025-01"), ("a", 1.0, "2025-01"), ("a", 2.0, "2025-01"), (None, 1.0, "2025-01"))
    kept = silver.conform(ENTITIES["results"], rows.withColumn("ingestion_timestamp", F.current_timestamp()))
    plan = _plan(kept)
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan[plan.index("Exchange"):]
    assert sorted(r.points for r in kept.collect()) == [1.0, 2.0]


def test_merging_a_delivery_moves_stored_rows_once(spark):
    keys = ["season", "k"]
    stored = spark.createDataFrame([(1999, "a", "old", "2"), (1999, "b", "old", "2"), (2000, "a", "old", "2")], "season int, k string, v string, batch_id string")
    stored = stored.withColumns({"created": F.lit(1), "updated": F.lit(1)}).withColumns({c: F.timestamp_seconds(c) for c in ("created", "updated")})
    new = spark.createDataFrame([(1999, "a", None, "3"), (1999, "b", "stale", "1"), (1999, "c", "new", "1")], "season int, k string, v string, batch_id string")
    merged = merged_rows(stored, new, keys, "batch_id", "season", "created", "updated")
    assert _plan(merged).count("Exchange") == 1
    got = {(r.season, r.k): (r.v, r.batch_id, r.created.year == 1970, r.updated.year == 1970) for r in merged.collect()}
    assert got == {
        (1999, "a"): (None, "3", True, False), (1999, "b"): ("old", "2", True, True),
        (1999, "c"): ("new", "1", False, False), (2000, "a"): ("old", "2", True, True)}


def test_a_version_that_is_missing_replaces_nothing(spark):
    table = Lakehouse.fresh(spark, "versions").table("silver", "rows")
    rows = lambda *r: spark.createDataFrame(r, "season int, k string, v string, batch_id string")
    upsert(rows((1999, "a", "first", "1"), (1999, "b", "first", "1")), table, ["season", "k"], partition_by="season")
    upsert(rows((1999, "a", "none", None), (1999, "b", "second", "2")), table, ["season", "k"], partition_by="season")
    assert sorted((r.k, r.v) for r in spark.table(table).collect()) == [("a", "first"), ("b", "second")]
