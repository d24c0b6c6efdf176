"""Gold tables kept current delivery by delivery against the latest row of every key."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from paddock.plans import gold, pipeline, silver
from paddock.plans.entities import ENTITIES
from paddock.session import Lakehouse
from paddock.sources.feeds import deliveries, read_feed


def test_gold_equals_a_full_rebuild(spark, sf0001):
    lh = Lakehouse.fresh(spark, "test_incremental")
    names = ("constructors", "results", "sprints")
    landed = {}
    for name in names:
        for batch_id, at in deliveries(read_feed(spark, sf0001, ENTITIES[name].feed)):
            landed.setdefault(batch_id, []).append((at, name))
    for batch_id in sorted(landed, key=lambda b: (min(landed[b]), b)):
        pipeline.run_incremental(lh, sf0001, batch_id, [name for _, name in sorted(landed[batch_id])], rebuild_gold=batch_id == max(landed, key=lambda b: (min(landed[b]), b)))

    columns = ["season", "round", "constructor_id", "driver_id", "session_type", "batch_id"]
    sessions = [silver.current_feed_rows(spark, sf0001, n).withColumn("session_type", F.lit(kind)) for n, kind in (("results", "RACE"), ("sprints", "SPRINT"))]
    rebuilt = sessions[0].select(*columns).union(sessions[1].select(*columns))
    stored = spark.table(lh.table("gold", "fact_session_results_current")).select(*columns)
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, rebuilt.collect()))
    teams = spark.table(lh.table("gold", "dim_constructors_current"))
    expected = gold.dim_constructors_current(spark, sf0001).select(*teams.columns)
    assert teams.select("constructor_id").exceptAll(expected.select("constructor_id")).isEmpty() and teams.count() == expected.count()
