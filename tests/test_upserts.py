"""Keyed upserts applied batch by batch equal the one-pass current state, and resume after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paddock.plans import silver
from paddock.plans.entities import ENTITIES
from paddock.session import Lakehouse
from paddock.sources.feeds import read_feed


@pytest.mark.parametrize("name", ["circuits", "races", "drivers", "sprints"])
def test_batches_equal_current_rows(spark, sf001, name):
    entity = ENTITIES[name]
    lh = Lakehouse.fresh(spark, "test_upsert")
    feed = read_feed(spark, sf001, entity.feed)
    table = silver.apply_batches(lh, entity, feed)
    cols = [*entity.columns, "batch_id", "source_file"]
    stored = spark.table(table).select(*cols)
    current = silver.current_rows(entity, feed).select(*cols)
    assert stored.count() == current.count()
    assert stored.exceptAll(current).count() == 0


def test_restart_resumes_with_next_batch(spark, sf001):
    entity = ENTITIES["results"]
    lh = Lakehouse.fresh(spark, "test_resume")
    feed = read_feed(spark, sf001, entity.feed)
    silver.apply_batches(lh, entity, feed, stop_after=2)
    assert len(silver.applied_batches(lh, entity)) == 2
    table = silver.apply_batches(lh, entity, feed)
    assert len(silver.applied_batches(lh, entity)) == 4
    cols = [*entity.columns, "batch_id"]
    assert spark.table(table).select(*cols).exceptAll(silver.current_rows(entity, feed).select(*cols)).count() == 0


def test_upsert_rewrites_only_touched_seasons(spark, sf001):
    entity = ENTITIES["results"]
    lh = Lakehouse.fresh(spark, "test_partitions")
    feed = read_feed(spark, sf001, entity.feed)
    table = silver.apply_batches(lh, entity, feed)
    plan = spark.table(table).where(F.col("season") == 1990)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "season" in plan


@pytest.mark.parametrize("name", ["results", "circuits"])
def test_each_key_ends_with_its_greatest_batch(spark, sf001, name):
    from tests.compare import duck

    entity = ENTITIES[name]
    lh = Lakehouse.fresh(spark, "test_greatest")
    table = silver.apply_batches(lh, entity, read_feed(spark, sf001, entity.feed))
    keys = list(entity.keys)
    got = sorted(tuple(r) for r in spark.table(table).select(*keys, "batch_id").collect())
    delivered = list(entity.delivered_keys)
    present = " AND ".join(f"{k} IS NOT NULL" for k in delivered)
    sql = f"SELECT {', '.join(delivered)}, max(batch_id) FROM {entity.feed} WHERE {present} GROUP BY ALL"
    want = sorted(tuple(r) for r in duck(sf001).execute(sql).fetchall())
    assert got == want


def test_hot_key_keeps_one_row(spark):
    from paddock.operators.conform import keep_one_per_key

    # made-up rows: one key holds most of the data
    hot = [("hot", i % 7, f"v{i}") for i in range(20000)]
    cold = [(f"k{i}", 0, "x") for i in range(500)]
    df = spark.createDataFrame(hot + cold, "k string, n int, v string").repartition(8)
    out = keep_one_per_key(df, ["k"], prefer=["n"])
    assert out.count() == 501
    assert out.where("k = 'hot'").first()["n"] == 6
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
