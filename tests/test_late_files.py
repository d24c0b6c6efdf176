"""Deliveries that arrive in parts, and several raw deliveries one after another."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paddock.operators.graph import membership_components
from paddock.plans import silver
from paddock.plans.entities import ENTITIES
from paddock.session import Lakehouse
from paddock.sources.feeds import read_feed


def test_a_later_file_of_an_applied_batch_is_loaded(spark, sf0001):
    entity = ENTITIES["constructors"]
    lh = Lakehouse.fresh(spark, "late_file")
    feed = read_feed(spark, sf0001, entity.feed)
    table = silver.apply_batches(lh, entity, feed)
    before = spark.table(table).count()
    last = feed.agg(F.max("batch_id")).first()[0]
    late = feed.where(F.col("batch_id") == last).limit(1).withColumns({
        "constructorId": F.lit("made_up_team"), "source_file": F.lit("landing/late.json"),
        "landed_at": F.col("landed_at") + F.expr("interval 1 day"),
    })
    silver.apply_batches(lh, entity, feed.unionByName(late))
    rows = spark.table(table)
    assert rows.count() == before + 1 and rows.where("constructor_id = 'made_up_team'").count() == 1


def test_long_chains_resolve(spark):
    rows = [(i, g) for i in range(500) for g in (i, i + 1)]
    found = membership_components(spark.createDataFrame(rows, "m long, g long"), "m", ["g"]).collect()
    assert {(r.component, r["size"]) for r in found} == {(0, 500)} and len(found) == 500
