"""Properties: any landing order of deliveries gives the same upserted state; results ignore partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paddock.operators.conform import drop_null_keys, keep_one_per_key
from paddock.operators.sinks import upsert
from paddock.plans import analytics
from paddock.session import Lakehouse

BATCHES = ["2024-11", "2025-01", "2025-02", "2025-03"]

# Made-up deliveries: each batch maps a few keys (some NULL) to values (some NULL).
deliveries = st.dictionaries(
    st.sampled_from(BATCHES),
    st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3", None]), st.sampled_from(["x", "y", None])), min_size=1, max_size=4),
    min_size=1,
    max_size=4,
)


def _expected(batches: dict) -> dict:
    """Greatest batch wins per key; within a batch the greatest value (NULL lowest) survives."""
    out = {}
    for batch in sorted(batches):
        per_key = {}
        for key, value in batches[batch]:
            if key is None:
                continue
            if key not in per_key or (value is not None and (per_key[key] is None or value > per_key[key])):
                per_key[key] = value
        for key, value in per_key.items():
            out[key] = (value, batch)
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches=deliveries, order=st.randoms())
def test_any_landing_order_reaches_the_same_state(spark, batches, order):
    lh = Lakehouse.fresh(spark, "prop")
    table = lh.table("silver", "things")
    landing = list(batches)
    order.shuffle(landing)
    for batch in landing:
        rows = spark.createDataFrame(batches[batch], "k string, v string").withColumn("batch_id", F.lit(batch))
        source = keep_one_per_key(drop_null_keys(rows, ["k"]), ["k"], prefer=["batch_id"])
        upsert(source, table, ["k"])
    got = {r.k: (r.v, r.batch_id) for r in spark.table(table).collect()}
    assert got == _expected(batches)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = analytics.driver_standings(spark, sf001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = analytics.driver_standings(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
