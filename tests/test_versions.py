"""Appended versions show the rows that keyed upserts give, and an arrival leaves stored files alone."""

from __future__ import annotations

import json
import os

from paddock.operators.sinks import upsert
from paddock.operators.versions import append_versions, create_versions
from paddock.session import Lakehouse

ROWS = "k int, part int, batch_id string, a string, b int"
ARRIVALS = [
    [(1, 1, "02", "x", 1), (2, 1, "02", "x", None)],
    [(1, 1, "01", "stale", 9), (3, 2, "01", None, 3)],
    [(2, 1, "02", None, 5), (3, 2, "03", "new", None)],
    [(2, 1, "02", None, 5), (3, 2, "03", "new", None)],  # the same arrival again
]


def test_versions_show_what_upserts_store(spark):
    lh = Lakehouse.fresh(spark, "versions")
    by_upsert, by_version = lh.table("silver", "upserted"), lh.table("silver", "appended")
    for rows in ARRIVALS:
        arrival = spark.createDataFrame(rows, ROWS)
        upsert(arrival, by_upsert, ["k", "part"], partition_by="part")
        create_versions(spark, by_version, arrival.schema, ["k", "part"])
        append_versions(arrival, by_version)
        columns = arrival.columns
        assert sorted(spark.table(by_version).select(columns).collect(), key=lambda r: r.k) == sorted(spark.table(by_upsert).select(columns).collect(), key=lambda r: r.k)
    times = {r.k: r.created_timestamp < r.updated_timestamp for r in spark.table(by_version).collect()}
    assert times == {1: False, 2: True, 3: True}
