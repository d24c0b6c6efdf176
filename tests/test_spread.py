"""Rows that meet by key are dealt to as many tasks as their number asks for.

All rows are made up for the tests.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from paddock.operators import spread
from paddock.plans import bronze, silver
from paddock.plans.entities import RESULTS
from paddock.session import Lakehouse


@pytest.fixture
def small_shares(monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 5)


def _delivered(spark, rows: int):
    """Results of one season whose text compresses to almost nothing."""
    values = {"season": F.lit(1999), "round": F.col("id"), "constructorId": F.lit("team"), "driverId": F.lit("driver"), "points": F.lit(1.0)}
    fields = [values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RESULTS.schema.fields]
    return bronze.stamp_load(spark.range(rows).select(*fields, F.lit("file").alias("source_file")))


def _tasks(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


def test_exact_copies_are_removed_in_bounded_shares(spark, small_shares):
    lh = Lakehouse.fresh(spark, "shares")
    table = silver.load_silver(lh, RESULTS, bronze.load_full(lh, RESULTS, _delivered(spark, 200)))
    assert spark.table(table).count() == 200
    assert len(spark.table(table).inputFiles()) > 20


def test_upserts_write_bounded_shares(spark, small_shares):
    lh = Lakehouse.fresh(spark, "shares")
    for batch_id in ("2025-01", "2025-02"):
        table = silver.apply_batch(lh, RESULTS, _delivered(spark, 200), batch_id)
        assert {r[0] for r in spark.table(table).select("batch_id").collect()} == {batch_id}
        assert spark.table(table).count() == 200
        assert len(spark.table(table).inputFiles()) > 20
