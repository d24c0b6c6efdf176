"""Table sinks: batch replacement, safe overwrite with schema checks, and the guarded upsert."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paddock.operators.conform import drop_null_keys, keep_one_per_key
from paddock.operators.sinks import SchemaConflict, replace_batch, replace_batches, upsert, write_table
from paddock.session import Lakehouse


@pytest.fixture()
def lh(spark):
    return Lakehouse.fresh(spark, "test")


def _rows(spark, rows):
    return spark.createDataFrame(rows, "circuit_id string, locality string")


def _business(spark, table):
    return sorted((r["circuit_id"], r["locality"], r["batch_id"]) for r in spark.table(table).collect())


def _apply(spark, lh, rows, batch_id):
    bronze, silver = lh.table("bronze", "circuits"), lh.table("silver", "circuits")
    replace_batch(_rows(spark, rows) if rows else _rows(spark, []), bronze, batch_id)
    batch = spark.table(bronze).where(F.col("batch_id") == batch_id)
    source = keep_one_per_key(drop_null_keys(batch, ["circuit_id"]), ["circuit_id"], prefer=["batch_id"])
    source = source.withColumn("locality", F.initcap("locality")).select("circuit_id", "locality", "batch_id")
    upsert(source, silver, ["circuit_id"])
    return bronze, silver


def test_batch_sequence(spark, lh):
    first = [("a", "north bay"), ("a", "north bay"), ("b", "OLD TOWN"), (None, "x")]
    bronze, silver = _apply(spark, lh, first, "2025-02")
    assert spark.table(bronze).count() == 4
    assert _business(spark, silver) == [("a", "North Bay", "2025-02"), ("b", "Old Town", "2025-02")]
    created_b = spark.table(silver).where("circuit_id = 'b'").first()["created_timestamp"]

    _apply(spark, lh, first, "2025-02")  # replay
    assert spark.table(bronze).count() == 4
    assert _business(spark, silver) == [("a", "North Bay", "2025-02"), ("b", "Old Town", "2025-02")]

    _apply(spark, lh, [("b", None), ("c", "lakeside")], "2025-03")  # correction with a NULL
    assert spark.table(bronze).count() == 6
    assert _business(spark, silver) == [("a", "North Bay", "2025-02"), ("b", None, "2025-03"), ("c", "Lakeside", "2025-03")]
    assert spark.table(silver).where("circuit_id = 'b'").first()["created_timestamp"] == created_b

    _apply(spark, lh, [("b", "stale"), ("d", "hill")], "2025-01")  # stale batch
    assert spark.table(bronze).count() == 8
    assert _business(spark, silver) == [
        ("a", "North Bay", "2025-02"), ("b", None, "2025-03"), ("c", "Lakeside", "2025-03"), ("d", "Hill", "2025-01"),
    ]

    _apply(spark, lh, [], "2025-03")  # empty re-delivery removes the batch from bronze only
    assert spark.table(bronze).count() == 6
    assert len(_business(spark, silver)) == 4


def test_other_batches_survive_and_batch_id_is_checked(spark, lh):
    t = lh.table("bronze", "x")
    replace_batch(_rows(spark, [("a", "1")]), t, "2025-01")
    replace_batch(_rows(spark, [("b", "2")]), t, "2025-02")
    replace_batch(_rows(spark, [("c", "3")]), t, "2025-01")
    assert sorted((r.circuit_id, r.batch_id) for r in spark.table(t).collect()) == [("b", "2025-02"), ("c", "2025-01")]
    for bad in ("", "2025-13", "10", "2025-1' OR '1'='1"):
        with pytest.raises(ValueError):
            replace_batch(_rows(spark, [("a", "1")]), t, bad)


def test_several_batches_are_replaced_at_once(spark, lh):
    t = lh.table("bronze", "several")
    rows = lambda *r: spark.createDataFrame(list(r), "circuit_id string, locality string, batch_id string")
    replace_batches(rows(("a", "1", "2025-01"), ("b", "2", "2025-02"), ("c", "3", "2025-03")), t, ["2025-01", "2025-02", "2025-03"])
    replace_batches(rows(("d", "4", "2025-02"), ("d", "4", "2025-02")), t, ["2025-01", "2025-02"])  # nothing left of 2025-01
    expected = [("c", "3", "2025-03"), ("d", "4", "2025-02"), ("d", "4", "2025-02")]
    assert _business(spark, t) == expected
    for row, batches in ((("e", "5", "2025-03"), ["2025-01"]), (("e", "5", None), ["2025-01"]), (("e", "5", "10"), ["10"])):
        with pytest.raises(ValueError):
            replace_batches(rows(row), t, batches)
    assert _business(spark, t) == expected
    replace_batches(rows(), t, ["2025-02", "2025-03"])
    assert spark.table(t).count() == 0


def test_batch_filter_prunes_partitions(spark, lh):
    t = lh.table("bronze", "y")
    replace_batch(_rows(spark, [("a", "1")]), t, "2025-01")
    plan = spark.table(t).where(F.col("batch_id") == "2025-01")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_id" in plan


def test_write_table_checks_schema(spark, lh):
    t = lh.table("silver", "z")
    write_table(_rows(spark, [("a", "1")]), t)
    wider = _rows(spark, [("a", "1")]).withColumn("extra", F.lit(1))
    with pytest.raises(SchemaConflict):
        write_table(wider, t)
    write_table(wider, t, overwrite_schema=True)
    assert spark.table(t).columns == ["circuit_id", "locality", "extra"]


def test_failed_write_keeps_old_rows(spark, lh):
    t = lh.table("silver", "w")
    write_table(_rows(spark, [("a", "1")]), t)
    failing = _rows(spark, [("b", "2")]).withColumn("locality", F.when(F.col("circuit_id") == "b", F.raise_error("boom")).cast("string"))
    with pytest.raises(Exception):
        write_table(failing, t)
    assert [r.circuit_id for r in spark.table(t).collect()] == ["a"]


def test_overwrite_can_read_its_own_table(spark, lh):
    t = lh.table("silver", "v")
    write_table(_rows(spark, [("a", "1")]), t)
    write_table(spark.table(t).withColumn("locality", F.lit("2")), t)
    assert [tuple(r) for r in spark.table(t).collect()] == [("a", "2")]


def test_keep_one_per_key_groups_null_keys(spark):
    df = spark.createDataFrame([("1", "x"), ("1", "y"), (None, "p"), (None, "q")], "k string, v string")
    out = sorted(((r.k or ""), r.v) for r in keep_one_per_key(df, ["k"]).collect())
    assert out == [("", "q"), ("1", "y")]


def test_failed_batch_load_keeps_the_old_batch(spark, lh):
    t = lh.table("bronze", "u")
    replace_batch(_rows(spark, [("a", "1"), ("b", "2")]), t, "2025-01")
    failing = _rows(spark, [("c", "3")]).withColumn("locality", F.raise_error("boom").cast("string"))
    with pytest.raises(Exception):
        replace_batch(failing, t, "2025-01")
    assert sorted(r.circuit_id for r in spark.table(t).collect()) == ["a", "b"]
