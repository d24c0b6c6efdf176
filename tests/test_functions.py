"""Column expressions: title case, name joining, mixed dates, outcome flags."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from paddock.functions import join_name, outcome_flags, parse_mixed_date, title_case, whole_years_between


def test_title_case_capitalises_after_spaces_only(spark):
    df = spark.createDataFrame([("são paulo",), ("o'brien",), ("McLaren USA",), ("ARGENTINE-ITALIAN",), ("  two  spaces ",), (None,)], "v string")
    got = [r[0] for r in df.select(title_case("v")).collect()]
    assert got == ["São Paulo", "O'brien", "Mclaren Usa", "Argentine-italian", "  Two  Spaces ", None]


def test_join_name_skips_nulls(spark):
    df = spark.createDataFrame([("Ana", "Reis"), ("Ana", None), (None, None)], "g string, f string")
    assert [r[0] for r in df.select(join_name("g", "f")).collect()] == ["Ana Reis", "Ana", ""]


def test_parse_mixed_date(spark):
    df = spark.createDataFrame([("1952-06-03",), ("08/01/1943",), ("",), (None,), ("2001-02-30",), ("2001-2-3",), ("x",)], "s string")
    got = [r[0] for r in df.select(parse_mixed_date("s")).collect()]
    assert got == [datetime.date(1952, 6, 3), datetime.date(1943, 1, 8), None, None, None, None, None]


def test_whole_years_between(spark):
    df = spark.createDataFrame(
        [(datetime.date(2000, 5, 10), datetime.date(2020, 5, 9)), (datetime.date(2000, 5, 10), datetime.date(2020, 5, 10)), (None, datetime.date(2020, 1, 1))],
        "b date, d date",
    )
    assert [r[0] for r in df.select(whole_years_between("b", "d")).collect()] == [19, 20, None]


def test_outcome_flags_keep_nulls(spark):
    df = spark.createDataFrame([(1, 25.0), (3, 0.5), (4, 0.0), (None, None)], "final_position int, points double")
    got = [tuple(r) for r in outcome_flags(df).select("is_win", "is_podium", "has_points").collect()]
    assert got == [(True, True, True), (False, True, True), (False, False, False), (None, None, None)]


def test_flags_need_no_shuffle(spark):
    df = spark.range(10).select(F.col("id").cast("int").alias("final_position"), F.lit(1.0).alias("points"))
    plan = outcome_flags(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
