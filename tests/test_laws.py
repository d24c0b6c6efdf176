"""Row laws of the bronze, silver and gold jobs, checked against DuckDB over the same landing tables."""

from __future__ import annotations

import pytest

from paddock.plans import bronze, gold, pipeline, silver
from paddock.plans.analytics import driver_standings
from tests.compare import duck, rows_of

RESULT_FIELDS = "date, raceName, round, season, url, constructorId, driverId, grid, laps, number, points, position, positionText, status"


def _same_multiset(spark_df, sql, tables_dir, columns):
    got = rows_of(spark_df.select(*columns).toPandas(), columns)
    want = rows_of(duck(tables_dir).execute(sql).df(), columns)
    assert got == want


def test_bronze_circuits_keeps_every_row(spark, sf001):
    cols = ["batch_id", "circuitId", "url", "circuitName", "lat", "long", "locality", "country", "source_file"]
    _same_multiset(bronze.bronze_circuits(spark, sf001), f"SELECT {', '.join(cols)} FROM circuit_feed", sf001, cols)


def test_bronze_results_by_batch_keeps_every_row(spark, sf001):
    cols = ["batch_id", *RESULT_FIELDS.split(", "), "source_file"]
    _same_multiset(
        bronze.bronze_results_by_batch(spark, sf001), f"SELECT batch_id, {RESULT_FIELDS}, source_file FROM result_feed", sf001, cols
    )


def test_bronze_sprints_reads_one_delivery(spark, sf001):
    cols = [*RESULT_FIELDS.split(", "), "source_file"]
    sql = f"SELECT {RESULT_FIELDS}, source_file FROM sprint_feed WHERE batch_id = '2025-01'"
    _same_multiset(bronze.bronze_sprints(spark, sf001), sql, sf001, cols)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_silver_results_removes_exact_copies_only(spark, which):
    from tests.conftest import tables_root

    sf001 = f"{tables_root()}/{which}"
    got = silver.silver_results(spark, sf001).count()
    want = duck(sf001).execute(
        f"SELECT count(*) FROM (SELECT DISTINCT {RESULT_FIELDS}, source_file FROM result_feed WHERE batch_id = '2025-01' "
        "AND season IS NOT NULL AND round IS NOT NULL AND constructorId IS NOT NULL AND driverId IS NOT NULL)"
    ).fetchone()[0]
    assert got == want


def test_silver_sprints_one_row_per_key(spark, sf001):
    df = silver.silver_sprints(spark, sf001)
    keys = ["season", "round", "constructor_id", "driver_id"]
    assert df.count() == df.select(*keys).distinct().count()
    want = duck(sf001).execute(
        "SELECT count(DISTINCT (season, round, constructorId, driverId)) FROM sprint_feed WHERE batch_id = '2025-01' "
        "AND season IS NOT NULL AND round IS NOT NULL AND constructorId IS NOT NULL AND driverId IS NOT NULL"
    ).fetchone()[0]
    assert df.count() == want


def test_silver_races_keeps_null_key_groups(spark, sf001):
    got = silver.silver_races(spark, sf001).count()
    want = duck(sf001).execute(
        "SELECT count(*) FROM (SELECT DISTINCT season, round FROM race_feed WHERE batch_id = '2025-01')"
    ).fetchone()[0]
    assert got == want


def test_dimensions_keep_every_silver_row(spark, sf001):
    assert gold.dim_constructors(spark, sf001).count() == silver.silver_constructors(spark, sf001).count()
    assert gold.dim_drivers(spark, sf001).count() == silver.silver_drivers(spark, sf001).count()


def test_fact_is_the_union_of_both_sessions(spark, sf001):
    fact = gold.fact_session_results(spark, sf001)
    races = silver.silver_results(spark, sf001).count()
    sprints = silver.silver_sprints(spark, sf001).count()
    counts = {r.session_type: r["count"] for r in fact.groupBy("session_type").count().collect()}
    assert counts == {"RACE": races, "SPRINT": sprints}


def test_current_fact_has_one_row_per_key(spark, sf001):
    fact = gold.fact_session_results_current(spark, sf001)
    keys = ["season", "round", "constructor_id", "driver_id", "session_type"]
    assert fact.count() == fact.select(*keys).distinct().count()
    want = duck(sf001).execute(
        "SELECT (SELECT count(DISTINCT (season, round, constructorId, driverId)) FROM result_feed WHERE season IS NOT NULL "
        "AND round IS NOT NULL AND constructorId IS NOT NULL AND driverId IS NOT NULL) + "
        "(SELECT count(DISTINCT (season, round, constructorId, driverId)) FROM sprint_feed WHERE season IS NOT NULL "
        "AND round IS NOT NULL AND constructorId IS NOT NULL AND driverId IS NOT NULL)"
    ).fetchone()[0]
    assert fact.count() == want


def test_full_refresh_reports_every_table(spark, sf0001):
    report = {r.table_name.split(".")[-1]: r.rows for r in pipeline.full_refresh(spark, sf0001).collect()}
    assert set(report) >= {"circuits", "races", "constructors", "drivers", "results", "sprints",
                           "ref_nationality_region", "dim_races", "dim_constructors", "dim_drivers", "fact_session_results"}
    assert report["ref_nationality_region"] == 45


@pytest.mark.parametrize("job", [driver_standings])
def test_no_python_evaluation_in_plans(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InPandas" not in plan


def test_lookup_is_broadcast(spark, sf001):
    df = gold.drivers_dimension(silver.current_feed_rows(spark, sf001, "drivers"), gold.nationality_regions(spark))
    df.write.format("noop").mode("overwrite").save()
    assert "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()


def test_batch_read_pushes_filter_to_scan(spark, sf001):
    from paddock.plans.entities import ENTITIES
    from paddock.sources.feeds import read_feed

    df = bronze.feed_batch(read_feed(spark, sf001, "result_feed"), ENTITIES["results"], "2025-01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(batch_id,2025-01)" in plan
    assert "landed_at" not in plan.split("ReadSchema:")[1]


def test_current_rows_prune_columns(spark, sf001):
    df = silver.current_feed_rows(spark, sf001, "results", ["points"])
    schema = df._jdf.queryExecution().executedPlan().toString().split("ReadSchema:")[1].split("\n")[0]
    assert "raceName" not in schema and "url" not in schema and "points" in schema
