"""Result history and the preview of a delivery, on made-up results and on the landing tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paddock.plans import analytics, history, impact, silver
from paddock.plans.entities import ENTITIES
from paddock.sources.feeds import read_feed


def test_versions_follow_the_upsert(spark):
    day = [dt.datetime(2025, 1, d) for d in range(1, 6)]
    # The third delivery to land is older than the second; the last repeats equal values.
    rows = [("2025-01", 1.0, "d", day[0]), ("2025-03", 2.0, "d", day[1]), ("2025-02", 9.0, "d", day[2]),
            ("2025-02", 5.0, "late", day[2]), ("2025-04", 2.0, "d", day[3]), ("2025-04", 2.0, None, day[3])]
    fields = ENTITIES["results"].schema
    given = spark.createDataFrame(rows, "batch_id string, points float, driverId string, landed_at timestamp").withColumns(
        {"season": F.lit(2020), "round": F.lit(1), "constructorId": F.lit("a"), "source_file": F.lit("f")})
    feed = given.select("batch_id", "landed_at", "source_file", *[
        F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    found = {(r["driver_id"], r["batch_id"]): (r["points"], r["valid_from"], r["valid_to"]) for r in history.result_versions(feed).collect()}
    assert found == {
        ("d", "2025-01"): (1.0, day[0], day[1]), ("d", "2025-03"): (2.0, day[1], day[3]), ("d", "2025-04"): (2.0, day[3], None),
        ("late", "2025-02"): (5.0, day[2], None),
    }


def test_present_versions_are_the_current_rows(spark, sf0001):
    columns = ["season", "round", "constructor_id", "driver_id", "batch_id"]
    present = history.result_history(spark, sf0001).where("valid_to is null").select(*columns)
    current = silver.current_rows(ENTITIES["results"], read_feed(spark, sf0001, "result_feed")).select(*columns)
    assert present.exceptAll(current).isEmpty() and current.exceptAll(present).isEmpty()


def test_impact_lists_only_changes(spark, sf0001):
    before = {(r["season"], r["driver_id"]): (r["points"], r["rank"]) for r in analytics.driver_standings(spark, sf0001).collect()}
    rows = impact.delivery_standings_impact(spark, sf0001).collect()
    assert rows
    for r in rows:
        assert before.get((r["season"], r["driver_id"]), (None, None)) == (r["points_before"], r["rank_before"])
        assert (r["points_before"], r["rank_before"]) != (r["points_after"], r["rank_after"])
    same = analytics.driver_standings(spark, sf0001)
    assert impact.changed_standings(same, same).isEmpty()
