"""The change feed of season totals against totals counted anew after every delivery."""

from __future__ import annotations

from pyspark.sql import functions as F

from paddock.plans import analytics, changes
from paddock.plans.entities import ENTITIES
from paddock.plans.silver import current_rows
from paddock.session import Lakehouse
from paddock.sources.feeds import read_feed


def totals(frame) -> dict:
    return {(r["season"], r["driver_id"]): (round(r["points"], 6), r["wins"], r["starts"]) for r in frame.collect()}


def test_totals_follow_every_delivery(spark, sf0001):
    feeds = {name: read_feed(spark, sf0001, ENTITIES[name].feed) for name in changes.SESSIONS}
    lh = Lakehouse.fresh(spark, "test_changes")
    seen, published = [], {}
    files = lambda: {(r["season"], r["file"]) for r in spark.table(lh.table("gold", "driver_totals")).select("season", F.input_file_name().alias("file")).collect()}
    for batch_id in changes.in_landing_order(feeds):
        before = files() if seen else set()
        count = changes.apply_delivery(lh, feeds, batch_id)
        seen.append(batch_id)
        held = {n: current_rows(ENTITIES[n], f.where(F.col("batch_id").isin(seen)), ["points", "final_position"]) for n, f in feeds.items()}
        rebuilt = totals(analytics.standings_of(held["results"], held["sprints"], "driver_id"))
        assert totals(spark.table(lh.table("gold", "driver_totals"))) == rebuilt

        feed = spark.table(lh.table("gold", "driver_total_changes")).where(F.col("batch_id") == batch_id).collect()
        assert len(feed) == count
        expected = {k for k, v in rebuilt.items() if published.get(k) != v}
        assert {(r["season"], r["driver_id"]) for r in feed} == expected
        for r in feed:
            old = published.get((r["season"], r["driver_id"]))
            assert r["change"] == ("changed" if old else "added")
            assert abs(r["points_change"] - (r["points"] - (old[0] if old else 0))) < 1e-5
        untouched = {(s, f) for s, f in before if s not in {season for season, _ in expected}}
        assert untouched <= files()
        published = rebuilt

    assert changes.apply_delivery(lh, feeds, seen[-1]) == 0
    assert totals(spark.table(lh.table("gold", "driver_totals"))) == published
