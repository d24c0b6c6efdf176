"""The quality gate against a row-by-row check."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from paddock.plans import gate, silver
from paddock.plans.entities import ENTITIES
from paddock.session import Lakehouse
from paddock.sources.feeds import read_feed


def reasons(spark, tables_dir, feed) -> Counter:
    rows = read_feed(spark, tables_dir, feed).select("batch_id", "source_file", *gate.KEY, *gate.VALUES).collect()
    known = {rule: {tuple(r) for r in read_feed(spark, tables_dir, f).select(*on).distinct().collect()} for rule, (f, on) in gate.REFERENCES.items()}
    versions = defaultdict(set)
    for r in rows:
        versions[r[0], *r[2:6]].add(tuple(r[6:]))
    found = Counter()
    for r in rows:
        broken = [rule for rule, (_, on) in gate.REFERENCES.items() if None not in (refers := tuple(r[c] for c in on)) and refers not in known[rule]]
        if None in r[2:6]:
            broken.append("null_key")
        elif len(versions[r[0], *r[2:6]]) > 1:
            broken.append("conflict")
        found[(*r[:6], ",".join(sorted(broken)))] += 1
    return found


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
@pytest.mark.parametrize("feed", ["result_feed", "sprint_feed"])
def test_reasons_equal_a_check_of_every_row(spark, request, tables, feed):
    tables_dir = request.getfixturevalue(tables)
    references = {rule: read_feed(spark, tables_dir, f) for rule, (f, _) in gate.REFERENCES.items()}
    found = gate.judged(read_feed(spark, tables_dir, feed), references).select("batch_id", "source_file", *gate.KEY, "reasons")
    expected = reasons(spark, tables_dir, feed)
    assert Counter(map(tuple, found.collect())) == expected
    assert len({r[-1] for r in expected}) > 1


def test_only_good_rows_reach_silver(spark, sf0001):
    feeds = {n: read_feed(spark, sf0001, f).where(F.col("season").isNull() | F.col("season").isin(2012, 2017, 2020)).checkpoint() for n, f in gate.FEEDS.items()}
    references = {rule: read_feed(spark, sf0001, f) for rule, (f, _) in gate.REFERENCES.items()}
    lh = Lakehouse.fresh(spark, "gate")
    bad = spark.table(gate.gate(lh, feeds, references))
    for name, feed in feeds.items():
        entity = ENTITIES[name]
        good = gate.judged(feed, references).where("reasons = ''")
        assert good.count() + bad.where(F.col("feed") == gate.FEEDS[name]).count() == feed.count()
        wanted = silver.current_rows(entity, good)
        columns = [*entity.keys, "batch_id", "points", "status"]
        stored = spark.table(lh.table("silver", silver.current_table(entity))).select(*columns)
        assert sorted(map(str, stored.collect())) == sorted(map(str, wanted.select(*columns).collect()))


def test_conflicts_are_found_without_sorting_all_values(spark, sf0001, capsys):
    gate.judged(read_feed(spark, sf0001, "result_feed"), {}).explain()
    assert "SortAggregate" not in capsys.readouterr().out
