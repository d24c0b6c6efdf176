"""Separation, strength and form periods against brute force."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.plans import form, separation, silver, strength
from paddock.session import Lakehouse
from paddock.sources.feeds import read_feed

SERIES = "series string, season int, round int, session string, driverId string"


def steps_by_search(rows, starts) -> dict:
    sessions = {}
    for r in rows:
        if None not in (r.series, r.season, r.round, r.session, r.driverId):
            sessions.setdefault((r.series, r.season, r.round, r.session), set()).add(r.driverId)
    links = {}
    for members in sessions.values():
        for m in members:
            links.setdefault(m, set()).update(members)
    found = {}
    for start in starts:
        steps, last = {start: 0}, [start]
        while last:
            last = [m for m in {m for x in last for m in links.get(x, ())} if m not in steps and not steps.update({m: steps[last[0]] + 1})]
        found |= {(start, r.driverId): steps.get(r.driverId) for r in rows if r.driverId is not None}
    return found


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_separation_equals_a_search_over_all_links(spark, request, tables):
    results = read_feed(spark, request.getfixturevalue(tables), "series_results")
    rows = results.collect()
    names = sorted({r.driverId for r in rows if r.driverId is not None})
    found = separation.separation_of(results).collect()
    assert {(r.start_id, r.driver_id): r.steps for r in found} == steps_by_search(rows, [names[0], names[-1]])
    assert len(found) == 2 * len(names)


def test_separation_along_a_chain_and_with_odd_rows(spark):
    chain = [("s", 1, i, "race", f"d{i + k}") for i in range(7) for k in (0, 1)]
    odd = [("s", None, 1, "race", "d0"), ("s", None, 1, "race", "alone"), ("s", 1, 1, "race", None), chain[0], ("s", 2, 1, "race", "own")]
    results = spark.createDataFrame(chain + odd, SERIES)
    found = {(r.start_id, r.driver_id): r.steps for r in separation.separation_of(results, ["d3", "d0", "d3", "nobody"]).collect()}
    assert found == steps_by_search(results.collect(), ["d3", "d0", "nobody"])
    assert found["d0", "d7"] == 7 and found["d0", "alone"] is None
    assert separation.separation_of(results.limit(0)).isEmpty()


def exact_strength(rows) -> dict:
    races = {}
    for r in rows:
        own = races.setdefault((r.season, r.round), {})
        own[r.driver_id] = min(own.get(r.driver_id, r.final_position), r.final_position)
    names = sorted({d for own in races.values() for d in own})
    at, lost = {d: i for i, d in enumerate(names)}, {d: [] for d in names}
    for own in races.values():
        for d, place in own.items():
            if ahead := [at[o] for o, p in own.items() if p < place]:
                lost[d].append(ahead)
    hand = np.zeros((len(names), len(names)))
    for d, all_ahead in lost.items():
        if not all_ahead:
            hand[:, at[d]] = 1 / len(names)
        for ahead in all_ahead:
            hand[ahead, at[d]] += 1 / len(all_ahead) / len(ahead)
    values = np.linalg.solve(np.eye(len(names)) - 0.85 * hand, np.full(len(names), 0.15))
    return {d: (sum(d in own for own in races.values()), values[at[d]]) for d in names}


def test_strength_equals_the_exact_solution(spark, sf0001):
    results = silver.current_feed_rows(spark, sf0001, "results", ["final_position"]).checkpoint()
    expected = exact_strength(results.where("final_position >= 1").collect())
    found = {r.driver_id: (r.races, r.strength) for r in strength.strength_of(results).collect()}
    assert found.keys() == expected.keys()
    assert all(found[d][0] == n and found[d][1] == pytest.approx(x, rel=2e-4) for d, (n, x) in expected.items())


def test_strength_with_ties_and_unbeaten_drivers(spark):
    data = [(1, 1, "a", 1), (1, 1, "b", 2), (1, 1, "c", 2), (1, 1, "c", 5), (1, 2, "c", 1), (1, 2, "b", 3), (1, 3, "d", 4), (1, 3, "b", None), (1, 3, "e", 0)]
    results = spark.createDataFrame(data, "season int, round int, driver_id string, final_position int")
    expected = exact_strength([r for r in results.collect() if r.final_position])
    found = {r.driver_id: (r.races, r.strength) for r in strength.strength_of(results, tolerance=1e-9).collect()}
    assert found.keys() == expected.keys()
    assert all(found[d][0] == n and found[d][1] == pytest.approx(x, abs=1e-6) for d, (n, x) in expected.items())
    assert strength.strength_of(results.limit(0)).isEmpty()


def test_a_round_of_handing_on_moves_no_race(spark):
    results = spark.createDataFrame([(1, i, d, p) for i in range(9) for p, d in enumerate("abc", 1)], "season int, round int, driver_id string, final_position int")
    table = Lakehouse.fresh(spark, "places").table("ops", "race_places")
    strength.write_race_places(results, table)
    drivers = spark.createDataFrame([("a", None, 1.0), ("b", 9, 1.0), ("c", 9, 1.0)], "driver_id string, lost long, strength double")
    got = strength.handed_on(spark.table(table), F.broadcast(drivers))
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1  # the sums per driver
    assert {r.driver_id: round(r.got, 9) for r in got.collect()} == {"a": 1.5, "b": 0.5, "c": 0.0}


def split_by_trying_all(values, periods) -> list[int]:
    def off(part):
        level = sorted(part)[(len(part) - 1) // 2]
        return sum(abs(v - level) for v in part)

    splits = [[0, *s] for s in combinations(range(1, len(values)), min(periods, len(values)) - 1)]
    return min(splits, key=lambda s: (sum(off(values[i:j]) for i, j in zip(s, [*s[1:], len(values)], strict=True)), s))


def test_splits_equal_trying_all():
    rng = np.random.default_rng(3)
    for n in range(1, 11):
        for periods in range(1, 6):
            for highest in (2, 4, 20):
                values = rng.integers(1, highest + 1, n).tolist()
                assert form.steadiest_split(values, periods) == split_by_trying_all(values, periods)


def test_form_periods(spark):
    standings = spark.createDataFrame(
        [("x", s, r) for s, r in [(2009, 9), (2001, 1), (2002, 1), (2003, 8), (2007, 9), (2008, 8)]] + [("y", 1990, 3)], "constructor_id string, season int, rank int")
    found = sorted(map(tuple, form.form_periods_of(standings, 2).collect()))
    assert found == [("x", 1, 2001, 2002, 1, 0), ("x", 2, 2003, 2009, 8, 2), ("y", 1, 1990, 1990, 3, 0)]
    assert form.form_periods_of(standings.limit(0)).isEmpty()
