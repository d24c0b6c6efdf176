"""Clinch rounds checked against a brute-force replay of each season's standings."""

from __future__ import annotations

from collections import defaultdict

from paddock.plans.championship import clinch_rounds_of

# Made-up seasons: a runaway leader, a late decider, and one that ends level.
RACES = [
    (2001, 1, "a", 25.0), (2001, 1, "b", 18.0), (2001, 3, "a", 25.0), (2001, 3, "b", 0.0),
    (2001, 5, "a", 25.0), (2001, 5, "c", 18.0), (2001, 7, "b", 25.0), (2001, 7, "a", None),
    (2002, 1, "x", 10.0), (2002, 1, "y", 8.0), (2002, 2, "y", 10.0), (2002, 2, "x", 6.0),
    (2002, 3, "x", 10.0), (2002, 3, "z", 1.0),
    (2003, 1, "p", 5.0), (2003, 1, "q", 5.0),
]
SPRINTS = [(2002, 2, "y", 3.0)]


def _brute(races, sprints):
    out = {}
    for season in sorted({r[0] for r in races}):
        rows = [r for r in races + sprints if r[0] == season]
        rounds = sorted({r[1] for r in rows})
        per = defaultdict(float)
        for _, rnd, d, p in rows:
            per[(rnd, d)] += p or 0.0
        best = max(per.values())
        totals = defaultdict(float)
        out[season] = None
        for i, rnd in enumerate(rounds):
            for (r2, d), p in per.items():
                if r2 == rnd:
                    totals[d] += p
            ranked = sorted(totals.values(), reverse=True)
            gap = ranked[0] - (ranked[1] if len(ranked) > 1 else 0.0)
            if gap > (len(rounds) - i - 1) * best:
                out[season] = rnd
                break
    return out


def test_clinch_rounds_match_brute_force(spark):
    schema = "season int, round int, driver_id string, points double"
    got = clinch_rounds_of(spark.createDataFrame(RACES, schema), spark.createDataFrame(SPRINTS, schema))
    assert {r.season: r.clinch_round for r in got.collect()} == _brute(RACES, SPRINTS)
