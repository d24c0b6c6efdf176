"""Race scores and rating periods on made-up races, against hand computation."""

from __future__ import annotations

import math
import os

from paddock.plans.ratings import K_FACTOR, START_RATING, race_scores_of, rate_season, ratings_of
from paddock.session import Lakehouse, shared_root


def test_race_scores_share_beaten(spark):
    # made-up race: a wins, b second, c and d not classified
    rows = [(2000, 1, "a", 1), (2000, 1, "b", 2), (2000, 1, "c", None), (2000, 1, "d", None), (2000, 2, "solo", 1)]
    df = spark.createDataFrame(rows, "season int, round int, driver_id string, final_position int")
    got = {r.driver_id: r.actual for r in race_scores_of(df).collect()}
    assert got == {"a": 1.0, "b": 2 / 3, "c": 0.5 / 3, "d": 0.5 / 3}


def test_first_period_from_equal_ratings(spark):
    scores = spark.createDataFrame(
        [(2000, 1, "a", 2, 1.0), (2000, 1, "b", 2, 0.0)], "season int, round int, driver_id string, n bigint, actual double"
    )
    empty = spark.createDataFrame([], "driver_id string, rating double, races bigint, last_season int")
    got = {r.driver_id: (r.rating, r.races) for r in rate_season(scores, empty).collect()}
    assert math.isclose(got["a"][0], START_RATING + K_FACTOR / 2)
    assert math.isclose(got["b"][0], START_RATING - K_FACTOR / 2)
    assert got["a"][1] == 1


def test_only_the_last_ratings_stay_stored(spark):
    # made-up races: a beats b in each of three seasons
    rows = [(season, 1, driver, place) for season in (2000, 2001, 2002) for driver, place in (("a", 1), ("b", 2))]
    results = spark.createDataFrame(rows, "season int, round int, driver_id string, final_position int")
    root = shared_root(spark).removeprefix("file:")
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.startswith("part-") and "race_scores" not in d}
    before = files()
    ratings = ratings_of(Lakehouse.fresh(spark, "ratings_test"), results)
    left = {os.path.dirname(f) for f in files() - before}
    assert len(left) == 1
    assert {r.driver_id: r.races for r in ratings.collect()} == {"a": 3, "b": 3}
