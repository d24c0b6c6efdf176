"""Features of the points-finish model."""

from __future__ import annotations

import math

from paddock.plans import model


def test_features_are_worked_out_once(spark):
    data = [(2000, 1, "t", "d", 3, 10.0), (2001, 1, "t", "d", 0, 0.0), (2001, 1, "t", "e", 2, 4.0), (2020, 1, "t", "d", 1, 25.0), (2020, 1, "t", "x", None, 1.0)]
    results = spark.createDataFrame(data, "season int, round int, constructor_id string, driver_id string, grid_position int, points float")
    features = model.features_of(results)
    plan = features._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
    found = {(r.season, r.driver_id): (r.label, r.pit_lane_start, r.driver_form, r.team_form) for r in features.collect()}
    assert found == {(2000, "d"): (1.0, 0.0, 1 / 4, 1 / 4), (2001, "d"): (0.0, 1.0, 2 / 5, 2 / 5), (2001, "e"): (1.0, 0.0, 1 / 4, 2 / 5), (2020, "d"): (1.0, 0.0, 2 / 6, 3 / 7)}
    assert {round(math.expm1(r.team_history)) for r in features.collect()} == {0, 1, 3}
