"""Similar names, feed keys and delivery overlap against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from paddock.operators import keys, similar
from paddock.plans import duplicates, feed_keys, overlap, silver
from paddock.sources.feeds import read_feed


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        at = rng.randint(0, len(text))
        text = text[:at] + rng.choice(["", "é", "x"]) + text[at + rng.randint(0, 1):]
    return text


@pytest.mark.parametrize("most", [1, 2])
def test_similar_texts_equal_all_pairs(spark, most):
    """Made-up texts of few letters, many of them just below or above the length at which the search changes."""
    rng = random.Random(most)
    texts = {"", "a", "é", "ab", "\U0001F600b"}
    for size in (3, 8, 38, 39, 40, 41, 42, 43, 90):
        for _ in range(4):
            base = "".join(rng.choices("abc d", k=size))
            texts |= {base, *(edited(rng, base, n) for n in (1, 1, 2, 2, 3))}
    found = similar.similar_texts(spark.createDataFrame([(t,) for t in [*texts, None]], "text string"), most).collect()
    expected = {(a, b, distance(a, b)) for a in texts for b in texts if a.encode() < b.encode() and abs(len(a) - len(b)) <= most and distance(a, b) <= most}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_what_deletions_leave_is_not_sent_to_all_tasks(spark):
    """It is many times larger than the texts, so the planner's guess from a few of them must not count."""
    texts = spark.createDataFrame([("anna",), ("ana",), ("x" * 60,)], "text string")
    plan = similar.similar_texts(texts)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_duplicate_drivers_equal_all_pairs(spark, odd):
    drivers = silver.current_feed_rows(spark, odd, "drivers", ["driver_name", "date_of_birth"])
    more = spark.createDataFrame([("z1", " ANN Lee", "2000-01-02"), ("z2", "ann leé", "02/01/2000"), ("z3", "Ann Lee ", None), ("z4", " ", None)],
                                 "driver_id string, driver_name string, date_of_birth string")
    drivers = drivers.select(*more.columns).union(more)
    named = [(r["driver_id"], r["driver_name"].lower().strip(" ")) for r in drivers.collect() if r["driver_name"] and r["driver_name"].strip(" ")]
    expected = set()
    for (i, a), (j, b) in combinations(sorted(named), 2):
        if abs(len(a) - len(b)) <= 2 and distance(a, b) <= 2:
            expected.add((i, j, distance(a, b)))
    found = duplicates.duplicate_candidates_of(drivers).collect()
    assert len(found) == len(expected) and {tuple(r)[:3] for r in found} == expected
    assert {tuple(r)[3] for r in found if r["driver_a"] == "z1"} >= {True, None}


def smallest_keys(rows, columns) -> set:
    found = []
    for size in range(1, len(columns) + 1):
        for chosen in combinations(columns, size):
            complete = [k for k in (tuple(r[c] for c in chosen) for r in rows) if None not in k]
            if complete and len(set(complete)) == len(complete) and not any(set(k) <= set(chosen) for k, _ in found):
                found.append((chosen, len(complete)))
    return set(found)


@pytest.mark.parametrize("witnesses", [1000, 1])
def test_keys_equal_all_column_sets(spark, odd, monkeypatch, witnesses):
    monkeypatch.setattr(keys, "WITNESSES", witnesses)
    for name in ("constructor_feed", "driver_feed", "race_feed"):
        rows = read_feed(spark, odd, name).drop(*feed_keys.LINEAGE).distinct()
        expected = set()
        for batch in {r["batch_id"] for r in rows.collect()}:
            own = rows.where(F.col("batch_id") == batch).collect()
            expected |= {(batch, *k) for k in smallest_keys(own, sorted(set(rows.columns) - {"batch_id"}))}
        assert set(keys.minimal_keys(rows, "batch_id")) == expected


def test_overlap_is_within_its_error(spark, sf001):
    keys_of = {}
    for r in read_feed(spark, sf001, "result_feed").select("batch_id", "season", "round", "constructorId", "driverId").distinct().collect():
        if None not in r:
            keys_of.setdefault(r["batch_id"], set()).add(tuple(r)[1:])
    found = overlap.approx_delivery_overlap(spark, sf001).collect()
    assert {(r["batch_a"], r["batch_b"]) for r in found} == set(combinations(sorted(keys_of), 2))
    for r in found:
        a, b = keys_of[r["batch_a"]], keys_of[r["batch_b"]]
        assert abs(r["keys_a"] - len(a)) <= 0.05 * len(a) and abs(r["keys_b"] - len(b)) <= 0.05 * len(b)
        assert 0 <= r["shared"] and abs(r["shared"] - len(a & b)) <= 0.05 * len(a | b)
