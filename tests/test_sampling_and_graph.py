"""Exact-size stratified sampling and teammate components, checked against brute force."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from paddock.operators import graph
from paddock.operators.graph import membership_components
from paddock.operators.sampling import stratified_exact_sample


def test_sample_sizes_are_exact(spark):
    rows = [(s, i) for s, n in (("a", 1000), ("b", 37), ("c", 1), (None, 250)) for i in range(n)]
    df = spark.createDataFrame(rows, "s string, i int")
    got = Counter(r.s for r in stratified_exact_sample(df, "s", 0.01).collect())
    assert got == {"a": 10, "b": 1, "c": 1, None: 3}


def test_sample_keeps_repeated_rows_as_candidates(spark):
    df = spark.createDataFrame([("a", 1)] * 500, "s string, i int")
    assert stratified_exact_sample(df, "s", 0.1).count() == 50


def test_sample_is_roughly_uniform(spark):
    df = spark.createDataFrame([("a", i) for i in range(2000)], "s string, i int")
    picks = Counter()
    for seed in range(20):
        picks.update(r.i // 500 for r in stratified_exact_sample(df, "s", 0.05, seed=seed).collect())
    assert sum(picks.values()) == 20 * 100
    assert all(400 <= picks[q] <= 600 for q in range(4))


def _brute_force(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    groups = {}
    for m, g in pairs:
        find(m)
        if g in groups:
            parent[find(m)] = find(groups[g])
        groups.setdefault(g, m)
    comp = {m: find(m) for m in parent}
    smallest = {}
    for m, root in comp.items():
        smallest[root] = min(smallest.get(root, m), m)
    size = Counter(comp.values())
    return {m: (smallest[comp[m]], size[comp[m]]) for m in comp}


def test_components_match_union_find(spark):
    # made-up membership: a chain across groups, a star, and a lone member
    pairs = [("d5", "g1"), ("d3", "g1"), ("d3", "g2"), ("d9", "g2"), ("d9", "g3"), ("d1", "g3"),
             ("x2", "h1"), ("x1", "h1"), ("x3", "h1"), ("solo", "k"), ("d1", "g3")]
    df = spark.createDataFrame([(m, g) for m, g in pairs], "m string, g string")
    got = {r.m: (r.component, r.size) for r in membership_components(df, "m", ["g"]).collect()}
    assert got == _brute_force(pairs)


@pytest.mark.parametrize("at_once", [3, 1 << 20])
def test_components_of_chains_over_many_tasks(spark, monkeypatch, at_once):
    monkeypatch.setattr(graph, "EDGES_AT_ONCE", at_once)
    chain = random.Random(5).sample(range(100), 100)
    edges = list(zip(chain[:60], chain[1:61])) + list(zip(chain[61:], chain[62:])) + [(200, 200)]
    got = {r.node: r.component for r in graph.connected_components(spark.createDataFrame(edges, "a long, b long").repartition(7), "a", "b").collect()}
    assert got == {n: min(part) for part in (chain[:61], chain[61:], [200]) for n in part}


def test_components_without_edges(spark):
    assert graph.connected_components(spark.createDataFrame([], "a string, b string"), "a", "b").count() == 0
