"""Connected components of large graphs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import stored

EDGES_AT_ONCE = 1 << 20


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of the nodes 0 to n - 1 the smallest one that the edges a-b connect it to."""
    label = np.arange(n)
    while True:
        x, y = label[a], label[b]
        open_ = x != y
        if not open_.any():
            return label
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def shortened(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with the same components: each task hangs the nodes of a bounded number of edges under their smallest."""

    def stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        ends = pa.chunked_array([*table["u"].chunks, *table["v"].chunks])
        nodes = ends.unique()
        nodes = nodes.take(pc.sort_indices(nodes))
        codes = pc.index_in(ends, nodes).to_numpy()
        label = smallest_reachable(len(nodes), codes[:table.num_rows], codes[table.num_rows:])
        hung = np.flatnonzero(label != np.arange(len(nodes)))
        return pa.RecordBatch.from_arrays([nodes.take(pa.array(hung)), nodes.take(pa.array(label[hung]))], schema=table.schema)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= EDGES_AT_ONCE:
                yield stars(held)
                held, rows = [], 0
        if rows:
            yield stars(held)

    return edges.mapInArrow(shorten, edges.schema)


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component): every node of an edge with the smallest node reachable from it.

    First each task connects what its own edges connect.  Each round then
    re-hangs the neighbours of a node under the smallest of them, first the
    larger neighbours, then the smaller ones, which halves long chains; the
    rounds end when every node hangs under its component's smallest node,
    after a number that grows with the logarithm of the graph.  Minima are
    pre-aggregated and every round is stored.
    """
    fingerprint = lambda tree: tree.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
    edges = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    nodes = edges.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    tree = stored(shortened(edges.where("u != v")).distinct())
    state = None
    while state != (state := fingerprint(tree)):
        both = tree.union(tree.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        tree = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = tree.groupBy("u").agg(F.min("v").alias("m"))
        hung = tree.join(smallest, "u")
        tree = stored(hung.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            smallest.select("u", F.col("m").alias("v"))).distinct())
    return nodes.join(tree.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("component"))


def membership_components(members: DataFrame, member: str, group: list[str]) -> DataFrame:
    """Label each member with the smallest member id reachable through shared groups.

    Members are linked when they share a group.  Every member is tied to the
    smallest of its group, so a large group gives no pairs.
    """
    rows = stored(members.select(F.col(member).alias("m"), *group).distinct())
    first = rows.groupBy(*group).agg(F.min("m").alias("first"))
    labels = connected_components(rows.join(first, group).select("m", "first").distinct(), "m", "first")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias(member), "component", "size")
