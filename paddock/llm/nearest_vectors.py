"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order in which it sees a fixed set of pivots,
nearest first.  A block's postings hold, pivot by pivot, the place that the
pivot takes in each vector's order.  A query visits the postings of its own
nearest pivots and adds up the differences in place (Spearman's footrule);
the vectors with the smallest sums are reranked by the exact inner product.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.tables import read_table

PIVOTS = 256  # places in an order fit one byte


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Rows (vec_id, embedding) that can take part, repeated rows once.

    Vectors that are null, of length zero, or hold null or non-finite
    components are left out, and so are rows without an id.
    """
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return (
        vectors.select(F.col(id_col).alias("vec_id"), v.alias("embedding"))
        .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
        .distinct()
    )


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS) -> np.ndarray:
    """At most ``pivots`` vectors picked by hash, the same on every run."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id", "embedding").limit(pivots).collect()
    return np.array([r.embedding for r in rows])


def pivot_places(pivots: np.ndarray, vector: Column) -> Column:
    """Binary column: byte p is the place of pivot p in the vector's order of pivots."""

    def compute(batch: pa.Array) -> pa.Array:
        if not len(batch):
            return pa.array([], pa.binary())
        x = np.asarray(batch.flatten()).reshape(len(batch), -1)
        order = np.argsort(-(x @ pivots.T), axis=1, kind="stable")
        places = np.empty(order.shape, np.uint8)
        np.put_along_axis(places, order, np.arange(order.shape[1], dtype=np.uint8)[None], 1)
        return pa.array([p.tobytes() for p in places], pa.binary())

    return F.arrow_udf(compute, "binary")(vector)


def search_block(queries: pa.Table, rows: pa.Table, k: int, visits: int, share: float) -> pa.Table:
    """The ``k`` best rows of one block for each query, among the ``share`` nearest by footrule."""
    out_q, out_v, out_s = [], [], []
    if queries.num_rows and rows.num_rows:
        unpack = lambda t, dtype, name: np.frombuffer(b"".join(t[name].to_pylist()), dtype).reshape(t.num_rows, -1)
        matrix = lambda t: np.asarray(t["embedding"].combine_chunks().flatten()).reshape(t.num_rows, -1)
        postings = np.ascontiguousarray(unpack(rows, np.uint8, "places").T).astype(np.int16)
        ids, v, q = np.asarray(rows["vec_id"]), matrix(rows), matrix(queries)
        depth = min(len(ids), max(k + 1, math.ceil(share * len(ids))))
        for i, (own, places) in enumerate(zip(np.asarray(queries["vec_id"]), unpack(queries, np.uint8, "places"), strict=True)):
            near = np.argsort(places)[:visits]
            if depth < len(ids):
                footrule = np.abs(postings[near] - places[near].astype(np.int16)[:, None]).sum(axis=0, dtype=np.int32)
                found = np.argpartition(footrule, depth - 1)[:depth]
            else:
                found = np.arange(len(ids))
            found = found[ids[found] != own]
            score = v[found] @ q[i]
            if len(score) > k:  # keep ties with the k-th, so that ids decide among them
                best = score >= np.partition(score, len(score) - k)[len(score) - k]
                found, score = found[best], score[best]
            best = np.lexsort((ids[found], -score))[:k]
            out_q.append(np.full(len(best), own))
            out_v.append(ids[found[best]])
            out_s.append(score[best])
    join = lambda parts, kind: pa.array(np.concatenate(parts) if parts else [], kind)
    return pa.table({"query_id": join(out_q, pa.int64()), "vec_id": join(out_v, pa.int64()), "score": join(out_s, pa.float64())})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, visits: int = 96, reranked: float = 4.0,
            block_rows: int = 8192, query_rows: int = 4096) -> DataFrame:
    """The ``k`` nearest rows of each query by inner product: (query_id, rank, vec_id, score).

    ``vectors`` and ``queries`` are (vec_id, embedding) as ``usable_vectors``
    gives them.  A query's own id is no candidate of its own.  Both sides meet in
    blocks of bounded size, so no task grows with the table.  Of n rows,
    ``reranked`` * sqrt(k * n) are reranked, the nearest by footrule of every
    block: half of a small table, and an ever smaller share of larger ones.
    """
    pivots = choose_pivots(vectors)
    total, asked = vectors.count(), queries.count()
    places = (lambda d: d.withColumn("places", pivot_places(pivots, F.col("embedding")))) if len(pivots) else (
        lambda d: d.withColumn("places", F.lit(b"")))
    row_blocks, query_blocks = max(1, math.ceil(total / block_rows)), max(1, math.ceil(asked / query_rows))
    block = lambda n: F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = places(queries).withColumn("qb", block(query_blocks)).withColumn("vb", each(row_blocks))
    right = places(vectors).withColumn("vb", block(row_blocks)).withColumn("qb", each(query_blocks))
    share = min(1.0, reranked * math.sqrt(k / max(total, 1)))

    def search(a: pa.Table, b: pa.Table) -> pa.Table:
        return search_block(a, b, k, visits, share)

    found = left.groupBy("qb", "vb").cogroup(right.groupBy("qb", "vb")).applyInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, over the whole table."""
    vectors = usable_vectors(read_table(spark, tables_dir, "embeddings"))
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
