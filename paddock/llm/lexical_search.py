"""Ranked lexical search by the Best Position Algorithm.

Only the terms of the search items matter, so a document is kept as the counts
of those terms.  Each task builds impact lists over its own documents: for
every term the documents that hold it, the greatest share of a score first.
An item reads all its lists from the top, looks up every new document in the
other lists, and remembers which positions it has seen.  The scores at the last
position up to which a list is seen without a gap bound the score of
any document not yet seen; an item stops once that bound lies strictly below
its worst kept score, so that equal scores are still decided by id.

The best documents of all tasks then meet in one ranking per item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.tables import read_table, stored
from paddock.llm.word_lists import fold_table, word_lists

TERMS = fold_table(bytes(b for b in range(128) if not chr(b).isalnum()))
POSTINGS_AT_ONCE = 1 << 20
ITEM_BYTES = 1 << 24
NO_ID = np.iinfo(np.int64).max


def counted_terms(text: Column, codes: dict[bytes, int]) -> Column:
    """struct(n, terms, counts): the number of terms of a text, and those that have a code with their counts."""

    def compute(texts: pa.Array) -> pa.Array:
        sizes, terms, counts = [], [], []
        for text in texts:
            n, found = 0, Counter()
            for words in word_lists(text.as_py(), TERMS):
                n += len(words)
                found.update(filter(codes.__contains__, words))
            sizes.append(n)
            terms.append([codes[w] for w in found])
            counts.append(list(found.values()))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
            ["n", "terms", "counts"])

    return F.arrow_udf(compute, "n long, terms array<int>, counts array<long>")(text)


class ImpactLists:
    """The impact lists of some documents: ``docs`` are places in ``ids``, grouped by term, greatest impact first."""

    def __init__(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        order = np.lexsort((docs, -impacts, terms))
        self.ids, self.docs, self.impacts = ids, docs[order], impacts[order]
        self.first = np.searchsorted(terms[order], np.arange(n_terms + 1))
        keys = terms[order] * len(ids) + self.docs
        self.place = np.argsort(keys)  # where each (term, document) stands in the lists
        self.keys = keys[self.place]

    def best(self, terms: np.ndarray, top: int, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` best scores and ids among these documents and those given; only scores above 0 count."""
        terms = terms[self.first[terms + 1] > self.first[terms]]
        first, end = self.first[terms], self.first[terms + 1]
        start = np.cumsum(end - first) - (end - first)
        seen = np.zeros(int((end - first).sum()) + 1, bool)
        known = np.zeros(len(self.ids), bool)
        reached, depth, step = first.copy(), 0, top
        while len(terms) and (reached < end).any():
            rows = np.concatenate([np.arange(a, b) for a, b in zip(np.minimum(first + depth, end), np.minimum(first + depth + step, end), strict=True)])
            new = np.unique(self.docs[rows])
            new = new[~known[new]]
            known[new] = True
            keys = (terms[:, None] * len(self.ids) + new).ravel()
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            held = self.keys[at] == keys
            place = self.place[at]
            total = np.where(held, self.impacts[place], 0).reshape(len(terms), -1).sum(axis=0)
            seen[(place + np.repeat(start - first, len(new)))[held]] = True

            scores, ids = np.append(scores, total[total > 0]), np.append(ids, self.ids[new[total > 0]])
            keep = np.lexsort((ids, -scores))[:top]
            scores, ids = scores[keep], ids[keep]
            for i, (a, b) in enumerate(zip(start + reached - first, start + end - first, strict=True)):
                gap = int(seen[a:b].argmin()) if a < b else 0
                reached[i] = end[i] if a < b and seen[a + gap] else reached[i] + gap
            bound = self.impacts[reached[reached < end] - 1].sum()
            if len(scores) == top and bound < scores[-1]:
                break
            depth, step = depth + step, step * 2
        return scores, ids


def best_in_task(rows: DataFrame, item_terms: list[np.ndarray], weights: np.ndarray, n_docs: int, n_all: int, top: int) -> DataFrame:
    """(item, doc_id, score) of the best documents for each item, among those that one task reads."""

    def lists(batches: list[pa.RecordBatch]) -> ImpactLists:
        table = pa.Table.from_batches(batches).combine_chunks()
        ids = table["doc_id"].fill_null(NO_ID).to_numpy()
        held = table["terms"].combine_chunks()
        docs = np.repeat(np.arange(len(ids)), np.diff(held.offsets.to_numpy()))
        terms = held.flatten().to_numpy().astype(np.int64)
        counts = table["counts"].combine_chunks().flatten().to_numpy()
        length = 100 - 50 + (50 * table["n"].to_numpy() * n_docs) // n_all
        impacts = weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 20 * length[docs]))
        return ImpactLists(ids, docs, terms, impacts, len(weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(item_terms)
        held, size = [], 0

        def use() -> None:
            index = lists(held)
            for i, terms in enumerate(item_terms):
                best[i] = index.best(terms, top, *best[i])

        for batch in batches:
            held.append(batch)
            size += len(batch["terms"].flatten())
            if size >= POSTINGS_AT_ONCE:
                use()
                held, size = [], 0
        if size:
            use()
        item = np.repeat(np.arange(len(best)), [len(s) for s, _ in best])
        scores, ids = (np.concatenate([b[k] for b in best]) for k in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], ["item", "doc_id", "score"])

    return rows.mapInArrow(search, "item long, doc_id long, score long")


def ranked_for(docs: DataFrame, items: list, top: int) -> DataFrame:
    """The ranking for items (item_id, texts) whose terms fit into each task's memory."""
    spark = docs.sparkSession
    found = [sorted({w for text in item["texts"] for words in word_lists(text, TERMS) for w in words}) for item in items]
    codes = {w: i for i, w in enumerate(sorted(set().union(*found)))}
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), counted_terms(F.col("text"), codes).alias("t")).select("doc_id", "t.*").where("n > 0"))
    n_docs, n_all = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    weights = np.zeros(len(codes), np.int64)
    for code, held in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[code] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
    names = spark.createDataFrame([(i, item["item_id"]) for i, item in enumerate(items)], "item long, item_id long")
    terms = [np.array([codes[w] for w in words], np.int64) for words in found]
    best = best_in_task(rows, terms, weights, n_docs, n_all, top).join(F.broadcast(names), "item")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): for each item the ``top`` documents with the highest scores above 0.

    Rows of ``items`` (item_id, text) with the same id are one item with the
    terms of all their texts.  Null and empty texts hold no term; an item
    without terms and an empty table give no rows.  Rows of ``docs`` (doc_id,
    text) are documents of their own, also if ids repeat; a null id comes after
    others of the same score.  Items are searched in blocks of about 16 MB of
    text, each of which reads the documents once.
    """
    grouped = items.where("text is not null").groupBy("item_id").agg(F.sort_array(F.collect_set("text")).alias("texts"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // ITEM_BYTES + 1
    ranked = None
    for block in range(blocks):
        found = grouped.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        part = ranked_for(docs, found, top) if found else None
        ranked = part if ranked is None else ranked if part is None else ranked.union(part)
    return ranked if ranked is not None else docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")


def benchmark_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that resemble each benchmark item most."""
    return ranked_documents(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark").select("item_id", "text"))
