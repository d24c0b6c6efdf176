"""Near-duplicate documents by HyperMinHash.

A document is the set of its five-word shingles.  Its sketch holds, for each
of 128 hash functions, the smallest hash in 16 bits: the count of leading
zeros and the ten bits that follow the first one.  Documents that share a band
of four registers are candidates; the share of equal registers, corrected for
chance collisions, estimates their Jaccard similarity, and pairs that may
reach the threshold are confirmed on their full sets.

Equal sets are merged first.  Links are sought between groups that are not yet
connected, so the pairs inside a large group of copies are never listed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import read_table, stored
from paddock.llm.word_hashes import scramble, shingle_sets, text_groups
from paddock.operators.graph import connected_components

REGISTERS, BAND, MANTISSA = 128, 4, 10
SMALL_BUCKET = 8
BLOCK_SHINGLES = 1 << 19
_FACTORS = np.random.default_rng(128).integers(0, 1 << 32, REGISTERS, np.uint32) | np.uint32(1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set of 64-bit shingle hashes."""
    low = np.full(REGISTERS, np.iinfo(np.uint32).max, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(low, (_FACTORS[:, None] * short[None, at:at + 4096]).min(axis=1), out=low)
    fraction, length = np.frexp(low.astype(np.float64))
    mantissa = (fraction * (2 << MANTISSA)).astype(np.uint16) & np.uint16((1 << MANTISSA) - 1)
    return ((32 - length).astype(np.uint16) << np.uint16(MANTISSA)) | mantissa


def chance_collisions(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """How often registers of unrelated sets of n and m shingles agree."""
    zeros = np.arange(32)[:, None]
    low, width = 2.0 ** -(zeros + 1), 2.0 ** -(zeros + 1 + MANTISSA)
    total = (n + m).astype(float)[None]
    in_range = (np.exp(-total * low) - np.exp(-2 * total * low)) / total
    return (width * (n * m)[None] * in_range).sum(axis=0)


def estimated_similarity(a: Column, b: Column, n: Column, m: Column) -> Column:
    """Jaccard similarity estimated from two sketches, corrected for chance collisions."""

    def compute(x: pa.Array, y: pa.Array, n: pa.Array, m: pa.Array) -> pa.Array:
        sketch = [np.frombuffer(b"".join(s.to_pylist()), np.uint16).reshape(-1, REGISTERS) for s in (x, y)]
        equal = (sketch[0] == sketch[1]).mean(axis=1)
        chance = chance_collisions(np.asarray(n).astype(float), np.asarray(m).astype(float))
        return pa.array((equal - chance) / (1 - chance), pa.float64())

    return F.arrow_udf(compute, "double")(a, b, n, m)


def set_sketch(text: Column) -> Column:
    """struct(n_shingles, set_id, sketch): equal sets, and in practice only those, have equal 16-byte ids."""

    def compute(texts: pa.Array) -> pa.Array:
        size, ids, sketches = [], [], []
        for group in text_groups(texts):
            for s in shingle_sets(group):
                size.append(len(s))
                ids.append(np.array([s.sum(), scramble(s).sum()], np.uint64).tobytes() if len(s) else None)
                sketches.append(registers(s).tobytes() if len(s) else None)
        return pa.StructArray.from_arrays(
            [pa.array(size, pa.int64()), pa.array(ids, pa.binary()), pa.array(sketches, pa.binary())],
            ["n_shingles", "set_id", "sketch"])

    return F.arrow_udf(compute, "n_shingles long, set_id binary, sketch binary")(text)


def set_values(text: Column) -> Column:
    """The sorted shingle hashes of a text as bytes."""

    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for g in text_groups(texts) for s in shingle_sets(g)], pa.binary())

    return F.arrow_udf(compute, "binary")(text)


def sets_linked(a: Column, b: Column, percent: int) -> Column:
    """Whether 100 * intersection >= percent * union, on full sets."""

    def compute(x: pa.Array, y: pa.Array) -> pa.Array:
        out = []
        for s, t in zip(x, y, strict=True):
            s, t = (np.frombuffer(v.as_buffer(), np.uint64) for v in (s, t))
            both = len(np.intersect1d(s, t, assume_unique=True))
            out.append(100 * both >= percent * (len(s) + len(t) - both))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(compute, "boolean")(a, b)


def shared_buckets(sets: DataFrame) -> DataFrame:
    """(bucket, set_id, leader, members) for every band of registers that several sets have in common."""
    band = lambda i: F.xxhash64(F.lit(i), F.substring("sketch", 2 * BAND * i + 1, 2 * BAND))
    rows = sets.select("set_id", F.explode(F.array(*[band(i) for i in range(REGISTERS // BAND)])).alias("bucket"))
    several = rows.groupBy("bucket").agg(F.min("set_id").alias("leader"), F.count(F.lit(1)).alias("members")).where("members > 1")
    return rows.join(several, "bucket")


def links_from(row: dict, others: dict[str, np.ndarray], values: list[np.ndarray], least: float, percent: int, step: int = 64) -> list[int]:
    """Which sets of a block a set is linked to: at least one of every component it has a link to.

    Sets are confirmed in the order of their estimates, ``step`` at a time;
    components already reached are passed over.
    """
    own = np.frombuffer(row["values"], np.uint64)
    equal = (others["sketch"] == np.frombuffer(row["sketch"], np.uint16)).mean(axis=1)
    chance = chance_collisions(np.full(len(equal), float(len(own))), others["size"].astype(float))
    estimate = (equal - chance) / (1 - chance)
    open_ = np.flatnonzero((estimate >= least) & (others["component"] != row["component"]))
    open_, found = open_[np.argsort(-estimate[open_])], []
    while len(open_):
        now, open_ = open_[:step], open_[step:]
        shared = np.isin(np.concatenate([values[i] for i in now]), own)
        both = np.add.reduceat(shared, np.cumsum(others["size"][now]) - others["size"][now], dtype=np.int64)
        linked = now[100 * both >= percent * (len(own) + others["size"][now] - both)]
        if len(linked):
            reached, first = np.unique(others["component"][linked], return_index=True)
            found += linked[first].tolist()
            open_ = open_[~np.isin(others["component"][open_], reached)]
    return found


def mixed_buckets(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of buckets whose sets aren't all connected yet, with ``component`` and the bucket's largest one, ``main``."""
    rows = buckets.select("bucket", "set_id", "members").join(labels, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    parts = rows.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("bucket").agg(
        F.max(F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    return rows.join(parts, "bucket")


def pairs_in_small_buckets(mixed: DataFrame) -> DataFrame:
    """All pairs (a, b) of a bucket that aren't connected yet."""
    rows = mixed.select("bucket", "set_id", "component")
    other = rows.select("bucket", F.col("set_id").alias("b"), F.col("component").alias("other"))
    return rows.withColumnRenamed("set_id", "a").join(other, "bucket").where("a < b and component != other").select("a", "b").distinct()


def links_in_large_buckets(mixed: DataFrame, sets: DataFrame, least: float, percent: int) -> DataFrame:
    """Links (a, b) that connect the components of each bucket.

    The sets outside a bucket's largest component meet all its sets, block by
    block, and are confirmed there, so no pairs are listed but the links.
    Blocks hold about ``BLOCK_SHINGLES`` shingles, or one larger set.
    """
    blocks = lambda size: F.ceil(F.sum(size) / BLOCK_SHINGLES).cast("int")
    outside = F.when(F.col("component") != F.col("main.component"), F.col("n_shingles")).otherwise(0)
    sizes = mixed.join(sets.select("set_id", "n_shingles"), "set_id").groupBy("bucket").agg(blocks(F.col("n_shingles")).alias("whole"), blocks(outside).alias("rest"))
    rows = mixed.join(sizes, "bucket").join(sets, "set_id")
    rest, whole = F.col("rest"), F.col("whole")
    deal = lambda n: F.pmod(F.xxhash64("set_id"), n).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    # New column names on either side, as both come from the same rows.
    side = lambda rows, *places: rows.select(*places, *[F.col(c).alias(c) for c in ("bucket", "set_id", "component", "sketch", "values")])
    left = side(rows.where("component != main.component"), deal(rest).alias("i"), each(whole).alias("j"))
    right = side(rows, deal(whole).alias("j"), each(rest).alias("i"))

    def compare(x: pa.Table, y: pa.Table) -> pa.Table:
        a, b = [], []
        if x.num_rows and y.num_rows:
            values = [np.frombuffer(v, np.uint64) for v in y["values"].to_pylist()]
            names = {c: i for i, c in enumerate(dict.fromkeys(y["component"].to_pylist() + x["component"].to_pylist()))}
            others = {
                "sketch": np.frombuffer(b"".join(y["sketch"].to_pylist()), np.uint16).reshape(-1, REGISTERS),
                "component": np.array([names[c] for c in y["component"].to_pylist()]),
                "size": np.array([len(v) for v in values]),
            }
            ids = y["set_id"].to_pylist()
            for row in x.to_pylist():
                found = links_from(row | {"component": names[row["component"]]}, others, values, least, percent)
                a += [row["set_id"]] * len(found)
                b += [ids[i] for i in found]
        return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})

    return left.groupBy("bucket", "i", "j").cogroup(right.groupBy("bucket", "i", "j")).applyInArrow(compare, "a binary, b binary")


def near_duplicate_groups(docs: DataFrame, percent: int = 75, slack: float = 0.27) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of (doc_id, text).

    Documents whose sets reach ``percent`` of their union are linked;
    ``component_id`` is the smallest id reachable over links and ``kept`` marks
    the document that has it.  A text without words links to nothing.  Pairs
    whose estimate is more than ``slack`` (seven standard deviations) below the
    threshold are not confirmed.
    """
    least = percent / 100 - slack
    rows = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), set_sketch(F.col("text")).alias("s")).select(
        "doc_id", "text_hash", "s.*"))
    sets = stored(rows.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "sketch", "n_shingles")).alias("m")).select("set_id", "m.*").drop("no_id"))
    buckets = stored(shared_buckets(sets))

    candidates = sets.join(buckets.select("set_id").distinct(), "set_id").select("set_id", "doc_id", "text_hash")
    texts = docs.select(F.col("doc_id").alias("d"), F.xxhash64("text").alias("h"), "text")
    values = stored(candidates.join(texts, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h"))).dropDuplicates(
        ["set_id"]).select("set_id", set_values(F.col("text")).alias("values")))

    def attach(pairs: DataFrame, side: str, table: DataFrame, *columns: str) -> DataFrame:
        return pairs.join(table.select(F.col("set_id").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in columns]), side)

    def estimated(pairs: DataFrame) -> DataFrame:
        both = attach(attach(pairs, "a", sets, "sketch", "n_shingles"), "b", sets, "sketch", "n_shingles")
        estimate = estimated_similarity(*map(F.col, ("a_sketch", "b_sketch", "a_n_shingles", "b_n_shingles")))
        return both.select("a", "b", estimate.alias("estimate")).where(F.col("estimate") >= least)

    def confirmed(pairs: DataFrame) -> DataFrame:
        both = attach(attach(pairs.select("a", "b"), "a", values, "values"), "b", values, "values")
        return stored(both.where(sets_linked(F.col("a_values"), F.col("b_values"), percent)).select("a", "b"))

    to_leader = buckets.where("set_id != leader").select(F.col("leader").alias("a"), F.col("set_id").alias("b")).distinct()
    best = estimated(to_leader).groupBy("b").agg(F.max(F.struct("estimate", "a")).alias("m")).select(F.col("m.a").alias("a"), "b")
    links = confirmed(best)
    labels = connected_components(links, "a", "b").select(F.col("node").alias("set_id"), "component")
    mixed = stored(mixed_buckets(buckets, labels))
    links = links.union(confirmed(estimated(pairs_in_small_buckets(mixed.where(F.col("members") <= SMALL_BUCKET))))).union(
        links_in_large_buckets(mixed.where(F.col("members") > SMALL_BUCKET), sets.select("set_id", "sketch", "n_shingles").join(values, "set_id"), least, percent))
    labels = connected_components(links, "a", "b").select(F.col("node").alias("set_id"), "component")

    grouped = sets.select("set_id", "doc_id").join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    first = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(first, "component").select("set_id", "component_id")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
