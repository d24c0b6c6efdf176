"""Removing passages that repeat anywhere in the corpus, byte for byte.

Every string of ``length`` bytes has an anchor: the 64 bytes in it with the
smallest hash.  Equal strings have equal anchors, so strings only have to be
compared within one anchor's group.  Neighbouring strings with the same anchor
travel together, as one context.

The contexts of a block of groups form one text.  A breadth-first search over
its Burrows-Wheeler transform extends common prefixes to the left by one byte
a round; round l finds exactly the places in suffix order where neighbours
share l bytes.  It stops at ``length``: what has no value by then repeats.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import read_table
from paddock.llm.word_hashes import byte_sums, scramble, spans_hash
from paddock.session import stored

LENGTH, ANCHOR = 200, 64
SEGMENT = 1 << 18
BLOCK_BYTES = 1 << 19
FREQUENT = 1000
SEARCHED_CONTEXTS = 2000  # of one anchor; beyond that its strings are counted one by one


def text_contexts(text: bytes, length: int = LENGTH) -> list[np.ndarray]:
    """The contexts of a text: first string's start, number of strings, anchor's hash, content's hash."""
    parts = []
    for at in range(0, len(text) - length + 1, SEGMENT):
        data = np.frombuffer(text, np.uint8, min(SEGMENT + length - 1, len(text) - at), at)
        sums = byte_sums(data)
        places = np.arange(len(data) - ANCHOR + 1)
        hashes = scramble(spans_hash(sums, places, places + ANCHOR))
        low = (hashes & ~np.uint64((1 << 20) - 1)) | places.astype(np.uint64)
        span, width = length - ANCHOR + 1, 1
        while 2 * width <= span:  # smallest of 2, 4, 8, ... neighbours
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        if span > width:
            low = np.minimum(low[:width - span], low[span - width:])
        starts = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
        ends = np.append(starts[1:], len(low))
        content = scramble(spans_hash(sums, starts, ends + length - 1) + (ends - starts).astype(np.uint64))
        parts.append((starts + at, ends - starts, (low[starts] >> np.uint64(20)).view(np.int64), content.view(np.int64)))
    return [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.empty(0, np.int64)] * 4


def order_of(key: np.ndarray, bits: int) -> np.ndarray:
    """Where the values of a key of so many bits stand in order; sorting values is far faster than sorting places."""
    width = len(key).bit_length()
    if bits + width > 63:
        return np.argsort(key, kind="stable")
    return np.sort(key << width | np.arange(len(key))) & ((1 << width) - 1)


def suffix_order(text: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Suffixes of closed texts in the order of their first ``length`` codes at least.

    ``ends`` are the places where texts close; each closes with a code of its
    own, below all bytes.  The compared length doubles every round, and only
    suffixes that still have an equal are sorted again.
    """
    n, compared = len(text), 4
    width = n.bit_length()
    codes = text.astype(np.int64) + 1
    codes[ends] = 0
    key, live = codes.copy(), codes > 0
    for k in range(1, compared):  # four codes of nine bits; nothing counts behind an end
        follow = np.zeros_like(codes)
        follow[:-k] = codes[k:]
        follow[~live] = 0
        live &= follow > 0
        key = key << 9 | follow
    order = order_of(key, 9 * compared)  # equal suffixes that have closed keep the order of their ends
    key = key[order]
    first = np.concatenate([[True], (key[1:] != key[:-1]) | ~live[order[1:]]])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    at = np.arange(n)  # places in the order that aren't settled
    while compared < length:
        alone = first & np.append(first[1:], True)
        at = at[~alone]
        if not len(at):
            break
        some = order[at]
        key = rank[some] << width | rank[some + compared]  # equal suffixes haven't closed yet, so more codes follow
        by_key = order_of(key, 2 * width)
        some, key = some[by_key], key[by_key]
        order[at] = some
        first = np.concatenate([[True], key[1:] != key[:-1]])
        rank[some] = np.maximum.accumulate(np.where(first, at, 0))
        compared *= 2
    return order


def repeated_strings(contexts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each context, which of its strings of ``length`` bytes occur more than once in all of them."""
    ends = np.cumsum([len(c) + 1 for c in contexts]) - 1
    text = np.frombuffer(b"\0".join(contexts) + b"\0", np.uint8)
    n = len(text)
    order = suffix_order(text, ends, length)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    before = place[order - 1] << 32  # where the suffix one byte longer stands
    letter = text.astype(np.int64)
    letter[ends] = 256 + np.arange(len(ends))
    letter = letter[order]  # the first of each suffix
    shared = np.full(n + 1, -1, np.int16)  # common prefix with the suffix above
    first, size = np.array([0]), np.array([n])
    for value in range(length):
        if not len(first):
            break
        inside = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        moved = np.sort(before[inside] | np.repeat(np.arange(len(first)), size))
        group, moved = moved & 0xFFFFFFFF, moved >> 32
        first_letter = letter[moved]
        breaks = np.flatnonzero((group[1:] != group[:-1]) | (first_letter[1:] != first_letter[:-1])) + 1
        starts, stops = moved[np.append(0, breaks)], moved[np.append(breaks, len(moved)) - 1] + 1
        new = shared[stops] < 0
        shared[stops[new]] = value
        first, size = starts[new], (stops - starts)[new]
    same = shared[1:n] < 0
    repeats = np.zeros(n, bool)
    repeats[order[1:][same]] = True
    repeats[order[:-1][same]] = True
    return [repeats[e - len(c):e - length + 1] for c, e in zip(contexts, ends.tolist(), strict=True)]


def runs(flags: np.ndarray) -> np.ndarray:
    """(first, last) of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return np.stack([edges[::2], edges[1::2] - 1], axis=1)


def contexts_column(text: Column) -> Column:
    kind = pa.struct([("start", pa.int32()), ("strings", pa.int32()), ("anchor", pa.int64()), ("content", pa.int64())])

    def compute(texts: pa.Array) -> pa.Array:
        found = [text_contexts((t.as_py() or "").encode("utf-8", "replace")) for t in texts]
        offsets = np.cumsum([0] + [len(f[0]) for f in found])
        columns = [np.concatenate(c) if found else np.empty(0) for c in (zip(*found, strict=True) if found else [[]] * 4)]
        rows = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind, strict=True)], fields=list(kind))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)

    return F.arrow_udf(compute, "array<struct<start:int,strings:int,anchor:long,content:long>>")(text)


def cut_out(text: Column, places: Column) -> Column:
    """The bytes of a text at each (start, strings, ...) of an array."""

    def compute(texts: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for t, p in zip(texts, places, strict=True):
            data = (t.as_py() or "").encode("utf-8", "replace")
            out.append([data[x["start"]:x["start"] + x["strings"] + LENGTH - 1] for x in p.as_py()])
        return pa.array(out, pa.list_(pa.binary()))

    return F.arrow_udf(compute, "array<binary>")(text, places)


def without_ranges(text: Column, ranges: Column) -> Column:
    """struct(kept, spans): a text's bytes without those of strings that start in ``ranges``, and the number of gaps."""

    def compute(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        out = []
        for t, r in zip(texts, ranges, strict=True):
            if not r.is_valid:
                out.append(None)
                continue
            data = (t.as_py() or "").encode("utf-8", "replace")
            steps = np.zeros(len(data) + 1, np.int32)
            r = np.array([(x["first"], x["last"]) for x in r.as_py()])
            np.add.at(steps, r[:, 0], 1)
            np.add.at(steps, r[:, 1] + LENGTH, -1)
            removed = np.cumsum(steps[:-1]) > 0
            out.append((np.frombuffer(data, np.uint8)[~removed].tobytes(), len(runs(removed))))
        return pa.array(out, pa.struct([("kept", pa.binary()), ("spans", pa.int64())]))

    return F.arrow_udf(compute, "kept binary, spans long")(text, ranges)


def search_blocks(contexts: DataFrame) -> DataFrame:
    """(content, anchor, first, last): runs of repeated strings in (anchor, content, bytes), block by block."""
    size = contexts.agg(F.coalesce(F.sum(F.length("bytes")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / BLOCK_BYTES))

    def search(block: pa.Table) -> pa.Table:
        found = [runs(f) for f in repeated_strings(block["bytes"].to_pylist())]
        rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
        both = np.concatenate(found)
        return pa.table({"anchor": block["anchor"].take(rows), "content": block["content"].take(rows),
                         "first": pa.array(both[:, 0], pa.int32()), "last": pa.array(both[:, 1], pa.int32())})

    return contexts.withColumn("block", F.pmod(F.xxhash64("anchor"), F.lit(blocks))).groupBy("block").applyInArrow(
        search, "anchor long, content long, first int, last int")


def count_strings(contexts: DataFrame) -> DataFrame:
    """The same as ``search_blocks`` for anchors with too many contexts for one block, by counting strings.

    Equal strings have equal anchors, so a string is known by the hashes of both, over 100 bits together.
    """

    def strings(values: pa.Array) -> pa.Array:
        out = []
        for v in values:
            data = np.frombuffer(v.as_py(), np.uint8)
            at = np.arange(len(data) - LENGTH + 1)
            out.append(scramble(spans_hash(byte_sums(data), at, at + LENGTH)).view(np.int64))
        return pa.array(out, pa.list_(pa.int64()))

    rows = contexts.select("anchor", "content", F.posexplode_outer(F.arrow_udf(strings, "array<long>")("bytes")).alias("first", "string"))
    several = rows.groupBy("anchor", "string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor", "string")
    return rows.join(several, ["anchor", "string"]).select("anchor", "content", "first", F.col("first").alias("last"))


def row_id(doc_id: Column, text: Column) -> Column:
    """128 bits that tell rows apart; 64 would let some of many billion rows share their cuts."""
    return F.struct(F.xxhash64(doc_id, text).alias("a"), F.xxhash64(F.lit("row"), text, doc_id).alias("b"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, kept, n_spans) for every row of (doc_id, text).

    ``kept`` is the text in UTF-8 without any byte covered by a 200-byte string
    that also starts elsewhere, in the same text or another; both places lose
    it.  A null text is an empty one; texts below 200 bytes stay whole.
    """
    texts = docs.select("doc_id", "text", row_id(F.col("doc_id"), F.col("text")).alias("row"))
    # Outer explodes here: for plain ones, the planner would run the functions once more to look for empty arrays.
    rows = stored(texts.select("row", F.explode_outer(contexts_column(F.col("text"))).alias("c")).select("row", "c.*").where("anchor is not null"))

    # Equal contexts are one; an anchor seen once repeats nothing.
    distinct = rows.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("times"), F.min("row").alias("row"), F.min_by("start", "row").alias("start"), F.min("strings").alias("strings"))
    anchors = distinct.groupBy("anchor").agg(F.sum("times").alias("total"), F.count(F.lit(1)).alias("contexts")).where("total > 1")
    groups = stored(distinct.join(anchors, "anchor"))

    wanted = groups.where("contexts > 1").groupBy("row").agg(
        F.collect_list(F.struct("start", "strings", "anchor", "content", "contexts")).alias("places"))
    cut = texts.select("row", "text").join(wanted, "row").select("places", cut_out(F.col("text"), F.col("places")).alias("bytes"))
    contexts = stored(cut.select(F.explode_outer(F.arrays_zip("places", "bytes")).alias("c")).select("c.places.*", "c.bytes").dropDuplicates(
        ["anchor", "content"]))
    found = search_blocks(contexts.where(F.col("contexts") <= SEARCHED_CONTEXTS)).union(
        count_strings(contexts.where(F.col("contexts") > SEARCHED_CONTEXTS)))
    copied = groups.where("times > 1").select(
        "anchor", "content", F.lit(0).alias("first"), (F.col("strings") - 1).alias("last"), "times")
    repeats = stored(found.withColumn("times", F.lit(1).cast("long")).union(copied).groupBy("anchor", "content").agg(
        F.collect_set(F.struct("first", "last")).alias("runs"), F.max("times").alias("times")))

    # At most FREQUENT contexts stand in more than that part of all rows; they go to the rows, not the rows to one task.
    frequent = F.col("times") > rows.count() / FREQUENT
    key, often = ["anchor", "content"], F.broadcast(repeats.where(frequent).drop("times"))
    matched = rows.join(often, key).union(
        rows.join(often, key, "left_anti").join(repeats.where(~frequent).drop("times"), key))
    ranges = matched.select("row", "start", F.explode("runs").alias("r")).groupBy("row").agg(
        F.collect_set(F.struct((F.col("start") + F.col("r.first")).alias("first"), (F.col("start") + F.col("r.last")).alias("last"))).alias("ranges"))
    whole = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    changed = without_ranges(F.when(F.col("ranges").isNotNull(), F.col("text")), F.col("ranges"))
    return texts.join(ranges, "row", "left").select("doc_id", whole.alias("whole"), changed.alias("c")).select(
        "doc_id", F.length("whole").cast("long").alias("n_bytes"), F.coalesce("c.kept", "whole").alias("kept"),
        F.coalesce("c.spans", F.lit(0).cast("long")).alias("n_spans"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses and keeps when passages that repeat in the corpus go."""
    kept = without_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
