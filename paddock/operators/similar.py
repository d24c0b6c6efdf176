"""Pairs of texts that few single-character edits turn into each other, without comparing all pairs."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORT = 40


def _after_deletions(texts: DataFrame, most: int) -> DataFrame:
    """(text, rest): a hash of the text and of everything that deleting up to ``most`` characters leaves of it, each once."""
    def left(text: str) -> list[str]:
        found = newest = {text}
        for _ in range(most):
            newest = {t[:i] + t[i + 1:] for t in newest for i in range(len(t))}
            found = found | newest
        return list(found)

    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([left(t) for t in texts.to_pylist()], pa.list_(pa.string()))

    rests = texts.select("text", F.explode(F.arrow_udf(compute, "array<string>")("text")).alias("rest"))
    return rests.select("text", F.xxhash64("rest").alias("rest"))


def _candidates_by_deletions(texts: DataFrame, most: int) -> DataFrame:
    """Two texts within ``most`` edits share a text that deleting up to ``most`` characters from each leaves.

    There are many times more of these than texts, which the planner doesn't
    know, so the join is told not to send one side to all tasks.
    """
    rest = _after_deletions(texts, most)
    return rest.withColumnRenamed("text", "a").hint("merge").join(rest.withColumnRenamed("text", "b"), "rest").where("a < b").select("a", "b").distinct()


def _candidates_by_pieces(texts: DataFrame, most: int) -> DataFrame:
    """Of ``most`` + 1 pieces of a text, one stands unchanged in every text within ``most`` edits, moved by at most as many places."""
    size, parts = F.length("text"), F.sequence(F.lit(0), F.lit(most))
    start = lambda length, part: F.floor(part * length / (most + 1)).cast("int")
    piece = lambda length, part, moved: F.struct(
        length.alias("length"), part.alias("part"),
        F.xxhash64(F.substr("text", start(length, part) + 1 + moved, start(length, part + 1) - start(length, part))).alias("piece"))
    own = texts.select(F.col("text").alias("a"), F.inline(F.transform(parts, lambda part: piece(size, part, F.lit(0)))))
    moves = F.sequence(F.lit(-most), F.lit(most))
    # Each text looks for the pieces of texts that are as long as it or shorter.
    places = F.flatten(F.transform(F.sequence(size - most, size), lambda length: F.flatten(F.transform(parts, lambda part: F.transform(
        F.filter(moves, lambda m: start(length, part) + m >= 0), lambda m: piece(length, part, m))))))
    sought = texts.select(F.col("text").alias("b"), F.inline(F.array_distinct(places)))
    return own.hint("merge").join(sought, ["length", "part", "piece"]).where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def similar_texts(texts: DataFrame, most: int = 2) -> DataFrame:
    """(a, b, distance) of all pairs a < b of different ``text`` values with an edit distance of at most ``most``.

    The distance counts characters to insert, delete or replace.  Short texts
    find each other by what a few deletions leave of them.  That grows with
    their length, so longer ones find each other by shared pieces; texts around
    the limit take part in both.  Candidates are then measured.
    """
    texts = texts.select("text").where("text is not null").distinct()
    short, long = texts.where(F.length("text") <= SHORT + most), texts.where(F.length("text") > SHORT)
    pairs = _candidates_by_deletions(short, most).union(_candidates_by_pieces(long, most)).distinct()
    return pairs.withColumn("distance", F.levenshtein("a", "b", most)).where("distance >= 0")
