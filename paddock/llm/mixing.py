"""Mixing document sources to target weights by Pareto order sampling.

A source's target, divided by its size, is how often each of its documents is
expected in the mix.  The whole part is certain: so many copies are taken.
For the fraction, every document draws random odds; ranked by those odds
divided by its inclusion odds, the first documents are taken until the
source's missing words are made up.  Inclusion odds grow with a document's
number of words: one more copy of a long text brings more to the source than
many more copies of short ones, of which models learn the repetition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.quality_rules import words_of
from paddock.llm.tables import read_table
from paddock.session import ensure_checkpoint_dir

WEIGHTS = (3, 1, 2)  # of the sources in code-point order, repeating
SHARE = 1.5          # of all words that the mix takes
MOST_COPIES = 2.0
CELLS = 1024


def source_key(source: Column) -> Column:
    """A key that also joins null sources."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(sizes: DataFrame) -> DataFrame:
    """(key, source_size, documents, target) from (source, key, source_size, documents).

    Sources are weighted in code-point order, null last.  The level is the
    number of words a unit of weight gets once the sources that reach their
    limit have been filled, and the excess shared among the rest.
    """
    cycle = F.array(*map(F.lit, WEIGHTS))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weighted = sizes.withColumn("w", F.element_at(cycle, ((place - 1) % len(WEIGHTS) + 1).cast("int")).cast("double"))
    all_sources = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    fuller = Window.orderBy(F.col("source_size") / F.col("w"), "key").rowsBetween(Window.unboundedPreceding, -1)
    spent = F.coalesce(F.sum("source_size").over(fuller) * MOST_COPIES, F.lit(0.0))
    level = (F.sum("source_size").over(all_sources) * SHARE - spent) / (
        F.sum("w").over(all_sources) - F.coalesce(F.sum("w").over(fuller), F.lit(0.0)))
    return weighted.withColumn("level", level).withColumn("level", F.max("level").over(all_sources)).select(
        "key", "source_size", "documents", F.least(F.col("source_size") * MOST_COPIES, F.col("level") * F.col("w")).alias("target"))


def draws(rows: DataFrame) -> DataFrame:
    """Add ``rank``, between 0 and 1 and growing with random odds / inclusion odds.

    ``chance`` is the share of its source's words still to be taken, and
    ``number`` a random whole number.  A document of average size has that
    chance; the odds of others are to its odds as their sizes are.
    """
    u = (F.pmod("number", F.lit(1 << 52)) + 0.5) / float(1 << 52)
    inclusion = F.col("chance") / (1 - F.col("chance")) * F.col("size") * F.col("documents") / F.col("source_size")
    odds = u / (1 - u) / inclusion
    return rows.withColumn("rank", F.when((F.col("chance") > 0) & (F.col("size") > 0), odds / (1 + odds)))


def rank_limits(ranked: DataFrame) -> DataFrame:
    """(key, limit): taking the rows of a source whose rank is at most ``limit`` comes nearest to its missing words.

    ``ranked`` has key, size, rank and missing (words, one value a source).  No
    source is ever sorted as a whole: sums over ranges of the rank find the
    range where the missing words are reached, sums over its parts narrow it
    down, and only the rows of one part are put in order.
    """
    part = F.floor(F.col("rank") * CELLS * CELLS)
    rows = ranked.where("rank is not null and size > 0").select("key", "size", "rank", "missing", part.alias("part"))
    rows = rows.withColumn("before", F.lit(0).cast("long"))
    for cell in (F.floor(F.col("part") / CELLS), F.col("part")):
        sums = rows.withColumn("cell", cell).groupBy("key", "cell").agg(
            F.sum("size").alias("words"), F.first("missing").alias("missing"), F.first("before").alias("before"))
        running = F.sum("words").over(Window.partitionBy("key").orderBy("cell")) + F.col("before")
        reached = sums.withColumn("until", running).where(F.col("until") >= F.col("missing") - 1e-3).groupBy("key").agg(
            F.min(F.struct("cell", (F.col("until") - F.col("words")).alias("before"))).alias("at"))
        rows = rows.drop("before").withColumn("cell", cell).join(reached, "key").where(
            F.col("cell") == F.col("at.cell")).withColumn("before", F.col("at.before")).drop("cell", "at")
    until = F.sum("size").over(Window.partitionBy("key", "part").orderBy("rank")) + F.col("before")
    return rows.withColumn("off", F.abs(until - F.col("missing"))).groupBy("key").agg(
        F.min(F.struct("off", "rank")).alias("best"),
        F.first(F.abs(F.col("before") - F.col("missing"))).alias("none_off"), F.min("part").alias("part"),
    ).select("key", F.when(F.col("none_off") <= F.col("best.off"), F.col("part") / float(CELLS * CELLS) - 1e-12)
             .otherwise(F.col("best.rank")).alias("limit"))


def mixed_copies(docs: DataFrame, seed: int = 7) -> DataFrame:
    """(doc_id, key, size, source_size, target, copies) for every row of (doc_id, text, source).

    A document's size is its number of words.  The draw depends on the seed,
    the id and the text, so reruns agree and repeated rows draw alike.
    Documents without words have no part in a target; they get the certain copies only.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select("doc_id", "source", source_key(F.col("source")).alias("key"),
                        F.size(words_of(F.col("text"))).cast("long").alias("size"),
                        F.xxhash64("doc_id", "text", F.lit(seed)).alias("number")).checkpoint()
    targets = source_targets(sized.groupBy("source", "key").agg(
        F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("documents")))
    expected = F.col("target") / F.greatest(F.col("source_size"), F.lit(1))
    whole = F.floor(expected + 1e-9)
    rows = draws(
        sized.drop("source").join(targets, "key").withColumn("whole", whole)
        .withColumn("chance", F.greatest(expected - whole, F.lit(0.0)))
        .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size"))).checkpoint()
    taken = F.col("whole") + (F.col("rank") <= F.coalesce(F.col("limit"), F.lit(-1.0))).cast("long")
    return rows.join(rank_limits(rows), "key", "left").select(
        "doc_id", "key", "size", "source_size", "target", F.coalesce(taken, F.col("whole")).alias("copies"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    mix = mixed_copies(read_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
