"""A quality gate between delivered results and silver.

Every delivered race and sprint result is checked against the rules below.
Rows that break one are set aside with all their reasons, and only the others
go on to silver.

* ``null_key`` - a part of the key is missing
* ``unknown_driver``, ``unknown_constructor``, ``unknown_race`` - no delivery holds what the row refers to
* ``conflict`` - another row of the same delivery has the same key and other values
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.sinks import write_table
from paddock.plans import silver
from paddock.plans.concurrency import run_all
from paddock.plans.entities import ENTITIES
from paddock.session import Lakehouse, discard, stored
from paddock.sources.feeds import read_feed

KEY = ["season", "round", "constructorId", "driverId"]
VALUES = ["grid", "laps", "number", "points", "position", "positionText", "status"]
FEEDS = {"results": "result_feed", "sprints": "sprint_feed"}
REFERENCES = {
    "unknown_driver": ("driver_feed", ["driverId"]),
    "unknown_constructor": ("constructor_feed", ["constructorId"]),
    "unknown_race": ("race_feed", ["season", "round"]),
}


def conflicts(rows: DataFrame) -> DataFrame:
    """The complete keys that have different values within one delivery."""
    # 128 bits stand for the values, so the keys are grouped without sorting and moving all values.
    values = [F.xxhash64(F.lit(part), *VALUES, *[F.col(c).isNull() for c in VALUES]) for part in ("first", "second")]
    return rows.dropna(subset=KEY).groupBy("batch_id", *KEY).agg(
        *[f(v).alias(f"{name}_{i}") for i, v in enumerate(values) for name, f in (("least", F.min), ("most", F.max))]
    ).where("least_0 != most_0 or least_1 != most_1").select("batch_id", *KEY)


def judged(rows: DataFrame, references: dict[str, DataFrame], conflicting: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``reasons``: the rules each one breaks, joined by commas, or an empty text.

    ``references`` holds, by rule, the rows that may be referred to.  Each rule
    first finds the few keys that break it, from one row per key, and only
    these are joined back; a key with many rows is never shuffled for it.
    ``conflicting`` are the ``conflicts`` if they are stored already: their
    size is then known, and few of them travel to the rows instead of meeting them.
    """
    broken = {"conflict": (["batch_id", *KEY], conflicts(rows) if conflicting is None else conflicting)}
    for rule, known in references.items():
        on = REFERENCES[rule][1]
        broken[rule] = on, rows.select(*on).dropna().distinct().join(known.select(*on), on, "left_anti")
    for rule, (on, keys) in broken.items():
        rows = rows.join(keys.withColumn(rule, F.lit(rule)), on, "left")
    missing = F.when(F.greatest(*[F.col(k).isNull() for k in KEY]), "null_key")
    rules = F.array_compact(F.array(missing, *[F.col(rule) for rule in broken]))
    return rows.withColumn("reasons", F.array_join(F.sort_array(rules), ",")).drop(*broken)


def gate(lh: Lakehouse, feeds: dict[str, DataFrame], references: dict[str, DataFrame]) -> str:
    """Send the good rows of both feeds on to silver and the others to a quarantine table, whose name it returns."""
    conflicting = {name: stored(conflicts(rows)) for name, rows in feeds.items()}
    checked = {name: stored(judged(rows, references, conflicting[name])) for name, rows in feeds.items()}
    failing = [
        rows.where("reasons != ''").select(
            F.lit(FEEDS[name]).alias("feed"), "batch_id", "source_file", "season", "round",
            F.col("constructorId").alias("constructor_id"), F.col("driverId").alias("driver_id"), *VALUES, "reasons")
        for name, rows in checked.items()]
    quarantine = lh.table("ops", "quarantined_results")
    write_table(failing[0].unionByName(failing[1]), quarantine)
    run_all({name: (lambda name=name: silver.apply_batches(lh, ENTITIES[name], checked[name].where("reasons = ''").drop("reasons"))) for name in FEEDS})
    for rows in (*checked.values(), *conflicting.values()):
        discard(rows)
    return quarantine


def results_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered race and sprint result that must not enter silver, with all its reasons."""
    lh = Lakehouse.fresh(spark, "quality_gate")
    for layer in lh.LAYERS:
        lh.database(layer)
    references = {rule: read_feed(spark, tables_dir, feed) for rule, (feed, _) in REFERENCES.items()}
    table = gate(lh, {name: read_feed(spark, tables_dir, feed) for name, feed in FEEDS.items()}, references)
    return spark.table(table).select("feed", "batch_id", "source_file", "season", "round", "constructor_id", "driver_id", "reasons")
