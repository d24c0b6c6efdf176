"""End-to-end flows: the full refresh of one delivery and the incremental refresh.

* ``run_full_refresh`` - six bronze loads (circuits by batch, the rest replaced),
  six silver conforms (circuits by keyed upsert), the nationality lookup, three
  dimensions and the fact, in dependency order.
* ``run_incremental`` - for any set of entities, one delivery through batch
  replacement in bronze and keyed upsert in silver, then gold rebuilt from the
  upserted silver tables, so late corrections update rather than duplicate.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.sinks import write_table
from paddock.plans import bronze, gold, silver
from paddock.plans.concurrency import run_all
from paddock.plans.entities import ENTITIES
from paddock.session import Lakehouse
from paddock.sources.feeds import deliveries, read_feed

ORDER = ("circuits", "races", "constructors", "drivers", "results", "sprints")


def run_full_refresh(lh: Lakehouse, tables_dir: str, batch_id: str) -> list[str]:
    """Take one delivery of all six feeds from landing to gold; returns the tables written."""
    spark = lh.spark
    for layer in lh.LAYERS:
        lh.database(layer)

    def load(name: str) -> tuple[str, str]:
        entity = ENTITIES[name]
        rows = bronze.feed_batch(read_feed(spark, tables_dir, entity.feed), entity, batch_id)
        if name == "circuits":
            return lh.table("bronze", bronze.batch_table(entity)), silver.apply_batch(lh, entity, rows, batch_id)
        btable = bronze.load_full(lh, entity, rows)
        return btable, silver.load_silver(lh, entity, btable)

    loaded = run_all({name: (lambda name=name: load(name)) for name in ORDER})
    written = [t for name in ORDER for t in loaded[name]]
    written += build_gold(lh, {name: loaded[name][1] for name in ORDER}, current=False)
    return written


def build_gold(lh: Lakehouse, silver_tables: dict[str, str], current: bool) -> list[str]:
    """Rebuild the lookup and every gold table whose silver tables are given."""
    spark = lh.spark
    regions_table = gold.build_lookup(lh)
    regions = spark.table(regions_table)
    t = {k: spark.table(v) for k, v in silver_tables.items()}
    out = [regions_table]
    suffix = "_current" if current else ""
    builds = {
        "dim_races": lambda: gold.races_dimension(t["races"], t["circuits"]),
        "dim_constructors": lambda: gold.constructors_dimension(t["constructors"], regions),
        "dim_drivers": lambda: gold.drivers_dimension(t["drivers"], regions),
        "fact_session_results": lambda: gold.session_fact(
            t["results"], t["sprints"], keep=("batch_id",) if current else ()
        ),
    }
    for name, build in builds.items():
        if all(k in t for k in _NEEDS[name]):
            table = lh.table("gold", name + suffix)
            write_table(build(), table)
            out.append(table)
    return out


_NEEDS = {
    "dim_races": ("races", "circuits"),
    "dim_constructors": ("constructors",),
    "dim_drivers": ("drivers",),
    "fact_session_results": ("results", "sprints"),
}


def run_incremental(
    lh: Lakehouse, tables_dir: str, batch_id: str, entities: Iterable[str] = ORDER, rebuild_gold: bool = True
) -> list[str]:
    """Apply one delivery of the chosen entities by batch replacement and keyed upsert, then rebuild gold.

    ``rebuild_gold=False`` skips the gold rebuild, for catching up on several
    deliveries and rebuilding once after the last.
    """
    spark = lh.spark
    for layer in lh.LAYERS:
        lh.database(layer)

    def apply(name: str) -> str:
        entity = ENTITIES[name]
        feed = read_feed(spark, tables_dir, entity.feed)
        state = silver.delivered_state(feed.where(F.col("batch_id") == batch_id)).get(batch_id)
        table = silver.apply_batch(lh, entity, bronze.feed_batch(feed, entity, batch_id), batch_id)
        if state:
            silver.log_batch(lh, entity, batch_id, state)
        return table

    loaded = run_all({name: (lambda name=name: apply(name)) for name in entities})
    written = [loaded[name] for name in entities]
    if not rebuild_gold:
        return written
    current = {
        name: lh.table("silver", silver.current_table(ENTITIES[name]))
        for name in ORDER
        if spark.catalog.tableExists(lh.table("silver", silver.current_table(ENTITIES[name])))
    }
    return written + build_gold(lh, current, current=True)


def run_report(spark: SparkSession, tables: list[str]) -> DataFrame:
    """One row per table written, with its row count."""
    frames = [spark.table(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows") for t in dict.fromkeys(tables)]
    return reduce(DataFrame.unionByName, frames)


def full_refresh(spark: SparkSession, tables_dir: str, batch_id: str = "2025-01") -> DataFrame:
    """Run the whole batch flow for one delivery and report the rows of every table written."""
    lh = Lakehouse.fresh(spark, "full_refresh")
    return run_report(spark, run_full_refresh(lh, tables_dir, batch_id))


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up on every delivery of every entity in landing order by keyed upsert, then rebuild gold once."""
    lh = Lakehouse.fresh(spark, "incremental_refresh")
    delivered = {
        name: dict(deliveries(read_feed(spark, tables_dir, ENTITIES[name].feed))) for name in ORDER
    }
    first_landed: dict[str, object] = {}
    for per_entity in delivered.values():
        for b, landed in per_entity.items():
            first_landed[b] = min(first_landed.get(b, landed), landed)
    applied: list[str] = []
    in_order = sorted(first_landed, key=lambda b: (first_landed[b], b))
    for i, batch_id in enumerate(in_order, start=1):
        entities = [n for n in ORDER if batch_id in delivered[n]]
        applied += run_incremental(lh, tables_dir, batch_id, entities, rebuild_gold=i == len(in_order))
    return run_report(spark, applied)
