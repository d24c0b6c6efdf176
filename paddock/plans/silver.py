"""Silver: conformed entities.

``conform`` turns bronze rows into silver rows: snake-case names, the driver
name flattened, NULL keys dropped where the entity asks for it, one row per
key (or exact copies removed, for race results) and title-cased text.

Two load patterns exist:

* one delivery conformed and the silver table replaced (``silver_<entity>``)
* every delivery applied in landing order by a version-guarded keyed upsert
  (``apply_batches``), so late corrections update and stale batches change
  nothing; a batch log lets a stopped run resume with the next batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.text import TITLE_CASE_SQL, join_name, title_case
from paddock.operators.conform import (
    drop_exact_copies,
    drop_null_keys,
    keep_one_per_key,
    rejected_rows,
    rename_exact,
)
from paddock.operators.current import latest_per_key
from paddock.operators.sinks import in_key_order, upsert, write_table
from paddock.operators.spread import meet_by_key
from paddock.plans import bronze
from paddock.plans.entities import AUDIT, ENTITIES, Entity
from paddock.session import Lakehouse
from paddock.sources.feeds import deliveries, read_feed


def renamed(entity: Entity, rows: DataFrame) -> DataFrame:
    """Delivered names to silver names; the driver name struct becomes ``driver_name``.

    Only the delivered columns present are renamed, so a narrow projection
    of a feed can be conformed too.
    """
    if entity.name == "drivers" and "name" in rows.columns:
        rows = rows.withColumn("driver_name", join_name("name.givenName", "name.familyName")).drop("name")
    present = {k: v for k, v in entity.renames.items() if k in rows.columns}
    return rename_exact(rows, present).drop(*entity.dropped)


def standardised(entity: Entity, rows: DataFrame) -> DataFrame:
    return rows.withColumns({c: title_case(c) for c in entity.title_cased if c in rows.columns})


def delivered_columns(entity: Entity, columns: list[str]) -> list[str]:
    """The delivered fields a list of silver columns is built from, in delivery order."""
    back = {v: k for k, v in entity.renames.items()}
    wanted = {back.get(c, c) for c in columns}
    if "driver_name" in columns:
        wanted.add("name")
    return [f for f in entity.schema.fieldNames() if f in wanted]


def conform(
    entity: Entity, rows: DataFrame, key_filter: bool | None = None, dedup: str | None = None, number: int = 0
) -> DataFrame:
    """Conform bronze rows of one delivery (columns: delivered fields and lineage, maybe ``batch_id``).

    ``number`` is about how many rows there are (0: unknown), so that each task gets a bounded share.
    """
    key_filter = entity.key_filter if key_filter is None else key_filter
    dedup = dedup or entity.dedup
    if key_filter:
        rows = drop_null_keys(rows, entity.delivered_keys)
    if dedup == "row":
        # Exact copies are equal in every delivered column, dropped ones (url) included.
        # Rows meet by key first: a reading task would otherwise hold all its different rows in memory.
        rows = drop_exact_copies(meet_by_key(rows, entity.delivered_keys, number), [c for c in rows.columns if c != "ingestion_timestamp"])
    df = renamed(entity, rows)
    if dedup == "key":
        if key_filter and entity.partition_by:
            df = in_key_order(df, entity.keys, entity.partition_by, number)
        df = keep_one_per_key(df, entity.keys, prefer=[c for c in ("batch_id",) if c in df.columns])
    df = standardised(entity, df)
    extra = [c for c in ("batch_id",) if c in df.columns]
    return df.select(*entity.columns, *extra, "source_file", "ingestion_timestamp")


def current_rows(entity: Entity, feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every key's latest delivered row over all batches, conformed as the keyed upsert stores it.

    Equal to the business columns of the upserted silver table after every
    batch is applied, computed in one grouped pass over the landing table.

    With ``columns`` (silver names) only the key, ``batch_id`` and those
    columns are read and returned, so the Parquet scan is pruned to them.
    Among rows of a key's greatest batch the survivor is the greatest by
    those columns in the entity's column order; any row of that batch is a
    valid survivor, so the choice may depend on the columns asked for.
    """
    if columns is None:
        keep = list(entity.columns)
        extra = ["batch_id", "source_file"]
    else:
        keep = [c for c in entity.columns if c in entity.keys or c in columns]
        extra = ["batch_id"]
    delivered = delivered_columns(entity, keep)
    df = renamed(entity, feed.select(*delivered, *extra))
    df = df.select(*keep, *extra)
    if entity.partition_by:
        # Few of these keys repeat: grouping while reading would hold and sort nearly all rows of a reading task for nothing.
        df = drop_null_keys(df, entity.keys).repartition(*entity.keys)
    df = latest_per_key(df, entity.keys, version="batch_id")
    return standardised(entity, df).select(*keep, *extra)


def current_feed_rows(
    spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None
) -> DataFrame:
    entity = ENTITIES[name]
    return current_rows(entity, read_feed(spark, tables_dir, entity.feed), columns)


# ---------------------------------------------------------------- one delivery


def load_silver(lh: Lakehouse, entity: Entity, bronze_table: str) -> str:
    """Conform the bronze table of one delivery and replace the silver table."""
    spark = lh.spark
    rows = spark.table(bronze_table)
    table = lh.table("silver", entity.name)
    write_table(conform(entity, rows, number=rows.count()), table, overwrite_schema=entity.name in ("drivers", "results"))
    if entity.name == "sprints":
        report_rejected(lh, entity, rows)
    return table


def report_rejected(lh: Lakehouse, entity: Entity, bronze_rows: DataFrame) -> None:
    """Append the rows that key checks and keyed de-duplication removed to ``ops.rejected_rows``."""
    keys = list(entity.delivered_keys)
    counts = rejected_rows(bronze_rows, keys).select(
        F.lit(entity.name).alias("entity"), "input_rows", "null_key_rows", "rejected_rows",
        F.current_timestamp().alias("reported_at"),
    )
    table = lh.table("ops", "rejected_rows")
    if lh.spark.catalog.tableExists(table):
        counts.write.insertInto(table)
    else:
        counts.write.format("parquet").saveAsTable(table)


def _silver_one_delivery(spark: SparkSession, tables_dir: str, name: str, batch_id: str) -> DataFrame:
    entity = ENTITIES[name]
    lh = Lakehouse.fresh(spark, f"silver_{name}")
    feed = read_feed(spark, tables_dir, entity.feed)
    btable = bronze.load_full(lh, entity, bronze.feed_batch(feed, entity, batch_id))
    table = load_silver(lh, entity, btable)
    return spark.table(table).select(*entity.columns, "source_file", "ingestion_timestamp")


def silver_races(spark: SparkSession, tables_dir: str, batch_id: str = "2025-01") -> DataFrame:
    """One delivery of races conformed: one row per (season, round), title-cased race name."""
    return _silver_one_delivery(spark, tables_dir, "races", batch_id)


def silver_constructors(spark: SparkSession, tables_dir: str, batch_id: str = "2025-01") -> DataFrame:
    """One delivery of constructors conformed: one row per id, title-cased nationality."""
    return _silver_one_delivery(spark, tables_dir, "constructors", batch_id)


def silver_drivers(spark: SparkSession, tables_dir: str, batch_id: str = "2025-01") -> DataFrame:
    """One delivery of drivers conformed: flattened name, one row per id, title-cased nationality."""
    return _silver_one_delivery(spark, tables_dir, "drivers", batch_id)


def silver_results(spark: SparkSession, tables_dir: str, batch_id: str = "2025-01") -> DataFrame:
    """One delivery of race results: complete keys, exact copies removed, title-cased race name."""
    return _silver_one_delivery(spark, tables_dir, "results", batch_id)


def silver_sprints(spark: SparkSession, tables_dir: str, batch_id: str = "2025-01") -> DataFrame:
    """One delivery of sprint results: complete keys, one row per key; rejected rows reported."""
    return _silver_one_delivery(spark, tables_dir, "sprints", batch_id)


# ---------------------------------------------------------------- keyed upsert per batch


def current_table(entity: Entity) -> str:
    """Silver name of the upserted table (circuits are always upserted)."""
    return entity.name if entity.name == "circuits" else f"{entity.name}_current"


def _batch_log(lh: Lakehouse, entity: Entity) -> str:
    """The log of deliveries applied to one entity's upserted table (one per entity, so loads can run side by side)."""
    return lh.table("ops", f"applied_batches_{entity.name}")


def delivered_state(feed: DataFrame) -> dict[str, tuple]:
    """For each delivery its number of files and latest landing time, which change when more files arrive."""
    rows = feed.groupBy("batch_id").agg(F.count_distinct("source_file").alias("files"), F.max("landed_at").alias("last_landed"))
    return {r["batch_id"]: (r["files"], r["last_landed"]) for r in rows.collect()}


def applied_batches(lh: Lakehouse, entity: Entity) -> set[tuple]:
    """(batch_id, files, last_landed) of the deliveries applied to the upserted silver table (a handful of rows)."""
    table = _batch_log(lh, entity)
    if not lh.spark.catalog.tableExists(table):
        return set()
    rows = lh.spark.table(table).where(F.col("entity") == entity.name).collect()
    return {(r["batch_id"], r["files"], r["last_landed"]) for r in rows}


def log_batch(lh: Lakehouse, entity: Entity, batch_id: str, state: tuple) -> None:
    """Record that a delivery, as it stood, has been applied."""
    row = lh.spark.createDataFrame(
        [(entity.name, batch_id, *state)], "entity string, batch_id string, files long, last_landed timestamp"
    ).withColumn("applied_at", F.current_timestamp())
    table = _batch_log(lh, entity)
    if lh.spark.catalog.tableExists(table):
        row.write.insertInto(table)
    else:
        row.write.format("parquet").saveAsTable(table)


def forget_batch(lh: Lakehouse, entity: Entity, batch_id: str) -> None:
    """Take a delivery off the log, so that it is applied again when it is next delivered."""
    table = _batch_log(lh, entity)
    if lh.spark.catalog.tableExists(table):
        write_table(lh.spark.table(table).where(F.col("batch_id") != F.lit(batch_id)), table)


def apply_batch(lh: Lakehouse, entity: Entity, rows: DataFrame, batch_id: str) -> str:
    """Replace one batch in bronze, then upsert its conformed rows into silver."""
    btable = bronze.load_batch(lh, entity, rows, batch_id)
    return upsert_rows(lh, entity, lh.spark.table(btable).where(F.col("batch_id") == F.lit(batch_id)))


def upsert_rows(lh: Lakehouse, entity: Entity, batch: DataFrame) -> str:
    """Upsert the bronze rows of one batch, conformed, into silver."""
    source = conform(entity, batch, key_filter=True, dedup="key", number=batch.count())
    table = lh.table("silver", current_table(entity))
    upsert(source, table, entity.keys, version="batch_id", partition_by=entity.partition_by, grouped=True)
    return table


def apply_batches(
    lh: Lakehouse, entity: Entity, feed: DataFrame, stop_after: int | None = None
) -> str:
    """Apply every not yet applied delivery of a landing table, in landing order.

    A delivery that has gained files since it was applied is applied again.
    ``stop_after`` applies at most that many batches in this call, which is
    how a run that stops part-way is simulated; calling again resumes with the
    next unapplied batch.
    """
    done, state = applied_batches(lh, entity), delivered_state(feed)
    table = lh.table("silver", current_table(entity))
    applied = 0
    for batch_id, _ in deliveries(feed):
        if (batch_id, *state[batch_id]) in done:
            continue
        if stop_after is not None and applied >= stop_after:
            break
        apply_batch(lh, entity, bronze.feed_batch(feed, entity, batch_id), batch_id)
        log_batch(lh, entity, batch_id, state[batch_id])
        applied += 1
    return table


def upserted_columns(entity: Entity) -> list[str]:
    return [*entity.columns, "batch_id", "source_file", "ingestion_timestamp", "updated_timestamp", "created_timestamp"]


def _upsert_job(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    entity = ENTITIES[name]
    lh = Lakehouse.fresh(spark, f"upsert_{name}")
    table = apply_batches(lh, entity, read_feed(spark, tables_dir, entity.feed))
    return spark.table(table).select(*upserted_columns(entity))


def silver_circuits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every circuit delivery by keyed upsert: the greatest batch wins, stale ones change nothing."""
    entity = ENTITIES["circuits"]
    df = _upsert_job(spark, tables_dir, "circuits")
    return df.select(
        *entity.columns, "source_file", "batch_id", "ingestion_timestamp", *AUDIT
    )


def upsert_results_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the silver results table current across deliveries by keyed upsert."""
    return _upsert_job(spark, tables_dir, "results")


def upsert_sprints_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the silver sprints table current across deliveries by keyed upsert."""
    return _upsert_job(spark, tables_dir, "sprints")


def upsert_races_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the silver races table current across deliveries by keyed upsert."""
    return _upsert_job(spark, tables_dir, "races")


def upsert_constructors_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the silver constructors table current across deliveries by keyed upsert."""
    return _upsert_job(spark, tables_dir, "constructors")


def upsert_drivers_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the silver drivers table current across deliveries by keyed upsert."""
    return _upsert_job(spark, tables_dir, "drivers")


# ---------------------------------------------------------------- reference SQL (DuckDB)


# SQL spelling of each silver column, as computed from the delivered fields.
_SQL_SOURCE = {
    "race_date": "date", "race_name": "raceName", "constructor_id": "constructorId", "driver_id": "driverId",
    "grid_position": "grid", "completed_laps": "laps", "car_number": "number", "final_position": "position",
    "final_position_text": "positionText", "circuit_id": "circuitId", "circuit_name": "circuitName",
    "latitude": "lat", "longitude": "long", "constructor_name": "name", "date_of_birth": "dateOfBirth",
    "driver_name": "concat_ws(' ', name.givenName, name.familyName)",
}


def current_sql(name: str, columns: list[str]) -> str:
    """A ``cur_<name>`` CTE: each key's row from its greatest batch, ranked as ``current_rows`` ranks.

    Rows of the winning batch are ordered by the requested columns in the
    entity's column order, greatest first and NULL lowest, then title case is
    applied, exactly as the DataFrame code does.
    """
    entity = ENTITIES[name]
    keep = [c for c in entity.columns if c in entity.keys or c in columns]

    def src(c: str) -> str:
        return _SQL_SOURCE.get(c, c)

    rank = "".join(f", {src(c)} DESC NULLS LAST" for c in keep if c not in entity.keys)
    shown = ", ".join(
        (TITLE_CASE_SQL.format(v=src(c)) if c in entity.title_cased else src(c)) + f" AS {c}" for c in keep
    )
    keys = ", ".join(src(k) for k in entity.keys)
    present = " AND ".join(f"{src(k)} IS NOT NULL" for k in entity.keys)
    return (
        f"cur_{name} AS (SELECT {shown}, batch_id FROM (SELECT *, row_number() OVER (PARTITION BY {keys} "
        f"ORDER BY batch_id DESC{rank}) AS rn FROM {entity.feed} WHERE {present}) WHERE rn = 1)"
    )
