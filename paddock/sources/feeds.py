"""Landing tables: delivered rows kept as Parquet, one table per feed.

A feed table holds every delivered record of one feed together with
``batch_id`` (the delivery folder, ``YYYY-MM``), ``source_file`` (the landing
path of the file) and ``landed_at`` (when the file arrived).  The rows of one
``batch_id`` stand for one delivery of the feed's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FEEDS = (
    "circuit_feed",
    "race_feed",
    "constructor_feed",
    "driver_feed",
    "result_feed",
    "sprint_feed",
)
LINE_FEEDS = ("result_lines",)
SERIES = ("series_results",)  # checked results of support series, not delivered in batches


class SchemaMismatch(ValueError):
    """Delivered rows do not fit the declared schema."""


def read_feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landing table (``<tables_dir>/<name>.parquet``)."""
    if name not in FEEDS + LINE_FEEDS + SERIES:
        raise ValueError(f"unknown feed {name!r}")
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def check_declared(df: DataFrame, schema: StructType) -> None:
    """Raise unless every declared field is present with exactly its declared type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in have:
            problems.append(f"missing field {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name}: {have[f.name].simpleString()} is not {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))


def delivered_rows(feed: DataFrame, schema: StructType, batch_id: str | None = None) -> DataFrame:
    """The declared fields plus ``source_file`` of a feed, optionally of one batch only.

    The batch filter is a plain predicate on ``batch_id`` and reaches the
    Parquet scan as a pushed filter.
    """
    check_declared(feed, schema)
    if batch_id is not None:
        feed = feed.where(F.col("batch_id") == F.lit(batch_id))
    return feed.select(*schema.fieldNames(), "source_file")


def deliveries(feed: DataFrame) -> list[tuple[str, object]]:
    """Batches of a feed in landing order: ``(batch_id, first landed_at)``, ties by batch id.

    This is one small aggregate; its result has one row per delivery.
    """
    rows = (
        feed.groupBy("batch_id")
        .agg(F.min("landed_at").alias("first_landed"))
        .orderBy("first_landed", "batch_id")
        .collect()
    )
    return [(r["batch_id"], r["first_landed"]) for r in rows]
