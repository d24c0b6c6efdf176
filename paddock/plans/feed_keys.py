"""Which columns identify a record in each delivery, to choose or confirm a feed's business key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.keys import minimal_keys
from paddock.sources.feeds import read_feed

FEEDS = ("circuit_feed", "race_feed", "constructor_feed", "driver_feed", "series_results")
LINEAGE = ("source_file", "landed_at")


def discover_feed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(feed, batch_id, key_columns, complete_records) of every minimal key; series results are one delivery without an id."""
    found = []
    for name in FEEDS:
        rows = read_feed(spark, tables_dir, name).drop(*LINEAGE)
        if "batch_id" not in rows.columns:
            rows = rows.withColumn("batch_id", F.lit(None).cast("string"))
        found += [(name, batch_id, ",".join(columns), count) for batch_id, columns, count in minimal_keys(rows, "batch_id")]
    return spark.createDataFrame(found, "feed string, batch_id string, key_columns string, complete_records long")
