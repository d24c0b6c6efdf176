"""How many results deliveries share, estimated from a small summary kept for each of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.conform import key_present
from paddock.operators.sinks import replace_batch
from paddock.plans.entities import ENTITIES
from paddock.session import Lakehouse
from paddock.sources.feeds import deliveries, read_feed

#: Sketches keep 2^14 hashes, which puts three standard deviations of a union at about 2.3%.
SKETCH_BITS = 14


def summarise_delivery(lh: Lakehouse, feed: DataFrame, batch_id: str) -> None:
    """Store the key sketch of one delivery; the rows of others aren't read, and a repeated delivery replaces its own."""
    keys = list(ENTITIES["results"].delivered_keys)
    rows = feed.where(F.col("batch_id") == F.lit(batch_id))
    key = F.when(key_present(keys), F.xxhash64(*keys))
    replace_batch(rows.agg(F.theta_sketch_agg(key, SKETCH_BITS).alias("sketch")), lh.table("ops", "delivery_sketches"), batch_id)


def delivery_overlap(sketches: DataFrame) -> DataFrame:
    """Estimates for every pair of deliveries from their sketches alone; there is one row per delivery."""
    side = lambda s: sketches.select(F.col("batch_id").alias(f"batch_{s}"), F.col("sketch").alias(f"sketch_{s}"))
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return side("a").join(side("b"), F.col("batch_a") < F.col("batch_b")).select(
        "batch_a", "batch_b", size(F.col("sketch_a")).alias("keys_a"), size(F.col("sketch_b")).alias("keys_b"),
        size(F.theta_intersection("sketch_a", "sketch_b")).alias("shared"))


def approx_delivery_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated keys of each two result deliveries, and of those they share."""
    lh = Lakehouse.fresh(spark, "overlap")
    feed = read_feed(spark, tables_dir, "result_feed")
    for batch_id, _ in deliveries(feed):
        summarise_delivery(lh, feed, batch_id)
    return delivery_overlap(spark.table(lh.table("ops", "delivery_sketches")))
