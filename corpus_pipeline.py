"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but
the last return the columns of ``docs``.  The result of a stage is stored as
Parquet before the next one reads it, so a lost executor costs no stage twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import language_id, mixing, near_duplicates, packing, personal_data
from paddock.llm.tables import BATCH_ROWS, held_out, read_table
from paddock.session import ensure_checkpoint_dir


def in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """From this stage on the session's Python tasks get 1000 texts at a time, which bounds what their workers hold.

    The setting stays, as the result of a stage is only computed when it is written.
    """
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        spark.conf.set(BATCH_ROWS, "1000")
        return stage(spark, docs, tables_dir)

    return run_stage


@in_small_batches
def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is clear; texts without a letter and undecided ones go."""
    classify = language_id.language_classifier(language_id.language_passages(docs.where(~held_out(F.col("doc_id"), 4))))
    found = docs.select(F.struct("*").alias("doc"), classify(F.col("text")).alias("found"))
    return found.where(~F.col("found.rejected")).select("doc.*")


def row_key() -> Column:
    """Tells documents apart by id and text, as ids may be missing or repeated; filled ids sort first."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))


@in_small_batches
def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    groups = near_duplicates.near_duplicate_groups(docs.select(row_key().alias("doc_id"), "text"))
    kept = groups.where("kept").select(F.col("doc_id").alias("kept_key")).distinct()
    chosen = docs.select(F.struct("*").alias("doc"), row_key().alias("row_key")).join(kept, F.col("row_key") == F.col("kept_key"), "left_semi")
    return chosen.dropDuplicates(["row_key"]).select("doc.*")


@in_small_batches
def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document with its personal data redacted."""
    return docs.select(*[
        personal_data.redacted(F.col("text")).alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns
    ]).withColumn("n_chars", F.length("text").cast("long"))


@in_small_batches
def mixed_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    copies = mixing.mixed_copies(docs.withColumn("doc_id", row_key())).groupBy("doc_id").agg(F.max("copies").alias("copies")).where(
        "copies > 0").select(F.col("doc_id").alias("mixed_key"), "copies")
    rows = docs.select(F.struct("*").alias("doc"), row_key().alias("row_key")).join(copies, F.col("row_key") == F.col("mixed_key"))
    return rows.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


@in_small_batches
def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids and their places in training sequences."""
    return packing.packed_pieces(docs.select("doc_id", "text"), packing.vocabulary_file(), with_ids=True)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", without_personal_data),
    ("source_mix", mixed_to_weights),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus_{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
