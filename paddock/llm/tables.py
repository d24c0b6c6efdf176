"""Reading the corpus tables and splitting documents into training and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import session

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(rows: DataFrame, batch_rows: int = 1000) -> DataFrame:
    """The same rows from the shared folder; Python tasks that compute them get ``batch_rows`` texts at a time."""
    conf = rows.sparkSession.conf
    before = conf.get(BATCH_ROWS)
    conf.set(BATCH_ROWS, str(batch_rows))
    try:
        return session.stored(rows)
    finally:
        conf.set(BATCH_ROWS, before)


def held_out(doc_id: Column, folds: int) -> Column:
    """True where crc32 of the id's text leaves remainder 2; a null id counts as the empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == 2
