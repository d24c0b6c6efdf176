"""Readers for delivered landing files, with lineage added at the scan.

Landing layout: ``<root>/<batch_id>/<file>``, e.g. ``circuits.csv``,
``constructors.json`` (JSON lines), ``results/`` (a folder of JSON-lines
files) or ``sprints/`` (a folder of files that each hold one JSON array).
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType, VariantType

BATCH_ID = re.compile(r"^\d{4}-(0[1-9]|1[0-2])$")


def check_batch_id(batch_id: str) -> str:
    """A batch id is non-empty ``YYYY-MM`` text, so that batch ids sort as text."""
    if not isinstance(batch_id, str) or not BATCH_ID.match(batch_id):
        raise ValueError(f"batch id must be YYYY-MM text, got {batch_id!r}")
    return batch_id


def batch_path(root: str, batch_id: str, file: str) -> str:
    """Path of one delivered file or folder of a batch."""
    return f"{root.rstrip('/')}/{check_batch_id(batch_id)}/{file}"


def source_path(relative_to: str | None = None) -> Column:
    """The originating file of each row, from the scan's hidden ``_metadata`` column.

    With ``relative_to`` the path is given relative to that folder, so that it
    reads like ``landing/2025-01/results/1950_000.json`` wherever the landing
    zone is mounted.
    """
    path = F.col("_metadata.file_path")
    if relative_to is None:
        return path
    root = relative_to.rstrip("/")
    local = re.sub(r"^file:(//)?", "", root)
    bare = F.regexp_replace(path, r"^file:(//)?", "")
    return (
        F.when(path.startswith(root + "/"), F.substring(path, len(root) + 2, 1 << 30))
        .when(bare.startswith(local + "/"), F.substring(bare, len(local) + 2, 1 << 30))
        .otherwise(path)
    )


def with_lineage(df: DataFrame, relative_to: str | None = None) -> DataFrame:
    """Add ``source_file`` and ``ingestion_timestamp``; must be applied directly on a file scan."""
    return df.withColumns(
        {"source_file": source_path(relative_to), "ingestion_timestamp": F.current_timestamp()}
    )


NOT_TEXT = "a text field holds a value that is not text"
NOT_ONE_VALUE = "a record is not one whole JSON value"
# What Spark says of files that a strict read refuses, as opposed to files that could not be read.
REFUSALS = ("MALFORMED_RECORD", "CSV header does not conform", "CSV header is not equal", NOT_TEXT, NOT_ONE_VALUE)


def is_refusal(error: Exception) -> bool:
    """True when a load failed because of what the delivered files hold, not because of the cluster or storage."""
    return any(text in str(error) for text in REFUSALS)


def _files(spark: SparkSession):
    """A reader of a file, or of every file below a folder."""
    return spark.read.option("recursiveFileLookup", True)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | None = None, infer: bool = False
) -> DataFrame:
    """Read CSV with a header; quotes inside a quoted field are doubled.

    With ``schema`` the header names are checked against it and values are
    typed by it; ``infer=True`` (without a schema) samples the file instead,
    which costs an extra pass and turns ids such as ``007`` into numbers.
    """
    reader = _files(spark).option("header", True).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False).option("mode", "FAILFAST")
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files at or below a path, by the column names of their headers; only headers are read."""
    found: dict[tuple[str, ...], list[str]] = {}
    for row in _files(spark).format("binaryFile").load(path).select("path").orderBy("path").collect():
        found.setdefault(tuple(read_csv(spark, row["path"]).columns), []).append(row["path"])
    return found


def read_csv_by_name(spark: SparkSession, path: str, schema: StructType) -> list[DataFrame]:
    """Strict scans of CSV files, one for each order of the declared columns; other headers fail when read."""
    scans = []
    for header, files in files_by_header(spark, path).items():
        declared = StructType([schema[name] for name in header]) if sorted(header) == sorted(schema.names) else schema
        scans.append(read_csv(spark, files, declared))
    return scans


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Every column of CSV files as text, matched by name; a file without a column has NULL there."""
    scans = []
    for header, files in files_by_header(spark, path).items():
        schema = StructType([StructField(name, StringType()) for name in header])
        scans.append(_files(spark).option("header", True).option("escape", '"').schema(schema).csv(files))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)


def _open_text(kind: DataType) -> DataType:
    """The type with every text field read as whatever JSON value is there."""
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, _open_text(f.dataType)) for f in kind])
    return VariantType() if isinstance(kind, StringType) else kind


def _exact_text(value: Column, kind: DataType) -> Column:
    """A value read by ``_open_text`` in its declared type; raises where a text field holds no text."""
    if isinstance(kind, StructType):
        return F.when(value.isNotNull(), F.struct(*[_exact_text(value[f.name], f.dataType).alias(f.name) for f in kind]))
    if not isinstance(kind, StringType):
        return value
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string")).when(
        value.isNotNull() & ~F.is_variant_null(value), F.raise_error(F.lit(NOT_TEXT)).cast("string"))


def _whole_value(text: Column) -> Column:
    """The text if it is one JSON value and nothing else; raises otherwise.

    A JSON parser stops after the first value, so the text is parsed as the
    first of two elements: only a single whole value leaves the second in its place.
    """
    end = "~end of record~"
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{end}"]')), ArrayType(StringType()))
    return F.when((F.size(pair) == 2) & (F.element_at(pair, -1) == end), text).otherwise(F.raise_error(F.lit(NOT_ONE_VALUE)).cast("string"))


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType,
    multiline: bool = False,
    strict: bool = True,
) -> DataFrame:
    """Read JSON lines (or, with ``multiline``, whole-file JSON documents) against a declared schema.

    ``strict`` aborts on a malformed or mistyped record, numbers in text fields
    and text after a record included.  Missing fields read as NULL and unknown fields are ignored.  A
    strict read only fails once the columns are materialised, so load jobs
    write or aggregate every column.
    """
    if not strict:
        return _files(spark).option("multiLine", multiline).schema(schema).json(path)
    text = _files(spark).text(path, wholetext=multiline).where(F.trim("value") != "")
    records = F.from_json(_whole_value(F.col("value")), ArrayType(_open_text(schema)), {"mode": "FAILFAST"})
    rows = text.select(F.inline(records))
    return rows.select(*[_exact_text(F.col(f.name), f.dataType).alias(f.name) for f in schema])
