"""Conforming operators: renames, key validation and de-duplication."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rename_exact(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by an explicit mapping; an unknown source name is an error."""
    unknown = [c for c in mapping if c not in df.columns]
    if unknown:
        raise ValueError(f"cannot rename unknown columns {unknown}; have {df.columns}")
    return df.withColumnsRenamed(dict(mapping))


def key_present(keys: Sequence[str]) -> Column:
    """True when no key part is NULL (empty strings are values)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any key column."""
    return df.where(key_present(keys))


def keep_one_per_key(
    df: DataFrame, keys: Sequence[str], prefer: Iterable[str] = ()
) -> DataFrame:
    """Keep one row per key; NULL key parts group together.

    The survivor is the row with the greatest ``prefer`` columns, then the
    greatest remaining columns in column order (NULL lowest), so the choice is
    repeatable and independent of partitioning.  It runs as one grouped
    ``max`` over a struct, which Spark pre-aggregates before the shuffle: a key
    holding a large share of the rows is reduced map-side instead of landing
    whole in one task.
    """
    keys = list(keys)
    prefer = [c for c in prefer if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in prefer]
    if not prefer and not rest:
        return df.dropDuplicates(keys)
    survivor = F.max(F.struct(*prefer, *rest)).alias("_survivor")
    picked = df.groupBy(*keys).agg(survivor)
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_survivor.{c}").alias(c) for c in prefer + rest]).select(
        *df.columns
    )


def drop_exact_copies(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Remove rows equal in every listed column (all columns by default); NULL equals NULL."""
    return df.dropDuplicates(list(columns) if columns is not None else None)


def rejected_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows read, rows with a NULL key part, and rows that key checks and keyed de-dup remove.

    ``count(DISTINCT k1, k2, ...)`` ignores tuples with a NULL part, so the
    rejected count is rows minus distinct complete keys, in one aggregate.
    """
    return df.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(~key_present(keys)).alias("null_key_rows"),
        (F.count(F.lit(1)) - F.count_distinct(*[F.col(k) for k in keys])).alias("rejected_rows"),
    )
