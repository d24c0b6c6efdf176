"""Lookups against small reference relations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup broadcast to every task must be small by construction, not by luck.
MAX_BROADCAST_ROWS = 100_000


def add_lookup(df: DataFrame, lookup: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Add ``lookup.value`` as ``alias`` by exact, case-sensitive match on ``key``; unmatched rows keep NULL.

    The lookup is broadcast (no shuffle of ``df``) after its size is checked
    against ``MAX_BROADCAST_ROWS``; a larger lookup is joined with a shuffle.
    The lookup is made unique on ``key`` so no row of ``df`` is repeated.
    """
    small = lookup.select(F.col(key).alias("_lk"), F.col(value).alias(alias)).dropDuplicates(["_lk"])
    n = small.limit(MAX_BROADCAST_ROWS + 1).count()
    side = F.broadcast(small) if n <= MAX_BROADCAST_ROWS else small
    return df.join(side, df[key] == side["_lk"], "left").drop("_lk")
