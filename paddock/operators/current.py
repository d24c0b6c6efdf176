"""Latest delivered version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from paddock.operators.conform import drop_null_keys, keep_one_per_key


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str = "batch_id") -> DataFrame:
    """Each complete key's row from its greatest ``version`` (compared as text).

    This is the state a version-guarded upsert reaches after applying every
    batch, whatever the landing order: a stored key only takes values from a
    batch that is not older, so the greatest batch wins.  Computing it in one
    grouped aggregate over all deliveries is the cheap way to rebuild the
    current state from scratch (backfills, analytics).
    """
    return keep_one_per_key(drop_null_keys(df, keys), keys, prefer=[version])
