"""Finding the smallest sets of columns that identify a record.

Sets are tried by size.  A set that holds a smaller key is never tried.  Most
others are ruled out by a bounded number of records that are likely to agree:
two that do prove that the set is no key.  Only the sets that are still open
are counted over all records, those of one size in one job.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import discard, stored

WITNESSES = 1000


def _witnesses(records: DataFrame, group: str, columns: list[str]) -> dict:
    """For each group up to ``WITNESSES`` records per column, those with the same value of the column together."""
    def alike(column: str) -> DataFrame:
        order = Window.partitionBy(group).orderBy(F.xxhash64(column), F.xxhash64(*columns))
        return records.withColumn("place", F.row_number().over(order)).where(F.col("place") <= WITNESSES).drop("place")

    found: dict = {}
    for row in reduce(DataFrame.union, map(alike, columns)).distinct().collect():
        found.setdefault(row[group], []).append(row)
    return found


def _agree(rows: list, columns: tuple[str, ...]) -> bool:
    """Whether two of the rows are equal in all columns, none of them NULL."""
    seen = set()
    for row in rows:
        key = tuple(row[c] for c in columns)
        if None in key:
            continue
        if key in seen:
            return True
        seen.add(key)
    return False


def _counted(records: DataFrame, group: str, columns: tuple[str, ...], number: int) -> DataFrame:
    """(set, group, records, most): complete records and the most that agree in these columns."""
    complete = " and ".join(f"`{c}` is not null" for c in columns)
    return records.where(complete).groupBy(group, *columns).count().groupBy(group).agg(F.sum("count").alias("records"), F.max("count").alias("most")).select(
        F.lit(number).alias("set"), F.col(group).alias("group"), "records", "most")


def minimal_keys(rows: DataFrame, group: str) -> list[tuple[str | None, tuple[str, ...], int]]:
    """(group, columns, complete records) of every minimal key within each group of records.

    Equal rows are one record.  A set of columns is a key if some record has no
    NULL in it and no two such records agree in all its columns; it is minimal
    if no smaller key lies within it.  Column names come in order.
    """
    columns = sorted(c for c in rows.columns if c != group)
    records = stored(rows.distinct())
    witnesses = _witnesses(records, group, columns)
    keys: dict = {g: [] for g in witnesses}
    for size in range(1, len(columns) + 1):
        open_sets: dict[tuple[str, ...], list] = {}
        for chosen in combinations(columns, size):
            for g, known in keys.items():
                if not any(set(key) <= set(chosen) for key, _ in known) and not _agree(witnesses[g], chosen):
                    open_sets.setdefault(chosen, []).append(g)
        if not open_sets:
            continue
        tried = list(open_sets)
        for row in reduce(DataFrame.union, [_counted(records, group, chosen, i) for i, chosen in enumerate(tried)]).collect():
            chosen = tried[row["set"]]
            if row["most"] == 1 and row["group"] in open_sets[chosen]:
                keys[row["group"]].append((chosen, row["records"]))
    discard(records)
    return [(g, chosen, count) for g, found in keys.items() for chosen, count in found]
