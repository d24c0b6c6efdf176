"""Fewest steps between the members of groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import discard, stored


def different_groups(members: DataFrame, member: str, group: Sequence[str]) -> DataFrame:
    """(member, g), with one ``g`` for all groups that have the same members.

    Such groups link the same members, so one of them is enough.  They are told
    by their number of members and 128 bits of hashes of these, which Spark
    combines before the shuffle; no group is gathered in one place.
    """
    rows = members.where(F.col(member).isNotNull()).select(F.col(member).alias("member"), *group).dropna(subset=list(group)).distinct()
    prints = rows.groupBy(*group).agg(F.struct(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("member")).alias("a"),
        F.bit_xor(F.xxhash64(F.lit("second"), "member")).alias("b")).alias("g"))
    return rows.join(prints.where("g.n > 1"), list(group)).select("member", "g").distinct()


def steps_from(members: DataFrame, member: str, group: Sequence[str], starts: Sequence[str]) -> DataFrame:
    """(start, member, steps) for each start and each member that a chain of shared groups connects it to.

    The search goes level by level from all starts at once.  A level takes up
    the groups of the members found last, leaves out those of the level before,
    and finds the groups' other members.  A group taken up for the first time
    has no member from an earlier level, so only the last one is compared, and
    what a level joins follows the number of members found last.
    """
    links = stored(different_groups(members, member, group))
    last = stored(links.sparkSession.createDataFrame([(s, s) for s in dict.fromkeys(starts)], "start string, member string"))
    levels, taken_up = [last], None
    while not last.isEmpty():
        groups = last.join(links, "member").select("start", "g").distinct()
        if taken_up is not None:
            groups = groups.join(taken_up, ["start", "g"], "left_anti")
        groups = stored(groups)
        if taken_up is not None:
            discard(taken_up)
        taken_up = groups
        last = stored(groups.join(links, "g").select("start", "member").distinct().join(last, ["start", "member"], "left_anti"))
        levels.append(last)
    found = levels[0].withColumn("steps", F.lit(0))
    for steps, level in enumerate(levels[1:-1], 1):
        found = found.unionAll(level.withColumn("steps", F.lit(steps)))
    found = stored(found)
    for rows in (links, taken_up, *levels):
        if rows is not None:
            discard(rows)
    return found
