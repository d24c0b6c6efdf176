"""Periods in which a constructor's form was steady."""

from __future__ import annotations

from bisect import insort
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from paddock.plans import analytics

PERIODS = 4


def deviations_from(values: Sequence[int]) -> list[int]:
    """For every n, how far the first n values are from their median in total."""
    seen, total, found = [], 0, []
    for x in values:
        if seen:  # a value between the two middle ones adds nothing
            low, high = seen[(len(seen) - 1) // 2], seen[len(seen) // 2]
            total += max(low - x, x - high, 0)
        insort(seen, x)
        found.append(total)
    return found


def steadiest_split(values: Sequence[int], periods: int) -> list[int]:
    """Where each period starts in the split with the smallest total deviation; the earliest starts win a tie."""
    n = len(values)
    periods = min(periods, n)
    cost = [deviations_from(values[i:]) for i in range(n)]
    left = [[c[-1] for c in cost]]  # left[k][i]: the least for values[i:] in k + 1 periods
    for k in range(1, periods):
        left.append([min((cost[i][j - i - 1] + left[k - 1][j] for j in range(i + 1, n - k + 1)), default=0) for i in range(n)])
    starts = [0]
    for k in range(periods - 1, 0, -1):
        i = starts[-1]
        starts.append(next(j for j in range(i + 1, n - k + 1) if cost[i][j - i - 1] + left[k - 1][j] == left[k][i]))
    return starts


def split_history(history: pd.DataFrame, periods: int) -> pd.DataFrame:
    history = history.sort_values("season")
    ranks, seasons = history["rank"].tolist(), history["season"].tolist()
    starts = steadiest_split(ranks, periods)
    rows = []
    for period, (i, j) in enumerate(zip(starts, [*starts[1:], len(ranks)], strict=True), 1):
        own = sorted(ranks[i:j])
        level = own[(len(own) - 1) // 2]
        rows.append((history["constructor_id"].iloc[0], period, seasons[i], seasons[j - 1], level, sum(abs(r - level) for r in own)))
    return pd.DataFrame(rows, columns=["constructor_id", "period", "first_season", "last_season", "level", "deviation"])


def form_periods_of(standings: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Each constructor's history of (season, rank) split into at most ``periods`` periods.

    A period's level is the lower median of its ranks.  A group holds one row
    per season, so its size does not grow with the number of results.
    """

    def split(history: pd.DataFrame) -> pd.DataFrame:
        return split_history(history, periods)

    return standings.select("constructor_id", "season", "rank").groupBy("constructor_id").applyInPandas(
        split,
        "constructor_id string, period int, first_season int, last_season int, level int, deviation long")


def constructor_form_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each constructor's championship rank was steadiest."""
    return form_periods_of(analytics.constructor_standings(spark, tables_dir))
