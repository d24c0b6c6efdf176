"""Outcome flags of a session result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def outcome_flags(df: DataFrame, position: str = "final_position", points: str = "points") -> DataFrame:
    """Add ``is_win``, ``is_podium`` and ``has_points``.

    A win is position 1, a podium position 1 to 3 inclusive, points means
    points above zero.  A NULL input gives a NULL flag, never false.
    """
    pos = F.col(position)
    return df.withColumns(
        {
            "is_win": pos == 1,
            "is_podium": pos.between(1, 3),
            "has_points": F.col(points) > 0,
        }
    )
