"""Date expressions for delivered text dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted delivered date layouts: ISO year-month-day and day/month/year.
_ISO = r"^\d{4}-\d{2}-\d{2}$"
_DMY = r"^\d{2}/\d{2}/\d{4}$"


def parse_mixed_date(c: Column | str) -> Column:
    """Read text as ``YYYY-MM-DD`` or ``DD/MM/YYYY``; other text, empty or NULL gives NULL.

    The layout is matched first, so impossible dates (``2001-02-30``) and
    short fields (``2001-2-3``) give NULL instead of a guess.
    """
    s = F.col(c) if isinstance(c, str) else c
    return (
        F.when(s.rlike(_ISO), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(_DMY), F.try_to_date(s, "dd/MM/yyyy"))
    )


def whole_years_between(start: Column | str, end: Column | str) -> Column:
    """Completed years from ``start`` to ``end``: one less if the anniversary is not yet reached."""
    a = F.col(start) if isinstance(start, str) else start
    b = F.col(end) if isinstance(end, str) else end
    before_anniversary = (F.month(b) < F.month(a)) | (
        (F.month(b) == F.month(a)) & (F.dayofmonth(b) < F.dayofmonth(a))
    )
    return (F.year(b) - F.year(a) - F.when(before_anniversary, 1).otherwise(0)).cast("int")
