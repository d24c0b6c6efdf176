"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_case(c: Column | str) -> Column:
    """Lower-case everything, then upper-case the first character and each one right after a space.

    Only the space character starts a word, so ``McLaren USA`` becomes
    ``Mclaren Usa`` and ``ARGENTINE-ITALIAN`` becomes ``Argentine-italian``;
    spaces (leading, trailing, repeated) are kept.  NULL stays NULL.  Spark's
    ``initcap`` has exactly this rule.
    """
    return F.initcap(F.col(c) if isinstance(c, str) else c)


def join_name(*parts: Column | str, sep: str = " ") -> Column:
    """Join name parts with ``sep``, skipping NULL parts; all NULL gives the empty string."""
    return F.concat_ws(sep, *[F.col(p) if isinstance(p, str) else p for p in parts])


# The same rule in DuckDB SQL, for reference queries: lower-case, then upper-case
# the first letter after each space.
TITLE_CASE_SQL = "array_to_string(list_transform(string_split(lower({v}), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ')"
