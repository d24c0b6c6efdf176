"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from paddock.functions.dates import parse_mixed_date, whole_years_between
from paddock.functions.flags import outcome_flags
from paddock.functions.text import join_name, title_case

__all__ = ["title_case", "join_name", "parse_mixed_date", "whole_years_between", "outcome_flags"]
