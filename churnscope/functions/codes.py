"""Normalisation of the code columns of the subscription extract.

Codes arrive padded with spaces and in mixed case (``' hbr '``), and an active
subscription carries either a null or an empty ``stop_type``.  These helpers
give every operator the same reading of them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_code(col: Column | str) -> Column:
    """Trim and upper-case a code; null stays null."""
    return F.upper(F.trim(F.col(col) if isinstance(col, str) else col))


def is_stopped(stop_type: Column | str = "stop_type") -> Column:
    """True when ``stop_type``, trimmed, is neither null nor empty (never null)."""
    col = F.col(stop_type) if isinstance(stop_type, str) else stop_type
    return F.coalesce(F.trim(col) != F.lit(""), F.lit(False))


def is_active(stop_type: Column | str = "stop_type") -> Column:
    """The complement of :func:`is_stopped`."""
    return ~is_stopped(stop_type)


def plan_family(rate_plan: Column | str = "rate_plan") -> Column:
    """The first word of a plan's name, in upper case; null without letters."""
    return F.upper(F.nullif(F.regexp_extract(rate_plan, "[A-Za-z]+", 0), F.lit("")))
