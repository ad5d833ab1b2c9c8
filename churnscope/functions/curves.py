"""Expressions over life-table rows.

A life-table row stands for the run of days ``tenure .. end_tenure`` during
which survival keeps the row's value, so sums of survival over days reduce to
sums over rows weighted by the number of days each row shares with a window.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def overlap_days(start: Column | int, stop: Column | int) -> Column:
    """Days a row's interval ``[tenure, end_tenure]`` shares with ``[start, stop)``.

    Zero when they do not meet; ``start`` and ``stop`` may be columns or ints.
    """
    start_c = start if isinstance(start, Column) else F.lit(start)
    stop_c = stop if isinstance(stop, Column) else F.lit(stop)
    days = F.least(F.col("end_tenure") + 1, stop_c) - F.greatest(F.col("tenure"), start_c)
    return F.greatest(F.lit(0), days)
