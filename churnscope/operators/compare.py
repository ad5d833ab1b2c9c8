"""Tenure counts side by side across groups, start years, cutoffs and lookbacks.

Wide outputs are built with one conditional count per cell in a single
``groupBy("tenure")``: one scan, map-side combined, and empty cells are 0
rather than the nulls a pivot leaves.  Several cutoffs are handled by
expanding each subscription into one row per cutoff right before the partial
aggregate, never by scanning once per cutoff.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.operators.lifetable import life_table
from churnscope.operators.state import as_of


def _cells(conditions: dict[str, Column]) -> list[Column]:
    out = []
    for suffix, cond in conditions.items():
        out.append(F.count_if(cond).alias(f"n_subs_{suffix}"))
        out.append(F.count_if(cond & F.col("stopped")).alias(f"n_stopped_{suffix}"))
    return out


def _wide(eligible: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    return eligible.groupBy(F.col("tenure").cast("int").alias("tenure")).agg(*_cells(conditions))


def counts_by_group(eligible: DataFrame, column: str = "market", values: Sequence[str] = ("HBR", "RDG", "LKS", "PNV")) -> DataFrame:
    """Per tenure, population and stops for each listed value of ``column``."""
    return _wide(eligible, {v.lower(): F.coalesce(F.col(column) == F.lit(v), F.lit(False)) for v in values})


def counts_by_start_year(eligible: DataFrame, years: Sequence[int] = (2004, 2005, 2006)) -> DataFrame:
    """Per tenure, population and stops for each calendar year of start."""
    return _wide(eligible, {str(y): F.year("start_date") == F.lit(int(y)) for y in years})


def counts_by_lookback(eligible: DataFrame, years: Sequence[int] = (2006, 2005, 2004)) -> DataFrame:
    """Per tenure, population and stops for starts since 1 January of each
    year; the groups overlap."""
    return _wide(
        eligible, {f"since_{y}": F.col("start_date") >= F.lit(dt.date(int(y), 1, 1)) for y in years}
    )


def counts_as_of(eligible: DataFrame, cutoff: dt.date) -> DataFrame:
    """Tenure counts as they stood on ``cutoff`` (see ``state.as_of``)."""
    return (
        as_of(eligible, cutoff)
        .groupBy(F.col("tenure").cast("int").alias("tenure"))
        .agg(F.count(F.lit(1)).alias("n_subs"), F.count_if("stopped").alias("n_stopped"))
    )


def as_of_cube(eligible: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Subscriptions counted by stratum, start day, stop day and final tenure.

    Stored once, it answers any past cutoff (:func:`counts_from_cube`).  Its size is
    bounded by pairs of days, not by subscriptions.  Active ones have no stop day
    and no tenure; a stop without a day counts at every cutoff.
    """
    final = lambda name: F.when(F.col("stopped"), F.col(name)).alias(name)
    return eligible.groupBy(*by, "start_date", final("stop_date"), final("tenure"), "stopped").agg(F.count(F.lit(1)).alias("n_subs"))


def counts_from_cube(cube: DataFrame, cutoff: dt.date, by: Sequence[str] = ()) -> DataFrame:
    """:func:`counts_as_of`, per stratum ``by`` if given, from an
    :func:`as_of_cube` instead of subscriptions."""
    return (
        as_of(cube, cutoff)
        .groupBy(*by, F.col("tenure").cast("int").alias("tenure"))
        .agg(
            F.sum("n_subs").alias("n_subs"),
            F.sum(F.when(F.col("stopped"), F.col("n_subs")).otherwise(0)).alias("n_stopped"),
        )
    )


def _at_cutoffs(eligible: DataFrame, cutoffs: Sequence[dt.date]) -> DataFrame:
    dates = F.array(*[F.lit(c) for c in cutoffs])
    expanded = eligible.withColumn("cutoff", F.explode(F.filter(dates, lambda c: F.col("start_date") <= c)))
    return as_of(expanded, F.col("cutoff"))


def counts_as_of_many(eligible: DataFrame, cutoffs: Sequence[dt.date]) -> DataFrame:
    """As-of tenure counts for several cutoffs side by side per tenure; the
    column suffix is the cutoff's year."""
    rewritten = _at_cutoffs(eligible, cutoffs)
    return _wide(rewritten, {str(c.year): F.col("cutoff") == F.lit(c) for c in cutoffs})


def curves_as_of(eligible: DataFrame, cutoffs: Sequence[dt.date]) -> DataFrame:
    """Life tables as they would have been computed on each cutoff."""
    return life_table(_at_cutoffs(eligible, cutoffs), ["cutoff"])
