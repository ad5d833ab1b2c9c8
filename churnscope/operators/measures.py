"""Measures read off life tables: point survival, areas, conditional curves.

``S(d)`` is the survival of the row whose interval ``[tenure, end_tenure]``
contains day ``d``; ``area(a, b)`` is the sum of ``S(d)`` over ``a <= d < b``,
the expected number of days retained in that window.  All of these work on
life tables (at most strata x distinct tenures rows) and never expand the
99999-day tails into days: areas are sums over rows weighted by overlapping
days, and running lookups use range-framed windows within each stratum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.curves import overlap_days

#: Slack for comparing a survival product with one half.
HALF_SLACK = 1e-12


def survival_at_days(table: DataFrame, by: Sequence[str], days: Sequence[int]) -> DataFrame:
    """``S(d)`` per stratum for each of the given days (columns: by, day, survival)."""
    by = list(by)
    wanted = F.array(*[F.lit(int(d)) for d in days])
    return (
        table.select(*by, "tenure", "end_tenure", "survival", F.explode(wanted).alias("day"))
        .filter(F.col("day").between(F.col("tenure"), F.col("end_tenure")))
        .select(*by, "day", "survival")
    )


def survival_on_day(day: int):
    """Aggregate expression giving ``S(day)`` of a stratum's rows."""
    return F.max(F.when(F.lit(int(day)).between(F.col("tenure"), F.col("end_tenure")), F.col("survival")))


def area_expr(start: int, stop: int):
    """Aggregate expression giving ``area(start, stop)`` of a stratum's rows."""
    return F.sum(F.col("survival") * overlap_days(start, stop))


def area(table: DataFrame, by: Sequence[str], start: int, stop: int, name: str = "area") -> DataFrame:
    """``area(start, stop)`` per stratum."""
    return table.groupBy(*by).agg(area_expr(start, stop).alias(name))


def truncated_mean_tenure(table: DataFrame, by: Sequence[str] = (), horizon: int = 365) -> DataFrame:
    """Expected days retained in the first ``horizon`` days after a start."""
    return area(table, by, 0, horizon, "mean_days")


def with_survival_at(table: DataFrame, by: Sequence[str], given: int, name: str = "survival_given") -> DataFrame:
    """Add ``S(given)`` of the row's stratum to every row."""
    whole = Window.partitionBy(*by)
    hit = F.when(F.lit(int(given)).between(F.col("tenure"), F.col("end_tenure")), F.col("survival"))
    return table.withColumn(name, F.max(hit).over(whole))


def conditional_survival(table: DataFrame, by: Sequence[str], given: int = 365) -> DataFrame:
    """Rows with ``tenure >= given`` and ``conditional = survival / S(given)``:
    survival beyond ``given`` for subscriptions that reached it."""
    by = list(by)
    return (
        with_survival_at(table, by, given)
        .filter(F.col("tenure") >= given)
        .select(
            *by,
            "tenure",
            "survival",
            "end_tenure",
            F.try_divide(F.col("survival"), F.col("survival_given")).alias("conditional"),
        )
    )


def conditional_curve(table: DataFrame, by: Sequence[str], given: int = 390) -> DataFrame:
    """The whole curve given survival to ``given``: 1 before it, then
    ``survival / S(given)``."""
    by = list(by)
    scaled = F.try_divide(F.col("survival"), F.col("survival_given"))
    return with_survival_at(table, by, given).select(
        *by,
        "tenure",
        "survival",
        "end_tenure",
        F.when(F.col("tenure") < given, F.lit(1.0)).otherwise(scaled).alias("conditional"),
    )


def with_remaining_days(table: DataFrame, by: Sequence[str], horizon: int = 365) -> DataFrame:
    """Add ``remaining_days = area(t, t + horizon) / S(t)`` to each row.

    With ``A`` the area before a row (a running sum of ``survival * n_days``),
    ``area(0, x) = A_r + S_r * (x - tenure_r)`` for the last row ``r`` with
    ``tenure_r <= x``.  A range frame reaching ``horizon`` tenures ahead finds
    that row for ``x = t + horizon``, so each row costs O(1) and the whole
    table one sort per stratum, instead of a band self-join of up to
    ``horizon`` rows per row.
    """
    by = list(by)
    ordered = Window.partitionBy(*by).orderBy("tenure")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    ahead = ordered.rangeBetween(Window.unboundedPreceding, int(horizon))
    with_prefix = table.withColumn(
        "_area_before", F.coalesce(F.sum(F.col("survival") * F.col("n_days")).over(before), F.lit(0.0))
    )
    reach = F.last(F.struct("tenure", "survival", "n_days", "_area_before")).over(ahead)
    far = with_prefix.withColumn("_reach", reach)
    span = F.least(F.col("_reach.n_days"), F.col("tenure") + int(horizon) - F.col("_reach.tenure"))
    area_to_far = F.col("_reach._area_before") + F.col("_reach.survival") * span
    return far.withColumn(
        "remaining_days", F.try_divide(area_to_far - F.col("_area_before"), F.col("survival"))
    ).drop("_area_before", "_reach")


def expected_remaining_days(table: DataFrame, by: Sequence[str], horizon: int = 365) -> DataFrame:
    """Per row: days an active subscription of that tenure is expected to stay
    within the next ``horizon`` days."""
    by = list(by)
    return with_remaining_days(table, by, horizon).select(*by, "tenure", "remaining_days")


def median_tenure_expr():
    """Aggregate expression: first tenure whose survival past it is at most one half."""
    past = F.col("survival") * (F.lit(1.0) - F.col("hazard"))
    return F.min(F.when(past <= F.lit(0.5 + HALF_SLACK), F.col("tenure")))


def median_tenure(table: DataFrame, by: Sequence[str]) -> DataFrame:
    """The tenure by which half have stopped, with actives censored; null if
    the curve never falls to one half."""
    return table.groupBy(*by).agg(median_tenure_expr().alias("median_tenure"))


def survival_ratio(
    table: DataFrame,
    column: str = "market",
    max_tenure: int = 730,
    horizon: int = 365,
    baseline: str | None = None,
) -> DataFrame:
    """Each group's daily survival over that of a baseline group, for days
    ``0 .. max_tenure``.  The baseline is ``baseline`` when given, else the
    group with the largest ``area(0, horizon)`` (ties: smallest code).

    Rows with a null group are left out.  Expanding to days is bounded by
    ``max_tenure + 1`` rows per group.
    """
    curves = table.filter(F.col(column).isNotNull())
    daily = curves.filter(F.col("tenure") <= max_tenure).select(
        column,
        F.explode(F.sequence(F.col("tenure"), F.least(F.col("end_tenure"), F.lit(int(max_tenure))))).alias("day"),
        "survival",
    )
    if baseline is None:
        best = curves.groupBy(column).agg(area_expr(0, horizon).alias("_area")).agg(
            F.min(F.struct(-F.col("_area"), F.col(column))).getField(column).alias("baseline")
        )
    else:
        best = curves.select(F.col(column).alias("baseline")).filter(F.col("baseline") == F.lit(baseline)).distinct()
    baseline_curve = daily.join(best, daily[column] == best["baseline"]).select(
        "day", "baseline", F.col("survival").alias("baseline_survival")
    )
    return daily.join(baseline_curve, "day").select(
        column,
        "day",
        "survival",
        "baseline",
        "baseline_survival",
        F.try_divide(F.col("survival"), F.col("baseline_survival")).alias("ratio"),
    )
