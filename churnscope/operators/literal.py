"""The stratified life table exactly as the legacy SQL report computed it.

The legacy SQL report built its per-market-and-channel table with three slips that
change the numbers, and this operator keeps them so that its figures can be
reconciled with earlier reports:

* an interval ends at the next tenure observed in *any* stratum, not in the
  row's own stratum (the self-join omitted the stratum keys);
* no row gets the long tail: a stratum's rows at the overall largest tenure
  keep null ``end_tenure`` and ``n_days``;
* there is no tenure-0 anchor, and survival is ``exp(sum(log(1 - hazard)))``
  over earlier rows of the stratum, so a stratum without tenure 0 starts at
  null survival; a factor of zero (``log(0)``, null in the report's
  database) is skipped.

The revenue forecasts built on that table keep the report's clipping too
(:func:`literal_first_year_revenue`, :func:`literal_cohort_revenue`,
:func:`literal_base_revenue`).

Hazard and survival were stored as single-precision floats; with
``single_precision`` they are rounded the same way.  Codes are compared
after trimming and upper-casing, as the report's case-insensitive collation
compared them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.codes import is_stopped
from churnscope.operators.lifetable import LIFE_TABLE_COLUMNS, hazard_curve, tenure_counts
from churnscope.operators.state import MIN_START
from churnscope.operators.value import DAYS_PER_MONTH, RECENT_START


def literal_stratified_life_table(
    eligible: DataFrame, by: Sequence[str] = ("market", "channel"), single_precision: bool = True
) -> DataFrame:
    return literal_table_from_counts(tenure_counts(eligible, by), by, single_precision)


def literal_table_from_counts(
    counts: DataFrame, by: Sequence[str] = ("market", "channel"), single_precision: bool = True
) -> DataFrame:
    """:func:`literal_stratified_life_table` from counts per stratum and tenure."""
    by = list(by)
    # Intervals pooled over all strata: the next larger tenure of the whole
    # table.  At most one row per stratum and tenure, so one ordered partition.
    larger = Window.orderBy(F.col("tenure").desc()).rangeBetween(Window.unboundedPreceding, -1)
    with_ends = counts.withColumn("end_tenure", F.last("tenure").over(larger) - 1).withColumn(
        "n_days", F.col("end_tenure") - F.col("tenure") + 1
    )
    hazards = hazard_curve(with_ends, by)
    if single_precision:
        hazards = hazards.withColumn("hazard", F.col("hazard").cast("float").cast("double"))
    before = Window.partitionBy(*by).orderBy("tenure").rowsBetween(Window.unboundedPreceding, -1)
    factor = F.lit(1.0) - F.col("hazard")
    log_sum = F.sum(F.when(factor > 0, F.log(factor))).over(before)
    survival = F.when(F.col("tenure") == 0, F.lit(1.0)).otherwise(F.exp(log_sum))
    if single_precision:
        survival = survival.cast("float").cast("double")
    return hazards.withColumn("survival", survival).select(
        *by,
        *[F.col(c).cast("int").alias(c) if c in ("end_tenure", "n_days") else F.col(c) for c in LIFE_TABLE_COLUMNS],
    )


def literal_first_year_revenue(
    table: DataFrame, rates: DataFrame, by: Sequence[str] = ("market", "channel"), horizon: int = 365
) -> DataFrame:
    """First-year revenue of one new start as the legacy SQL report computed it, from
    :func:`literal_stratified_life_table`: rows before ``horizon`` weighted by
    their days, the row crossing ``horizon`` clipped at it; rows with null
    bounds or survival drop out of the sum.  Strata without such rows get no
    row."""
    by = list(by)
    days = F.when(F.col("end_tenure") >= horizon, F.lit(int(horizon)) - F.col("tenure")).otherwise(F.col("n_days"))
    retained = table.filter(F.col("tenure") < horizon).groupBy(*by).agg(F.sum(F.col("survival") * days).alias("_days"))
    return retained.join(rates.select(*by, "daily_revenue"), on=by, how="left").select(
        *by, (F.col("_days") * F.col("daily_revenue")).alias("revenue")
    )


def literal_cohort_revenue(
    current: DataFrame,
    table: DataFrame,
    rates: DataFrame,
    start,
    by: Sequence[str] = ("market", "channel"),
    given: int = 365,
    horizon: int = 365,
) -> DataFrame:
    """One day's start cohort valued as the legacy SQL report did it: only rows with
    tenure from ``given`` to ``given + horizon`` count, clipped at the far end
    only, each scaled by ``S(given)``."""
    cells = forecast_cells(current, start, by, given)
    return literal_cohort_value(cells, table, rates, by, given, horizon)


def forecast_cells(
    current: DataFrame, start, by: Sequence[str] = ("market", "channel"), given: int = 365
) -> DataFrame:
    """All that the forecasts need of the current state, counted in one pass:
    one row per stratum and stored tenure.

    ``n_subs`` and ``n_stopped`` count eligible subscriptions; ``n_recent``,
    ``n_fees`` and ``fees`` the recent starts, those with a fee and their fees;
    ``n_starters`` and ``n_active`` the subscriptions started on ``start``, all
    and those active at tenure ``given``, eligible or not.
    """
    eligible = (F.col("start_date") >= F.lit(MIN_START)) & (F.col("tenure") >= 0)
    recent = (F.col("start_date") >= F.lit(RECENT_START)) & (F.col("tenure") >= 0)
    cohort = F.col("start_date") == F.lit(start)
    return current.groupBy(*by, F.col("tenure").cast("int").alias("tenure")).agg(
        F.count_if(eligible).alias("n_subs"),
        F.count_if(eligible & is_stopped("stop_type")).alias("n_stopped"),
        F.count_if(recent).alias("n_recent"),
        F.count_if(recent & F.col("monthly_fee").isNotNull()).alias("n_fees"),
        F.sum(F.when(recent, F.col("monthly_fee"))).alias("fees"),
        F.count_if(cohort).alias("n_starters"),
        F.count_if(cohort & ~is_stopped("stop_type") & (F.col("tenure") == given)).alias("n_active"),
    )


def rates_from_cells(cells: DataFrame, by: Sequence[str] = ("market", "channel")) -> DataFrame:
    """``daily_revenue`` per stratum with a recent start, from :func:`forecast_cells`."""
    mean_fee = F.try_divide(F.sum("fees"), F.sum("n_fees"))
    return cells.filter(F.col("n_recent") > 0).groupBy(*by).agg((mean_fee / F.lit(DAYS_PER_MONTH)).alias("daily_revenue"))


def literal_cohort_value(
    cells: DataFrame,
    table: DataFrame,
    rates: DataFrame,
    by: Sequence[str] = ("market", "channel"),
    given: int = 365,
    horizon: int = 365,
) -> DataFrame:
    """:func:`literal_cohort_revenue` from :func:`forecast_cells`."""
    by = list(by)
    stop = given + horizon
    cohort = (
        cells.filter(F.col("n_starters") > 0)
        .groupBy(*by)
        .agg(F.sum("n_starters").alias("n_starters"), F.sum("n_active").alias("n_active"))
    )
    whole = Window.partitionBy(*by)
    s_given = F.max(F.when(F.lit(int(given)).between(F.col("tenure"), F.col("end_tenure")), F.col("survival"))).over(whole)
    days = F.when(F.col("end_tenure") >= stop, F.lit(int(stop)) - F.col("tenure")).otherwise(F.col("n_days"))
    factor = (
        table.withColumn("_s_given", s_given)
        .filter(F.col("tenure").between(given, stop))
        .groupBy(*by)
        .agg(F.sum(days * F.col("survival") / F.col("_s_given")).alias("_factor"))
    )
    value = F.col("_factor") * F.col("daily_revenue")
    return (
        cohort.join(factor, on=by, how="left")
        .join(rates.select(*by, "daily_revenue"), on=by, how="left")
        .select(
            *by,
            "n_starters",
            "n_active",
            (F.col("n_starters") * value).alias("revenue_starters"),
            (F.col("n_active") * value).alias("revenue_active"),
        )
    )


def literal_remaining_days(table: DataFrame, by: Sequence[str] = ("market", "channel"), horizon: int = 365) -> DataFrame:
    """Expected days in the next ``horizon`` per row as the legacy SQL report
    computed them: rows with tenure from ``t`` to ``t + horizon`` inclusive count with
    their full days, except the one reaching ``horizon`` days past ``t``,
    which is clipped there; null bounds or survival drop a row out.

    The report's band self-join becomes a range-framed window: a running sum
    over the band and the band's last row, which is the only one that can
    need clipping because intervals do not overlap.
    """
    by = list(by)
    band = Window.partitionBy(*by).orderBy("tenure").rangeBetween(0, int(horizon))
    total = F.sum(F.col("survival") * F.col("n_days")).over(band)
    last = F.last(F.struct("tenure", "end_tenure", "survival", "n_days")).over(band)
    framed = table.withColumn("_total", total).withColumn("_last", last)
    clipped = F.coalesce(F.col("_last.end_tenure") - F.col("tenure") >= horizon, F.lit(False)) & F.col(
        "_last.survival"
    ).isNotNull()
    clipped_days = F.lit(int(horizon)) - (F.col("_last.tenure") - F.col("tenure"))
    adjusted = F.when(
        clipped,
        F.col("_total") - F.col("_last.survival") * F.col("_last.n_days") + F.col("_last.survival") * clipped_days,
    ).otherwise(F.col("_total"))
    return framed.select(*by, "tenure", "n_subs", "n_stopped", (adjusted / F.col("survival")).alias("remaining_days"))


def literal_base_revenue(
    table: DataFrame, rates: DataFrame, by: Sequence[str] = ("market", "channel"), horizon: int = 365
) -> DataFrame:
    """Next-year revenue of the active base as the legacy SQL report computed it, using
    :func:`literal_remaining_days`; tenures whose remaining days are null add
    nothing.  The literal table has no anchor rows, so its counts are the
    subscriptions' own."""
    by = list(by)
    active = F.col("n_subs") - F.col("n_stopped")
    per_stratum = (
        literal_remaining_days(table, by, horizon)
        .join(rates.select(*by, "daily_revenue"), on=by, how="left")
        .groupBy(*by)
        .agg(
            F.sum("n_subs").cast("long").alias("n_starts"),
            F.sum(active).cast("long").alias("n_active"),
            F.sum(active * F.col("remaining_days") * F.col("daily_revenue")).alias("revenue"),
        )
    )
    return per_stratum.select(
        *by,
        "n_starts",
        "n_active",
        "revenue",
        F.try_divide(F.col("revenue"), F.col("n_starts")).alias("revenue_per_start"),
        F.try_divide(F.col("revenue"), F.col("n_active")).alias("revenue_per_active"),
    )
