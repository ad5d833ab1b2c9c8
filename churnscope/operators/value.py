"""Customer value: daily revenue rates and revenue expected from survival.

Revenue is a daily rate (the mean initial monthly fee of recent starts in a
stratum, per day) times expected customer-days read off the stratum's life
table.  The forecasts start from :func:`valued_life_table` or
:func:`cohort_value`, which carry each stratum's rate (and cohort counts) in
the same per-tenure aggregate as its curve, so subscriptions are read and
deduplicated once and no join is needed.  The join-based building blocks
(:func:`new_customer_revenue`, :func:`cohort_revenue`) take separately
computed tables; both sides are one row per stratum there.  Rates match on plain equality: a stratum with a
null market or channel never gets a rate, so its revenue is null.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.codes import is_active, is_stopped
from churnscope.operators import lifetable as lt
from churnscope.operators.measures import area_expr, median_tenure_expr, survival_on_day, with_remaining_days
from churnscope.operators.state import MIN_START

STRATA = ("market", "channel")
#: Starts since this day set the revenue rate of new subscriptions.
RECENT_START = dt.date(2006, 1, 1)
#: Average days per month, to turn a monthly fee into a daily rate.
DAYS_PER_MONTH = 30.4


def fee_summary(
    current: DataFrame,
    by: Sequence[str] = STRATA,
    recent_start: dt.date = RECENT_START,
    days_per_month: float = DAYS_PER_MONTH,
) -> DataFrame:
    """Recent starts per stratum with their mean monthly fee and daily fee.

    Null fees are ignored by the mean; other values are taken as given.
    """
    by = list(by)
    recent = current.filter((F.col("start_date") >= F.lit(recent_start)) & (F.col("tenure") >= 0))
    return (
        recent.groupBy(*by)
        .agg(F.count(F.lit(1)).alias("n_starts"), F.avg("monthly_fee").alias("mean_fee"))
        .withColumn("daily_fee", F.col("mean_fee") / F.lit(float(days_per_month)))
    )


def revenue_rates(
    current: DataFrame,
    by: Sequence[str] = STRATA,
    recent_start: dt.date = RECENT_START,
    days_per_month: float = DAYS_PER_MONTH,
) -> DataFrame:
    """``daily_revenue`` per stratum with at least one recent start."""
    by = list(by)
    return fee_summary(current, by, recent_start, days_per_month).select(
        *by, F.col("daily_fee").alias("daily_revenue")
    )


def new_customer_revenue(
    table: DataFrame, rates: DataFrame, by: Sequence[str] = STRATA, horizon: int = 365
) -> DataFrame:
    """Expected first-``horizon``-days revenue of one new start per stratum:
    ``area(0, horizon) * daily_revenue`` (null without a rate)."""
    by = list(by)
    days = table.groupBy(*by).agg(area_expr(0, horizon).alias("expected_days"))
    return (
        days.join(rates.select(*by, "daily_revenue"), on=by, how="left")
        .withColumn("revenue", F.col("expected_days") * F.col("daily_revenue"))
        .select(*by, "expected_days", "daily_revenue", "revenue")
    )


def cohort_revenue(
    current: DataFrame,
    table: DataFrame,
    rates: DataFrame,
    start: dt.date,
    by: Sequence[str] = STRATA,
    given: int = 365,
    horizon: int = 365,
) -> DataFrame:
    """Next-``horizon`` revenue of the subscriptions that started on ``start``.

    ``factor = area(given, given + horizon) / S(given)`` of the stratum's
    curve.  ``revenue_starters`` applies it to every starter as if all had
    reached ``given`` (an upper bound); ``revenue_active`` only to those still
    active with tenure exactly ``given``.  ``current`` holds current-state rows
    with cleaned codes; no eligibility test is applied to the cohort.
    """
    by = list(by)
    cohort = (
        current.filter(F.col("start_date") == F.lit(start))
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("n_starters"),
            F.count_if(is_active("stop_type") & (F.col("tenure") == given)).alias("n_active"),
        )
    )
    factor = table.groupBy(*by).agg(
        F.try_divide(area_expr(given, given + horizon), survival_on_day(given)).alias("_factor")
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


def valued_life_table(
    eligible: DataFrame,
    by: Sequence[str] = STRATA,
    recent_start: dt.date = RECENT_START,
    days_per_month: float = DAYS_PER_MONTH,
) -> DataFrame:
    """The stratified life table with each stratum's ``daily_revenue`` on
    every row, from one pass over ``eligible`` subscriptions.

    Recent starts are eligible too (a later start and a non-negative tenure),
    so their fee sums ride along in the tenure-count aggregate and the rate is
    a window total over the stratum.  The plan is one shuffle of the input
    and no join: rates and curves never diverge into two scans.  A stratum
    with a null code gets no rate, as in a join on the codes; one without a
    recent start or with only null fees gets a null rate.
    """
    by = list(by)
    recent = F.col("start_date") >= F.lit(recent_start)
    counts = lt.tenure_counts(
        eligible,
        by,
        anchor=True,
        extra={
            "_recent_fees": F.when(recent, F.col("monthly_fee")),
            "_recent_fee_count": (recent & F.col("monthly_fee").isNotNull()).cast("int"),
        },
    )
    table = lt.life_table_from_counts(counts, by, keep=["_recent_fees", "_recent_fee_count"])
    whole = Window.partitionBy(*by)
    coded = F.lit(True)
    for c in by:
        coded = coded & F.col(c).isNotNull()
    mean_fee = F.try_divide(F.sum("_recent_fees").over(whole), F.sum("_recent_fee_count").over(whole))
    rate = F.when(coded, mean_fee / F.lit(float(days_per_month)))
    return table.withColumn("daily_revenue", rate).drop("_recent_fees", "_recent_fee_count")


def _stratum_value(valued: DataFrame, by: Sequence[str], horizon: int) -> DataFrame:
    active = F.col("n_subs") - F.col("n_stopped")
    return (
        with_remaining_days(valued, by, horizon)
        .groupBy(*by)
        .agg(
            F.sum("n_subs").cast("long").alias("n_starts"),
            F.sum(active).cast("long").alias("n_active"),
            F.sum(active * F.col("remaining_days")).alias("_base_days"),
            survival_on_day(365).alias("survival_365"),
            median_tenure_expr().alias("median_tenure"),
            area_expr(0, horizon).alias("expected_first_year_days"),
            F.first("daily_revenue").alias("daily_revenue"),
        )
    )


def first_year_value(valued: DataFrame, by: Sequence[str] = STRATA, horizon: int = 365) -> DataFrame:
    """Expected first-``horizon``-days revenue of one new start per stratum
    from a :func:`valued_life_table`."""
    by = list(by)
    return (
        valued.groupBy(*by)
        .agg(area_expr(0, horizon).alias("expected_days"), F.first("daily_revenue").alias("daily_revenue"))
        .withColumn("revenue", F.col("expected_days") * F.col("daily_revenue"))
    )


def customer_base_revenue(valued: DataFrame, by: Sequence[str] = STRATA, horizon: int = 365) -> DataFrame:
    """Next-``horizon`` revenue expected from today's active subscriptions,
    from a :func:`valued_life_table`.

    Every active subscription of tenure ``t`` contributes ``remaining_days(t)``
    days at its stratum's rate.  The counts come from the life table itself
    (``n_subs - n_stopped`` actives per tenure), so no pass over subscriptions
    and no join on tenure is needed.
    """
    by = list(by)
    revenue = F.col("_base_days") * F.col("daily_revenue")
    return _stratum_value(valued, by, horizon).select(
        *by,
        "n_starts",
        "n_active",
        revenue.alias("revenue"),
        F.try_divide(revenue, F.col("n_starts")).alias("revenue_per_start"),
        F.try_divide(revenue, F.col("n_active")).alias("revenue_per_active"),
    )


def retention_summary(valued: DataFrame, by: Sequence[str] = STRATA, horizon: int = 365) -> DataFrame:
    """One row per stratum: size, retention measures and both forecasts,
    from a :func:`valued_life_table`."""
    by = list(by)
    rate = F.col("daily_revenue")
    return _stratum_value(valued, by, horizon).select(
        *by,
        "n_starts",
        "n_active",
        "survival_365",
        "median_tenure",
        "expected_first_year_days",
        "daily_revenue",
        (F.col("expected_first_year_days") * rate).alias("first_year_revenue"),
        (F.col("_base_days") * rate).alias("next_year_revenue"),
    )


def cohort_value(
    current: DataFrame,
    start: dt.date,
    by: Sequence[str] = STRATA,
    given: int = 365,
    horizon: int = 365,
    recent_start: dt.date = RECENT_START,
    days_per_month: float = DAYS_PER_MONTH,
    min_start: dt.date = MIN_START,
) -> DataFrame:
    """:func:`cohort_revenue` in one pass over current-state rows.

    The cohort takes every current subscription that started on ``start``,
    eligible or not, while curves and rates take eligible ones only.  So each
    row feeds one per-tenure aggregate: an eligible row its own tenure cell
    (plus the zero anchor cell), a row outside the eligibility window only
    its cohort counts, parked on its stratum's tenure-0 cell.  A stratum with
    no eligible row gets no curve, hence a null factor.
    """
    by = list(by)
    eligible = (F.col("start_date") >= F.lit(min_start)) & (F.col("tenure") >= 0)
    stopped = is_stopped("stop_type")
    recent = eligible & (F.col("start_date") >= F.lit(recent_start))
    in_cohort = F.col("start_date") == F.lit(start)
    cohort_active = in_cohort & ~stopped & (F.col("tenure") == given)

    def cell(tenure, subs, stops, fees, fee_n, cohort, active):
        return F.struct(
            tenure.cast("int").alias("tenure"),
            subs.cast("int").alias("subs"),
            stops.cast("int").alias("stops"),
            fees.cast("double").alias("fees"),
            fee_n.cast("int").alias("fee_n"),
            cohort.cast("int").alias("cohort"),
            active.cast("int").alias("cohort_active"),
        )

    zero = F.lit(0)
    own = cell(F.col("tenure"), eligible, eligible & stopped, F.when(recent, F.col("monthly_fee")),
               recent & F.col("monthly_fee").isNotNull(), in_cohort, cohort_active)
    anchor = cell(zero, zero, zero, F.lit(0.0), zero, zero, zero)
    parked = cell(zero, zero, zero, F.lit(0.0), zero, in_cohort, cohort_active)
    cells = (
        F.when(eligible & (F.col("tenure") != 0), F.array(own, anchor))
        .when(eligible, F.array(own))
        .otherwise(F.array(parked))
    )
    counts = (
        current.select(*by, F.inline(cells))
        .groupBy(*by, "tenure")
        .agg(
            F.sum("subs").cast("long").alias("n_subs"),
            F.sum("stops").cast("long").alias("n_stopped"),
            *[F.sum(c).alias(c) for c in ("fees", "fee_n", "cohort", "cohort_active")],
        )
    )
    table = lt.life_table_from_counts(counts, by, keep=["fees", "fee_n", "cohort", "cohort_active"])
    coded = F.lit(True)
    for c in by:
        coded = coded & F.col(c).isNotNull()
    per_stratum = table.groupBy(*by).agg(
        F.sum("n_subs").alias("_eligible"),
        F.sum("cohort").cast("long").alias("n_starters"),
        F.sum("cohort_active").cast("long").alias("n_active"),
        F.try_divide(area_expr(given, given + horizon), survival_on_day(given)).alias("_factor"),
        F.try_divide(F.sum("fees"), F.sum("fee_n")).alias("_mean_fee"),
    )
    factor = F.when(F.col("_eligible") > 0, F.col("_factor"))
    rate = F.when(coded, F.col("_mean_fee") / F.lit(float(days_per_month)))
    return per_stratum.filter(F.col("n_starters") > 0).select(
        *by,
        "n_starters",
        "n_active",
        (F.col("n_starters") * factor * rate).alias("revenue_starters"),
        (F.col("n_active") * factor * rate).alias("revenue_active"),
    )
