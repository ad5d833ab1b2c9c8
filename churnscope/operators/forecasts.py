"""Expected remaining days held against what happened, and per subscription."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.operators import lifetable as lt
from churnscope.operators.measures import expected_remaining_days, with_remaining_days
from churnscope.operators.state import DATA_CUTOFF, as_of
from churnscope.operators.strata import broadcast_if_small, join_accounts, join_strata
from churnscope.operators.value import DAYS_PER_MONTH, STRATA
from churnscope.session import stored_copy

#: Fee that stands for an unknown price.
FEE_PLACEHOLDER = 9999.0


def forecast_backtest(
    eligible: DataFrame, cutoff: dt.date, by: Sequence[str] = STRATA, horizon: int = 365
) -> DataFrame:
    """Days that the subscriptions active on ``cutoff`` were expected to stay
    within ``horizon`` days, by the curves known then, and the days they did.

    The days stayed are summed in the same per-tenure aggregate that the
    curves are built from: one pass over the subscriptions and no join.
    """
    by = list(by)
    stayed = F.when(
        F.col("stopped_since"), F.least(F.datediff("stop_date", F.lit(cutoff)), F.lit(int(horizon)))
    ).otherwise(F.lit(int(horizon)))
    then = as_of(eligible.withColumn("stopped_since", F.col("stopped")), cutoff)
    counts = lt.tenure_counts(then, by, anchor=True, extra={"stayed": F.when(F.col("stopped"), 0).otherwise(stayed)})
    table = with_remaining_days(lt.life_table_from_counts(counts, by, keep=["stayed"]), by, horizon)
    active = F.col("n_subs") - F.col("n_stopped")
    return (
        table.groupBy(*by)
        .agg(
            F.sum(active).cast("long").alias("n_base"),
            F.sum(active * F.col("remaining_days")).alias("expected_days"),
            F.sum("stayed").cast("long").alias("actual_days"),
        )
        .filter("n_base > 0")
        .withColumn("ratio", F.try_divide("expected_days", "actual_days"))
    )


def active_subscription_value(
    eligible: DataFrame, by: Sequence[str] = STRATA, horizon: int = 365, days_per_month: float = DAYS_PER_MONTH
) -> DataFrame:
    """Expected days and revenue over the next ``horizon`` days of each active
    subscription, with the totals of its account.

    ``eligible`` is read several times; callers keep it stored or cached.
    Remaining days are one row per stratum and tenure, stored once for all
    branches of the plan and broadcast after a size check.  Accounts are summed
    map-side before their totals are joined back, so a huge account never meets
    in one task.
    """
    by = list(by)
    remaining = stored_copy(expected_remaining_days(lt.life_table(eligible, by), by, horizon), "remaining-days")
    active = eligible.filter(~F.col("stopped")).select("customer_id", "account_id", *by, "tenure", "monthly_fee")
    revenue = F.col("remaining_days") * F.nullif(F.col("monthly_fee"), F.lit(FEE_PLACEHOLDER)) / F.lit(float(days_per_month))
    valued = join_strata(active, broadcast_if_small(remaining), [*by, "tenure"]).withColumn("revenue", revenue)
    accounts = valued.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("account_active"), F.sum("revenue").alias("account_revenue")
    )
    alone = valued.where("account_id is null").withColumns({"account_active": F.lit(1).cast("long"), "account_revenue": F.col("revenue")})
    return join_accounts(valued, accounts, "account_active").unionByName(alone).select(
        "customer_id", "account_id", *by, "tenure", "remaining_days", "revenue", "account_active", "account_revenue"
    )


#: Days between the rows of a base plan.
PLAN_STEP = 30


def plan_cells(
    eligible: DataFrame, by: Sequence[str] = STRATA, last_day: dt.date = DATA_CUTOFF, horizon: int = 360
) -> DataFrame:
    """Subscriptions and stops per stratum, tenure and ``ahead``: the day after
    ``last_day`` on which a start is assumed because one was made 365 days
    before it, null outside ``1 .. horizon``."""
    ahead = F.datediff("start_date", F.lit(last_day)) + 365
    return (
        eligible.withColumn("ahead", F.when(ahead.between(1, int(horizon)), ahead))
        .groupBy(*by, "ahead", F.col("tenure").cast("int").alias("tenure"))
        .agg(F.count(F.lit(1)).alias("n_subs"), F.count_if("stopped").alias("n_stopped"))
    )


def base_plan(cells: DataFrame, by: Sequence[str] = STRATA, horizon: int = 360) -> DataFrame:
    """The subscriptions expected to be active every 30 days up to ``horizon``.

    ``n_base`` of them are active today, ``n_new`` start on the way (as many a
    day as a year before); ``n_starts`` and ``n_stops`` are the changes since the
    row before.  ``cells`` (:func:`plan_cells`) are read twice and bounded by days,
    not subscriptions; callers keep them stored.
    """
    by = list(by)
    days = range(PLAN_STEP, int(horizon) + 1, PLAN_STEP)
    counts = cells.groupBy(*by, "tenure").agg(F.sum("n_subs").alias("n_subs"), F.sum("n_stopped").alias("n_stopped"))
    table = lt.life_table_from_counts(lt.with_anchor_rows(counts, by), by)

    ordered = Window.partitionBy(*by).orderBy("tenure")
    later = [F.last("survival").over(ordered.rangeBetween(Window.unboundedPreceding, day)) for day in days]
    reached = F.array(*[F.struct(F.lit(day).alias("day"), then.alias("then")) for day, then in zip(days, later)])
    active = F.col("n_subs") - F.col("n_stopped")
    base = (
        table.select(*by, active.alias("active"), "survival", reached.alias("reached"))
        .select(*by, "active", "survival", F.inline("reached"))
        .groupBy(*by, "day")
        .agg(
            F.sum("active").alias("n_active"),
            F.coalesce(F.sum(F.col("active") * F.try_divide("then", "survival")), F.lit(0.0)).alias("n_base"),
        )
    )

    daily = table.filter(F.col("tenure") < horizon).select(
        *by, F.explode(F.sequence("tenure", F.least("end_tenure", F.lit(int(horizon))))).alias("age"), "survival"
    )
    starts = cells.filter("ahead is not null").groupBy(*by, "ahead").agg(F.sum("n_subs").alias("n"))
    due = starts.withColumn("day", F.explode(F.array(*map(F.lit, days)))).filter("ahead <= day")
    new = (
        join_strata(due.withColumn("age", F.col("day") - F.col("ahead")), daily, [*by, "age"])
        .groupBy(*by, "day")
        .agg(
            F.sum(F.col("n") * F.col("survival")).alias("n_new"),
            F.sum(F.when(F.col("ahead") > F.col("day") - PLAN_STEP, F.col("n"))).alias("n_starts"),
        )
    )

    total = F.col("n_base") + F.col("n_new")
    before = F.coalesce(F.lag(total).over(Window.partitionBy(*by).orderBy("day")), F.col("n_active"))
    stops = before + F.col("n_starts") - total
    return (
        join_strata(base, new, [*by, "day"])
        .fillna(0, ["n_new", "n_starts"])
        # What rounding leaves of no stops at all is none.
        .withColumn("n_stops", F.when(stops < 1e-6, 0.0).otherwise(stops))
        .select(*by, "day", "n_base", "n_new", "n_starts", "n_stops")
    )
