"""Revenue rates from billed charges, and charges that can't be used."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.operators.state import DATA_CUTOFF
from churnscope.operators.value import DAYS_PER_MONTH, RECENT_START, STRATA

#: Days of service that one billing period covers.
PERIOD_DAYS = 30


def charge_lines(charges: DataFrame) -> DataFrame:
    """Every charge once; rows with the same ``line_id`` are copies."""
    return charges.dropDuplicates(["line_id"])


def billed_revenue_rates(
    current: DataFrame,
    lines: DataFrame,
    by: Sequence[str] = STRATA,
    recent_start: dt.date = RECENT_START,
    days_per_month: float = DAYS_PER_MONTH,
) -> DataFrame:
    """The daily revenue that recent starts were billed per stratum, beside
    the rate that their monthly fees suggest.

    ``lines`` holds each charge once; charges without an amount don't count.
    They are summed per subscription before the join, so a subscription with
    very many charges joins as one row.
    """
    billed = (
        lines.filter("amount is not null")
        .groupBy("customer_id")
        .agg(F.sum("service_days").alias("days"), F.sum("amount").alias("amount"))
    )
    recent = current.filter((F.col("start_date") >= F.lit(recent_start)) & (F.col("tenure") >= 0))
    return (
        recent.select("customer_id", *by, "monthly_fee")
        .join(billed, "customer_id", "left")
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("n_starts"),
            F.count("days").alias("n_billed"),
            F.coalesce(F.sum("days"), F.lit(0)).cast("long").alias("billed_days"),
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("billed_amount"),
            (F.avg("monthly_fee") / F.lit(float(days_per_month))).alias("fee_daily_revenue"),
        )
        .withColumn("daily_revenue", F.try_divide("billed_amount", "billed_days"))
        .select(*by, "n_starts", "n_billed", "billed_days", "billed_amount", "daily_revenue", "fee_daily_revenue")
    )


def billed_value(
    current: DataFrame,
    lines: DataFrame,
    by: Sequence[str] = STRATA,
    recent_start: dt.date = RECENT_START,
    last_day: dt.date = DATA_CUTOFF,
    periods: int = 12,
) -> DataFrame:
    """What a recent start was billed on average in each 30-day period of its
    age, and up to its end.

    A start counts in the periods that ended by ``last_day``, stopped or never
    billed included; charges before the first period belong to it.  ``lines``
    holds each charge once.  Charges are summed per subscription and day before
    the join, so a subscription with very many charges joins as one short row.
    """
    by = list(by)
    billed = (
        lines.filter("amount is not null")
        .groupBy("customer_id", "billed_on")
        .agg(F.sum("amount").alias("amount"))
        .groupBy("customer_id")
        .agg(F.collect_list(F.struct("billed_on", "amount")).alias("billed"))
    )
    ended = F.least(F.floor(F.datediff(F.lit(last_day), "start_date") / PERIOD_DAYS), F.lit(periods)).cast("int")
    starts = current.filter((F.col("start_date") >= F.lit(recent_start)) & (F.col("tenure") >= 0)).withColumn("ended", ended)

    def cell(period, start, amount):
        return F.struct(period.cast("int").alias("period"), F.lit(start).alias("start"), amount.alias("amount"))

    def charge(line):
        period = F.ceil(F.datediff(line["billed_on"], "start_date") / PERIOD_DAYS)
        return cell(F.greatest(period, F.lit(1)), 0, line["amount"])

    own = F.transform(F.sequence(F.lit(1), "ended"), lambda period: cell(period, 1, F.lit(0.0)))
    charged = F.coalesce(F.transform("billed", charge), F.array().cast("array<struct<period:int,start:int,amount:double>>"))
    to_date = Window.partitionBy(*by).orderBy("period")
    return (
        starts.filter("ended >= 1")
        .select("customer_id", *by, "start_date", "ended")
        .join(billed, "customer_id", "left")
        .select(*by, "ended", F.inline(F.concat(own, charged)))
        .filter("period <= ended")
        .groupBy(*by, "period")
        .agg(F.sum("start").cast("long").alias("n_starts"), F.sum("amount").alias("billed_amount"))
        .withColumn("mean_amount", F.col("billed_amount") / F.col("n_starts"))
        .withColumn("value_to_date", F.sum("mean_amount").over(to_date))
    )


def unusable_charges(lines: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """The charges without an amount or of an unknown subscription, with the
    ``problem`` found (the missing amount if both)."""
    known = subscriptions.select("customer_id").distinct().withColumn("known", F.lit(True))
    problem = F.when(F.col("amount").isNull(), "no amount").when(F.col("known").isNull(), "unknown subscription")
    return (
        lines.join(known, "customer_id", "left")
        .withColumn("problem", problem)
        .filter("problem is not null")
        .select(*lines.columns, "problem")
    )
