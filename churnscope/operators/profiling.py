"""Profiles of the current subscription state and summaries per market.

Each is a single hash aggregate (partial, then final after a small shuffle),
so the cost is one pass over the current state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.functions.codes import clean_code, is_stopped


def stop_type_profile(current: DataFrame) -> DataFrame:
    """Per ``stop_type`` exactly as stored: count and smallest and largest id."""
    return current.groupBy("stop_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("customer_id").alias("min_customer_id"),
        F.max("customer_id").alias("max_customer_id"),
    )


def tenure_profile(current: DataFrame) -> DataFrame:
    """Per stored tenure, negative ones included: count and smallest id."""
    return current.groupBy("tenure").agg(
        F.count(F.lit(1)).alias("n"), F.min("customer_id").alias("min_customer_id")
    )


def starts_stops_by_year(current: DataFrame) -> DataFrame:
    """Starts and stops per calendar year in one scan.

    Each subscription yields a start event in ``year(start_date)`` and a stop
    event in ``year(stop_date)``, so those without a stop date land in the
    null year.  A null-year row is always present, with zero counts if need be.
    """
    spark = SparkSession.getActiveSession() or current.sparkSession
    events = F.array(
        F.struct(F.year("start_date").alias("year"), F.lit(1).alias("start"), F.lit(0).alias("stop")),
        F.struct(F.year("stop_date").alias("year"), F.lit(0).alias("start"), F.lit(1).alias("stop")),
    )
    null_year = spark.range(1).select(
        F.lit(None).cast("int").alias("year"), F.lit(0).alias("start"), F.lit(0).alias("stop")
    )
    return (
        current.select(F.inline(events))
        .unionByName(null_year)
        .groupBy("year")
        .agg(F.sum("start").cast("long").alias("n_starts"), F.sum("stop").cast("long").alias("n_stops"))
    )


def monthly_churn(current: DataFrame, first_month: dt.date, last_day: dt.date) -> DataFrame:
    """Calendar-month churn from ``first_month`` to the month of ``last_day``.

    Per month: ``n_active_start``, subscriptions started before the month and
    not stopped before it; ``n_starts`` and ``n_stops`` in the month;
    ``n_stops_from_base``, the month's stops among ``n_active_start``; and
    ``churn_rate``, their ratio.  Rows with a negative tenure are left out; a
    stopped row without a stop date stopped on ``start_date + tenure``.

    Each subscription adds a start event and, if stopped, a stop event just
    before the partial aggregate, so no subscription is expanded over months;
    the active base is a running sum over at most one row per calendar month.
    Months before ``first_month`` feed the running sum but are not reported:
    an extract that lacks subscriptions stopped before some date still counts
    the base correctly from then on.
    """
    spark = SparkSession.getActiveSession() or current.sparkSession
    stop_day = F.when(is_stopped("stop_type"), F.coalesce(F.col("stop_date"), F.date_add("start_date", F.col("tenure"))))
    stop_month = F.trunc(stop_day, "month")
    events = F.array(
        F.struct(
            F.trunc("start_date", "month").alias("month"),
            F.lit(1).alias("starts"),
            F.lit(0).alias("stops"),
            F.lit(0).alias("base_stops"),
        ),
        F.struct(
            stop_month.alias("month"),
            F.lit(0).alias("starts"),
            F.lit(1).alias("stops"),
            (F.col("start_date") < stop_month).cast("int").alias("base_stops"),
        ),
    )
    # Every reported month appears, with zero counts if nothing happened in it.
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_month), F.lit(last_day), F.expr("INTERVAL 1 MONTH"))).alias("day")
    ).select(F.trunc("day", "month").alias("month"), F.lit(0).alias("starts"), F.lit(0).alias("stops"), F.lit(0).alias("base_stops"))
    monthly = (
        current.filter(F.col("tenure") >= 0)
        .select(F.inline(F.filter(events, lambda e: e["month"].isNotNull())))
        .unionByName(calendar)
        .groupBy("month")
        .agg(
            F.sum("starts").cast("long").alias("n_starts"),
            F.sum("stops").cast("long").alias("n_stops"),
            F.sum("base_stops").cast("long").alias("n_stops_from_base"),
        )
    )
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    active = F.coalesce(F.sum("n_starts").over(earlier), F.lit(0)) - F.coalesce(F.sum("n_stops").over(earlier), F.lit(0))
    return (
        monthly.withColumn("n_active_start", active.cast("long"))
        .filter((F.col("month") >= F.trunc(F.lit(first_month), "month")) & (F.col("month") <= F.lit(last_day)))
        .select(
            "month",
            "n_active_start",
            "n_starts",
            "n_stops",
            "n_stops_from_base",
            F.try_divide(F.col("n_stops_from_base").cast("double"), F.col("n_active_start")).alias("churn_rate"),
        )
    )


def group_summary(eligible: DataFrame, by: Sequence[str] = ("market",)) -> DataFrame:
    """Size, mean tenure, active count and active share per group."""
    return eligible.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("tenure").alias("mean_tenure"),
        F.count_if(~F.col("stopped")).alias("n_active"),
        F.avg(F.when(F.col("stopped"), 0.0).otherwise(1.0)).alias("active_share"),
    )


def mean_stopped_tenure(eligible: DataFrame, by: Sequence[str] = ("market",)) -> DataFrame:
    """Number of stops and their mean tenure per group (actives ignored)."""
    return eligible.groupBy(*by).agg(
        F.count_if(F.col("stopped")).alias("n_stopped"),
        F.avg(F.when(F.col("stopped"), F.col("tenure"))).alias("mean_tenure"),
    )


def stop_reasons_by_market(eligible: DataFrame, stop_codes: DataFrame, by: Sequence[str] = ("market",)) -> DataFrame:
    """Stops per group and cleaned stop type, with the reason's category and
    its share of the group's stops."""
    by = list(by)
    stops = (
        eligible.filter(F.col("stopped"))
        .withColumn("stop_type", clean_code("stop_type"))
        .groupBy(*by, "stop_type")
        .agg(F.count(F.lit(1)).alias("n_stops"), F.avg("tenure").alias("mean_tenure"))
    )
    share = F.col("n_stops") / F.sum("n_stops").over(Window.partitionBy(*by))
    categories = stop_codes.select("stop_type", "category")
    return stops.join(categories, on="stop_type", how="left").select(
        *by, "stop_type", "category", "n_stops", "mean_tenure", share.alias("share")
    )
