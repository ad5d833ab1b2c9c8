"""Hazards by calendar month, tests between curves, and replaced lines."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.codes import clean_code, is_stopped
from churnscope.operators.state import DATA_CUTOFF

#: First days of the tenure bands; the last is open.  The fourth begins after
#: the contract-end cluster just past one year.
BANDS = (0, 90, 365, 390, 730)


def hazard_by_tenure_and_month(eligible: DataFrame, bands: Sequence[int] = BANDS, cutoff: dt.date = DATA_CUTOFF) -> DataFrame:
    """Days at risk, stops and daily hazard per tenure band and calendar month.

    Subscriptions with the same start day, tenure and outcome are counted
    first, so the months are laid out once per such group: how many there are
    depends on the calendar, not on the number of subscriptions.  A band's
    days within a month are the overlap of two ranges.
    """
    groups = eligible.groupBy("start_date", "tenure", "stopped").agg(F.count(F.lit(1)).alias("n"))
    last = F.date_add("start_date", F.col("tenure"))
    seen = groups.select("start_date", "n", last.alias("last"), F.least(last, F.lit(cutoff)).alias("end"), "stopped").where("start_date <= end")
    months = seen.select("*", F.explode(F.sequence(F.trunc("start_date", "month"), F.col("end"), F.expr("interval 1 month"))).alias("month"))
    ranges = F.array(*[F.struct(F.lit(a).alias("band"), F.lit(b).cast("int").alias("next")) for a, b in zip(bands, [*bands[1:], None])])
    cells = months.select("*", F.inline(ranges))
    first = F.greatest("month", F.date_add("start_date", F.col("band")))
    final = F.least("end", F.last_day("month"), F.date_add("start_date", F.col("next") - 1))
    days = cells.select("*", (F.datediff(final, first) + 1).alias("days"), (F.col("stopped") & F.col("last").between(first, final)).alias("stops")).where("days > 0")
    return (
        days.groupBy("band", "month")
        .agg(
            F.sum("n").alias("n_at_risk"),
            F.sum(F.col("n") * F.col("days")).alias("risk_days"),
            F.coalesce(F.sum(F.when(F.col("stops"), F.col("n"))), F.lit(0)).alias("n_stops"),
        )
        .withColumn("hazard", F.col("n_stops") / F.col("risk_days"))
    )


def market_difference_test(counts: DataFrame) -> DataFrame:
    """Log-rank test of each pair of markets, from counts per market and tenure.

    Each count goes to the pairs its market is part of; within a pair, the
    numbers at risk are running sums from the longest tenure down.
    """
    known = counts.where("market is not null")
    # The market codes: a short list, not data.
    markets = sorted(r["market"] for r in known.select("market").distinct().collect())
    others = F.explode(F.array_remove(F.array(*map(F.lit, markets)) if markets else F.array().cast("array<string>"), F.col("market")))
    sided = known.select("tenure", "n_subs", "n_stopped", "market", others.alias("other")).select(
        F.least("market", "other").alias("market_a"),
        F.greatest("market", "other").alias("market_b"),
        "tenure",
        "n_subs",
        "n_stopped",
        (F.col("market") < F.col("other")).alias("is_a"),
    )
    pair = ["market_a", "market_b"]
    joint = sided.groupBy(*pair, "tenure").agg(
        F.sum("n_subs").alias("n"),
        F.sum(F.when(F.col("is_a"), F.col("n_subs")).otherwise(0)).alias("a"),
        F.sum("n_stopped").alias("d"),
        F.sum(F.when(F.col("is_a"), F.col("n_stopped")).otherwise(0)).alias("d_a"),
    )
    down = Window.partitionBy(*pair).orderBy(F.col("tenure").desc())
    n, share = F.col("at_risk"), F.col("a_at_risk") / F.col("at_risk")
    variance = F.when(n > 1, F.col("d") * share * (1 - share) * (n - F.col("d")) / (n - 1)).otherwise(0.0)
    sums = (
        joint.withColumns({"at_risk": F.sum("n").over(down), "a_at_risk": F.sum("a").over(down)})
        .groupBy(*pair)
        .agg(F.sum("d_a").alias("observed"), F.sum(F.col("d") * share).alias("expected"), F.sum(variance).alias("variance"))
    )
    return sums.withColumn("chi_square", F.try_divide(F.pow(F.col("observed") - F.col("expected"), F.lit(2)), F.col("variance")))


def lost_and_replaced_stops(current: DataFrame, eligible: DataFrame, within: int = 30) -> DataFrame:
    """Stops per market and reason, and how many were replaced or lost.

    A stop is replaced if its account starts another subscription within
    ``within`` days, and lost if it isn't and the account has none active.
    Starts and stops are counted per account and day first, so an account with
    very many subscriptions has one row per day; a range window then sums the
    starts that follow each stop.  A subscription without an account has one of
    its own.
    """
    account_of = ["account_id", F.when(F.col("account_id").isNull(), F.col("customer_id")).alias("alone")]
    day = lambda column: F.datediff(F.col(column), F.lit("1970-01-01").cast("date"))
    active = (~is_stopped("stop_type")).cast("int")
    starts = current.groupBy(*account_of, day("start_date").alias("day")).agg(F.count(F.lit(1)).alias("n_started"), F.max(active).alias("active"))
    own = (day("start_date").between(day("stop_date"), day("stop_date") + within)).cast("int")
    stops = (
        eligible.where(F.col("stopped") & F.col("stop_date").isNotNull())
        .groupBy(*account_of, day("stop_date").alias("day"), "market", clean_code("stop_type").alias("stop_type"), own.alias("own"))
        .agg(F.count(F.lit(1)).alias("n_stops"))
    )
    rows = starts.unionByName(stops, allowMissingColumns=True)
    account = Window.partitionBy("account_id", "alone")
    started = F.sum("n_started").over(account.orderBy("day").rangeBetween(0, within))
    marked = rows.withColumns({"started": F.coalesce(started, F.lit(0)), "has_active": F.max("active").over(account)}).where("n_stops is not null")
    replaced = F.col("started") > F.col("own")
    lost = ~replaced & (F.col("has_active") == 0)
    count = lambda kept: F.coalesce(F.sum(F.when(kept, F.col("n_stops"))), F.lit(0))
    return (
        marked.groupBy("market", "stop_type")
        .agg(F.sum("n_stops").alias("n_stops"), count(replaced).alias("n_replaced"), count(lost).alias("n_lost"))
        .withColumn("lost_share", F.col("n_lost") / F.col("n_stops"))
    )
