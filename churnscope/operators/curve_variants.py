"""Survival curves for questions that the plain life table can't answer: late
entry, unequal customer mixes, and how sure a whole curve is."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.codes import is_stopped
from churnscope.operators.lifetable import TAIL_DAYS, life_table_from_counts, tenure_counts, with_survival
from churnscope.operators.state import MIN_START

#: Critical value of the 95% Hall-Wellner band over the whole curve.
BAND_95 = 1.358


def _with_end(table: DataFrame, by: Sequence[str]) -> DataFrame:
    following = F.lead("tenure").over(Window.partitionBy(*by).orderBy("tenure"))
    return table.withColumn("end_tenure", F.coalesce(following - 1, F.col("tenure") + TAIL_DAYS - 1).cast("int"))


def delayed_entry_curves(current: DataFrame, by: Sequence[str] = ("market",), observed_from: dt.date = MIN_START) -> DataFrame:
    """Survival per stratum with subscriptions at risk only while observed.

    Stops before ``observed_from`` were not recorded, so an older subscription
    says nothing about its first days: it enters the risk set at the tenure it
    had on that day.  Entries and exits are counted per tenure in one aggregate;
    the number at risk is the difference of their running sums.
    """
    by = list(by)
    entry = F.greatest(F.datediff(F.lit(observed_from), "start_date"), F.lit(0))
    seen = current.where((F.col("tenure") >= 0) & (F.col("tenure") >= entry))
    cell = lambda tenure, entered, left, stopped: F.struct(
        tenure.cast("int").alias("tenure"), F.lit(entered).alias("entered"), F.lit(left).alias("left"), stopped.cast("int").alias("stopped")
    )
    # The empty third cell starts every curve at tenure 0.
    cells = F.array(cell(entry, 1, 0, F.lit(0)), cell(F.col("tenure"), 0, 1, is_stopped("stop_type")), cell(F.lit(0), 0, 0, F.lit(0)))
    days = seen.select(*by, F.inline(cells)).groupBy(*by, "tenure").agg(*[F.sum(c).alias(c) for c in ("entered", "left", "stopped")])
    upto = Window.partitionBy(*by).orderBy("tenure")
    at_risk = F.sum("entered").over(upto) - (F.sum("left").over(upto) - F.col("left"))
    hazards = days.withColumn("n_at_risk", at_risk).withColumn("hazard", F.coalesce(F.try_divide("stopped", "n_at_risk"), F.lit(0.0)))
    rows = with_survival(hazards, by).where("left > 0 or tenure = 0")
    return _with_end(rows, by).select(*by, "tenure", "n_at_risk", F.col("stopped").alias("n_stopped"), "hazard", "survival", "end_tenure")


def adjusted_curves(eligible: DataFrame, group: str = "market", mix: str = "channel") -> DataFrame:
    """Survival per ``group`` as though each had the overall mix of ``mix``.

    A subscription weighs its ``mix`` value's share of all subscriptions over
    that value's share of its group.  Weights depend on counts only, so they are
    applied to counts per group, mix value and tenure.
    """
    counts = tenure_counts(eligible, [group, mix], anchor=True)
    total = lambda *keys: F.sum("n_subs").over(Window.partitionBy(*keys)).cast("double")
    weight = F.try_divide(total(mix) * total(group), total() * total(group, mix))
    weighed = counts.select(group, "tenure", "n_subs", (F.col("n_subs") * weight).alias("subs"), (F.col("n_stopped") * weight).alias("stops"))
    days = weighed.groupBy(group, "tenure").agg(*[F.sum(c).alias(c) for c in ("n_subs", "subs", "stops")])
    down = Window.partitionBy(group).orderBy(F.desc("tenure"))
    hazards = days.select(group, "tenure", F.sum("n_subs").over(down).alias("n_at_risk"), (F.col("stops") / F.sum("subs").over(down)).alias("hazard"))
    return _with_end(with_survival(hazards, [group]), [group]).select(group, "tenure", "n_at_risk", "hazard", "survival", "end_tenure")


def survival_bands(eligible: DataFrame, by: Sequence[str] = ("market",), critical: float = BAND_95) -> DataFrame:
    """Survival with its standard error and a band that holds for the whole
    curve at once (Hall-Wellner), so that two curves may be compared anywhere."""
    by = list(by)
    table = life_table_from_counts(tenure_counts(eligible, by, anchor=True), by)
    before = Window.partitionBy(*by).orderBy("tenure").rowsBetween(Window.unboundedPreceding, -1)
    step = F.try_divide("n_stopped", F.col("n_at_risk").cast("double") * (F.col("n_at_risk") - F.col("n_stopped")))
    n = F.sum("n_subs").over(Window.partitionBy(*by))
    summed = table.withColumns({"v": F.coalesce(F.sum(step).over(before), F.lit(0.0)), "n": n})
    half = critical * F.col("survival") * (1 + F.col("n") * F.col("v")) / F.sqrt("n")
    return summed.select(
        *by,
        "tenure",
        "survival",
        (F.col("survival") * F.sqrt("v")).alias("se"),
        F.greatest(F.lit(0.0), F.col("survival") - half).alias("lower"),
        F.least(F.lit(1.0), F.col("survival") + half).alias("upper"),
    )
