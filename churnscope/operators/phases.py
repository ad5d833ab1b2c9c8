"""Periods of steady churn: where a series of daily hazards really changes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What a further period must gain in fit, per logarithm of the series' length.
PENALTY = 3.0


def best_periods(n: np.ndarray, s: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """First positions of the periods that part the series at the least cost.

    A period costs minus twice the logarithm of the binomial likelihood of its
    ``s`` stops among ``n`` at risk at one hazard, plus the penalty.  Solved from
    the end: the best partition of the rest is known for every later start.  Of
    equally cheap partitions the one with fewest periods wins, then the one with
    the earliest breaks.
    """
    size = len(n)
    risk, stops = (np.concatenate([[0], np.cumsum(x, dtype=np.float64)]) for x in (n, s))
    part = lambda a, b: a * np.log(np.divide(a, b, out=np.ones_like(b), where=a > 0))
    cost, periods, following = np.zeros(size + 1), np.zeros(size + 1, dtype=int), [size] * (size + 1)
    for i in range(size - 1, -1, -1):
        r, d = risk[i + 1 :] - risk[i], stops[i + 1 :] - stops[i]
        total = -2 * (part(d, r) + part(r - d, r)) + penalty * np.log(size) + cost[i + 1 :]
        # Sums of logarithms differ in their last digits where they are equal.
        near = np.flatnonzero(total <= total.min() + 1e-12 * max(1.0, abs(total.min())))
        j = near[np.argmin(periods[i + 1 :][near])]
        cost[i], periods[i], following[i] = total[j], periods[i + 1 + j] + 1, i + 1 + int(j)
    starts, i = [], 0
    while i < size:
        starts.append(i)
        i = following[i]
    return starts


def steady_periods(days: DataFrame, day: str, by: Sequence[str] = (), penalty: float = PENALTY) -> DataFrame:
    """Parts each stratum's series into periods: ``first_day``, ``last_day``,
    ``n_at_risk``, ``n_stops`` and ``hazard``.

    ``days`` has one row per stratum and ``day`` with ``n_at_risk`` and
    ``n_stops``, so a stratum is as long as the calendar, whatever the number of
    subscriptions; strata are solved side by side.
    """
    by = list(by)

    def part(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(day)
        starts = best_periods(series["n_at_risk"].to_numpy(), series["n_stops"].to_numpy(), penalty)
        sums = [np.add.reduceat(series[c].to_numpy(), starts) for c in ("n_at_risk", "n_stops")]
        ends = [*(i - 1 for i in starts[1:]), len(series) - 1]
        return pd.DataFrame(
            {
                **{c: series[c].iloc[0] for c in by},
                "first_day": series[day].to_numpy()[starts],
                "last_day": series[day].to_numpy()[ends],
                "n_at_risk": sums[0],
                "n_stops": sums[1],
                "hazard": sums[1] / sums[0],
            }
        )

    types = {f.name: f.dataType.simpleString() for f in days.schema.fields}
    keys = "".join(f"{c} {types[c]}, " for c in by)
    schema = f"{keys}first_day {types[day]}, last_day {types[day]}, n_at_risk long, n_stops long, hazard double"
    return days.select(*by, day, "n_at_risk", "n_stops").groupBy(*by).applyInPandas(part, schema)


def days_at_risk(counts: DataFrame) -> DataFrame:
    """One row per day of tenure up to the longest, from counts per observed
    tenure: a day nobody left on has the next observed tenure's numbers at risk."""
    order = Window.orderBy("tenure")
    at_risk = F.sum("n_subs").over(Window.orderBy(F.desc("tenure")))
    gaps = counts.select("tenure", "n_stopped", at_risk.alias("n_at_risk"), F.coalesce(F.lag("tenure").over(order) + 1, F.lit(0)).alias("after"))
    days = gaps.select("*", F.explode(F.sequence("after", "tenure")).alias("day"))
    return days.select("day", "n_at_risk", F.when(F.col("day") == F.col("tenure"), F.col("n_stopped")).otherwise(0).alias("n_stops"))
