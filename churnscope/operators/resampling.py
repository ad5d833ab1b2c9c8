"""Sampled life tables and bootstrap intervals.

Sampling is by subscription: a seeded hash of ``customer_id`` decides, so all
extract rows of a subscription are in or out together and the sample is the
same however the data is partitioned.  Sampling happens before the
current-state shuffle, so a sampled life table shuffles only its share.

The bootstrap is a Poisson bootstrap on aggregated counts.  Giving every
subscription an independent Poisson(1) weight makes the weighted count of a
(stratum, tenure, stopped) cell Poisson with mean equal to the cell's count,
independently across cells.  So each replicate only needs one Poisson draw
per cell: the work grows with strata x tenures x replicates, never with the
number of subscriptions, and no subscription rows are copied.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.operators.lifetable import life_table_from_counts, with_anchor_rows
from churnscope.operators.measures import median_tenure_expr, survival_on_day
from churnscope.operators.strata import join_strata

# Pandas functions here run in Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HASH_RANGE = 1 << 30


def sample_subscriptions(extract: DataFrame, fraction: float, seed: int = 7, key: str = "customer_id") -> DataFrame:
    """Rows of a ``fraction`` of subscriptions, chosen by a seeded hash of ``key``."""
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must lie in (0, 1]")
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(int(seed))), F.lit(_HASH_RANGE))
    return extract.filter(bucket < F.lit(int(round(fraction * _HASH_RANGE))))


def _poisson_quantile(mean: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Inverse Poisson CDF at ``u`` for each mean: exact summation for means
    up to 50, a normal approximation with continuity correction above."""
    out = np.zeros(len(mean), dtype=np.int64)
    small = mean <= 50
    if small.any():
        lam, uu = mean[small], u[small]
        pmf = np.exp(-lam)
        cdf = pmf.copy()
        k = np.zeros(len(lam), dtype=np.int64)
        for step in range(1, 200):
            below = cdf < uu
            if not below.any():
                break
            pmf = pmf * lam / step
            cdf = cdf + pmf
            k = k + below
        out[small] = k
    large = ~small
    if large.any():
        lam, uu = mean[large], np.clip(u[large], 1e-12, 1 - 1e-12)
        z = _normal_quantile(uu)
        out[large] = np.maximum(0, np.floor(lam + np.sqrt(lam) * z + 0.5)).astype(np.int64)
    return out


def _normal_quantile(p: np.ndarray) -> np.ndarray:
    # Acklam's rational approximation of the standard normal quantile
    # (relative error below 1.2e-9); its published coefficients follow.
    a = [-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
         1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00]
    b = [-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
         6.680131188771972e01, -1.328068155288572e01]
    c = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
         -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00]
    d = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00]
    low, high = 0.02425, 1 - 0.02425
    x = np.empty_like(p)
    lo = p < low
    hi = p > high
    mid = ~(lo | hi)
    q = np.sqrt(-2 * np.log(p[lo]))
    x[lo] = (((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / ((((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
    q = np.sqrt(-2 * np.log(1 - p[hi]))
    x[hi] = -(((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / ((((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
    q = p[mid] - 0.5
    r = q * q
    x[mid] = (((((a[0] * r + a[1]) * r + a[2]) * r + a[3]) * r + a[4]) * r + a[5]) * q / (((((b[0] * r + b[1]) * r + b[2]) * r + b[3]) * r + b[4]) * r + 1)
    return x


def _draw(batches):
    for pdf in batches:
        weights = _poisson_quantile(pdf["n"].to_numpy(dtype=np.float64), pdf["u"].to_numpy(dtype=np.float64))
        yield pdf.drop(columns=["n", "u"]).assign(w=weights)


def tenure_cells(eligible: DataFrame, by: Sequence[str]) -> DataFrame:
    """``n`` subscriptions per stratum, tenure and stopped flag."""
    return eligible.groupBy(*by, F.col("tenure").cast("int").alias("tenure"), "stopped").agg(
        F.count(F.lit(1)).alias("n")
    )


def bootstrap_life_tables(cells: DataFrame, by: Sequence[str], replicates: int = 200, seed: int = 11) -> DataFrame:
    """Life tables of ``replicates`` Poisson-bootstrap resamples of
    :func:`tenure_cells`, stratum columns ``by`` plus ``replicate``.  Each
    replicate keeps the tenures that received weight, plus a tenure-0 anchor."""
    by = list(by)
    expanded = cells.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(int(replicates)))))
    # A uniform number per cell and replicate from a seeded hash, so draws do
    # not depend on partitioning or task order.
    uniform = (F.pmod(F.xxhash64(*by, "tenure", "stopped", "replicate", F.lit(int(seed))), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cells.schema.fields if f.name in by)
    drawn_schema = (drawn_schema + ", " if drawn_schema else "") + "tenure int, stopped boolean, replicate int, w long"
    drawn = expanded.withColumn("u", uniform).select(*by, "tenure", "stopped", "replicate", "n", "u").mapInPandas(_draw, drawn_schema)
    counts = drawn.groupBy(*by, "replicate", "tenure").agg(
        F.sum("w").cast("long").alias("n_subs"),
        F.sum(F.when(F.col("stopped"), F.col("w")).otherwise(0)).cast("long").alias("n_stopped"),
    )
    kept = counts.filter((F.col("n_subs") > 0) | (F.col("tenure") == 0))
    anchors = cells.select(*by).distinct().withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(int(replicates)))))
    anchors = anchors.select(*by, "replicate", F.lit(0).alias("tenure"), F.lit(0).cast("long").alias("n_subs"), F.lit(0).cast("long").alias("n_stopped"))
    anchored = kept.unionByName(anchors).groupBy(*by, "replicate", "tenure").agg(
        F.sum("n_subs").alias("n_subs"), F.sum("n_stopped").alias("n_stopped")
    )
    return life_table_from_counts(anchored, [*by, "replicate"])


def bootstrap_intervals(
    cells: DataFrame,
    by: Sequence[str] = ("market",),
    days: Sequence[int] = (90, 365, 730),
    replicates: int = 200,
    level: float = 0.95,
    seed: int = 11,
) -> DataFrame:
    """Percentile bootstrap intervals for survival at ``days`` and for the
    median tenure, per stratum, beside the point estimates, all from
    :func:`tenure_cells`.  These are read several times: store them first.

    Columns: by, measure, estimate, lower, upper, replicates.
    """
    by = list(by)

    def measures(table: DataFrame, keys: list[str]) -> DataFrame:
        stats = table.groupBy(*keys).agg(
            *[survival_on_day(d).cast("double").alias(f"survival_{d}") for d in days],
            median_tenure_expr().cast("double").alias("median_tenure"),
        )
        names = [f"survival_{d}" for d in days] + ["median_tenure"]
        pairs = ", ".join(f"'{n}', {n}" for n in names)
        return stats.selectExpr(*keys, f"stack({len(names)}, {pairs}) AS (measure, value)")

    tail = (1.0 - level) / 2.0
    counts = cells.groupBy(*by, "tenure").agg(
        F.sum("n").alias("n_subs"), F.sum(F.when(F.col("stopped"), F.col("n")).otherwise(0)).alias("n_stopped")
    )
    point = life_table_from_counts(with_anchor_rows(counts, by), by)
    resampled = measures(bootstrap_life_tables(cells, by, replicates, seed), [*by, "replicate"])
    bounds = resampled.groupBy(*by, "measure").agg(
        F.percentile(F.col("value"), [tail, 1.0 - tail]).alias("_b"),
        F.count("value").alias("replicates"),
    )
    estimates = measures(point, by).withColumnRenamed("value", "estimate")
    joined = join_strata(estimates, bounds, [*by, "measure"])
    return joined.select(
        *by, "measure", "estimate", F.col("_b")[0].alias("lower"), F.col("_b")[1].alias("upper"), "replicates"
    )
