"""Approximate profiles with bounded error and bounded memory.

Quantiles use Spark's mergeable quantile summaries and distinct counts use
HyperLogLog++ sketches; both aggregate partially on the map side, so each
shuffle carries one small sketch per group and task however large the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.codes import is_active

#: Quantile-summary accuracy: the rank error is at most ``n / QUANTILE_ACCURACY``.
QUANTILE_ACCURACY = 10_000
#: Relative standard deviation targeted by the distinct-count sketches.
DISTINCT_RSD = 0.01


def approx_tenure_quantiles(
    eligible: DataFrame, by: Sequence[str] = ("market",), probabilities: Sequence[float] = (0.25, 0.5, 0.75)
) -> DataFrame:
    """Exact stop counts and approximate tenure quartiles of stopped
    subscriptions per group; each quantile is a tenure that occurs."""
    names = [f"q{int(round(p * 100))}" for p in probabilities]
    quantiles = F.percentile_approx("tenure", list(probabilities), QUANTILE_ACCURACY)
    stats = (
        eligible.filter(F.col("stopped"))
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("n_stopped"), quantiles.alias("_q"))
    )
    return stats.select(*by, "n_stopped", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_active_by_market(current: DataFrame, by: Sequence[str] = ("market",)) -> DataFrame:
    """Approximate distinct active subscriptions per group."""
    return (
        current.filter(is_active("stop_type"))
        .groupBy(*by)
        .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("n_active_approx"))
    )
