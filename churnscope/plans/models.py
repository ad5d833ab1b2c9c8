"""Sampled and resampled life tables, and fitted models of churn and lifetime.

None of these has a single exact answer: a sample or a resample depends on
its seed, and a model on its fitting.  They are checked by their own laws
(a full sample equals the life table, intervals cover the estimate, a model
beats chance on held-out subscriptions) rather than by SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import models as md
from churnscope.operators import resampling as rs
from churnscope.operators.lifetable import life_table
from churnscope.operators.state import current_state, eligible_subscriptions, with_clean_codes
from churnscope.plans.inputs import current, eligible
from churnscope.session import stored_copy
from churnscope.sources import read_subscriptions


def sampled_life_table(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """The overall life table estimated from a ``fraction`` of subscriptions.

    Counts are those of the sample; ``sample_fraction`` records the share.
    The sample is drawn before the current-state shuffle, so only the
    sampled rows are shuffled.
    """
    sample = rs.sample_subscriptions(read_subscriptions(spark, data_dir), fraction, seed)
    rows = eligible_subscriptions(with_clean_codes(current_state(sample)))
    return life_table(rows).withColumn("sample_fraction", F.lit(float(fraction)))


def bootstrap_survival_interval(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[int] = (90, 365, 730),
    replicates: int = 200,
    level: float = 0.95,
    seed: int = 11,
) -> DataFrame:
    """Per market: survival at ``days`` and median tenure, each with a
    percentile bootstrap interval at ``level``."""
    cells = stored_copy(rs.tenure_cells(eligible(spark, data_dir), ["market"]), "bootstrap")
    return rs.bootstrap_intervals(cells, ["market"], days, replicates, level, seed)


def churn_risk_model(spark: SparkSession, data_dir: str, horizon: int = 365) -> DataFrame:
    """Chance of stopping within ``horizon`` days for every active subscription."""
    columns = ["customer_id", "market", "channel", "monthly_fee", "tenure", "start_date", "stop_date", "stop_type"]
    return md.churn_risk(stored_copy(current(spark, data_dir).select(*columns), "churn-risk"), horizon=horizon)


def survival_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of market, channel and fee on lifetime (Weibull AFT, censored)."""
    columns = ["market", "channel", "monthly_fee", "tenure", "stopped"]
    return md.survival_regression(stored_copy(eligible(spark, data_dir).select(*columns), "survival-regression"))
