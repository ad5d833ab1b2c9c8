"""Revenue rates and revenue forecasts per market and channel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import value as vl
from churnscope.operators.state import eligible_subscriptions
from churnscope.plans.curves import STRATA
from churnscope.plans.inputs import CURRENT_CTE, ELIGIBLE_CTE, current, days_cte, life_table_ctes


def fee_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent starts with their mean monthly and daily fee per stratum."""
    return vl.fee_summary(current(spark, data_dir), STRATA)


RATES_CTE = f"""{CURRENT_CTE},
fees AS (
    SELECT upper(trim(market)) AS market, upper(trim(channel)) AS channel,
           count(*) AS n_starts, avg(monthly_fee) AS mean_fee
    FROM cur WHERE start_date >= DATE '2006-01-01' AND tenure >= 0 GROUP BY ALL
),
rates AS (SELECT market, channel, mean_fee / 30.4 AS daily_revenue FROM fees)"""

FEE_SUMMARY_SQL = f"""WITH {RATES_CTE}
SELECT market, channel, n_starts, mean_fee, mean_fee / 30.4 AS daily_fee FROM fees"""


def revenue_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue rate per stratum from recent starts."""
    return vl.revenue_rates(current(spark, data_dir), STRATA)


REVENUE_RATES_SQL = f"""WITH {RATES_CTE}
SELECT * FROM rates"""

#: Life table per stratum, rates, and day-by-day survival of each stratum.
VALUE_CTE = f"""{RATES_CTE},
{ELIGIBLE_CTE.replace(CURRENT_CTE + ',', '', 1)},
{life_table_ctes('elig', ['market', 'channel'])},
{days_cte(0, 2000)},
daily AS (SELECT l.market, l.channel, d.day, l.survival FROM lt l JOIN days d ON d.day BETWEEN l.tenure AND l.end_tenure)"""


def _valued(spark: SparkSession, data_dir: str) -> DataFrame:
    return vl.valued_life_table(eligible_subscriptions(current(spark, data_dir)), STRATA)


def new_customer_revenue(spark: SparkSession, data_dir: str, horizon: int = 365) -> DataFrame:
    """Expected first-year revenue of one new start per stratum."""
    return vl.first_year_value(_valued(spark, data_dir), STRATA, horizon).select(
        *STRATA, "expected_days", "revenue"
    )


NEW_CUSTOMER_REVENUE_SQL = f"""WITH {VALUE_CTE},
first AS (SELECT market, channel, sum(survival) AS expected_days FROM daily WHERE day < 365 GROUP BY ALL)
SELECT f.market, f.channel, f.expected_days, f.expected_days * r.daily_revenue AS revenue
FROM first f LEFT JOIN rates r ON r.market = f.market AND r.channel = f.channel"""

#: Default start day of the cohort whose next-year revenue is forecast.
COHORT_START = dt.date(2005, 12, 28)


def cohort_revenue(
    spark: SparkSession, data_dir: str, start: dt.date = COHORT_START, given: int = 365, horizon: int = 365
) -> DataFrame:
    """Next-year revenue of one day's start cohort (one pass over the
    current state; see ``value.cohort_value``)."""
    return vl.cohort_value(current(spark, data_dir), start, STRATA, given, horizon)


COHORT_REVENUE_SQL = f"""WITH {VALUE_CTE},
cohort AS (
    SELECT upper(trim(market)) AS market, upper(trim(channel)) AS channel, count(*) AS n_starters,
           count(*) FILTER (WHERE coalesce(trim(stop_type), '') = '' AND tenure = 365) AS n_active
    FROM cur WHERE start_date = DATE '2005-12-28' GROUP BY ALL
),
factor AS (
    SELECT market, channel,
           sum(survival) FILTER (WHERE day >= 365 AND day < 730) / max(survival) FILTER (WHERE day = 365) AS f
    FROM daily GROUP BY ALL
)
SELECT c.market, c.channel, c.n_starters, c.n_active,
       c.n_starters * f.f * r.daily_revenue AS revenue_starters,
       c.n_active * f.f * r.daily_revenue AS revenue_active
FROM cohort c
LEFT JOIN factor f ON f.market = c.market AND f.channel = c.channel
LEFT JOIN rates r ON r.market = c.market AND r.channel = c.channel"""


def customer_base_revenue(spark: SparkSession, data_dir: str, horizon: int = 365) -> DataFrame:
    """Next-year revenue expected from today's active subscriptions."""
    return vl.customer_base_revenue(_valued(spark, data_dir), STRATA, horizon)


BASE_CTE = f"""{VALUE_CTE},
remaining AS (
    SELECT l.market, l.channel, l.tenure,
           (SELECT sum(d.survival) FROM daily d
             WHERE d.market IS NOT DISTINCT FROM l.market AND d.channel IS NOT DISTINCT FROM l.channel
               AND d.day >= l.tenure AND d.day < l.tenure + 365) / l.survival AS remaining_days
    FROM lt l
),
actives AS (
    SELECT market, channel, tenure, count(*) AS n, count(*) FILTER (WHERE NOT stopped) AS n_active
    FROM elig GROUP BY ALL
),
base AS (
    SELECT a.market, a.channel, CAST(sum(a.n) AS BIGINT) AS n_starts, CAST(sum(a.n_active) AS BIGINT) AS n_active,
           sum(a.n_active * m.remaining_days) AS base_days
    FROM actives a JOIN remaining m
      ON m.market IS NOT DISTINCT FROM a.market AND m.channel IS NOT DISTINCT FROM a.channel AND m.tenure = a.tenure
    GROUP BY ALL
)"""

CUSTOMER_BASE_REVENUE_SQL = f"""WITH {BASE_CTE}
SELECT b.market, b.channel, b.n_starts, b.n_active, b.base_days * r.daily_revenue AS revenue,
       b.base_days * r.daily_revenue / b.n_starts AS revenue_per_start,
       CASE WHEN b.n_active = 0 THEN NULL ELSE b.base_days * r.daily_revenue / b.n_active END AS revenue_per_active
FROM base b LEFT JOIN rates r ON r.market = b.market AND r.channel = b.channel"""


def retention_report(spark: SparkSession, data_dir: str, horizon: int = 365) -> DataFrame:
    """One row per stratum: size, survival at a year, median tenure, expected
    first-year days, daily rate and both revenue forecasts."""
    return vl.retention_summary(_valued(spark, data_dir), STRATA, horizon)


RETENTION_REPORT_SQL = f"""WITH {BASE_CTE},
measures AS (
    SELECT market, channel,
           max(survival) FILTER (WHERE 365 BETWEEN tenure AND end_tenure) AS survival_365,
           min(tenure) FILTER (WHERE survival * (1 - hazard) <= 0.5 + 1e-12) AS median_tenure
    FROM lt GROUP BY ALL
),
first AS (SELECT market, channel, sum(survival) AS expected_days FROM daily WHERE day < 365 GROUP BY ALL)
SELECT b.market, b.channel, b.n_starts, b.n_active, m.survival_365, m.median_tenure,
       f.expected_days AS expected_first_year_days, r.daily_revenue,
       f.expected_days * r.daily_revenue AS first_year_revenue,
       b.base_days * r.daily_revenue AS next_year_revenue
FROM base b
JOIN measures m ON m.market IS NOT DISTINCT FROM b.market AND m.channel IS NOT DISTINCT FROM b.channel
JOIN first f ON f.market IS NOT DISTINCT FROM b.market AND f.channel IS NOT DISTINCT FROM b.channel
LEFT JOIN rates r ON r.market = b.market AND r.channel = b.channel"""
