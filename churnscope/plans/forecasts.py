"""Stored history, billed rates and values, the forecast's backtest, the plan of
the active base and the value of each active subscription."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import billing, forecasts
from churnscope.operators.history import VERSIONED, subscription_versions
from churnscope.plans.curves import STRATA
from churnscope.plans.inputs import CURRENT_CTE, ELIGIBLE_CTE, current, days_cte, eligible, life_table_ctes
from churnscope.plans.jobs import point_table, store, write_version
from churnscope.plans.value import RATES_CTE
from churnscope.session import stored_copy
from churnscope.sources import read_charges, read_subscriptions

#: A year before the extract's last day, so that the year forecast is observed.
BACKTEST_CUTOFF = dt.date(2005, 12, 28)


def subscription_history_job(spark: SparkSession, data_dir: str, table: str = "subscription_history") -> DataFrame:
    """Store every version of every subscription as ``table``, so that any
    report can be repeated as the data stood at a past moment."""
    return store(subscription_versions(read_subscriptions(spark, data_dir)), table)


_CLEANED = {"stop_type": "nullif(upper(trim(stop_type)), '')", "market": "upper(trim(market))", "channel": "upper(trim(channel))"}

SUBSCRIPTION_HISTORY_JOB_SQL = f"""WITH runs AS (
    SELECT DISTINCT customer_id, extracted_at, {', '.join(f'{_CLEANED.get(c, c)} AS {c}' for c in VERSIONED)} FROM subscriptions
),
starts AS (
    SELECT r.* FROM runs r ASOF LEFT JOIN runs p ON r.customer_id = p.customer_id AND r.extracted_at > p.extracted_at
    WHERE p.customer_id IS NULL OR {' OR '.join(f'r.{c} IS DISTINCT FROM p.{c}' for c in VERSIONED)}
)
SELECT customer_id,
       (SELECT count(*) FROM starts b WHERE b.customer_id = a.customer_id AND b.extracted_at <= a.extracted_at)::INT AS version,
       extracted_at AS valid_from,
       (SELECT min(extracted_at) FROM starts b WHERE b.customer_id = a.customer_id AND b.extracted_at > a.extracted_at) AS valid_to,
       {', '.join(VERSIONED)}
FROM starts a"""


def billed_revenue_rates_job(
    spark: SparkSession,
    data_dir: str,
    table: str = "billed_revenue_rates",
    quarantine_table: str = "charges_quarantine",
) -> DataFrame:
    """Store the daily revenue that recent starts were billed per market and
    channel as ``table``, and charges without an amount or a known
    subscription as ``quarantine_table``.

    Both versions are written before either table changes.
    """
    lines = billing.charge_lines(read_charges(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rates = write_version(billing.billed_revenue_rates(current(spark, data_dir), lines, STRATA), table)
        unusable = write_version(billing.unusable_charges(lines, read_subscriptions(spark, data_dir)), quarantine_table)
    finally:
        lines.unpersist()
    point_table(spark, quarantine_table, unusable)
    return point_table(spark, table, rates)


BILLED_REVENUE_RATES_JOB_SQL = f"""WITH {RATES_CTE},
lines AS (SELECT DISTINCT * FROM charges WHERE amount IS NOT NULL),
billed AS (
    SELECT upper(trim(market)) AS market, upper(trim(channel)) AS channel, count(DISTINCT c.customer_id) AS n_billed,
           sum(service_days)::BIGINT AS billed_days, sum(amount) AS billed_amount
    FROM cur JOIN lines c USING (customer_id) WHERE start_date >= DATE '2006-01-01' AND tenure >= 0 GROUP BY ALL
)
SELECT f.market, f.channel, f.n_starts, coalesce(n_billed, 0) AS n_billed, coalesce(billed_days, 0) AS billed_days,
       coalesce(billed_amount, 0.0) AS billed_amount, billed_amount / nullif(billed_days, 0) AS daily_revenue,
       f.mean_fee / 30.4 AS fee_daily_revenue
FROM fees f LEFT JOIN billed b ON b.market IS NOT DISTINCT FROM f.market AND b.channel IS NOT DISTINCT FROM f.channel"""

UNUSABLE_CHARGES_SQL = """SELECT DISTINCT *, CASE WHEN amount IS NULL THEN 'no amount' ELSE 'unknown subscription' END AS problem
FROM charges WHERE amount IS NULL OR customer_id NOT IN (SELECT customer_id FROM subscriptions)"""


def forecast_backtest_job(
    spark: SparkSession,
    data_dir: str,
    table: str = "forecast_backtest",
    cutoff: dt.date = BACKTEST_CUTOFF,
    horizon: int = 365,
) -> DataFrame:
    """Store, per market and channel, the days that the base of ``cutoff`` was
    expected to stay over the next ``horizon`` days beside the days it did."""
    return store(forecasts.forecast_backtest(eligible(spark, data_dir), cutoff, STRATA, horizon), table)


#: Expected remaining days by market, channel and tenure, from life table ``lt``.
REMAINING_CTE = f"""{days_cte(0, 2000)},
remaining AS (
    SELECT a.market, a.channel, a.tenure, sum(b.survival) / any_value(a.survival) AS remaining_days
    FROM lt a JOIN (SELECT market, channel, day, survival FROM lt JOIN days ON day BETWEEN tenure AND end_tenure) b
      ON a.market IS NOT DISTINCT FROM b.market AND a.channel IS NOT DISTINCT FROM b.channel
     AND b.day BETWEEN a.tenure AND a.tenure + 364
    GROUP BY ALL
)"""

FORECAST_BACKTEST_JOB_SQL = f"""WITH {ELIGIBLE_CTE},
past AS (
    SELECT market, channel, stopped AND coalesce(stop_date <= DATE '2005-12-28', true) AS stopped,
           CASE WHEN stopped AND coalesce(stop_date <= DATE '2005-12-28', true) THEN tenure
                ELSE DATE '2005-12-28' - start_date END AS tenure,
           CASE WHEN stopped THEN least(stop_date - DATE '2005-12-28', 365) ELSE 365 END AS stayed
    FROM elig WHERE start_date <= DATE '2005-12-28'
),
{life_table_ctes("past", ["market", "channel"])},
{REMAINING_CTE}
SELECT p.market, p.channel, count(*) AS n_base, sum(remaining_days) AS expected_days, sum(stayed)::BIGINT AS actual_days,
       sum(remaining_days) / sum(stayed) AS ratio
FROM past p JOIN remaining r
  ON p.market IS NOT DISTINCT FROM r.market AND p.channel IS NOT DISTINCT FROM r.channel AND p.tenure = r.tenure
WHERE NOT stopped GROUP BY ALL"""


def active_subscription_value_job(
    spark: SparkSession, data_dir: str, table: str = "active_subscription_value", horizon: int = 365
) -> DataFrame:
    """Store the expected days and revenue over the next ``horizon`` days of
    each active subscription, the working list for retention offers."""
    rows = eligible(spark, data_dir).select("customer_id", "account_id", *STRATA, "tenure", "monthly_fee", "stopped")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return store(forecasts.active_subscription_value(rows, STRATA, horizon), table)
    finally:
        rows.unpersist()


ACTIVE_SUBSCRIPTION_VALUE_JOB_SQL = f"""WITH {ELIGIBLE_CTE},
{life_table_ctes("elig", ["market", "channel"])},
{REMAINING_CTE},
valued AS (
    SELECT e.customer_id, c.account_id, e.market, e.channel, e.tenure, remaining_days,
           remaining_days * nullif(e.monthly_fee, 9999) / 30.4 AS revenue
    FROM elig e JOIN cur c USING (customer_id) JOIN remaining r
      ON e.market IS NOT DISTINCT FROM r.market AND e.channel IS NOT DISTINCT FROM r.channel AND e.tenure = r.tenure
    WHERE NOT stopped
)
SELECT *, count(*) OVER a AS account_active, sum(revenue) OVER a AS account_revenue
FROM valued WINDOW a AS (PARTITION BY account_id)"""


def billed_value_job(spark: SparkSession, data_dir: str, table: str = "billed_value") -> DataFrame:
    """Store what a new start has been billed by each 30-day age per market and
    channel, to check forecasts that rest on fees."""
    lines = billing.charge_lines(read_charges(spark, data_dir))
    return store(billing.billed_value(current(spark, data_dir), lines, STRATA), table)


BILLED_VALUE_JOB_SQL = f"""WITH {CURRENT_CTE},
starts AS (
    SELECT customer_id, upper(trim(market)) AS market, upper(trim(channel)) AS channel, start_date, period::INT AS period
    FROM cur JOIN range(1, 13) p(period) ON start_date + 30 * period::INT <= DATE '2006-12-28'
    WHERE start_date >= DATE '2006-01-01' AND tenure >= 0
),
lines AS (SELECT DISTINCT * FROM charges WHERE amount IS NOT NULL),
billed AS (
    SELECT customer_id, period, sum(amount) AS amount FROM starts s JOIN lines c USING (customer_id)
    WHERE billed_on <= start_date + 30 * period AND (period = 1 OR billed_on > start_date + 30 * (period - 1)) GROUP BY ALL
),
means AS (
    SELECT market, channel, period, count(*) AS n_starts, coalesce(sum(amount), 0.0) AS billed_amount
    FROM starts LEFT JOIN billed USING (customer_id, period) GROUP BY ALL
)
SELECT *, billed_amount / n_starts AS mean_amount,
       sum(billed_amount / n_starts) OVER (PARTITION BY market, channel ORDER BY period) AS value_to_date
FROM means"""


def base_plan_job(spark: SparkSession, data_dir: str, table: str = "base_plan") -> DataFrame:
    """Store how many subscriptions will be active every 30 days of the coming
    year, today's and new ones, and how many will stop."""
    cells = stored_copy(forecasts.plan_cells(eligible(spark, data_dir), STRATA), "base-plan")
    return store(forecasts.base_plan(cells, STRATA), table)


BASE_PLAN_JOB_SQL = f"""WITH {ELIGIBLE_CTE},
{life_table_ctes("elig", ["market", "channel"])},
marks AS (SELECT (30 * range)::INT AS day FROM range(1, 13)),
base AS (
    SELECT a.market, a.channel, day, sum(a.n_subs - a.n_stopped) AS n_active,
           sum((a.n_subs - a.n_stopped) * b.survival / a.survival) AS n_base
    FROM lt a CROSS JOIN marks JOIN lt b
      ON a.market IS NOT DISTINCT FROM b.market AND a.channel IS NOT DISTINCT FROM b.channel
     AND a.tenure + day BETWEEN b.tenure AND b.end_tenure
    GROUP BY ALL
),
coming AS (SELECT market, channel, (start_date - DATE '2006-12-28') + 365 AS ahead FROM elig),
new AS (
    SELECT s.market, s.channel, day, sum(b.survival) AS n_new, count(*) FILTER (ahead > day - 30) AS n_starts
    FROM coming s JOIN marks ON ahead BETWEEN 1 AND day JOIN lt b
      ON s.market IS NOT DISTINCT FROM b.market AND s.channel IS NOT DISTINCT FROM b.channel
     AND day - ahead BETWEEN b.tenure AND b.end_tenure
    GROUP BY ALL
),
plan AS (
    SELECT a.market, a.channel, a.day, n_active, n_base, coalesce(n_new, 0.0) AS n_new, coalesce(n_starts, 0) AS n_starts
    FROM base a LEFT JOIN new b
      ON a.market IS NOT DISTINCT FROM b.market AND a.channel IS NOT DISTINCT FROM b.channel AND a.day = b.day
)
SELECT market, channel, day, n_base, n_new, n_starts,
       greatest(coalesce(lag(n_base + n_new) OVER (PARTITION BY market, channel ORDER BY day), n_active)
                + n_starts - n_base - n_new, 0.0) AS n_stops
FROM plan"""
