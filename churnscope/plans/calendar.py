"""Churn by calendar month and rate plan, differences between markets, and
stops that were replaced by another line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.functions.codes import plan_family
from churnscope.operators import calendar as cal
from churnscope.operators import lifetable as lt
from churnscope.operators.state import eligible_subscriptions
from churnscope.plans.inputs import ELIGIBLE_CTE, current, eligible, life_table_ctes


def hazard_by_tenure_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily hazard per tenure band and calendar month, to separate
    contract-end churn from seasonal churn."""
    return cal.hazard_by_tenure_and_month(eligible(spark, data_dir))


HAZARD_BY_TENURE_AND_MONTH_SQL = f"""WITH {ELIGIBLE_CTE},
days AS (
    SELECT customer_id, stopped, tenure, d, start_date + d::INT AS day,
           CASE WHEN d < 90 THEN 0 WHEN d < 365 THEN 90 WHEN d < 390 THEN 365 WHEN d < 730 THEN 390 ELSE 730 END AS band
    FROM elig, unnest(range(tenure + 1)) AS r(d)
)
SELECT band::INT AS band, date_trunc('month', day)::DATE AS month, count(DISTINCT customer_id) AS n_at_risk, count(*) AS risk_days,
       count(*) FILTER (WHERE stopped AND d = tenure) AS n_stops,
       count(*) FILTER (WHERE stopped AND d = tenure) / count(*) AS hazard
FROM days WHERE day <= DATE '2006-12-28' GROUP BY ALL"""


def survival_by_rate_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival curves per rate plan family, the first word of the plan's
    name, to see which plans keep their customers."""
    table = lt.life_table(eligible(spark, data_dir).withColumn("plan_family", plan_family()), ["plan_family"])
    return table.select("plan_family", "tenure", "n_at_risk", "hazard", "survival", "end_tenure")


SURVIVAL_BY_RATE_PLAN_SQL = f"""WITH {ELIGIBLE_CTE},
planned AS (
    SELECT upper(nullif(regexp_extract(c.rate_plan, '[A-Za-z]+'), '')) AS plan_family, e.tenure, e.stopped
    FROM elig e JOIN cur c USING (customer_id)
),
{life_table_ctes("planned", ["plan_family"])}
SELECT plan_family, tenure, n_at_risk, hazard, survival, end_tenure FROM lt"""


def market_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-rank test for each pair of markets: is the difference between
    their survival curves more than chance?"""
    return cal.market_difference_test(lt.tenure_counts(eligible(spark, data_dir), ["market"]))


MARKET_DIFFERENCE_TEST_SQL = f"""WITH {ELIGIBLE_CTE},
pairs AS (
    SELECT a.market AS market_a, b.market AS market_b
    FROM (SELECT DISTINCT market FROM elig) a JOIN (SELECT DISTINCT market FROM elig) b ON a.market < b.market
),
counted AS (
    SELECT market_a, market_b, t.tenure,
           count(*) FILTER (WHERE e.market = market_a) AS n_a, count(*) AS n,
           count(*) FILTER (WHERE e.stopped AND e.tenure = t.tenure) AS d,
           count(*) FILTER (WHERE e.stopped AND e.tenure = t.tenure AND e.market = market_a) AS d_a
    FROM pairs JOIN (SELECT DISTINCT tenure FROM elig) t ON TRUE
    JOIN elig e ON e.market IN (market_a, market_b) AND e.tenure >= t.tenure
    GROUP BY ALL
),
sums AS (
    SELECT market_a, market_b, sum(d_a)::BIGINT AS observed, sum(d * n_a / n) AS expected,
           sum(CASE WHEN n > 1 THEN d * (n_a / n) * ((n - n_a) / n) * (n - d) / (n - 1) ELSE 0 END) AS variance
    FROM counted GROUP BY ALL
)
SELECT *, CASE WHEN variance <> 0 THEN (observed - expected) ** 2 / variance END AS chi_square FROM sums"""


def lost_and_replaced_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops per market and reason whose account soon started another
    subscription or still has one, to tell lost customers from replaced lines."""
    rows = current(spark, data_dir)
    return cal.lost_and_replaced_stops(rows, eligible_subscriptions(rows))


LOST_AND_REPLACED_STOPS_SQL = f"""WITH {ELIGIBLE_CTE},
stops AS (
    SELECT e.market, upper(trim(e.stop_type)) AS stop_type,
           EXISTS (SELECT 1 FROM cur o WHERE o.account_id = c.account_id AND o.customer_id <> c.customer_id
                   AND o.start_date BETWEEN e.stop_date AND e.stop_date + 30) AS replaced,
           EXISTS (SELECT 1 FROM cur o WHERE o.account_id = c.account_id AND coalesce(trim(o.stop_type), '') = '') AS kept
    FROM elig e JOIN cur c USING (customer_id) WHERE e.stopped AND e.stop_date IS NOT NULL
)
SELECT market, stop_type, count(*) AS n_stops, count(*) FILTER (WHERE replaced) AS n_replaced,
       count(*) FILTER (WHERE NOT replaced AND NOT kept) AS n_lost,
       count(*) FILTER (WHERE NOT replaced AND NOT kept) / count(*) AS lost_share
FROM stops GROUP BY ALL"""
