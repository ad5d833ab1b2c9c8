"""Measures read off the per-market-and-channel life tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import measures as ms
from churnscope.operators.lifetable import life_table
from churnscope.plans.curves import STRATA, stratified_life_table
from churnscope.plans.inputs import ELIGIBLE_CTE, days_cte, eligible, life_table_ctes

#: The stratified life table and a per-stratum day-by-day survival ``S(d)``
#: for days 0 .. 1500, the independent form the SQL checks below sum over.
STRATIFIED_DAYS_CTE = f"""{ELIGIBLE_CTE},
{life_table_ctes('elig', ['market', 'channel'])}"""


def _daily(last_day: int) -> str:
    return f"""{days_cte(0, last_day)},
daily AS (
    SELECT l.market, l.channel, d.day, l.survival
    FROM lt l JOIN days d ON d.day BETWEEN l.tenure AND l.end_tenure
)"""


def conditional_survival(spark: SparkSession, data_dir: str, given: int = 365) -> DataFrame:
    """Survival beyond ``given`` for subscriptions that reached it."""
    return ms.conditional_survival(stratified_life_table(spark, data_dir), STRATA, given)


CONDITIONAL_SURVIVAL_SQL = f"""WITH {STRATIFIED_DAYS_CTE},
sg AS (SELECT market, channel, survival AS s_given FROM lt WHERE 365 BETWEEN tenure AND end_tenure)
SELECT l.market, l.channel, l.tenure, l.survival, l.end_tenure, l.survival / g.s_given AS conditional
FROM lt l JOIN sg g ON g.market IS NOT DISTINCT FROM l.market AND g.channel IS NOT DISTINCT FROM l.channel
WHERE l.tenure >= 365"""


def conditional_curve(spark: SparkSession, data_dir: str, given: int = 390) -> DataFrame:
    """The whole curve given survival to ``given``."""
    return ms.conditional_curve(stratified_life_table(spark, data_dir), STRATA, given)


CONDITIONAL_CURVE_SQL = f"""WITH {STRATIFIED_DAYS_CTE},
sg AS (SELECT market, channel, survival AS s_given FROM lt WHERE 390 BETWEEN tenure AND end_tenure)
SELECT l.market, l.channel, l.tenure, l.survival, l.end_tenure,
       CASE WHEN l.tenure < 390 THEN 1.0 ELSE l.survival / g.s_given END AS conditional
FROM lt l JOIN sg g ON g.market IS NOT DISTINCT FROM l.market AND g.channel IS NOT DISTINCT FROM l.channel"""


def expected_remaining_days(spark: SparkSession, data_dir: str, horizon: int = 365) -> DataFrame:
    """Days an active subscription of each tenure is expected to stay within
    the next ``horizon`` days."""
    return ms.expected_remaining_days(stratified_life_table(spark, data_dir), STRATA, horizon)


EXPECTED_REMAINING_DAYS_SQL = f"""WITH {STRATIFIED_DAYS_CTE},
spans AS (SELECT market, channel, tenure, survival, tenure + 364 AS last_day FROM lt),
pieces AS (
    SELECT s.market, s.channel, s.tenure, s.survival AS s_t,
           o.survival * (least(o.end_tenure, s.last_day) - greatest(o.tenure, s.tenure) + 1) AS part
    FROM spans s JOIN lt o
      ON o.market IS NOT DISTINCT FROM s.market AND o.channel IS NOT DISTINCT FROM s.channel
     AND o.tenure <= s.last_day AND o.end_tenure >= s.tenure
)
SELECT market, channel, tenure, sum(part) / any_value(s_t) AS remaining_days FROM pieces GROUP BY ALL"""

#: Default milestone days.
MILESTONES = (90, 365, 390, 730)


def survival_at_milestones(spark: SparkSession, data_dir: str, days: Sequence[int] = MILESTONES) -> DataFrame:
    """``S(d)`` per stratum at each milestone day."""
    return ms.survival_at_days(stratified_life_table(spark, data_dir), STRATA, days)


SURVIVAL_AT_MILESTONES_SQL = f"""WITH {STRATIFIED_DAYS_CTE},
m(day) AS (VALUES (90), (365), (390), (730))
SELECT l.market, l.channel, m.day, l.survival FROM lt l JOIN m ON m.day BETWEEN l.tenure AND l.end_tenure"""


def median_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure by which half of a stratum has stopped (actives censored)."""
    return ms.median_tenure(stratified_life_table(spark, data_dir), STRATA)


MEDIAN_TENURE_SQL = f"""WITH {STRATIFIED_DAYS_CTE}
SELECT market, channel, min(tenure) FILTER (WHERE survival * (1 - hazard) <= 0.5 + 1e-12) AS median_tenure
FROM lt GROUP BY market, channel"""


def truncated_mean_tenure(spark: SparkSession, data_dir: str, horizon: int = 365) -> DataFrame:
    """Expected days retained within the first ``horizon`` days after start."""
    return ms.truncated_mean_tenure(stratified_life_table(spark, data_dir), STRATA, horizon)


TRUNCATED_MEAN_TENURE_SQL = f"""WITH {STRATIFIED_DAYS_CTE},
{_daily(364)}
SELECT market, channel, sum(survival) AS mean_days FROM daily GROUP BY market, channel"""


def survival_ratio(spark: SparkSession, data_dir: str, max_tenure: int = 730) -> DataFrame:
    """Each market's daily survival over that of the best first-year market."""
    table = life_table(eligible(spark, data_dir), ["market"])
    return ms.survival_ratio(table, "market", max_tenure)


SURVIVAL_RATIO_SQL = f"""WITH {ELIGIBLE_CTE},
mk AS (SELECT * FROM elig WHERE market IS NOT NULL),
{life_table_ctes('mk', ['market'])},
{days_cte(0, 730)},
daily AS (SELECT l.market, d.day, l.survival FROM lt l JOIN days d ON d.day BETWEEN l.tenure AND l.end_tenure),
best AS (
    SELECT market AS baseline FROM daily WHERE day < 365 GROUP BY market
    ORDER BY sum(survival) DESC, market LIMIT 1
)
SELECT d.market, d.day, d.survival, b.baseline, bd.survival AS baseline_survival,
       CASE WHEN bd.survival = 0 THEN NULL ELSE d.survival / bd.survival END AS ratio
FROM daily d JOIN daily bd ON bd.day = d.day JOIN best b ON bd.market = b.baseline"""
