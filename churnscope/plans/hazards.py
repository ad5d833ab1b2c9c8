"""Hazards at chosen tenures and dates, and tenure counts across groups and time."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import compare
from churnscope.operators import hazards as hz
from churnscope.operators.state import DATA_CUTOFF, current_state
from churnscope.plans.curves import PAST_CUTOFFS, _as_of_sql
from churnscope.plans.inputs import CURRENT_CTE, ELIGIBLE_CTE, eligible
from churnscope.sources import read_subscriptions


def hazard_at_tenure(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Hazard at tenure ``k`` among eligible subscriptions that reached it."""
    return hz.hazard_at_tenure(eligible(spark, data_dir), k)


HAZARD_AT_TENURE_SQL = f"""WITH {ELIGIBLE_CTE}
SELECT 100 AS k, count(*) AS n_at_risk,
       CAST(sum(CASE WHEN stopped AND tenure = 100 THEN 1 ELSE 0 END) AS BIGINT) AS n_stops,
       sum(CASE WHEN stopped AND tenure = 100 THEN 1 ELSE 0 END) / count(*) AS hazard
FROM elig WHERE tenure >= 100"""


def observed_survival(
    spark: SparkSession, data_dir: str, k: int = 100, data_cutoff: dt.date = DATA_CUTOFF
) -> DataFrame:
    """Share of starts old enough for ``k`` days that did not stop before day ``k``."""
    return hz.observed_survival(eligible(spark, data_dir), k, data_cutoff)


OBSERVED_SURVIVAL_SQL = f"""WITH {ELIGIBLE_CTE}
SELECT 100 AS k, count(*) AS n,
       CAST(sum(CASE WHEN stopped AND tenure < 100 THEN 1 ELSE 0 END) AS BIGINT) AS n_early_stops,
       1 - sum(CASE WHEN stopped AND tenure < 100 THEN 1 ELSE 0 END) / count(*) AS share
FROM elig WHERE start_date <= DATE '2006-12-28' - INTERVAL 100 DAY"""

#: Default date of the one-day hazard.
HAZARD_DATE = dt.date(2006, 2, 15)


def hazard_on_date(spark: SparkSession, data_dir: str, on: dt.date = HAZARD_DATE, k: int = 365) -> DataFrame:
    """One-day hazard on ``on`` for the subscriptions that started ``k`` days before."""
    return hz.hazard_on_date(current_state(read_subscriptions(spark, data_dir)), on, k)


HAZARD_ON_DATE_SQL = f"""WITH {CURRENT_CTE}
SELECT DATE '2006-02-15' AS on_date, 365 AS k, count(*) AS n_at_risk,
       CAST(sum(CASE WHEN stop_date = DATE '2006-02-15' THEN 1 ELSE 0 END) AS BIGINT) AS n_stops,
       sum(CASE WHEN stop_date = DATE '2006-02-15' THEN 1 ELSE 0 END) / count(*) AS hazard
FROM cur
WHERE start_date = DATE '2006-02-15' - INTERVAL 365 DAY AND (stop_date IS NULL OR stop_date >= DATE '2006-02-15')"""


def hazard_trend(spark: SparkSession, data_dir: str, k: int = 365) -> DataFrame:
    """Anniversary hazard per calendar date ``start_date + k``."""
    return hz.hazard_trend(eligible(spark, data_dir), k)


HAZARD_TREND_SQL = f"""WITH {ELIGIBLE_CTE}
SELECT CAST(start_date + INTERVAL 365 DAY AS DATE) AS anniversary, count(*) AS n_at_risk,
       count(*) FILTER (WHERE stopped AND tenure = 365) AS n_stops,
       (count(*) FILTER (WHERE stopped AND tenure = 365)) / count(*) AS hazard
FROM elig WHERE tenure >= 365 GROUP BY ALL"""

#: Thresholds of the overlapping lookback groups of starts.
LOOKBACK_STARTS = (dt.date(2006, 1, 1), dt.date(2005, 1, 1), dt.date(2004, 1, 1))


def hazard_confidence(
    spark: SparkSession, data_dir: str, since: Sequence[dt.date] = LOOKBACK_STARTS, z: float = 1.96
) -> DataFrame:
    """Hazards with binomial standard errors and bounds per lookback group."""
    return hz.hazard_confidence(eligible(spark, data_dir), since, z)


HAZARD_CONFIDENCE_SQL = f"""WITH {ELIGIBLE_CTE},
g(since) AS (VALUES (DATE '2006-01-01'), (DATE '2005-01-01'), (DATE '2004-01-01')),
c AS (
    SELECT g.since, CAST(e.tenure AS INTEGER) AS tenure, count(*) AS n, count(*) FILTER (WHERE e.stopped) AS n_stopped
    FROM elig e JOIN g ON e.start_date >= g.since GROUP BY ALL
),
r AS (SELECT c.*, (SELECT CAST(sum(b.n) AS BIGINT) FROM c b WHERE b.since = c.since AND b.tenure >= c.tenure) AS n_at_risk FROM c),
h AS (SELECT *, n_stopped / n_at_risk AS hazard FROM r),
s AS (SELECT *, sqrt(hazard * (1 - hazard) / n_at_risk) AS se FROM h)
SELECT since, tenure, n_at_risk, n_stopped, hazard, se,
       greatest(0.0, hazard - 1.96 * se) AS lower, least(1.0, hazard + 1.96 * se) AS upper
FROM s"""

#: Market codes laid side by side.
MARKET_CODES = ("HBR", "RDG", "LKS", "PNV")


def counts_by_group(
    spark: SparkSession, data_dir: str, column: str = "market", values: Sequence[str] = MARKET_CODES
) -> DataFrame:
    """Per tenure, population and stops for each listed market."""
    return compare.counts_by_group(eligible(spark, data_dir), column, values)


def _wide_sql(conditions: dict[str, str]) -> str:
    cells = []
    for suffix, cond in conditions.items():
        cells.append(f"sum(CASE WHEN {cond} THEN 1 ELSE 0 END) AS n_subs_{suffix}")
        cells.append(f"sum(CASE WHEN {cond} AND stopped THEN 1 ELSE 0 END) AS n_stopped_{suffix}")
    inner = ",\n       ".join(cells)
    outer = ", ".join(f"CAST({c.split(' AS ')[1]} AS BIGINT) AS {c.split(' AS ')[1]}" for c in cells)
    return f"SELECT tenure, {outer} FROM (SELECT CAST(tenure AS INTEGER) AS tenure,\n       {inner}\nFROM src GROUP BY ALL)"


COUNTS_BY_GROUP_SQL = f"""WITH {ELIGIBLE_CTE}, src AS (SELECT * FROM elig)
{_wide_sql({m.lower(): f"market = '{m}'" for m in MARKET_CODES})}"""


def counts_by_start_year(spark: SparkSession, data_dir: str, years: Sequence[int] = (2004, 2005, 2006)) -> DataFrame:
    """Per tenure, population and stops for each start year."""
    return compare.counts_by_start_year(eligible(spark, data_dir), years)


COUNTS_BY_START_YEAR_SQL = f"""WITH {ELIGIBLE_CTE}, src AS (SELECT * FROM elig)
{_wide_sql({str(y): f"year(start_date) = {y}" for y in (2004, 2005, 2006)})}"""


def counts_by_lookback(spark: SparkSession, data_dir: str, years: Sequence[int] = (2006, 2005, 2004)) -> DataFrame:
    """Per tenure, population and stops for starts since each year; overlapping."""
    return compare.counts_by_lookback(eligible(spark, data_dir), years)


COUNTS_BY_LOOKBACK_SQL = f"""WITH {ELIGIBLE_CTE}, src AS (SELECT * FROM elig)
{_wide_sql({f"since_{y}": f"start_date >= DATE '{y}-01-01'" for y in (2006, 2005, 2004)})}"""

#: Default cutoff of a single as-of count.
AS_OF_CUTOFF = dt.date(2004, 12, 31)


def counts_as_of(spark: SparkSession, data_dir: str, cutoff: dt.date = AS_OF_CUTOFF) -> DataFrame:
    """Tenure counts as they would have stood on ``cutoff``."""
    return compare.counts_as_of(eligible(spark, data_dir), cutoff)


COUNTS_AS_OF_SQL = f"""WITH {ELIGIBLE_CTE},
{_as_of_sql([AS_OF_CUTOFF])}
SELECT tenure, count(*) AS n_subs, count(*) FILTER (WHERE stopped) AS n_stopped FROM as_of_rows GROUP BY tenure"""


def counts_as_of_many(spark: SparkSession, data_dir: str, cutoffs: Sequence[dt.date] = PAST_CUTOFFS) -> DataFrame:
    """As-of tenure counts for several cutoffs, side by side per tenure."""
    return compare.counts_as_of_many(eligible(spark, data_dir), cutoffs)


COUNTS_AS_OF_MANY_SQL = f"""WITH {ELIGIBLE_CTE},
{_as_of_sql(PAST_CUTOFFS)}, src AS (SELECT * FROM as_of_rows)
{_wide_sql({str(c.year): f"cutoff = DATE '{c.isoformat()}'" for c in PAST_CUTOFFS})}"""
