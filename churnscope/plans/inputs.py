"""Shared inputs of the plans: current state, eligible rows and SQL fragments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators.state import current_state, eligible_subscriptions, with_clean_codes
from churnscope.sources import read_subscriptions


def current(spark: SparkSession, data_dir: str, clean: Sequence[str] = ("market", "channel")) -> DataFrame:
    """Current-state subscriptions with the given code columns cleaned."""
    return with_clean_codes(current_state(read_subscriptions(spark, data_dir)), clean)


def eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible current-state subscriptions with cleaned market and channel
    and the ``stopped`` flag."""
    return eligible_subscriptions(current(spark, data_dir))


# --- SQL fragments (DuckDB) -------------------------------------------------

#: Current state: the rows carrying each subscription's latest extract time,
#: copies collapsed.
CURRENT_CTE = """cur AS (
    SELECT DISTINCT s.*
    FROM subscriptions s
    JOIN (SELECT customer_id, max(extracted_at) AS latest FROM subscriptions GROUP BY customer_id) m
      ON s.customer_id = m.customer_id AND s.extracted_at = m.latest
)"""

#: Eligible current rows with cleaned codes and the stopped flag.
ELIGIBLE_CTE = CURRENT_CTE + """,
elig AS (
    SELECT customer_id, start_date, stop_date, stop_type,
           upper(trim(market)) AS market, upper(trim(channel)) AS channel,
           monthly_fee, tenure,
           coalesce(trim(stop_type) <> '', false) AS stopped
    FROM cur
    WHERE start_date >= DATE '2004-01-01' AND tenure >= 0
)"""


def life_table_ctes(source: str, by: Sequence[str], prefix: str = "lt", anchor: bool = True) -> str:
    """CTEs computing a life table per stratum ``by`` from relation ``source``
    (which has ``tenure`` and boolean ``stopped``); the last CTE is ``prefix``.

    Risk sets and next tenures are correlated subqueries over the stratum's
    rows, a formulation independent of the window-based Spark plan.
    """
    cols = ", ".join(by)
    sel = f"{cols}, " if by else ""
    match = " AND ".join(f"b.{c} IS NOT DISTINCT FROM a.{c}" for c in by) or "TRUE"
    anchor_sql = ""
    if anchor:
        anchor_sql = f"""
    UNION ALL
    SELECT {sel}0 AS tenure, 0 AS n_subs, 0 AS n_stopped
    FROM (SELECT {cols or '1 AS one'} FROM {prefix}_c GROUP BY ALL HAVING min(tenure) > 0)"""
    return f"""{prefix}_c AS (
    SELECT {sel}CAST(tenure AS INTEGER) AS tenure, count(*) AS n_subs, count(*) FILTER (WHERE stopped) AS n_stopped
    FROM {source} GROUP BY ALL
),
{prefix}_a AS (
    SELECT {sel}tenure, n_subs, n_stopped FROM {prefix}_c{anchor_sql}
),
{prefix}_r AS (
    SELECT a.*,
        (SELECT CAST(sum(b.n_subs) AS BIGINT) FROM {prefix}_a b WHERE {match} AND b.tenure >= a.tenure) AS n_at_risk,
        (SELECT min(b.tenure) FROM {prefix}_a b WHERE {match} AND b.tenure > a.tenure) AS next_tenure
    FROM {prefix}_a a
),
{prefix}_h AS (
    SELECT *, CAST(n_stopped AS DOUBLE) / n_at_risk AS hazard FROM {prefix}_r
),
{prefix} AS (
    SELECT {sel}tenure, CAST(n_subs AS BIGINT) AS n_subs, CAST(n_stopped AS BIGINT) AS n_stopped, n_at_risk, hazard,
        coalesce((SELECT product(1 - b.hazard) FROM {prefix}_h b WHERE {match} AND b.tenure < a.tenure), 1.0) AS survival,
        CAST(coalesce(next_tenure - 1, tenure + 99999) AS INTEGER) AS end_tenure,
        CAST(coalesce(next_tenure - 1, tenure + 99999) - tenure + 1 AS INTEGER) AS n_days
    FROM {prefix}_h a
)"""


def days_cte(first: int, last: int, name: str = "days") -> str:
    """A CTE ``name(day)`` listing the days ``first .. last``."""
    return f"{name} AS (SELECT CAST(range AS INTEGER) AS day FROM range({int(first)}, {int(last) + 1}))"
