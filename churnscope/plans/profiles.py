"""Profiles of the extract and of the current subscription state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import approx, profiling, quality
from churnscope.operators.hazards import cause_specific_hazards as _cause_specific
from churnscope.operators.hazards import stop_reason_incidence as _incidence
from churnscope.operators.state import DATA_CUTOFF, MIN_START, current_state
from churnscope.plans.inputs import CURRENT_CTE, ELIGIBLE_CTE, current, eligible, life_table_ctes
from churnscope.sources import read_channels, read_markets, read_stop_codes, read_subscriptions


def stop_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored stop_type (no cleaning): count, smallest and largest id."""
    return profiling.stop_type_profile(current_state(read_subscriptions(spark, data_dir)))


STOP_TYPE_PROFILE_SQL = f"""WITH {CURRENT_CTE}
SELECT stop_type, count(*) AS n, min(customer_id) AS min_customer_id, max(customer_id) AS max_customer_id
FROM cur GROUP BY stop_type"""


def tenure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored tenure, negatives included: count and smallest id."""
    return profiling.tenure_profile(current_state(read_subscriptions(spark, data_dir)))


TENURE_PROFILE_SQL = f"""WITH {CURRENT_CTE}
SELECT tenure, count(*) AS n, min(customer_id) AS min_customer_id FROM cur GROUP BY tenure"""


def starts_stops_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starts and stops per calendar year, with a null-year row for missing
    stop dates."""
    return profiling.starts_stops_by_year(current_state(read_subscriptions(spark, data_dir)))


STARTS_STOPS_BY_YEAR_SQL = f"""WITH {CURRENT_CTE},
ev AS (
    SELECT CAST(year(start_date) AS INTEGER) AS year, 1 AS s, 0 AS t FROM cur
    UNION ALL SELECT CAST(year(stop_date) AS INTEGER), 0, 1 FROM cur
    UNION ALL SELECT NULL, 0, 0
)
SELECT year, CAST(sum(s) AS BIGINT) AS n_starts, CAST(sum(t) AS BIGINT) AS n_stops FROM ev GROUP BY year"""


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean tenure and active share per market."""
    return profiling.group_summary(eligible(spark, data_dir))


GROUP_SUMMARY_SQL = f"""WITH {ELIGIBLE_CTE}
SELECT market, count(*) AS n, avg(tenure) AS mean_tenure,
       count(*) FILTER (WHERE NOT stopped) AS n_active,
       (count(*) FILTER (WHERE NOT stopped)) / count(*) AS active_share
FROM elig GROUP BY market"""


def mean_stopped_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stops and their mean tenure per market."""
    return profiling.mean_stopped_tenure(eligible(spark, data_dir))


MEAN_STOPPED_TENURE_SQL = f"""WITH {ELIGIBLE_CTE}
SELECT market, count(*) FILTER (WHERE stopped) AS n_stopped, avg(tenure) FILTER (WHERE stopped) AS mean_tenure
FROM elig GROUP BY market"""


def stop_reasons_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops per market and reason with the reason's category and share."""
    return profiling.stop_reasons_by_market(eligible(spark, data_dir), read_stop_codes(spark, data_dir))


STOP_REASONS_BY_MARKET_SQL = f"""WITH {ELIGIBLE_CTE},
st AS (
    SELECT market, upper(trim(stop_type)) AS stop_type, count(*) AS n_stops, avg(tenure) AS mean_tenure
    FROM elig WHERE stopped GROUP BY ALL
)
SELECT st.market, st.stop_type, c.category, st.n_stops, st.mean_tenure,
       st.n_stops / (SELECT sum(x.n_stops) FROM st x WHERE x.market IS NOT DISTINCT FROM st.market) AS share
FROM st LEFT JOIN stop_codes c ON c.stop_type = st.stop_type"""


def cause_specific_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tenure's hazard split into voluntary, involuntary and migration."""
    return _cause_specific(eligible(spark, data_dir))


CAUSE_SPECIFIC_HAZARDS_SQL = f"""WITH {ELIGIBLE_CTE},
c AS (
    SELECT CAST(tenure AS INTEGER) AS tenure, count(*) AS n,
           count(*) FILTER (WHERE upper(trim(stop_type)) = 'V') AS v,
           count(*) FILTER (WHERE upper(trim(stop_type)) = 'I') AS i,
           count(*) FILTER (WHERE upper(trim(stop_type)) = 'M') AS m
    FROM elig GROUP BY ALL
),
r AS (SELECT c.*, (SELECT CAST(sum(b.n) AS BIGINT) FROM c b WHERE b.tenure >= c.tenure) AS n_at_risk FROM c)
SELECT tenure, n_at_risk, v / n_at_risk AS hazard_v, i / n_at_risk AS hazard_i, m / n_at_risk AS hazard_m FROM r"""


def stop_reason_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market and tenure, the share of new subscriptions lost by then to
    voluntary, involuntary and migration stops (cumulative incidence)."""
    return _incidence(eligible(spark, data_dir), ["market"])


STOP_REASON_INCIDENCE_SQL = f"""WITH {ELIGIBLE_CTE},
{life_table_ctes('elig', ['market'])},
coded AS (
    SELECT market, CAST(tenure AS INTEGER) AS tenure,
           count(*) FILTER (WHERE upper(trim(stop_type)) = 'V') AS v,
           count(*) FILTER (WHERE upper(trim(stop_type)) = 'I') AS i,
           count(*) FILTER (WHERE upper(trim(stop_type)) = 'M') AS m
    FROM elig GROUP BY ALL
),
steps AS (
    SELECT lt.market, lt.tenure, lt.n_at_risk, lt.survival,
           lt.survival * coalesce(c.v, 0) / lt.n_at_risk AS dv,
           lt.survival * coalesce(c.i, 0) / lt.n_at_risk AS di,
           lt.survival * coalesce(c.m, 0) / lt.n_at_risk AS dm
    FROM lt LEFT JOIN coded c ON c.market IS NOT DISTINCT FROM lt.market AND c.tenure = lt.tenure
)
SELECT market, tenure, n_at_risk, survival,
       (SELECT sum(b.dv) FROM steps b WHERE b.market IS NOT DISTINCT FROM a.market AND b.tenure <= a.tenure) AS incidence_v,
       (SELECT sum(b.di) FROM steps b WHERE b.market IS NOT DISTINCT FROM a.market AND b.tenure <= a.tenure) AS incidence_i,
       (SELECT sum(b.dm) FROM steps b WHERE b.market IS NOT DISTINCT FROM a.market AND b.tenure <= a.tenure) AS incidence_m
FROM steps a"""


def monthly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month from January 2004 to the data cutoff: the base
    active at its start, starts, stops, and the share of that base that
    stopped in the month (the last month runs only to the cutoff)."""
    return profiling.monthly_churn(current(spark, data_dir), MIN_START, DATA_CUTOFF)


MONTHLY_CHURN_SQL = f"""WITH {CURRENT_CTE},
base AS (
    SELECT start_date,
           CASE WHEN coalesce(trim(stop_type) <> '', false)
                THEN coalesce(stop_date, start_date + CAST(tenure AS INTEGER)) END AS stop_day
    FROM cur WHERE tenure >= 0
),
months AS (
    SELECT CAST(m AS DATE) AS month
    FROM range(TIMESTAMP '2004-01-01', TIMESTAMP '2006-12-29', INTERVAL 1 MONTH) t(m)
),
counted AS (
    SELECT month,
           (SELECT count(*) FROM base WHERE start_date < month)
             - (SELECT count(*) FROM base WHERE stop_day < month) AS n_active_start,
           (SELECT count(*) FROM base WHERE start_date >= month AND start_date < month + INTERVAL 1 MONTH) AS n_starts,
           (SELECT count(*) FROM base WHERE stop_day >= month AND stop_day < month + INTERVAL 1 MONTH) AS n_stops,
           (SELECT count(*) FROM base
             WHERE stop_day >= month AND stop_day < month + INTERVAL 1 MONTH AND start_date < month) AS n_stops_from_base
    FROM months
)
SELECT month, CAST(n_active_start AS BIGINT) AS n_active_start, CAST(n_starts AS BIGINT) AS n_starts,
       CAST(n_stops AS BIGINT) AS n_stops, CAST(n_stops_from_base AS BIGINT) AS n_stops_from_base,
       CAST(n_stops_from_base AS DOUBLE) / nullif(n_active_start, 0) AS churn_rate
FROM counted"""


def extract_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, repeats, subscriptions and current subscriptions per extract day."""
    return quality.extract_run_summary(read_subscriptions(spark, data_dir))


EXTRACT_RUN_SUMMARY_SQL = """WITH latest AS (
    SELECT customer_id, CAST(max(extracted_at) AS DATE) AS extract_day FROM subscriptions GROUP BY customer_id
),
days AS (
    SELECT CAST(extracted_at AS DATE) AS extract_day, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers
    FROM subscriptions GROUP BY ALL
),
whole_rows AS (
    SELECT CAST(extracted_at AS DATE) AS extract_day, count(*) AS n_distinct
    FROM (SELECT DISTINCT * FROM subscriptions) GROUP BY ALL
),
cur AS (SELECT extract_day, count(*) AS n_current FROM latest GROUP BY ALL)
SELECT d.extract_day, d.n_rows, d.n_rows - w.n_distinct AS n_repeats, d.n_customers,
       coalesce(c.n_current, 0) AS n_current
FROM days d JOIN whole_rows w ON w.extract_day = d.extract_day LEFT JOIN cur c ON c.extract_day = d.extract_day"""


def late_stop_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions whose stop arrived only after an extract showing them active."""
    return quality.late_stop_corrections(read_subscriptions(spark, data_dir))


LATE_STOP_CORRECTIONS_SQL = f"""WITH {CURRENT_CTE}
SELECT c.customer_id, c.stop_date, upper(trim(c.stop_type)) AS stop_type,
       max(s.extracted_at) AS active_seen_at, c.extracted_at AS stopped_seen_at,
       CAST(CAST(c.extracted_at AS DATE) - c.stop_date AS INTEGER) AS delay_days
FROM cur c JOIN subscriptions s
  ON s.customer_id = c.customer_id AND s.extracted_at < c.extracted_at AND coalesce(trim(s.stop_type), '') = ''
WHERE coalesce(trim(c.stop_type), '') <> ''
GROUP BY c.customer_id, c.stop_date, c.stop_type, c.extracted_at"""


def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate(
        current_state(read_subscriptions(spark, data_dir)),
        read_markets(spark, data_dir),
        read_channels(spark, data_dir),
        read_stop_codes(spark, data_dir),
    )


VALIDATED_CTE = f"""{CURRENT_CTE},
norm AS (
    SELECT customer_id, account_id, start_date, stop_date,
           nullif(upper(trim(stop_type)), '') AS stop_type,
           upper(trim(market)) AS market, upper(trim(channel)) AS channel,
           monthly_fee, tenure, rate_plan, extracted_at
    FROM cur
),
checked AS (
    SELECT n.*,
        CASE WHEN tenure < 0 THEN 'negative_tenure'
             WHEN n.market IS NULL OR n.market NOT IN (SELECT market FROM markets) THEN 'unknown_market'
             WHEN n.channel IS NULL OR n.channel NOT IN (SELECT channel FROM channels) THEN 'unknown_channel'
             WHEN n.stop_type IS NOT NULL AND n.stop_type NOT IN (SELECT stop_type FROM stop_codes) THEN 'unknown_stop_type'
             WHEN n.stop_type IS NOT NULL AND n.stop_date IS NULL THEN 'missing_stop_date'
        END AS problem
    FROM norm n
)"""


def quarantined_rows_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current subscriptions failing validation, per check and market."""
    return quality.quarantine_summary(_validated(spark, data_dir))


QUARANTINED_ROWS_SUMMARY_SQL = f"""WITH {VALIDATED_CTE}
SELECT problem, market, count(*) AS n, min(customer_id) AS min_customer_id
FROM checked WHERE problem IS NOT NULL GROUP BY problem, market"""


def approx_tenure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact stop counts and approximate tenure quartiles of stops per market."""
    return approx.approx_tenure_quantiles(eligible(spark, data_dir))


def approx_active_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active subscriptions per market."""
    return approx.approx_active_by_market(current(spark, data_dir, clean=("market",)))
