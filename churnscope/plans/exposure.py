"""Late entry, customer mix, account ties and fee changes in the churn curves,
the periods in which churn was steady, and the segments that differ in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.codes import plan_family
from churnscope.operators import curve_variants, exposure, phases, segments
from churnscope.operators import hazards as hz
from churnscope.operators.lifetable import life_table_from_counts, tenure_counts
from churnscope.plans.inputs import CURRENT_CTE, ELIGIBLE_CTE, current, eligible, life_table_ctes
from churnscope.session import stored_copy
from churnscope.sources import read_fee_changes


def delayed_entry_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival per market beyond three years, with subscriptions from before
    2004 at risk from the day their stops were recorded."""
    return curve_variants.delayed_entry_curves(current(spark, data_dir))


DELAYED_ENTRY_CURVES_SQL = f"""WITH {CURRENT_CTE},
entered AS (
    SELECT upper(trim(market)) AS market, tenure, coalesce(trim(stop_type) <> '', false) AS stopped,
           greatest(0, DATE '2004-01-01' - start_date)::INTEGER AS entry
    FROM cur WHERE tenure >= greatest(0, DATE '2004-01-01' - start_date)
),
days AS (SELECT DISTINCT market, tenure FROM entered UNION SELECT DISTINCT market, 0 FROM entered),
counted AS (
    SELECT d.market, d.tenure, count(*) FILTER (WHERE d.tenure BETWEEN entry AND e.tenure) AS n_at_risk,
           count(*) FILTER (WHERE e.stopped AND e.tenure = d.tenure) AS n_stopped
    FROM days d JOIN entered e ON e.market IS NOT DISTINCT FROM d.market GROUP BY ALL
),
hazards AS (SELECT *, CASE WHEN n_at_risk > 0 THEN n_stopped / n_at_risk ELSE 0.0 END AS hazard FROM counted)
SELECT market, tenure, n_at_risk, n_stopped, hazard,
       coalesce((SELECT product(1 - b.hazard) FROM hazards b WHERE b.market IS NOT DISTINCT FROM a.market AND b.tenure < a.tenure), 1.0) AS survival,
       coalesce((SELECT min(b.tenure) - 1 FROM hazards b WHERE b.market IS NOT DISTINCT FROM a.market AND b.tenure > a.tenure), tenure + 99999)::INTEGER AS end_tenure
FROM hazards a"""


def adjusted_market_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival per market as though all sold through the same mix of channels."""
    return curve_variants.adjusted_curves(eligible(spark, data_dir))


ADJUSTED_MARKET_CURVES_SQL = f"""WITH {ELIGIBLE_CTE},
overall AS (SELECT channel, count(*) / (SELECT count(*) FROM elig) AS share FROM elig GROUP BY ALL),
sold AS (SELECT market, count(*) AS n FROM elig GROUP BY ALL),
mixed AS (
    SELECT e.market, e.channel, o.share / (count(*) / any_value(s.n)) AS weight
    FROM elig e JOIN overall o ON o.channel IS NOT DISTINCT FROM e.channel JOIN sold s ON s.market IS NOT DISTINCT FROM e.market
    GROUP BY e.market, e.channel, o.share
),
weighed AS (
    SELECT e.market, e.tenure, e.stopped, m.weight
    FROM elig e JOIN mixed m ON m.market IS NOT DISTINCT FROM e.market AND m.channel IS NOT DISTINCT FROM e.channel
),
days AS (SELECT DISTINCT market, tenure FROM elig UNION SELECT DISTINCT market, 0 FROM elig),
hazards AS (
    SELECT d.market, d.tenure, count(*) AS n_at_risk,
           coalesce(sum(weight) FILTER (WHERE w.stopped AND w.tenure = d.tenure), 0) / sum(weight) AS hazard
    FROM days d JOIN weighed w ON w.market IS NOT DISTINCT FROM d.market AND w.tenure >= d.tenure GROUP BY ALL
)
SELECT market, tenure, n_at_risk, hazard,
       coalesce((SELECT product(1 - b.hazard) FROM hazards b WHERE b.market IS NOT DISTINCT FROM a.market AND b.tenure < a.tenure), 1.0) AS survival,
       coalesce((SELECT min(b.tenure) - 1 FROM hazards b WHERE b.market IS NOT DISTINCT FROM a.market AND b.tenure > a.tenure), tenure + 99999)::INTEGER AS end_tenure
FROM hazards a"""


def survival_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% confidence bands that hold for a market's whole survival curve."""
    return curve_variants.survival_bands(eligible(spark, data_dir))


SURVIVAL_BANDS_SQL = f"""WITH {ELIGIBLE_CTE},
{life_table_ctes("elig", ["market"])},
errors AS (
    SELECT market, tenure, survival, (SELECT count(*) FROM elig e WHERE e.market IS NOT DISTINCT FROM a.market) AS n,
           coalesce((SELECT sum(b.n_stopped / (b.n_at_risk::DOUBLE * (b.n_at_risk - b.n_stopped)))
                     FROM lt b WHERE b.market IS NOT DISTINCT FROM a.market AND b.tenure < a.tenure), 0) AS v
    FROM lt a
)
SELECT market, tenure, survival, survival * sqrt(v) AS se,
       greatest(0, survival - 1.358 * survival * (1 + n * v) / sqrt(n)) AS lower,
       least(1, survival + 1.358 * survival * (1 + n * v) / sqrt(n)) AS upper
FROM errors"""


def hazard_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of steady anniversary hazard: the dates on which it really changed."""
    trend = hz.hazard_trend(eligible(spark, data_dir))
    return phases.steady_periods(trend, "anniversary").withColumnsRenamed({"first_day": "first_date", "last_day": "last_date"})


def hazard_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phases of a subscription's life in which churn is steady."""
    days = phases.days_at_risk(tenure_counts(eligible(spark, data_dir)))
    return phases.steady_periods(days, "day").withColumnRenamed("n_at_risk", "risk_days")


def account_churn_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the lines of one account stop together, one after another or
    independently, to time retention offers."""
    cells = eligible(spark, data_dir).groupBy("account_id", "start_date", "tenure", "stopped").agg(F.count(F.lit(1)).alias("n"))
    stored = stored_copy(cells, "account-cells")
    counts = stored.groupBy("tenure").agg(F.sum("n").alias("n_subs"), F.sum(F.when(F.col("stopped"), F.col("n")).otherwise(0)).alias("n_stopped"))
    return exposure.account_churn_order(stored, life_table_from_counts(counts))


ACCOUNT_CHURN_ORDER_SQL = f"""WITH {ELIGIBLE_CTE},
{life_table_ctes("elig", [])},
lines AS (
    SELECT e.customer_id, c.account_id, e.start_date, e.tenure, e.stopped, count(*) OVER (PARTITION BY c.account_id) AS n
    FROM elig e JOIN cur c USING (customer_id)
),
days AS (
    SELECT l.*, d::INTEGER AS d, start_date + d::INTEGER AS day FROM lines l, unnest(range(tenure + 1)) AS r(d) WHERE n > 1
),
stops AS (SELECT account_id, customer_id, start_date + tenure AS stop_day FROM lines WHERE stopped),
since AS (
    SELECT d.customer_id, d.d, any_value(d.n) AS n, bool_or(d.stopped AND d.d = d.tenure) AS stops, min(day - stop_day) AS days
    FROM days d LEFT JOIN stops s ON s.account_id = d.account_id AND s.customer_id <> d.customer_id AND s.stop_day <= d.day
    GROUP BY d.customer_id, d.d
)
SELECT CASE WHEN n < 10 THEN 'small' ELSE 'large' END AS account_size,
       CASE WHEN days > 90 THEN 91 WHEN days > 30 THEN 31 WHEN days > 0 THEN 1 WHEN days = 0 THEN 0 END::INTEGER AS since_stop,
       count(*) AS risk_days, count(*) FILTER (WHERE stops) AS n_stops, sum(coalesce(lt.hazard, 0)) AS expected,
       CASE WHEN sum(coalesce(lt.hazard, 0)) > 0 THEN count(*) FILTER (WHERE stops) / sum(coalesce(lt.hazard, 0)) END AS ratio
FROM since LEFT JOIN lt ON lt.tenure = since.d GROUP BY 1, 2"""


def fee_change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much a raised or lowered monthly fee changes the churn hazard, in its
    first 90 days and later."""
    return exposure.fee_change_effects(eligible(spark, data_dir), read_fee_changes(spark, data_dir))


def churn_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segments by market, channel and plan family whose churn differs most,
    without choosing them beforehand."""
    attributes = ["market", "channel", "plan_family"]
    counts = tenure_counts(eligible(spark, data_dir).withColumn("plan_family", plan_family()), attributes)
    return segments.survival_segments(stored_copy(counts, "segment-cells"), attributes)
