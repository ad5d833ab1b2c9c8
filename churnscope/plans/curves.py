"""Life tables and survival curves of the current subscription base.

Every plan here resolves the current state (one shuffle on ``customer_id``),
keeps eligible rows, and counts them per stratum and tenure in one partial
aggregate; the curve itself is computed with windows over those counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.functions.codes import is_stopped
from churnscope.operators import lifetable as lt
from churnscope.operators import literal as lit
from churnscope.operators.compare import curves_as_of as _curves_as_of
from churnscope.operators.measures import survival_on_day
from churnscope.operators import state
from churnscope.operators.strata import join_strata
from churnscope.plans.inputs import CURRENT_CTE, ELIGIBLE_CTE, eligible, life_table_ctes
from churnscope.session import stored_copy
from churnscope.sources import read_channels, read_subscriptions

STRATA = ("market", "channel")
CURVE_COLUMNS = ["tenure", "n_at_risk", "hazard", "survival", "end_tenure"]


def eligible_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible current subscriptions, the original columns unchanged, plus
    the ``stopped`` flag."""
    return state.eligible_subscriptions(state.current_state(read_subscriptions(spark, data_dir)))


ELIGIBLE_SUBSCRIPTIONS_SQL = f"""WITH {CURRENT_CTE}
SELECT *, coalesce(trim(stop_type) <> '', false) AS stopped
FROM cur WHERE start_date >= DATE '2004-01-01' AND tenure >= 0"""


def tenure_counts(spark: SparkSession, data_dir: str, by: Sequence[str] = ("market",)) -> DataFrame:
    """Subscriptions and stops per stratum and observed tenure, no anchors."""
    return lt.tenure_counts(eligible(spark, data_dir), by)


TENURE_COUNTS_SQL = f"""WITH {ELIGIBLE_CTE}
SELECT market, CAST(tenure AS INTEGER) AS tenure, count(*) AS n_subs, count(*) FILTER (WHERE stopped) AS n_stopped
FROM elig GROUP BY market, tenure"""


def _market_counts(spark: SparkSession, data_dir: str, by: Sequence[str]) -> DataFrame:
    return lt.tenure_counts(eligible(spark, data_dir), by, anchor=True)


def tenure_intervals(spark: SparkSession, data_dir: str, by: Sequence[str] = ("market",)) -> DataFrame:
    """Anchored tenure counts per stratum with the run of days each stands for."""
    by = list(by)
    return lt.tenure_intervals(_market_counts(spark, data_dir, by), by).select(
        *by, "tenure", "n_subs", "n_stopped", "end_tenure", "n_days"
    )


TENURE_INTERVALS_SQL = f"""WITH {ELIGIBLE_CTE},
{life_table_ctes('elig', ['market'])}
SELECT market, tenure, n_subs, n_stopped, end_tenure, n_days FROM lt"""


def population_at_risk(spark: SparkSession, data_dir: str, by: Sequence[str] = ("market",)) -> DataFrame:
    """Anchored tenure counts per stratum with the number still at risk."""
    by = list(by)
    return lt.population_at_risk(_market_counts(spark, data_dir, by), by).select(
        *by, "tenure", "n_subs", "n_stopped", "n_at_risk"
    )


POPULATION_AT_RISK_SQL = f"""WITH {ELIGIBLE_CTE},
{life_table_ctes('elig', ['market'])}
SELECT market, tenure, n_subs, n_stopped, n_at_risk FROM lt"""


def hazard_curve(spark: SparkSession, data_dir: str, by: Sequence[str] = ("market",)) -> DataFrame:
    """Per stratum and tenure: counts, risk set and daily hazard."""
    by = list(by)
    return lt.hazard_curve(_market_counts(spark, data_dir, by), by).select(
        *by, "tenure", "n_subs", "n_stopped", "n_at_risk", "hazard"
    )


HAZARD_CURVE_SQL = f"""WITH {ELIGIBLE_CTE},
{life_table_ctes('elig', ['market'])}
SELECT market, tenure, n_subs, n_stopped, n_at_risk, hazard FROM lt"""


def life_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overall life table of eligible current subscriptions."""
    return lt.life_table(eligible(spark, data_dir))


LIFE_TABLE_SQL = f"""WITH {ELIGIBLE_CTE},
{life_table_ctes('elig', [])}
SELECT * FROM lt"""


def life_table_head(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the overall life table in tenure order."""
    return lt.life_table_head(life_table(spark, data_dir), n=n)


LIFE_TABLE_HEAD_SQL = LIFE_TABLE_SQL + "\nORDER BY tenure LIMIT 10"


def stratified_life_table(spark: SparkSession, data_dir: str, by: Sequence[str] = STRATA) -> DataFrame:
    """The life table of each stratum, from that stratum's rows alone."""
    return lt.life_table(eligible(spark, data_dir), by)


STRATIFIED_LIFE_TABLE_SQL = f"""WITH {ELIGIBLE_CTE},
{life_table_ctes('elig', ['market', 'channel'])}
SELECT * FROM lt"""


def curves_by_group(spark: SparkSession, data_dir: str, column: str = "market") -> DataFrame:
    """Hazard and survival curves per value of ``column``, in long form."""
    return lt.life_table(eligible(spark, data_dir), [column]).select(column, *CURVE_COLUMNS)


CURVES_BY_GROUP_SQL = f"""WITH {ELIGIBLE_CTE},
{life_table_ctes('elig', ['market'])}
SELECT market, tenure, n_at_risk, hazard, survival, end_tenure FROM lt"""


def curves_by_start_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival curves per calendar year of start."""
    rows = eligible(spark, data_dir).withColumn("start_year", F.year("start_date"))
    return lt.life_table(rows, ["start_year"]).select("start_year", *CURVE_COLUMNS)


CURVES_BY_START_YEAR_SQL = f"""WITH {ELIGIBLE_CTE},
yr AS (SELECT CAST(year(start_date) AS INTEGER) AS start_year, tenure, stopped FROM elig),
{life_table_ctes('yr', ['start_year'])}
SELECT start_year, tenure, n_at_risk, hazard, survival, end_tenure FROM lt"""


def curves_by_channel_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival curves for direct against indirect acquisition channels.

    Counts are taken per channel first (every channel anchored at tenure 0)
    and only those small counts are mapped to groups through the channel
    table, so subscriptions are never joined.  An unknown or null code gives
    a null group, kept as its own curve.
    """
    groups = read_channels(spark, data_dir).select("channel", "channel_group")
    per_channel = lt.tenure_counts(eligible(spark, data_dir), ["channel"], anchor=True)
    counts = (
        per_channel.join(groups, on="channel", how="left")
        .groupBy("channel_group", "tenure")
        .agg(F.sum("n_subs").cast("long").alias("n_subs"), F.sum("n_stopped").cast("long").alias("n_stopped"))
    )
    return lt.life_table_from_counts(counts, ["channel_group"]).select("channel_group", *CURVE_COLUMNS)


CURVES_BY_CHANNEL_GROUP_SQL = f"""WITH {ELIGIBLE_CTE},
grp AS (SELECT c.channel_group, e.tenure, e.stopped FROM elig e LEFT JOIN channels c ON e.channel = c.channel),
{life_table_ctes('grp', ['channel_group'])}
SELECT channel_group, tenure, n_at_risk, hazard, survival, end_tenure FROM lt"""


def start_month_survival(spark: SparkSession, data_dir: str, days: Sequence[int] = (90, 365)) -> DataFrame:
    """Survival at the given days for each monthly start cohort, each read
    from the cohort's own life table."""
    rows = eligible(spark, data_dir).withColumn("start_month", F.trunc("start_date", "month"))
    table = lt.life_table(rows, ["start_month"])
    return table.groupBy("start_month").agg(
        F.sum("n_subs").cast("long").alias("n_starts"),
        *[survival_on_day(d).alias(f"survival_{d}") for d in days],
    )


START_MONTH_SURVIVAL_SQL = f"""WITH {ELIGIBLE_CTE},
mon AS (SELECT date_trunc('month', start_date)::DATE AS start_month, tenure, stopped FROM elig),
{life_table_ctes('mon', ['start_month'])}
SELECT start_month, CAST(sum(n_subs) AS BIGINT) AS n_starts,
       max(survival) FILTER (WHERE 90 BETWEEN tenure AND end_tenure) AS survival_90,
       max(survival) FILTER (WHERE 365 BETWEEN tenure AND end_tenure) AS survival_365
FROM lt GROUP BY start_month"""

#: Year ends at which past curves are recomputed.
PAST_CUTOFFS = (dt.date(2004, 12, 31), dt.date(2005, 12, 31), dt.date(2006, 12, 31))


def curves_as_of(spark: SparkSession, data_dir: str, cutoffs: Sequence[dt.date] = PAST_CUTOFFS) -> DataFrame:
    """Survival curves as they would have looked on each cutoff."""
    return _curves_as_of(eligible(spark, data_dir), cutoffs).select("cutoff", *CURVE_COLUMNS)


def _as_of_sql(cutoffs: Sequence[dt.date]) -> str:
    values = ", ".join(f"(DATE '{c.isoformat()}')" for c in cutoffs)
    return f"""cuts(cutoff) AS (VALUES {values}),
as_of_rows AS (
    SELECT k.cutoff,
        CASE WHEN e.stopped AND (e.stop_date IS NULL OR e.stop_date <= k.cutoff) THEN e.tenure
             ELSE CAST(k.cutoff - e.start_date AS INTEGER) END AS tenure,
        e.stopped AND (e.stop_date IS NULL OR e.stop_date <= k.cutoff) AS stopped
    FROM elig e JOIN cuts k ON e.start_date <= k.cutoff
)"""


CURVES_AS_OF_SQL = f"""WITH {ELIGIBLE_CTE},
{_as_of_sql(PAST_CUTOFFS)},
{life_table_ctes('as_of_rows', ['cutoff'])}
SELECT cutoff, tenure, n_at_risk, hazard, survival, end_tenure FROM lt"""


def literal_stratified_life_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stratified life table computed the way the legacy SQL report did
    it, for reconciling with its figures (see
    :mod:`churnscope.operators.literal`)."""
    return lit.literal_stratified_life_table(eligible(spark, data_dir), STRATA)


def literal_revenue_forecasts(
    spark: SparkSession, data_dir: str, cohort_start: dt.date = dt.date(2005, 12, 28)
) -> DataFrame:
    """Revenue forecasts per market and channel as the legacy SQL report
    computed them from its stratified table, to reconcile earlier reports
    with the corrected forecasts: first-year revenue of a new start,
    next-year revenue of the active base (total, per start, per active) and
    of the cohort that started on ``cohort_start`` (null where the stratum
    has no such starts)."""
    # One pass counts all that the forecasts need; every branch reads these few rows.
    cells = stored_copy(
        lit.forecast_cells(state.with_clean_codes(state.current_state(read_subscriptions(spark, data_dir))), cohort_start, STRATA),
        "legacy-forecast-cells",
    )
    table = lit.literal_table_from_counts(cells.filter(F.col("n_subs") > 0).select(*STRATA, "tenure", "n_subs", "n_stopped"), STRATA)
    rates = lit.rates_from_cells(cells, STRATA)
    base = lit.literal_base_revenue(table, rates, STRATA)
    first = lit.literal_first_year_revenue(table, rates, STRATA).withColumnRenamed("revenue", "first_year_revenue")
    cohort = lit.literal_cohort_value(cells, table, rates, STRATA).select(
        *STRATA, F.col("revenue_starters").alias("cohort_revenue_starters"), F.col("revenue_active").alias("cohort_revenue_active")
    )
    # A cohort's stratum may have no eligible subscription, hence no base row.
    strata = base.select(*STRATA).union(cohort.select(*STRATA)).distinct()
    joined = strata
    for part in (base, first, cohort):
        joined = join_strata(joined, part, STRATA)
    return joined.select(
        *STRATA,
        "n_starts",
        "n_active",
        "first_year_revenue",
        F.col("revenue").alias("next_year_revenue"),
        "revenue_per_start",
        "revenue_per_active",
        "cohort_revenue_starters",
        "cohort_revenue_active",
    )


#: Upper edges of the monthly-fee bands; fees that are null, zero, negative
#: or the 9999 placeholder form the band "unknown".
FEE_BAND_EDGES = (20.0, 30.0, 45.0, 60.0)


def _fee_band() -> Column:
    fee = F.col("monthly_fee")
    band = F.when(fee.isNull() | (fee <= 0) | (fee == 9999.0), F.lit("unknown"))
    low = None
    for edge in FEE_BAND_EDGES:
        label = f"<{edge:g}" if low is None else f"{low:g}-{edge:g}"
        band = band.when(fee < edge, F.lit(label))
        low = edge
    return band.otherwise(F.lit(f"{low:g}+"))


def survival_by_fee_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival curves per band of initial monthly fee, to see whether price
    drives churn beyond market and channel."""
    rows = eligible(spark, data_dir).withColumn("fee_band", _fee_band())
    return lt.life_table(rows, ["fee_band"]).select("fee_band", *CURVE_COLUMNS)


SURVIVAL_BY_FEE_BAND_SQL = f"""WITH {ELIGIBLE_CTE},
banded AS (
    SELECT CASE WHEN monthly_fee IS NULL OR monthly_fee <= 0 OR monthly_fee = 9999 THEN 'unknown'
                WHEN monthly_fee < 20 THEN '<20' WHEN monthly_fee < 30 THEN '20-30'
                WHEN monthly_fee < 45 THEN '30-45' WHEN monthly_fee < 60 THEN '45-60' ELSE '60+' END AS fee_band,
           tenure, stopped
    FROM elig
),
{life_table_ctes('banded', ['fee_band'])}
SELECT fee_band, tenure, n_at_risk, hazard, survival, end_tenure FROM lt"""

#: Upper edges (inclusive) of the account-size bands, in current subscriptions.
ACCOUNT_SIZE_EDGES = (1, 5, 20, 100)


def _size_band(size: Column) -> Column:
    band = None
    low = 1
    for edge in ACCOUNT_SIZE_EDGES:
        label = f"{edge}" if low == edge else f"{low}-{edge}"
        band = F.when(size <= edge, F.lit(label)) if band is None else band.when(size <= edge, F.lit(label))
        low = edge + 1
    return band.otherwise(F.lit(f"{low}+"))


def survival_by_account_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival curves by the size of the billing account (its current
    subscriptions, eligible or not): single lines against family and
    corporate accounts.

    One corporate account may hold a large share of all subscriptions, so
    nothing is grouped or joined on raw rows by account.  Current rows are
    first counted per (account, tenure) in a map-side combined aggregate,
    which leaves any account at most a few rows per observed tenure; the
    account's size is a window total over those cells, and the cells are then
    summed per size band and tenure into anchored counts.
    """
    cur = state.current_state(read_subscriptions(spark, data_dir))
    eligible_row = (F.col("start_date") >= F.lit(state.MIN_START)) & (F.col("tenure") >= 0)
    cells = cur.groupBy("account_id", F.col("tenure").cast("int").alias("tenure")).agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(eligible_row).alias("n_subs"),
        F.count_if(eligible_row & is_stopped("stop_type")).alias("n_stopped"),
    )
    sized = cells.withColumn("account_size", _size_band(F.sum("n_all").over(Window.partitionBy("account_id"))))
    per_band = (
        sized.filter(F.col("n_subs") > 0)
        .groupBy("account_size", "tenure")
        .agg(F.sum("n_subs").cast("long").alias("n_subs"), F.sum("n_stopped").cast("long").alias("n_stopped"))
    )
    anchors = F.when(F.col("tenure") == 0, F.array(F.struct("tenure", "n_subs", "n_stopped"))).otherwise(
        F.array(
            F.struct("tenure", "n_subs", "n_stopped"),
            F.struct(F.lit(0).alias("tenure"), F.lit(0).cast("long").alias("n_subs"), F.lit(0).cast("long").alias("n_stopped")),
        )
    )
    counts = (
        per_band.select("account_size", F.inline(anchors))
        .groupBy("account_size", "tenure")
        .agg(F.sum("n_subs").cast("long").alias("n_subs"), F.sum("n_stopped").cast("long").alias("n_stopped"))
    )
    return lt.life_table_from_counts(counts, ["account_size"]).select("account_size", *CURVE_COLUMNS)


SURVIVAL_BY_ACCOUNT_SIZE_SQL = f"""WITH {CURRENT_CTE},
sizes AS (SELECT account_id, count(*) AS n FROM cur GROUP BY account_id),
banded AS (
    SELECT CASE WHEN s.n <= 1 THEN '1' WHEN s.n <= 5 THEN '2-5' WHEN s.n <= 20 THEN '6-20'
                WHEN s.n <= 100 THEN '21-100' ELSE '101+' END AS account_size,
           c.tenure, coalesce(trim(c.stop_type) <> '', false) AS stopped
    FROM cur c JOIN sizes s ON s.account_id = c.account_id
    WHERE c.start_date >= DATE '2004-01-01' AND c.tenure >= 0
),
{life_table_ctes('banded', ['account_size'])}
SELECT account_size, tenure, n_at_risk, hazard, survival, end_tenure FROM lt"""
