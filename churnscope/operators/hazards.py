"""Point hazards, observed proportions and hazards with confidence bounds."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.codes import clean_code
from churnscope.operators.lifetable import hazard_curve, life_table_from_counts, tenure_counts
from churnscope.operators.state import DATA_CUTOFF


def _count_where(condition):
    # Null over an empty input, unlike count_if, so that an empty risk set
    # reports unknown stops rather than zero.
    return F.sum(F.when(condition, 1).otherwise(0)).cast("long")


def _stop_test(literal: bool):
    # The legacy SQL report's point hazards counted any non-null stop_type as a
    # stop, so an empty code (an active subscription) counted too.
    return F.col("stop_type").isNotNull() if literal else F.col("stopped")


def hazard_at_tenure(eligible: DataFrame, k: int = 100, literal: bool = False) -> DataFrame:
    """One row: subscriptions that reached ``k`` days, those that stopped
    exactly at ``k``, and the ratio.  ``literal`` uses the legacy SQL report's
    stop test (any non-null stop_type)."""
    at_risk = eligible.filter(F.col("tenure") >= k)
    stops = _count_where(_stop_test(literal) & (F.col("tenure") == k))
    return at_risk.agg(F.count(F.lit(1)).alias("n_at_risk"), stops.alias("n_stops")).select(
        F.lit(int(k)).alias("k"),
        "n_at_risk",
        "n_stops",
        F.try_divide(F.col("n_stops").cast("double"), F.col("n_at_risk")).alias("hazard"),
    )


def observed_survival(
    eligible: DataFrame, k: int = 100, data_cutoff: dt.date = DATA_CUTOFF, literal: bool = False
) -> DataFrame:
    """One row over starts old enough to be seen for ``k`` days: their number,
    those that stopped before day ``k``, and the share that did not."""
    seen = eligible.filter(F.col("start_date") <= F.date_sub(F.lit(data_cutoff), int(k)))
    early = _count_where(_stop_test(literal) & (F.col("tenure") < k))
    return seen.agg(F.count(F.lit(1)).alias("n"), early.alias("n_early_stops")).select(
        F.lit(int(k)).alias("k"),
        "n",
        "n_early_stops",
        (F.lit(1.0) - F.try_divide(F.col("n_early_stops").cast("double"), F.col("n"))).alias("share"),
    )


def hazard_on_date(current: DataFrame, on: dt.date, k: int = 365) -> DataFrame:
    """The one-day hazard on date ``on`` for subscriptions that started ``k``
    days earlier and had not stopped before ``on``.  Dates only: no
    eligibility or stop-type test."""
    day = F.lit(on)
    at_risk = current.filter(
        (F.col("start_date") == F.date_sub(day, int(k))) & (F.col("stop_date").isNull() | (F.col("stop_date") >= day))
    )
    return at_risk.agg(
        F.count(F.lit(1)).alias("n_at_risk"), _count_where(F.col("stop_date") == day).alias("n_stops")
    ).select(
        day.alias("on_date"),
        F.lit(int(k)).alias("k"),
        "n_at_risk",
        "n_stops",
        F.try_divide(F.col("n_stops").cast("double"), F.col("n_at_risk")).alias("hazard"),
    )


def hazard_trend(eligible: DataFrame, k: int = 365, literal: bool = False) -> DataFrame:
    """Per anniversary date ``start_date + k`` days: subscriptions reaching day
    ``k`` then, those stopping on it, and the ratio."""
    return (
        eligible.filter(F.col("tenure") >= k)
        .groupBy(F.date_add("start_date", int(k)).alias("anniversary"))
        .agg(
            F.count(F.lit(1)).alias("n_at_risk"),
            F.count_if(_stop_test(literal) & (F.col("tenure") == k)).alias("n_stops"),
        )
        .withColumn("hazard", F.col("n_stops") / F.col("n_at_risk"))
    )


def hazard_confidence(eligible: DataFrame, since: Sequence[dt.date], z: float = 1.96) -> DataFrame:
    """Hazards per tenure for overlapping lookback groups of starts, with a
    binomial standard error and bounds clipped to [0, 1].

    Each subscription is expanded into the groups whose threshold it meets
    just before the partial aggregate, so the expansion never crosses a
    shuffle.
    """
    thresholds = F.array(*[F.lit(d) for d in since])
    grouped = eligible.withColumn(
        "since", F.explode(F.filter(thresholds, lambda s: F.col("start_date") >= s))
    )
    curve = hazard_curve(tenure_counts(grouped, ["since"]), ["since"])
    h = F.col("hazard")
    se = F.sqrt(h * (F.lit(1.0) - h) / F.col("n_at_risk"))
    return (
        curve.withColumn("se", se)
        .withColumn("lower", F.greatest(F.lit(0.0), h - z * F.col("se")))
        .withColumn("upper", F.least(F.lit(1.0), h + z * F.col("se")))
        .select("since", "tenure", "n_at_risk", "n_stopped", "hazard", "se", "lower", "upper")
    )


def cause_specific_hazards(eligible: DataFrame, codes: Sequence[str] = ("V", "I", "M")) -> DataFrame:
    """Each tenure's hazard split by stop reason: stops with that cleaned
    code over the subscriptions at risk."""
    code = clean_code("stop_type")
    counts = eligible.groupBy(F.col("tenure").cast("int").alias("tenure")).agg(
        F.count(F.lit(1)).alias("n_subs"),
        F.count_if(F.col("stopped")).alias("n_stopped"),
        *[F.count_if(code == F.lit(c)).alias(f"_n_{c.lower()}") for c in codes],
    )
    return hazard_curve(counts).select(
        "tenure",
        "n_at_risk",
        *[(F.col(f"_n_{c.lower()}") / F.col("n_at_risk")).alias(f"hazard_{c.lower()}") for c in codes],
    )


def stop_reason_incidence(eligible: DataFrame, by: Sequence[str] = (), codes: Sequence[str] = ("V", "I", "M")) -> DataFrame:
    """Cumulative incidence of each stop reason per stratum and tenure: the
    chance that a new subscription has stopped for reason ``c`` by the end of
    day ``t``, the sum over tenures ``u <= t`` of ``survival(u) *
    hazard_c(u)``.

    Unlike one minus a per-reason survival curve, these shares add up: with
    every stop coded, the incidences plus ``survival(t) * (1 - hazard(t))``
    equal 1.  Reason counts ride in the anchored per-tenure aggregate of the
    life table, so the input is read once and the running sums work on the
    small counts.
    """
    by = list(by)
    code = clean_code("stop_type")
    names = {c: f"_n_{c.lower()}" for c in codes}
    counts = tenure_counts(
        eligible, by, anchor=True, extra={name: (code == F.lit(c)).cast("int") for c, name in names.items()}
    )
    table = life_table_from_counts(counts, by, keep=list(names.values()))
    upto = Window.partitionBy(*by).orderBy("tenure").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    incidence = {
        f"incidence_{c.lower()}": F.coalesce(
            F.sum(F.col("survival") * F.try_divide(F.col(name), F.col("n_at_risk"))).over(upto), F.lit(0.0)
        )
        for c, name in names.items()
    }
    return table.select(*by, "tenure", "n_at_risk", "survival", *[e.alias(n) for n, e in incidence.items()])
