"""Churn under circumstances that change during a subscription's life.

A subscription's days are cut where its circumstances change: a new fee, another
line of its account stopping.  Each piece is a range of tenures, so what matters
of it are the tenure it starts at and the one after its end.  Those are counted
per circumstance, and everything after works on one row per circumstance and
tenure, however many subscriptions there are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.operators.strata import join_accounts

#: Days since the last stop in the account, by first day of each band.
SINCE_STOP = (0, 1, 31, 91)

#: Subscriptions from which an account counts as large.
LARGE_ACCOUNT = 10

#: Days for which a changed fee counts as new.
NEW_FEE_DAYS = 90

#: Fees that stand for an unknown one.
PLACEHOLDER_FEES = (0.0, 9999.0)

EFFECTS = ("raise_new", "raise_old", "cut_new", "cut_old")

_EVER = 1_000_000


def _day(column: str) -> Column:
    return F.unix_date(F.col(column))


def _last_day() -> Column:
    return _day("start_date") + F.col("tenure")


def tenure_events(rows: DataFrame, runs: Column, by: Sequence[str], given: dict[str, Column]) -> DataFrame:
    """Changes of the number at risk, and stops, per stratum and tenure.

    ``rows`` has ``start_date``, ``tenure``, ``stopped`` and ``n`` equal
    subscriptions; ``runs`` is an array of day ranges ``first`` to ``last`` with
    further fields, of which ``given`` makes stratum columns.  A range adds ``n``
    at the tenure it begins with and takes them off after the one it ends with.
    """
    start, end = _day("start_date"), _last_day()
    met = F.filter(runs, lambda r: (r["first"] <= end) & (r["last"] >= start))
    pieces = rows.select("*", F.inline(met))
    first, last = F.greatest("first", start) - start, F.least("last", end) - start
    stops = F.when(F.col("stopped") & (last == F.col("tenure")), F.col("n")).otherwise(0)
    event = lambda tenure, change, stops: F.struct(tenure.alias("tenure"), change.alias("change"), stops.cast("long").alias("n_stops"))
    both = F.array(event(first, F.col("n"), F.lit(0)), event(last, F.lit(0).cast("long"), stops), event(last + 1, -F.col("n"), F.lit(0)))
    keys = [*by, *given]
    return pieces.select(*by, *[c.alias(name) for name, c in given.items()], F.inline(both)).groupBy(*keys, "tenure").agg(
        F.sum("change").alias("change"), F.sum("n_stops").alias("n_stops")
    )


def account_stop_runs(cells: DataFrame) -> DataFrame:
    """Per account with at least two subscriptions: ``n_subs`` and ``runs``, the
    calendar parted by the days since its last stop.

    A run is at most one band of :data:`SINCE_STOP` long.  ``n_stopping``
    subscriptions stopped on a run's first day if that is a stop day, and ``before`` is the
    band that the day would be in without its own stops.
    """
    stop_day = F.when(F.col("stopped"), _last_day())
    daily = cells.where("account_id is not null").groupBy("account_id", stop_day.alias("day")).agg(F.sum("n").alias("n"))
    stops = F.array_sort(F.collect_list(F.when(F.col("day").isNotNull(), F.struct("day", "n"))))
    accounts = daily.groupBy("account_id").agg(F.sum("n").alias("n_subs"), stops.alias("stops")).where("n_subs > 1")

    def band(days: Column) -> Column:
        found = F.lit(None).cast("int")
        for first in SINCE_STOP:
            found = F.when(days >= first, F.lit(first)).otherwise(found)
        return found

    def run(first: Column, last: Column, since: Column, n: Column, before: Column) -> Column:
        return F.struct(first.alias("first"), last.alias("last"), since.cast("int").alias("since_stop"), n.cast("long").alias("n_stopping"), before.cast("int").alias("before"))

    def after(stop: Column, i: Column) -> Column:
        following = F.coalesce(F.get("stops", i + 1)["day"], F.lit(_EVER))
        ends = [*(F.least(stop["day"] + b - 1, following - 1) for b in SINCE_STOP[1:]), following - 1]
        before = band(stop["day"] - F.get("stops", i - 1)["day"])
        parts = [run(stop["day"] + b, end, F.lit(b), stop["n"], before) for b, end in zip(SINCE_STOP, ends)]
        return F.filter(F.array(*parts), lambda r: r["first"] <= r["last"])

    nothing = F.lit(None)
    untouched = run(F.lit(-_EVER), F.coalesce(F.get("stops", F.lit(0))["day"] - 1, F.lit(_EVER)), nothing, nothing, nothing)
    return accounts.select("account_id", "n_subs", F.concat(F.array(untouched), F.flatten(F.transform("stops", after))).alias("runs"))


def account_churn_order(cells: DataFrame, hazards: DataFrame) -> DataFrame:
    """Stops of an account's subscriptions against what independence would give,
    by the days since another one of the account stopped.

    ``cells`` counts eligible subscriptions as ``n`` per ``account_id``,
    ``start_date``, ``tenure`` and ``stopped``, so an account with very many
    subscriptions has as many rows as the calendar allows; ``hazards`` has the
    overall ``hazard`` per ``tenure``.  A ratio near 1 means independence.
    Subscriptions without an account are left out.
    """
    rows = join_accounts(cells, account_stop_runs(cells))
    # On the day it stops itself, only another's stop counts.
    alone = (F.col("since_stop") == 0) & F.col("stopped") & (F.col("first") == _last_day()) & (F.col("n_stopping") == 1)
    size = F.when(F.col("n_subs") < LARGE_ACCOUNT, "small").otherwise("large")
    given = {"account_size": size, "since_stop": F.when(alone, F.col("before")).otherwise(F.col("since_stop"))}
    events = tenure_events(rows, F.col("runs"), [], given)
    # A range's expected stops are the hazards summed up to its end less those up to its start.
    earlier = Window.orderBy("tenure").rangeBetween(Window.unboundedPreceding, -1)
    summed = events.unionByName(hazards.select("tenure", "hazard"), allowMissingColumns=True).withColumn("summed", F.coalesce(F.sum("hazard").over(earlier), F.lit(0.0)))
    return (
        summed.where("change is not null")
        .groupBy("account_size", "since_stop")
        .agg(F.sum(-F.col("change") * F.col("tenure")).alias("risk_days"), F.sum("n_stops").alias("n_stops"), F.sum(-F.col("change") * F.col("summed")).alias("expected"))
        .withColumn("ratio", F.when(F.col("expected") > 0, F.col("n_stops") / F.col("expected")))
    )


def fee_change_runs(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Adds ``runs``: since when and until when a raised or cut fee was in effect.

    A change is a raise or a cut against the fee before it, at first the
    subscription's ``monthly_fee``; changes from or to an unknown fee are
    neither.  Rows equal in customer and day are copies.
    """
    once = changes.dropDuplicates(["customer_id", "changed_on"])
    listed = once.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct(_day("changed_on").alias("day"), F.col("monthly_fee").alias("fee")))).alias("fees"))
    known = lambda fee: F.when(~fee.isin(*PLACEHOLDER_FEES), fee)

    def run(first: Column, last: Column, effect: Column) -> Column:
        return F.struct(first.alias("first"), last.alias("last"), effect.alias("effect"))

    def changed(change: Column, i: Column) -> Column:
        old, new = known(F.when(i == 0, F.col("monthly_fee")).otherwise(F.get("fees", i - 1)["fee"])), known(change["fee"])
        kind = F.when(new > old, "raise").when(new < old, "cut")
        last = F.coalesce(F.get("fees", i + 1)["day"], F.lit(_EVER)) - 1
        named = lambda age: F.coalesce(F.concat(kind, F.lit(age)), F.lit("none"))
        parts = F.array(
            run(change["day"], F.least(change["day"] + NEW_FEE_DAYS - 1, last), named("_new")), run(change["day"] + NEW_FEE_DAYS, last, named("_old"))
        )
        return F.filter(parts, lambda r: r["first"] <= r["last"])

    before = run(F.lit(-_EVER), F.coalesce(F.get("fees", F.lit(0))["day"], F.lit(_EVER)) - 1, F.lit("none"))
    runs = F.concat(F.array(before), F.coalesce(F.flatten(F.transform("fees", changed)), F.array()))
    return rows.join(listed, "customer_id", "left").withColumn("runs", runs)


def hazard_ratios(at_risk: np.ndarray, stops: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Hazard ratios of circumstances against the first one, by maximum partial
    likelihood with Breslow ties.

    Both arrays have a row per risk set (stratum and tenure) and a column per
    circumstance.  Ratios of circumstances without stops are not a number.
    """
    ratios = np.full(at_risk.shape[1], np.nan)
    used = np.flatnonzero((stops.sum(axis=0) > 0) | (np.arange(at_risk.shape[1]) == 0))
    n, d = at_risk[:, used].astype(np.float64), stops[:, used].sum(axis=1)
    n, d = n[d > 0], d[d > 0]
    observed, beta = stops[:, used].sum(axis=0).astype(np.float64), np.zeros(len(used))
    fit = lambda beta: observed @ beta - d @ np.log(n @ np.exp(beta))
    for _ in range(rounds if len(used) > 1 and len(d) else 0):
        share = n * np.exp(beta)
        share /= share.sum(axis=1, keepdims=True)
        slope = (observed - d @ share)[1:]
        bend = (np.diag(d @ share) - (share * d[:, None]).T @ share)[1:, 1:]
        step = np.concatenate([[0], np.linalg.lstsq(bend, slope, rcond=None)[0]])
        while fit(beta + step) < fit(beta) and np.abs(step).max() > 1e-12:
            step /= 2
        beta = beta + step
        if np.abs(step).max() < 1e-10:
            break
    ratios[used] = np.exp(beta)
    return ratios


def fee_change_effects(eligible: DataFrame, changes: DataFrame, by: str = "market") -> DataFrame:
    """Days at risk, stops and hazard ratio of raised and cut fees, new and old,
    against no change, in a proportional hazards model over tenure with a
    baseline per ``by``.

    Spark counts each day's numbers at risk per circumstance; the model is
    fitted on those counts, a row per stratum and day of tenure.
    """
    rows = fee_change_runs(eligible.select("customer_id", by, "start_date", "tenure", "stopped", "monthly_fee"), changes).withColumn("n", F.lit(1).cast("long"))
    events = tenure_events(rows, F.col("runs"), [by], {"effect": F.col("effect")}).toPandas()
    names = ["none", *EFFECTS]
    at_risk, stops = [], []
    for _, stratum in events.groupby(by, dropna=False):
        days = np.arange(stratum["tenure"].max() + 1)
        wide = lambda column: stratum.pivot_table(index="tenure", columns="effect", values=column, aggfunc="sum").reindex(index=days, columns=names).fillna(0)
        at_risk.append(wide("change").cumsum().to_numpy())
        stops.append(wide("n_stops").to_numpy())
    at_risk, stops = (np.concatenate(x) if x else np.zeros((0, len(names))) for x in (at_risk, stops))
    ratios = hazard_ratios(at_risk, stops)
    found = [(name, int(at_risk[:, i].sum()), int(stops[:, i].sum()), None if np.isnan(ratios[i]) else float(ratios[i])) for i, name in enumerate(names) if i]
    return eligible.sparkSession.createDataFrame(found, "effect string, risk_days long, n_stops long, hazard_ratio double")
