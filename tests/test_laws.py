"""Invariants of the life tables and the shape of their physical plans."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from churnscope.operators import compare, hazards, lifetable, measures, profiling
from churnscope.plans import curves, profiles
from churnscope.plans.inputs import eligible


@pytest.fixture(scope="module")
def data_dir(test_data_dir):
    return os.path.join(test_data_dir, "sf0.01")


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    return eligible(spark, data_dir)


def test_curves_start_at_one_and_never_rise(rows):
    table = lifetable.life_table(rows, ["market", "channel"]).toPandas()
    for _, curve in table.groupby(["market", "channel"], dropna=False):
        curve = curve.sort_values("tenure")
        assert curve["tenure"].iloc[0] == 0 and curve["survival"].iloc[0] == 1.0
        assert (curve["survival"].diff().dropna() <= 1e-15).all()
        assert curve["hazard"].between(0, 1).all()
        assert curve["n_at_risk"].iloc[0] == curve["n_subs"].sum()
        # Intervals tile the days from 0 to the last end exactly once.
        assert (curve["tenure"].iloc[1:].to_numpy() == curve["end_tenure"].iloc[:-1].to_numpy() + 1).all()
        assert curve["n_days"].sum() == curve["end_tenure"].iloc[-1] + 1


def test_point_hazard_equals_life_table_row(rows):
    table = lifetable.life_table(rows).filter(F.col("tenure") == 100).first()
    point = hazards.hazard_at_tenure(rows, 100).first()
    assert point.n_at_risk == table.n_at_risk and abs(point.hazard - table.hazard) < 1e-15


def test_as_of_data_cutoff_equals_tenure_counts(rows):
    as_of = compare.counts_as_of(rows, dt.date(2006, 12, 28)).toPandas().sort_values("tenure").reset_index(drop=True)
    plain = lifetable.tenure_counts(rows).toPandas().sort_values("tenure").reset_index(drop=True)
    assert as_of.equals(plain[as_of.columns])


def test_each_cutoff_pair_equals_single_cutoff(rows):
    wide = compare.counts_as_of_many(rows, curves.PAST_CUTOFFS).toPandas().set_index("tenure")
    for cutoff in curves.PAST_CUTOFFS:
        single = compare.counts_as_of(rows, cutoff).toPandas().set_index("tenure")
        pair = wide[[f"n_subs_{cutoff.year}", f"n_stopped_{cutoff.year}"]]
        pair = pair[pair[f"n_subs_{cutoff.year}"] > 0]
        assert sorted(pair.index) == sorted(single.index)
        assert (pair.loc[single.index].to_numpy() == single[["n_subs", "n_stopped"]].to_numpy()).all()


def test_remaining_days_bounds_and_first_year(rows):
    table = lifetable.life_table(rows, ["market", "channel"])
    remaining = measures.expected_remaining_days(table, ["market", "channel"]).toPandas()
    assert (remaining["remaining_days"] > 0).all() and (remaining["remaining_days"] <= 365 + 1e-9).all()
    first = measures.truncated_mean_tenure(table, ["market", "channel"]).toPandas()
    at_zero = remaining[remaining["tenure"] == 0].merge(first, on=["market", "channel"])
    assert ((at_zero["remaining_days"] - at_zero["mean_days"]).abs() < 1e-9).all()


def test_results_do_not_depend_on_partitioning(spark, rows):
    a = lifetable.life_table(rows, ["market"]).toPandas().sort_values(["market", "tenure"], na_position="first")
    shuffled = rows.repartition(13, "customer_id")
    b = lifetable.life_table(shuffled, ["market"]).toPandas().sort_values(["market", "tenure"], na_position="first")
    assert a.reset_index(drop=True).equals(b.reset_index(drop=True))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_life_table_plan_reads_once_without_joins_or_python(spark, data_dir):
    plan = _plan(curves.stratified_life_table(spark, data_dir))
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan and "Cartesian" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    df = curves.life_table(spark, data_dir)
    plan = _plan(df)
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "rate_plan" not in read and "account_id" not in read and "monthly_fee" not in read


def test_several_cutoffs_take_one_scan(spark, data_dir):
    from churnscope.plans import hazards as hz

    plan = _plan(hz.counts_as_of_many(spark, data_dir))
    assert plan.count("FileScan parquet") == 1 and "Union" not in plan


def test_year_profile_takes_one_subscription_scan(spark, data_dir):
    plan = _plan(profiles.starts_stops_by_year(spark, data_dir))
    assert plan.count("FileScan parquet") == 1


def test_forecast_report_is_one_scan_and_one_big_shuffle(spark, data_dir):
    from churnscope.plans import value

    plan = _plan(value.retention_report(spark, data_dir))
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan and "Python" not in plan
    # The current-state window is reduced map-side before its shuffle, so a
    # subscription with very many rows cannot make one hot task.
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert plan.count("Exchange hashpartitioning(customer_id") == 1


def test_survival_ratio_with_a_chosen_baseline(rows):
    table = lifetable.life_table(rows, ["market"])
    ratio = measures.survival_ratio(table, "market", 100, baseline="PNV").toPandas()
    assert set(ratio["baseline"]) == {"PNV"}
    own = ratio[ratio["market"] == "PNV"]
    assert len(own) == 101 and (abs(own["ratio"] - 1.0) < 1e-15).all()


def _brute_incidence(rows):
    """Cumulative incidence per market by direct counting over the rows."""
    out = {}
    for market in {m for m, _, _ in rows}:
        own = [(t, code) for m, t, code in rows if m == market]
        tenures = sorted({0} | {t for t, _ in own})
        survival, total = 1.0, {"V": 0.0, "I": 0.0, "M": 0.0}
        for t in tenures:
            at_risk = sum(1 for u, _ in own if u >= t)
            here = [(code or "").strip().upper() for u, code in own if u == t]
            for c in total:
                total[c] += survival * here.count(c) / at_risk
            out[(market, t)] = (at_risk, survival, total["V"], total["I"], total["M"])
            survival *= 1 - sum(1 for c in here if c) / at_risk
    return out


def test_stop_reason_incidence_against_counting_and_adds_up(spark):
    # Made-up rows: a null market, lower-case and padded codes, an empty code
    # (active), an unknown code and several rows at one tenure.
    rows = [
        ("A", 0, "V"), ("A", 3, None), ("A", 3, "i"), ("A", 5, " m "), ("A", 5, ""),
        ("A", 7, "V"), ("A", 7, "X"), ("A", 7, "v"),
        (None, 2, "V"), (None, 4, None), (None, 4, "M"), (None, 9, None),
    ]
    frame = spark.createDataFrame(rows, "market STRING, tenure INT, stop_type STRING").withColumn(
        "stopped", F.coalesce(F.trim("stop_type") != F.lit(""), F.lit(False))
    )
    result = hazards.stop_reason_incidence(frame, ["market"]).toPandas()
    expected = _brute_incidence(rows)
    assert len(result) == len(expected)
    for r in result.itertuples():
        want = expected[(r.market, r.tenure)]
        got = (r.n_at_risk, r.survival, r.incidence_v, r.incidence_i, r.incidence_m)
        assert got[0] == want[0]
        assert all(abs(a - b) < 1e-12 for a, b in zip(got[1:], want[1:]))
    # Every stop of the null market carries a known code, so the shares lost
    # to each reason and the share surviving day t add up to one.
    table = lifetable.life_table(frame, ["market"]).toPandas().set_index(["tenure"])
    nulls = result[result["market"].isna()]
    for r in nulls.itertuples():
        kept = table[table["market"].isna()].loc[r.tenure]
        assert abs(r.incidence_v + r.incidence_i + r.incidence_m + kept.survival * (1 - kept.hazard) - 1) < 1e-12


def test_stop_reason_incidence_is_one_scan_without_joins(spark, data_dir):
    plan = _plan(profiles.stop_reason_incidence(spark, data_dir))
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan and "Python" not in plan


def _brute_monthly(rows, months):
    """Monthly churn by testing every subscription against every month."""
    out = {}
    for i, first in enumerate(months):
        after = months[i + 1] if i + 1 < len(months) else dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1)
        kept = [(s, stop) for s, stop, tenure in rows if tenure >= 0]
        active = sum(1 for s, stop in kept if s < first and not (stop is not None and stop < first))
        starts = sum(1 for s, _ in kept if first <= s < after)
        stops = [(s, stop) for s, stop in kept if stop is not None and first <= stop < after]
        base = sum(1 for s, _ in stops if s < first)
        out[first] = (active, starts, len(stops), base)
    return out


def test_monthly_churn_against_counting(spark):
    # Made-up rows: a start and stop in one month, a stopped row without a
    # stop date (stops on start + tenure), a negative tenure, an empty code
    # (active), starts before the first reported month and a later stop.
    rows = [
        (dt.date(2003, 11, 5), None, " ", 400),
        (dt.date(2003, 12, 20), dt.date(2004, 2, 3), "V", 45),
        (dt.date(2004, 1, 10), dt.date(2004, 1, 25), "i", 15),
        (dt.date(2004, 1, 31), None, "M", 30),
        (dt.date(2004, 2, 1), None, "", 200),
        (dt.date(2004, 3, 2), dt.date(2004, 3, 1), "V", -1),
        (dt.date(2004, 2, 14), dt.date(2004, 4, 30), "V", 76),
    ]
    frame = spark.createDataFrame(rows, "start_date DATE, stop_date DATE, stop_type STRING, tenure INT")
    result = profiling.monthly_churn(frame, dt.date(2004, 1, 1), dt.date(2004, 4, 15)).toPandas()
    months = [dt.date(2004, m, 1) for m in (1, 2, 3, 4)]
    stops = [
        (s, (stop or s + dt.timedelta(days=t)) if (code or "").strip() else None, t) for s, stop, code, t in rows
    ]
    expected = _brute_monthly(stops, months)
    assert sorted(result["month"]) == months
    for r in result.itertuples():
        assert (r.n_active_start, r.n_starts, r.n_stops, r.n_stops_from_base) == expected[r.month]
        assert abs(r.churn_rate - r.n_stops_from_base / r.n_active_start) < 1e-15


def test_one_subscription_with_a_third_of_all_rows(spark, test_data_dir):
    from churnscope.operators.state import current_state, eligible_subscriptions
    from churnscope.sources import read_subscriptions

    extract = read_subscriptions(spark, os.path.join(test_data_dir, "sf0.001"))
    hot = current_state(extract).orderBy("customer_id").first()
    n = extract.count() // 2

    def typed(df):
        return df.select(*[F.col(c).cast(extract.schema[c].dataType) for c in extract.columns])

    # Made-up re-extracts of one subscription: older snapshots with other
    # tenures, and exact copies of its latest row, together half as many as
    # all other rows (a third of the result).
    older = spark.range(n).select(
        *[F.lit(hot[c]).alias(c) for c in extract.columns if c not in ("tenure", "extracted_at")],
        (F.lit(hot.tenure) - 1 - F.col("id") % 50).alias("tenure"),
        (F.lit(hot.extracted_at) - F.make_interval(mins=(F.col("id") + 1).cast("int"))).alias("extracted_at"),
    )
    copies = spark.range(n // 4).select(*[F.lit(hot[c]).alias(c) for c in extract.columns])
    skewed = extract.unionByName(typed(older)).unionByName(typed(copies)).repartition(8)
    current = current_state(skewed)
    own = current.filter(F.col("customer_id") == hot.customer_id).collect()
    assert len(own) == 1 and own[0].extracted_at == hot.extracted_at and own[0].tenure == hot.tenure
    plain = lifetable.life_table(eligible_subscriptions(current_state(extract))).toPandas()
    heavy = lifetable.life_table(eligible_subscriptions(current)).toPandas()
    assert heavy.sort_values("tenure").reset_index(drop=True).equals(plain.sort_values("tenure").reset_index(drop=True))
