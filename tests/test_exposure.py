"""Late entry, adjusted curves, bands, account ties, fee changes and steady
periods, on made-up subscriptions."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from churnscope.operators import curve_variants, exposure, phases
from churnscope.operators.lifetable import life_table, tenure_counts

D = dt.date
ROW = "customer_id long, account_id long, start_date date, tenure int, stop_type string, stopped boolean, market string, channel string, monthly_fee double"


def subscriptions(spark, rows):
    """Rows of customer, start, tenure and whether stopped, with other columns as given."""
    full = [
        (i, more.get("account"), start, tenure, "V" if stopped else None, stopped, more.get("market", "A"), more.get("channel", "WEB"), more.get("fee", 20.0))
        for i, (start, tenure, stopped, more) in enumerate(rows)
    ]
    return spark.createDataFrame(full, ROW)


def test_late_entrants_count_from_their_entry(spark):
    rows = [
        (D(2003, 12, 22), 12, True, {}),  # enters at 10
        (D(2003, 12, 22), 9, True, {}),  # gone before it could be observed
        (D(2004, 1, 5), 3, True, {}),
        (D(2004, 1, 5), 11, False, {}),
        (D(2003, 12, 30), 20, False, {"market": None}),  # enters at 2
        (D(2004, 2, 1), -1, False, {}),
    ]
    found = {(r.market, r.tenure): tuple(r)[2:] for r in curve_variants.delayed_entry_curves(subscriptions(spark, rows)).collect()}
    assert found == {
        ("A", 0): (2, 0, 0.0, 1.0, 2),
        ("A", 3): (2, 1, 0.5, 1.0, 10),
        ("A", 11): (2, 0, 0.0, 0.5, 11),
        ("A", 12): (1, 1, 1.0, 0.5, 100_011),
        (None, 0): (0, 0, 0.0, 1.0, 19),
        (None, 20): (1, 0, 0.0, 1.0, 100_019),
    }


def test_without_late_entrants_curves_are_the_usual_ones(spark):
    draw = random.Random(4)
    rows = [(D(2005, 1, 1) + dt.timedelta(draw.randrange(200)), draw.randrange(90), draw.random() < 0.5, {"market": draw.choice("AB")}) for _ in range(800)]
    subs = subscriptions(spark, rows)
    usual = {(r.market, r.tenure): r for r in life_table(subs, ["market"]).collect()}
    late = curve_variants.delayed_entry_curves(subs).collect()
    assert len(late) == len(usual)
    for r in late:
        u = usual[r.market, r.tenure]
        assert (r.n_at_risk, r.n_stopped, r.end_tenure) == (u.n_at_risk, u.n_stopped, u.end_tenure)
        assert (r.hazard, r.survival) == pytest.approx((u.hazard, u.survival))


def test_a_different_channel_mix_is_no_market_effect(spark):
    # In both markets a third of WEB and two thirds of DLR lines stop after 10 days.
    rows = []
    for market, channel, n in [("A", "WEB", 30), ("A", "DLR", 90), ("B", "WEB", 90), ("B", "DLR", 30)]:
        share = {"WEB": 1, "DLR": 2}[channel]
        rows += [(D(2005, 1, 1), 10 if i % 3 < share else 50, i % 3 < share, {"market": market, "channel": channel}) for i in range(n)]
    subs = subscriptions(spark, rows)
    plain = {r.market: r.survival for r in life_table(subs, ["market"]).where("tenure = 50").collect()}
    adjusted = {r.market: r.survival for r in curve_variants.adjusted_curves(subs).where("tenure = 50").collect()}
    assert plain == {"A": pytest.approx(1 - 70 / 120), "B": pytest.approx(1 - 50 / 120)}
    assert adjusted == {"A": pytest.approx(0.5), "B": pytest.approx(0.5)}


def test_bands_hold_the_true_curve(spark):
    draw = np.random.default_rng(3)
    samples, size, hazard = 400, 150, 0.05
    life, seen = draw.geometric(hazard, samples * size) - 1, draw.integers(5, 60, samples * size)
    rows = [(D(2005, 1, 1), int(min(a, b)), bool(a <= b), {"market": f"{i // size}"}) for i, (a, b) in enumerate(zip(life, seen))]
    bands = curve_variants.survival_bands(subscriptions(spark, rows)).where("tenure <= 40").toPandas()
    true = (1 - hazard) ** bands["tenure"]
    inside = ((bands["lower"] <= true) & (true <= bands["upper"])).groupby(bands["market"]).all()
    assert 0.93 <= inside.mean() <= 1
    assert ((bands["lower"] <= bands["survival"]) & (bands["survival"] <= bands["upper"])).all()
    assert (bands.loc[bands["tenure"] == 0, "se"] == 0).all()


def day_by_day(rows, hazards):
    """Account churn order from a list of every subscription's days."""
    accounts, found = {}, {}
    for i, (start, tenure, stopped, more) in enumerate(rows):
        accounts.setdefault(more["account"], []).append((i, start, tenure, stopped))
    for account, lines in accounts.items():
        if account is None or len(lines) < 2:
            continue
        for i, start, tenure, stopped in lines:
            for d in range(tenure + 1):
                day = start + dt.timedelta(d)
                since = [(day - s - dt.timedelta(t)).days for j, s, t, stop in lines if j != i and stop and s + dt.timedelta(t) <= day]
                band = max(b for b in (0, 1, 31, 91) if b <= min(since)) if since else None
                sums = found.setdefault(("small" if len(lines) < 10 else "large", band), [0, 0, 0.0])
                sums[0] += 1
                sums[1] += stopped and d == tenure
                sums[2] += hazards.get(d, 0)
    return found


def test_account_order_matches_going_day_by_day(spark, monkeypatch):
    draw = random.Random(9)
    rows = []
    for account in [None, *range(60)]:
        for _ in range(draw.choice([1, 2, 3, 12])):
            start = D(2005, 1, 1) + dt.timedelta(draw.choice([0, 0, draw.randrange(300)]))
            rows.append((start, draw.choice([0, 30, draw.randrange(250)]), draw.random() < 0.6, {"account": account}))
    cells = subscriptions(spark, rows).groupBy("account_id", "start_date", "tenure", "stopped").count().withColumnRenamed("count", "n")
    hazards = {d: 0.001 * (d % 7) for d in range(0, 250, 3)}
    table = spark.createDataFrame(list(hazards.items()), "tenure int, hazard double")
    expected = day_by_day(rows, hazards)
    monkeypatch.setattr("churnscope.operators.strata.LARGEST", 5)
    found = {(r.account_size, r.since_stop): r for r in exposure.account_churn_order(cells, table).collect()}
    assert found.keys() == expected.keys()
    for key, (risk_days, n_stops, sum_of_hazards) in expected.items():
        r = found[key]
        assert (r.risk_days, r.n_stops, r.expected) == (risk_days, n_stops, pytest.approx(sum_of_hazards))
        assert r.ratio == (pytest.approx(n_stops / sum_of_hazards) if sum_of_hazards else None)


def test_lines_that_follow_each_other_show(spark):
    draw = random.Random(1)
    rows = []
    for account in range(400):
        first = draw.randrange(300)
        second = first + draw.randrange(1, 20) if draw.random() < 0.5 else draw.randrange(300)
        rows += [(D(2005, 1, 1), t, True, {"account": account}) for t in (first, second)]
    subs = subscriptions(spark, rows)
    cells = subs.groupBy("account_id", "start_date", "tenure", "stopped").count().withColumnRenamed("count", "n")
    ratio = {r.since_stop: r.ratio for r in exposure.account_churn_order(cells, life_table(subs)).collect()}
    assert ratio[1] > 2 > 1 > ratio[None]


CHANGES = "customer_id long, changed_on date, monthly_fee double"


def test_fee_changes_last_until_the_next(spark):
    start = D(2005, 1, 1)
    day = lambda d: start + dt.timedelta(d)
    subs = subscriptions(spark, [(start, 300, True, {}), (start, 99, True, {}), (start, 50, False, {"fee": 9999.0}), (start, 20, False, {"fee": None})])
    changes = [
        *[(0, day(100), 25.0), (0, day(100), 25.0), (0, day(250), 22.0)],  # a copy; 90 new days, 60 old ones, then a cut
        *[(1, day(10), 15.0), (1, day(60), 15.0), (1, day(80), None), (1, day(90), 30.0)],  # a cut; equal, to and from unknown
        *[(2, day(5), 30.0), (3, day(5), 30.0), (7, day(5), 30.0)],
    ]
    found = exposure.fee_change_effects(subs, spark.createDataFrame(changes, CHANGES)).collect()
    assert {r.effect: (r.risk_days, r.n_stops) for r in found} == {"raise_new": (90, 0), "raise_old": (60, 0), "cut_new": (51 + 50, 1), "cut_old": (0, 0)}
    assert [r.effect for r in found if r.hazard_ratio is not None] == ["cut_new"]


def test_a_planted_fee_effect_is_recovered(spark):
    draw = np.random.default_rng(5)
    rows, changes = [], []
    for i in range(6000):
        market, changed = "AB"[i % 2], int(draw.integers(0, 200)) if i % 3 else None
        hazard = np.full(300, {"A": 0.002, "B": 0.006}[market])
        if changed is not None:
            hazard[changed : changed + 90] *= 3
            changes.append((i, D(2005, 1, 1) + dt.timedelta(changed), 30.0))
        stops = np.flatnonzero(draw.random(300) < hazard)
        rows.append((D(2005, 1, 1), int(stops[0]) if len(stops) else 299, len(stops) > 0, {"market": market}))
    found = exposure.fee_change_effects(subscriptions(spark, rows), spark.createDataFrame(changes, CHANGES)).collect()
    ratio = {r.effect: r.hazard_ratio for r in found}
    assert ratio["raise_new"] == pytest.approx(3, rel=0.12) and ratio["raise_old"] == pytest.approx(1, rel=0.15)
    assert ratio["cut_new"] is None


def test_hazard_ratios_have_the_greatest_likelihood():
    draw = np.random.default_rng(8)
    at_risk = draw.integers(1, 40, (60, 4))
    stops = draw.binomial(at_risk, 0.05 * np.array([1, 2, 1, 0]))
    ratios = exposure.hazard_ratios(at_risk, stops)
    assert ratios[0] == 1 and math.isnan(ratios[3])

    def likelihood(r):
        return sum(s @ np.log(r) - s.sum() * np.log(n[:3] @ r) for n, s in zip(at_risk, stops[:, :3]))

    for change in itertools.product([0.99, 1, 1.01], repeat=2):
        assert likelihood(ratios[:3] * [1, *change]) <= likelihood(ratios[:3]) + 1e-9


def cost(n, s):
    h = s / n
    return -2 * ((s * math.log(h) if s else 0) + ((n - s) * math.log(1 - h) if n > s else 0))


def test_periods_match_trying_all_partitions():
    draw = np.random.default_rng(2)
    for _ in range(60):
        size = int(draw.integers(1, 9))
        n = draw.integers(1, 200, size)
        s = draw.binomial(n, np.where(np.arange(size) < size // 2, draw.random(), draw.random()))
        tried = []
        for breaks in itertools.chain.from_iterable(itertools.combinations(range(1, size), k) for k in range(size)):
            cuts = [0, *breaks, size]
            total = sum(cost(n[a:b].sum(), s[a:b].sum()) + 3 * math.log(size) for a, b in itertools.pairwise(cuts))
            tried.append((round(total, 7), len(cuts), cuts[:-1]))
        assert phases.best_periods(n, s) == min(tried)[2]


def test_ties_go_to_the_earliest_break():
    # Moving the middle day to either side gives mirror images.
    assert phases.best_periods(np.array([1000, 1000, 1000]), np.array([0, 500, 1000]), penalty=1000) == [0, 1]


def test_planted_breaks_are_found_and_flat_series_stay_whole(spark):
    first = D(2005, 1, 1)
    days = [(market, first + dt.timedelta(i), 1000, 50 if market == "flat" or i < 70 else 90) for market in ("flat", "broken") for i in range(200)]
    table = spark.createDataFrame(days, "market string, day date, n_at_risk long, n_stops long")
    found = {(r.market, r.first_day): (r.last_day, r.n_at_risk, r.hazard) for r in phases.steady_periods(table, "day", ["market"]).collect()}
    last, cut = first + dt.timedelta(199), first + dt.timedelta(70)
    assert found == {
        ("flat", first): (last, 200_000, 0.05),
        ("broken", first): (cut - dt.timedelta(1), 70_000, 0.05),
        ("broken", cut): (last, 130_000, 0.09),
    }


def test_days_at_risk_fill_the_gaps(spark):
    rows = [(D(2005, 1, 1), t, stopped, {}) for t, stopped in [(1, True), (1, False), (4, True)]]
    days = phases.days_at_risk(tenure_counts(subscriptions(spark, rows)))
    assert sorted(tuple(r) for r in days.collect()) == [(0, 3, 0), (1, 3, 1), (2, 1, 0), (3, 1, 0), (4, 1, 1)]
