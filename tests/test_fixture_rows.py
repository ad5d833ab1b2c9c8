"""Exact results on the twelve hand-written subscriptions."""

import datetime as dt
from fractions import Fraction as Q

import pytest

from churnscope.operators import compare, hazards, lifetable, measures, profiling, value
from churnscope.operators.state import current_state, eligible_subscriptions, with_clean_codes
from tests.fixture import extract

STRATA = ["market", "channel"]


@pytest.fixture(scope="module")
def current(spark):
    return with_clean_codes(current_state(extract(spark)))


@pytest.fixture(scope="module")
def eligible(current):
    return eligible_subscriptions(current)


def close(a, b):
    return a is not None and abs(float(a) - float(b)) < 1e-12


def test_life_table(eligible):
    rows = lifetable.life_table(eligible).orderBy("tenure").collect()
    expected = [
        (0, 1, 1, 10, Q(1, 10), 1, 49, 50),
        (50, 1, 1, 9, Q(1, 9), Q(9, 10), 99, 50),
        (100, 2, 1, 8, Q(1, 8), Q(4, 5), 199, 100),
        (200, 1, 1, 6, Q(1, 6), Q(7, 10), 364, 165),
        (365, 2, 1, 5, Q(1, 5), Q(7, 12), 399, 35),
        (400, 1, 1, 3, Q(1, 3), Q(7, 15), 680, 281),
        (681, 1, 0, 2, 0, Q(14, 45), 939, 259),
        (940, 1, 0, 1, 0, Q(14, 45), 100939, 100000),
    ]
    assert len(rows) == len(expected)
    for row, (t, n, s, r, h, surv, end, days) in zip(rows, expected):
        assert (row.tenure, row.n_subs, row.n_stopped, row.n_at_risk, row.end_tenure, row.n_days) == (t, n, s, r, end, days)
        assert close(row.hazard, h) and close(row.survival, surv)


def test_stratified_life_table(eligible):
    rows = {(r.market, r.tenure): r for r in lifetable.life_table(eligible, STRATA).collect()}
    expected = {
        ("NORTH", 0): (6, Q(1, 6), 1, 100),
        ("NORTH", 100): (5, Q(1, 5), Q(5, 6), 265),
        ("NORTH", 365): (3, Q(1, 3), Q(2, 3), 575),
        ("NORTH", 940): (1, 0, Q(4, 9), 100000),
        ("SOUTH", 0): (3, 0, 1, 50),
        ("SOUTH", 50): (3, Q(1, 3), 1, 150),
        ("SOUTH", 200): (2, Q(1, 2), Q(2, 3), 200),
        ("SOUTH", 400): (1, 1, Q(1, 3), 100000),
        ("EAST", 0): (1, 0, 1, 681),
        ("EAST", 681): (1, 0, 1, 100000),
    }
    assert set(rows) == set(expected)
    for key, (risk, h, surv, days) in expected.items():
        row = rows[key]
        assert row.n_at_risk == risk and row.n_days == days
        assert close(row.hazard, h) and close(row.survival, surv)


def test_profiles(current):
    stops = {r.stop_type: (r.n, r.min_customer_id, r.max_customer_id) for r in profiling.stop_type_profile(current).collect()}
    assert stops == {None: (3, 4, 10), "": (1, 5, 5), "I": (1, 2, 2), "M": (1, 7, 7), "V": (6, 1, 12)}
    years = {r.year: (r.n_starts, r.n_stops) for r in profiling.starts_stops_by_year(current).collect()}
    assert years == {None: (0, 4), 2003: (1, 0), 2004: (4, 3), 2005: (4, 1), 2006: (3, 4)}


def test_point_hazards(current, eligible):
    h = hazards.hazard_at_tenure(eligible, 100).first()
    assert (h.k, h.n_at_risk, h.n_stops) == (100, 8, 1) and close(h.hazard, Q(1, 8))
    s = hazards.observed_survival(eligible, 100).first()
    assert (s.n, s.n_early_stops) == (10, 2) and close(s.share, Q(4, 5))
    d = hazards.hazard_on_date(current, dt.date(2006, 2, 15), 365).first()
    assert (d.n_at_risk, d.n_stops) == (2, 1) and close(d.hazard, Q(1, 2))


def test_empty_risk_set_gives_nulls(eligible):
    h = hazards.hazard_at_tenure(eligible, 5000).first()
    assert (h.n_at_risk, h.n_stops, h.hazard) == (0, None, None)


def test_group_summary(eligible):
    got = {r.market: (r.n, r.mean_tenure, r.n_active) for r in profiling.group_summary(eligible).collect()}
    assert got["NORTH"][0] == 6 and close(got["NORTH"][1], Q(1870, 6)) and got["NORTH"][2] == 3
    assert got["SOUTH"][0] == 3 and close(got["SOUTH"][1], Q(650, 3)) and got["SOUTH"][2] == 0
    assert got["EAST"] == (1, 681.0, 1)


def test_counts_as_of(eligible):
    got = sorted((r.tenure, r.n_subs, r.n_stopped) for r in compare.counts_as_of(eligible, dt.date(2004, 12, 31)).collect())
    assert got == [(0, 1, 1), (60, 1, 0), (100, 1, 1), (213, 1, 0)]


def test_revenue(current, eligible):
    table = lifetable.life_table(eligible, STRATA)
    rates = value.revenue_rates(current, STRATA)
    got = {r.market: r.daily_revenue for r in rates.collect()}
    assert set(got) == {"NORTH", "SOUTH"} and close(got["NORTH"], 1.25) and close(got["SOUTH"], 2.5)
    first = {r.market: r.revenue for r in value.new_customer_revenue(table, rates, STRATA).collect()}
    valued = value.valued_life_table(eligible, STRATA)
    single_pass = {r.market: r.revenue for r in value.first_year_value(valued, STRATA).collect()}
    assert set(single_pass) == set(first) and single_pass["EAST"] is None
    assert all(close(single_pass[m], first[m]) for m in ("NORTH", "SOUTH"))
    assert close(first["NORTH"], Q(9625, 24)) and close(first["SOUTH"], 775) and first["EAST"] is None
    cohort = {r.market: (r.revenue_starters, r.revenue_active) for r in value.cohort_revenue(current, table, rates, dt.date(2005, 12, 28), STRATA).collect()}
    assert close(cohort["NORTH"][0], 456.25) and close(cohort["NORTH"][1], 456.25)
    assert close(cohort["SOUTH"][0], 500) and close(cohort["SOUTH"][1], 0)
    single = {r.market: (r.n_starters, r.n_active, r.revenue_starters, r.revenue_active) for r in value.cohort_value(current, dt.date(2005, 12, 28), STRATA).collect()}
    assert set(single) == {"NORTH", "SOUTH"} and single["NORTH"][:2] == (1, 1) and single["SOUTH"][:2] == (1, 0)
    assert close(single["NORTH"][2], 456.25) and close(single["NORTH"][3], 456.25)
    assert close(single["SOUTH"][2], 500) and close(single["SOUTH"][3], 0)
    base = {r.market: r for r in value.customer_base_revenue(valued, STRATA).collect()}
    assert close(base["NORTH"].revenue, 1343.75)
    assert close(base["SOUTH"].revenue, 0) and base["SOUTH"].revenue_per_active is None
    assert base["EAST"].revenue is None


def test_remaining_days(eligible):
    table = lifetable.life_table(eligible, STRATA)
    got = {r.tenure: r.remaining_days for r in measures.expected_remaining_days(table, STRATA).collect() if r.market == "NORTH"}
    assert close(got[0], Q(1925, 6)) and close(got[100], 345) and close(got[365], 365) and close(got[940], 365)


def test_overall_measures(eligible):
    table = lifetable.life_table(eligible)
    at = measures.survival_at_days(table, [], [390]).first()
    assert close(at.survival, Q(7, 12))
    assert measures.median_tenure(table, []).first().median_tenure == 365
    assert close(measures.truncated_mean_tenure(table).first().mean_days, 290.5)
    assert close(profiling.mean_stopped_tenure(eligible, []).first().mean_tenure, Q(1115, 6))


def test_curve_that_never_halves_has_no_median(spark):
    rows = [(i, dt.date(2005, 1, 1), None, None, "X", "Y", 10.0, 100 + i) for i in range(1, 5)]
    table = lifetable.life_table(eligible_subscriptions(current_state(extract(spark, rows))))
    assert measures.median_tenure(table, []).first().median_tenure is None


def test_empty_input_gives_empty_table(spark):
    empty = eligible_subscriptions(current_state(extract(spark, [])))
    assert lifetable.life_table(empty).count() == 0


def test_cohort_member_outside_the_window_has_no_curve(spark):
    from tests.fixture import ROWS

    # A made-up starter of the cohort day with a negative tenure, alone in its market.
    rows = ROWS + [(13, dt.date(2005, 12, 28), dt.date(2005, 12, 25), "V", "West", "Web", 20.0, -3)]
    cur = with_clean_codes(current_state(extract(spark, rows)))
    single = {r.market: r for r in value.cohort_value(cur, dt.date(2005, 12, 28), STRATA).collect()}
    table = lifetable.life_table(eligible_subscriptions(cur), STRATA)
    joined = {r.market: r for r in value.cohort_revenue(cur, table, value.revenue_rates(cur, STRATA), dt.date(2005, 12, 28), STRATA).collect()}
    assert set(single) == set(joined) == {"NORTH", "SOUTH", "WEST"}
    assert single["WEST"].n_starters == 1 and single["WEST"].revenue_starters is None
    for market in ("NORTH", "SOUTH"):
        assert close(single[market].revenue_starters, joined[market].revenue_starters)
