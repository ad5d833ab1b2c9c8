"""The legacy-report variants on the twelve hand-written subscriptions."""

import datetime as dt
from fractions import Fraction as Q

import pytest

from churnscope.operators import hazards, literal, value
from churnscope.operators.state import current_state, eligible_subscriptions, with_clean_codes
from churnscope.plans.curves import literal_revenue_forecasts
from tests.fixture import extract

STRATA = ["market", "channel"]


@pytest.fixture(scope="module")
def current(spark):
    return with_clean_codes(current_state(extract(spark)))


@pytest.fixture(scope="module")
def table(current):
    return literal.literal_stratified_life_table(eligible_subscriptions(current), STRATA, single_precision=False)


@pytest.fixture(scope="module")
def rates(current):
    return value.revenue_rates(current, STRATA)


def close(a, b):
    return a is not None and abs(float(a) - float(b)) < 1e-12


def test_literal_table(table):
    rows = {(r.market, r.tenure): (r.survival, r.n_days) for r in table.collect()}
    expected = {
        ("NORTH", 0): (1, 50), ("NORTH", 100): (Q(5, 6), 100), ("NORTH", 365): (Q(2, 3), 35), ("NORTH", 940): (Q(4, 9), None),
        ("SOUTH", 50): (None, 50), ("SOUTH", 200): (Q(2, 3), 165), ("SOUTH", 400): (Q(1, 3), 281),
        ("EAST", 681): (None, 259),
    }
    assert set(rows) == set(expected)
    for key, (surv, days) in expected.items():
        got_surv, got_days = rows[key]
        assert got_days == days
        assert (got_surv is None) if surv is None else close(got_surv, surv)


def test_single_precision_rounds_like_float(current):
    rounded = literal.literal_stratified_life_table(eligible_subscriptions(current), STRATA)
    south = {r.tenure: r.survival for r in rounded.collect() if r.market == "SOUTH"}
    assert south[200] != 2 / 3 and abs(south[200] - 2 / 3) < 1e-7


def test_literal_revenues(current, table, rates):
    first = {r.market: r.revenue for r in literal.literal_first_year_revenue(table, rates, STRATA).collect()}
    assert set(first) == {"NORTH", "SOUTH"}
    assert close(first["NORTH"], Q(500, 3)) and close(first["SOUTH"], 275)
    cohort = {r.market: (r.revenue_starters, r.revenue_active) for r in literal.literal_cohort_revenue(current, table, rates, dt.date(2005, 12, 28), STRATA).collect()}
    assert close(cohort["NORTH"][0], 43.75) and close(cohort["NORTH"][1], 43.75)
    assert cohort["SOUTH"] == (None, None)
    days = {r.tenure: r.remaining_days for r in literal.literal_remaining_days(table, STRATA).collect() if r.market == "NORTH"}
    assert close(days[0], Q(400, 3)) and close(days[100], 128) and close(days[365], 35) and days[940] is None
    base = {r.market: r.revenue for r in literal.literal_base_revenue(table, rates, STRATA).collect()}
    assert close(base["NORTH"], 203.75)


def test_literal_stop_test(current):
    rows = eligible_subscriptions(current)
    h = hazards.hazard_at_tenure(rows, 100, literal=True).first()
    assert (h.n_at_risk, h.n_stops) == (8, 2) and close(h.hazard, Q(1, 4))


def test_forecast_report(spark, tmp_path):
    extract(spark).write.parquet(str(tmp_path / "subscriptions.parquet"))
    report = {r.market: tuple(r)[2:] for r in literal_revenue_forecasts(spark, str(tmp_path)).collect()}
    single = lambda x: pytest.approx(x, rel=1e-6)
    # New start, base in total, per start and per active, cohort by starters and by actives.
    assert report == {
        "NORTH": (6, 3, single(500 / 3), single(203.75), single(203.75 / 6), single(203.75 / 3), single(43.75), single(43.75)),
        "SOUTH": (3, 0, single(275), single(0), single(0), None, None, None),
        "EAST": (1, 1, None, None, None, None, None, None),
    }
