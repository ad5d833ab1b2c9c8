"""Exact results of the calendar analyses on a few made-up subscriptions."""

import datetime as dt

import pytest

from churnscope.operators import calendar as cal
from churnscope.operators.lifetable import tenure_counts
from churnscope.operators.literal import literal_stratified_life_table
from churnscope.operators.state import current_state, eligible_subscriptions, with_clean_codes
from churnscope.sources import SUBSCRIPTION_SCHEMA
from tests.fixture import extract

D = dt.date
RUN = dt.datetime(2006, 12, 28, 22)

# customer_id, account_id, start_date, stop_date, stop_type, market, tenure
ROWS = [
    (1, 1, D(2005, 1, 30), D(2005, 2, 2), "v", " hbr", 3),  # replaced by 2 after 30 days
    (2, 1, D(2005, 3, 4), D(2005, 3, 4), "V", "HBR", 0),  # its own start does not replace it
    (3, 2, D(2006, 12, 27), None, "", "RDG", 1),
    (4, 2, D(2005, 1, 1), D(2005, 1, 3), "I", "RDG", 2),  # not replaced, but the account has 3
    (5, 3, D(2005, 1, 1), D(2005, 1, 2), "V", None, 1),  # replaced by 6, started the same day as the stop
    (6, 3, D(2005, 1, 2), D(2005, 1, 5), "V", "HBR", 3),
]


@pytest.fixture(scope="module")
def current(spark):
    rows = [(c, a, start, stop, kind, market, "WEB", 30.0, tenure, "Plan", RUN) for c, a, start, stop, kind, market, tenure in ROWS]
    return with_clean_codes(current_state(spark.createDataFrame(rows, SUBSCRIPTION_SCHEMA)))


def test_lost_and_replaced(current):
    rows = cal.lost_and_replaced_stops(current, eligible_subscriptions(current)).collect()
    assert {(r.market, r.stop_type): (r.n_stops, r.n_replaced, r.n_lost) for r in rows} == {
        ("HBR", "V"): (3, 1, 2),
        ("RDG", "I"): (1, 0, 0),
        (None, "V"): (1, 1, 0),
    }


def test_subscriptions_without_account_replace_nothing(spark):
    rows = [(i, None, D(2005, 1, i), stop, kind, "HBR", "WEB", 30.0, 3, "Plan", RUN) for i, stop, kind in [(1, D(2005, 1, 4), "V"), (2, None, None)]]
    table = spark.createDataFrame(rows, SUBSCRIPTION_SCHEMA)
    (row,) = cal.lost_and_replaced_stops(table, eligible_subscriptions(table)).collect()
    assert (row.n_stops, row.n_replaced, row.n_lost) == (1, 0, 1)


def test_hazard_by_tenure_and_month(current):
    eligible = eligible_subscriptions(current)
    rows = {(r.band, r.month): (r.n_at_risk, r.risk_days, r.n_stops) for r in cal.hazard_by_tenure_and_month(eligible).collect()}
    assert rows == {
        (0, D(2005, 1, 1)): (4, 2 + 3 + 2 + 4, 3),
        (0, D(2005, 2, 1)): (1, 2, 1),
        (0, D(2005, 3, 1)): (1, 1, 1),
        (0, D(2006, 12, 1)): (1, 2, 0),
    }
    split = cal.hazard_by_tenure_and_month(eligible, bands=(0, 2), cutoff=D(2005, 1, 4)).collect()
    assert {r.band: (r.n_at_risk, r.risk_days, r.n_stops) for r in split} == {0: (3, 6, 1), 2: (2, 2, 1)}


def test_market_difference(current):
    (row,) = cal.market_difference_test(tenure_counts(eligible_subscriptions(current), ["market"])).collect()
    # HBR has tenures 3, 0, 3 and RDG 1 (active) and 2; five at risk at first.
    assert (row.market_a, row.market_b, row.observed) == ("HBR", "RDG", 3)
    assert row.expected == pytest.approx(3 / 5 + 2 / 3 + 2)
    assert row.variance == pytest.approx(3 / 5 * 2 / 5 + 2 / 3 * 1 / 3)
    assert row.chi_square == pytest.approx((3 - row.expected) ** 2 / row.variance)


def test_legacy_life_table_reads_the_extract_once(spark):
    rows = literal_stratified_life_table(eligible_subscriptions(with_clean_codes(current_state(extract(spark)))))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 0 and plan.count("WindowGroupLimit") == 1
