"""Subscription history, billed rates, the forecast's backtest and the value
of active subscriptions on rows made up for the tests."""

import datetime as dt
import os

import pytest

from churnscope.operators.billing import billed_revenue_rates, billed_value, charge_lines, unusable_charges
from churnscope.operators.forecasts import active_subscription_value, base_plan, forecast_backtest, plan_cells
from churnscope.operators.history import subscription_versions
from churnscope.operators.state import eligible_subscriptions
from churnscope.plans import forecasts as plans
from churnscope.sources import CHARGES_SCHEMA, SUBSCRIPTION_SCHEMA
from tests.fixture import extract
from tests.helpers import assert_same_rows, duckdb_over

D = dt.date


def _run(day):
    return dt.datetime(2006, 12, day)


def test_a_version_begins_at_each_real_change(spark):
    start = D(2006, 1, 1)
    rows = [
        (1, 5, start, None, "", " north", "Web", 30.0, 10, None, _run(1)),
        (1, 5, start, None, "", " north", "Web", 30.0, 10, None, _run(1)),
        (1, 5, start, None, None, "NORTH", "web ", 30.0, 20, None, _run(2)),
        (1, 5, start, None, None, "NORTH", "WEB", None, 30, None, _run(3)),
        (1, 5, start, None, None, "NORTH", "WEB", 30.0, 40, None, _run(4)),
        (2, 5, start, start, "v", None, None, 30.0, 0, "Plan", _run(4)),
    ]
    found = subscription_versions(spark.createDataFrame(rows, SUBSCRIPTION_SCHEMA)).orderBy("customer_id", "version")
    assert [tuple(r) for r in found.select("customer_id", "version", "valid_from", "valid_to", "stop_type", "market", "monthly_fee").collect()] == [
        (1, 1, _run(1), _run(3), None, "NORTH", 30.0),
        (1, 2, _run(3), _run(4), None, "NORTH", None),
        (1, 3, _run(4), None, None, "NORTH", 30.0),
        (2, 1, _run(4), None, "V", None, 30.0),
    ]


def test_charges_count_once_and_unusable_ones_are_set_aside(spark):
    day = D(2006, 10, 1)
    charges = [
        (1, 5, day, 30, 40.0),
        (1, 5, day, 30, 40.0),
        (2, 5, day, 0, -10.0),
        (3, 5, day, 30, None),
        (4, 99, day, 30, 40.0),
        (5, 4, day, 30, 70.0),
    ]
    lines = charge_lines(spark.createDataFrame(charges, CHARGES_SCHEMA))
    rows = extract(spark)
    rates = {(r.market, r.channel): tuple(r)[2:] for r in billed_revenue_rates(rows, lines).collect()}
    # Subscription 4 started before 2006, so its charge sets no rate.
    assert rates == {
        ("North", "Dealer"): (1, 1, 30, 30.0, 1.0, pytest.approx(38 / 30.4)),
        ("South", "Mail"): (1, 0, 0, 0.0, None, pytest.approx(76 / 30.4)),
    }
    assert {(r.line_id, r.problem) for r in unusable_charges(lines, rows).collect()} == {
        (3, "no amount"),
        (4, "unknown subscription"),
    }


def test_backtest_compares_expected_with_actual_days(spark):
    eligible = eligible_subscriptions(extract(spark))
    found = {r.market: tuple(r)[2:] for r in forecast_backtest(eligible, D(2005, 12, 28)).collect()}
    # North: 100 days at 1, 216 at 0.8 and 49 at 0.8 * 2/3 for the start of the day itself.
    expected = 100 + 216 * 0.8 + 49 * 0.8 * 2 / 3 + 2 * 365
    assert found == {
        "North": (3, pytest.approx(expected), 365 + 49 + 365, pytest.approx(expected / 779)),
        "South": (1, pytest.approx(365.0), 200, pytest.approx(1.825)),
        "East": (1, pytest.approx(365.0), 365, pytest.approx(1.0)),
    }


def test_backtest_does_not_look_ahead(spark):
    eligible = eligible_subscriptions(extract(spark))
    cutoff = D(2005, 12, 28)
    moved = eligible.withColumn("stop_date", (eligible.stop_date + (eligible.stop_date > cutoff).cast("int")).cast("date"))
    columns = ["market", "n_base", "expected_days"]
    assert_same_rows(
        forecast_backtest(moved, cutoff).select(columns).toPandas(), forecast_backtest(eligible, cutoff).select(columns).toPandas()
    )


def test_account_totals_ignore_unknown_fees(spark):
    start = D(2006, 1, 1)
    rows = [
        (cid, account, start, None, None, None, "WEB", fee, 361, None, _run(28))
        for cid, account, fee in [(1, 7, 30.4), (2, 7, None), (3, 7, 9999.0), (4, 7, 0.0), (5, 8, None), (6, None, 30.4), (7, None, None)]
    ]
    eligible = eligible_subscriptions(spark.createDataFrame(rows, SUBSCRIPTION_SCHEMA))
    found = active_subscription_value(eligible).orderBy("customer_id").collect()
    assert [(r.remaining_days, r.revenue, r.account_active, r.account_revenue) for r in found] == [
        (365.0, pytest.approx(365.0), 4, pytest.approx(365.0)),
        (365.0, None, 4, pytest.approx(365.0)),
        (365.0, None, 4, pytest.approx(365.0)),
        (365.0, 0.0, 4, pytest.approx(365.0)),
        (365.0, None, 1, None),
        # Subscriptions without an account have totals of their own.
        (365.0, pytest.approx(365.0), 1, pytest.approx(365.0)),
        (365.0, None, 1, None),
    ]


def test_value_of_active_subscriptions_computes_remaining_days_once(spark):
    eligible = eligible_subscriptions(extract(spark))
    # Only the life table needs windows; the plan reads what it gave.
    assert "Window" not in active_subscription_value(eligible)._jdf.queryExecution().executedPlan().toString()
    assert active_subscription_value(eligible.where("false")).collect() == []


def _subscriptions(spark, rows):
    """Rows made up for the tests: id, start, tenure and stop type."""
    full = [(cid, cid, start, None, stop, "N", "WEB", 30.0, tenure, None, _run(28)) for cid, start, tenure, stop in rows]
    return spark.createDataFrame(full, SUBSCRIPTION_SCHEMA)


def test_billed_value_by_age(spark):
    starts = [(1, D(2006, 10, 1), 88, None), (2, D(2006, 11, 20), 5, "V"), (3, D(2006, 12, 10), 18, None), (4, D(2005, 12, 31), 362, None)]
    billed = [
        (D(2006, 9, 30), 5.0),  # before the start: first period
        (D(2006, 10, 31), 30.0),  # day 30
        (D(2006, 11, 1), 10.0),  # day 31
        (D(2006, 11, 2), -4.0),
        (D(2006, 11, 3), None),
        (D(2006, 12, 10), 99.0),  # the third period hasn't ended
    ]
    charges = [(i, 1, day, 30, amount) for i, (day, amount) in enumerate(billed)] + [(90, 3, D(2006, 12, 11), 30, 7.0), (91, 4, D(2006, 2, 1), 30, 7.0)]
    found = billed_value(_subscriptions(spark, starts), spark.createDataFrame(charges, CHARGES_SCHEMA)).orderBy("period")
    assert [tuple(r) for r in found.collect()] == [
        ("N", "WEB", 1, 2, 35.0, 17.5, 17.5),
        ("N", "WEB", 2, 1, 6.0, 6.0, 23.5),
    ]


def test_base_plan(spark):
    # Survival is 1 up to day 49 and 2/3 from then on.
    starts = [(1, D(2005, 12, 29), 364, None), (2, D(2006, 1, 7), 40, "V"), (3, D(2006, 11, 8), 50, None), (4, D(2006, 12, 18), 10, None)]
    plan = base_plan(plan_cells(eligible_subscriptions(_subscriptions(spark, starts)))).orderBy("day").collect()
    assert [r.day for r in plan] == list(range(30, 361, 30))
    assert [r.n_base for r in plan] == pytest.approx([3] + [8 / 3] * 11)
    assert [r.n_new for r in plan] == pytest.approx([2] + [4 / 3] * 9 + [7 / 3, 10 / 3])
    assert [r.n_starts for r in plan] == [2] + [0] * 9 + [1, 1]
    assert [r.n_stops for r in plan] == pytest.approx([0, 1] + [0] * 10)


def test_base_plan_without_recent_starts(spark):
    plan = base_plan(plan_cells(eligible_subscriptions(_subscriptions(spark, [(1, D(2004, 1, 1), 5, "V")])))).collect()
    assert {tuple(r)[3:] for r in plan} == {(0.0, 0.0, 0, 0.0)} and len(plan) == 12


def test_reruns_replace_the_tables(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "odd")
    for _ in range(2):
        plans.billed_revenue_rates_job(spark, data_dir, "rates_again", "charges_set_aside")
    expected = duckdb_over(data_dir).execute(plans.UNUSABLE_CHARGES_SQL).df()
    assert_same_rows(spark.table("charges_set_aside").toPandas(), expected)
    first = plans.subscription_history_job(spark, data_dir, "history_again").toPandas()
    assert_same_rows(plans.subscription_history_job(spark, data_dir, "history_again").toPandas(), first)
