"""Life tables, stop-reason incidence and monthly churn of random extracts against brute-force computations.

The extracts are made up for the test: random starts, tenures and stop codes,
with repeated rows, superseded runs, negative tenures and empty codes.
"""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from churnscope.operators.lifetable import life_table
from churnscope.operators.measures import expected_remaining_days
from churnscope.operators.state import current_state, eligible_subscriptions, with_clean_codes
from churnscope.sources import SUBSCRIPTION_SCHEMA

RUNS = [dt.datetime(2006, 6, 30, 23), dt.datetime(2006, 12, 28, 22), dt.datetime(2007, 1, 5, 9)]
row = st.tuples(
    st.integers(1, 25),  # customer
    st.integers(0, 2),  # run
    st.integers(-400, 1000),  # start offset from 2004-01-01
    st.integers(-3, 60),  # tenure
    st.sampled_from([None, "", " ", "V", "i", " M "]),
    st.sampled_from(["HBR", " hbr", None, "RDG"]),
    st.integers(1, 2),  # copies
)


def brute_force(rows):
    latest = {}
    for cid, run, start, tenure, stop, market, _ in rows:
        if cid not in latest or run > latest[cid][0]:
            latest[cid] = (run, start, tenure, stop, market)
    by_market = defaultdict(list)
    for run, start, tenure, stop, market in latest.values():
        if start >= 0 and tenure >= 0:
            key = market.strip().upper() if market is not None else None
            by_market[key].append((tenure, stop is not None and stop.strip() != ""))
    tables = {}
    for key, subs in by_market.items():
        tenures = sorted({t for t, _ in subs} | {0})
        survival, table = 1.0, {}
        for i, t in enumerate(tenures):
            at_risk = sum(1 for u, _ in subs if u >= t)
            stops = sum(1 for u, s in subs if u == t and s)
            hazard = stops / at_risk
            end = tenures[i + 1] - 1 if i + 1 < len(tenures) else t + 99999
            table[t] = (at_risk, hazard, survival, end)
            survival *= 1 - hazard
        tables[key] = table
    return tables


def remaining(table, t, horizon=365):
    def s(day):
        for u, (_, _, surv, end) in table.items():
            if u <= day <= end:
                return surv
    return sum(s(d) for d in range(t, t + horizon)) / table[t][2]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_life_table_matches_brute_force(spark, rows):
    # Copies of a (customer, run) are identical rows, as in the extract.
    first = {}
    for r in rows:
        first.setdefault((r[0], r[1]), r)
    full = []
    for (cid, run), (_, _, start, tenure, stop, market, copies) in first.items():
        record = (cid, 1, dt.date(2004, 1, 1) + dt.timedelta(days=start), None, stop, market, "DLR", 30.0, tenure, None, RUNS[run])
        full.extend([record] * copies)
    extract = spark.createDataFrame(full, SUBSCRIPTION_SCHEMA)
    rows_eligible = eligible_subscriptions(with_clean_codes(current_state(extract)))
    table = life_table(rows_eligible, ["market"])
    got = {(r.market, r.tenure): (r.n_at_risk, r.hazard, r.survival, r.end_tenure) for r in table.collect()}
    expected = brute_force(list(first.values()))
    want = {(m, t): v for m, tab in expected.items() for t, v in tab.items()}
    assert set(got) == set(want)
    for key, (risk, hazard, survival, end) in want.items():
        g = got[key]
        assert g[0] == risk and g[3] == end
        assert abs(g[1] - hazard) < 1e-12 and abs(g[2] - survival) < 1e-12
    days = {(r.market, r.tenure): r.remaining_days for r in expected_remaining_days(table, ["market"]).collect()}
    for (market, t), value in days.items():
        assert abs(value - remaining(expected[market], t)) < 1e-9


def brute_incidence(rows):
    latest = {}
    for cid, run, start, tenure, stop, market, _ in rows:
        if cid not in latest or run > latest[cid][0]:
            latest[cid] = (run, start, tenure, stop, market)
    by_market = defaultdict(list)
    for run, start, tenure, stop, market in latest.values():
        if start >= 0 and tenure >= 0:
            key = market.strip().upper() if market is not None else None
            by_market[key].append((tenure, (stop or "").strip().upper()))
    out = {}
    for key, subs in by_market.items():
        survival, total = 1.0, {"V": 0.0, "I": 0.0, "M": 0.0}
        for t in sorted({u for u, _ in subs} | {0}):
            at_risk = sum(1 for u, _ in subs if u >= t)
            here = [c for u, c in subs if u == t]
            for c in total:
                total[c] += survival * here.count(c) / at_risk
            out[(key, t)] = (total["V"], total["I"], total["M"])
            survival *= 1 - sum(1 for c in here if c) / at_risk
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_stop_reason_incidence_matches_brute_force(spark, rows):
    from churnscope.operators.hazards import stop_reason_incidence

    first = {}
    for r in rows:
        first.setdefault((r[0], r[1]), r)
    full = []
    for (cid, run), (_, _, start, tenure, stop, market, copies) in first.items():
        record = (cid, 1, dt.date(2004, 1, 1) + dt.timedelta(days=start), None, stop, market, "DLR", 30.0, tenure, None, RUNS[run])
        full.extend([record] * copies)
    extract = spark.createDataFrame(full, SUBSCRIPTION_SCHEMA)
    rows_eligible = eligible_subscriptions(with_clean_codes(current_state(extract)))
    got = {
        (r.market, r.tenure): (r.incidence_v, r.incidence_i, r.incidence_m)
        for r in stop_reason_incidence(rows_eligible, ["market"]).collect()
    }
    want = brute_incidence(list(first.values()))
    assert set(got) == set(want)
    for key, values in want.items():
        assert all(abs(a - b) < 1e-12 for a, b in zip(got[key], values)), key


def _month_starts(first, last):
    months, day = [], first.replace(day=1)
    while day <= last:
        months.append(day)
        day = dt.date(day.year + (day.month == 12), day.month % 12 + 1, 1)
    return months


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_monthly_churn_matches_brute_force(spark, rows):
    from churnscope.operators.profiling import monthly_churn

    first = {}
    for r in rows:
        first.setdefault((r[0], r[1]), r)
    full, latest = [], {}
    for (cid, run), (_, _, start, tenure, stop, market, copies) in first.items():
        start_date = dt.date(2004, 1, 1) + dt.timedelta(days=start)
        stopped = stop is not None and stop.strip() != ""
        # Half of the stopped rows carry their stop date; the rest stop on
        # start + tenure.
        stop_date = start_date + dt.timedelta(days=tenure) if stopped and cid % 2 == 0 else None
        record = (cid, 1, start_date, stop_date, stop, market, "DLR", 30.0, tenure, None, RUNS[run])
        full.extend([record] * copies)
        if cid not in latest or run > latest[cid][0]:
            latest[cid] = (run, start_date, tenure, start_date + dt.timedelta(days=tenure) if stopped else None)
    extract = spark.createDataFrame(full, SUBSCRIPTION_SCHEMA)
    lo, hi = dt.date(2004, 1, 1), dt.date(2005, 6, 20)
    got = {r.month: r for r in monthly_churn(current_state(extract), lo, hi).collect()}
    months = _month_starts(lo, hi)
    assert sorted(got) == months
    subs = [(s, stop) for _, s, t, stop in latest.values() if t >= 0]
    for m in months:
        after = _month_starts(m, m + dt.timedelta(days=40))[1]
        active = sum(1 for s, stop in subs if s < m and not (stop is not None and stop < m))
        starts = sum(1 for s, _ in subs if m <= s < after)
        stops = [s for s, stop in subs if stop is not None and m <= stop < after]
        r = got[m]
        assert (r.n_active_start, r.n_starts, r.n_stops) == (active, starts, len(stops))
        assert r.n_stops_from_base == sum(1 for s in stops if s < m)
