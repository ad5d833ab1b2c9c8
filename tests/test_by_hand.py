"""Results worked out by hand for a folder with the twelve hand-written
subscriptions, their codes in varied spelling, and small code tables."""

import datetime as dt
import math

import pytest

from churnscope.plans import curves, exposure, hazards, measures, profiles, value
from churnscope.sources import CHANNELS_SCHEMA, MARKETS_SCHEMA, STOP_CODES_SCHEMA, SUBSCRIPTION_SCHEMA
from tests.fixture import ROWS, extract

D, T = dt.date, dt.datetime
MARKETS = {"North": " hbr", "South": "RDG ", "East": None}
CHANNELS = {"Dealer": "dlr", "Mail": "WEB", "Store": "kiosk"}
TAIL = 99_999


def write_codes(spark, folder):
    tables = {
        "markets": ([(m, m, D(2000, 1, 1)) for m in ("HBR", "RDG")], MARKETS_SCHEMA),
        "channels": ([("DLR", "Dealer", "indirect"), ("WEB", "Web shop", "direct")], CHANNELS_SCHEMA),
        "stop_codes": ([("V", "Left", "voluntary"), ("I", "Did not pay", "involuntary")], STOP_CODES_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("by-hand"))
    rows = [(i, start, stop, kind, MARKETS[m], CHANNELS[c], fee, tenure) for i, start, stop, kind, m, c, fee, tenure in ROWS]
    extract(spark, rows).write.parquet(f"{path}/subscriptions.parquet")
    write_codes(spark, path)
    return path


def same(frame, expected):
    """Whether the rows are these, in any order; numbers up to rounding."""
    key = lambda row: [str(v) for v in row if not isinstance(v, float)]
    found = sorted((tuple(r) for r in frame.collect()), key=key)
    assert len(found) == len(expected)
    for row, wanted in zip(found, sorted((tuple(float(v) if isinstance(f, float) else v for f, v in zip(found[0], w)) for w in expected), key=key)):
        assert row == tuple(pytest.approx(v) if isinstance(v, float) else v for v in wanted)


#: at risk, hazard, survival and end per stratum and tenure
CURVES = {
    "north": [(0, 6, 1 / 6, 1.0, 99), (100, 5, 1 / 5, 5 / 6, 364), (365, 3, 1 / 3, 2 / 3, 939), (940, 1, 0.0, 4 / 9, 940 + TAIL)],
    "south": [(0, 3, 0.0, 1.0, 49), (50, 3, 1 / 3, 1.0, 199), (200, 2, 1 / 2, 2 / 3, 399), (400, 1, 1.0, 1 / 3, 400 + TAIL)],
    "east": [(0, 1, 0.0, 1.0, 680), (681, 1, 0.0, 1.0, 681 + TAIL)],
}


def test_curves_by_market_and_channel_group(spark, folder):
    same(curves.curves_by_group(spark, folder), [(m, *r) for m, s in [("HBR", "north"), ("RDG", "south"), (None, "east")] for r in CURVES[s]])
    groups = [("indirect", "north"), ("direct", "south"), (None, "east")]
    same(curves.curves_by_channel_group(spark, folder), [(g, *r) for g, s in groups for r in CURVES[s]])


def test_curves_by_start_year(spark, folder):
    years = {
        2004: [(0, 4, 1 / 4, 1.0, 99), (100, 3, 1 / 3, 3 / 4, 399), (400, 2, 1 / 2, 1 / 2, 939), (940, 1, 0.0, 1 / 4, 940 + TAIL)],
        2005: [(0, 4, 0.0, 1.0, 199), (200, 4, 1 / 4, 1.0, 364), (365, 3, 1 / 3, 3 / 4, 680), (681, 1, 0.0, 1 / 2, 681 + TAIL)],
        2006: [(0, 2, 0.0, 1.0, 49), (50, 2, 1 / 2, 1.0, 99), (100, 1, 0.0, 1 / 2, 100 + TAIL)],
    }
    same(curves.curves_by_start_year(spark, folder), [(y, *r) for y, rows in years.items() for r in rows])


def test_curves_as_of_past_cutoffs(spark, folder):
    found = curves.curves_as_of(spark, folder).where("cutoff < '2006-01-01'")
    end_2004 = [(0, 4, 1 / 4, 1.0, 59), (60, 3, 0.0, 3 / 4, 99), (100, 2, 1 / 2, 3 / 4, 212), (213, 1, 0.0, 3 / 8, 213 + TAIL)]
    # 4 and 8 had been there for three days, 3 and 10 for 319, and 6 for 578.
    end_2005 = [
        *[(0, 8, 1 / 8, 1.0, 2), (3, 7, 0.0, 7 / 8, 99), (100, 5, 1 / 5, 7 / 8, 318)],
        *[(319, 4, 0.0, 7 / 10, 399), (400, 2, 1 / 2, 7 / 10, 577), (578, 1, 0.0, 7 / 20, 578 + TAIL)],
    ]
    same(found, [(D(2004, 12, 31), *r) for r in end_2004] + [(D(2005, 12, 31), *r) for r in end_2005])


def test_survival_given_a_tenure(spark, folder):
    north, south, east = ("HBR", "DLR"), ("RDG", "WEB"), (None, "KIOSK")
    given_365 = [(*north, 365, 2 / 3, 939, 1.0), (*north, 940, 4 / 9, 940 + TAIL, 2 / 3), (*south, 400, 1 / 3, 400 + TAIL, 1 / 2), (*east, 681, 1.0, 681 + TAIL, 1.0)]
    same(measures.conditional_survival(spark, folder), given_365)
    conditional = {940: 2 / 3, 400: 1 / 2}
    every = [(*keys, t, s, end, conditional.get(t, 1.0)) for keys, c in [(north, "north"), (south, "south"), (east, "east")] for t, _, _, s, end in CURVES[c]]
    same(measures.conditional_curve(spark, folder), every)


def test_counts_side_by_side(spark, folder):
    north = {0: (1, 1), 100: (2, 1), 365: (2, 1), 940: (1, 0)}
    south = {50: (1, 1), 200: (1, 1), 400: (1, 1)}
    tenures = [0, 50, 100, 200, 365, 400, 681, 940]
    same(hazards.counts_by_group(spark, folder), [(t, *north.get(t, (0, 0)), *south.get(t, (0, 0)), 0, 0, 0, 0) for t in tenures])
    years = [{50: (1, 1), 100: (1, 0)}, {200: (1, 1), 365: (2, 1), 681: (1, 0)}, {0: (1, 1), 100: (1, 1), 400: (1, 1), 940: (1, 0)}]
    of = lambda t, some: [sum(y.get(t, (0, 0))[i] for y in some) for i in (0, 1)]
    same(hazards.counts_by_start_year(spark, folder), [(t, *of(t, years[2:]), *of(t, years[1:2]), *of(t, years[:1])) for t in tenures])
    same(hazards.counts_by_lookback(spark, folder), [(t, *of(t, years[:1]), *of(t, years[:2]), *of(t, years)) for t in tenures])


def test_hazards_by_date_and_lookback(spark, folder):
    trend = [(D(2005, 6, 1), 1, 0, 0.0), (D(2005, 11, 1), 1, 0, 0.0), (D(2006, 2, 15), 2, 1, 0.5), (D(2006, 12, 28), 1, 0, 0.0)]
    same(hazards.hazard_trend(spark, folder), trend)
    # Four anniversaries are too few for a break.
    same(exposure.hazard_change_points(spark, folder), [(D(2005, 6, 1), D(2006, 12, 28), 5, 1, 0.2)])
    since = {
        D(2006, 1, 1): [(50, 2, 1), (100, 1, 0)],
        D(2005, 1, 1): [(50, 6, 1), (100, 5, 0), (200, 4, 1), (365, 3, 1), (681, 1, 0)],
        D(2004, 1, 1): [(0, 10, 1), (50, 9, 1), (100, 8, 1), (200, 6, 1), (365, 5, 1), (400, 3, 1), (681, 2, 0), (940, 1, 0)],
    }
    expected = []
    for first, rows in since.items():
        for t, n, d in rows:
            se = math.sqrt(d / n * (1 - d / n) / n)
            expected.append((first, t, n, d, d / n, se, max(0.0, d / n - 1.96 * se), min(1.0, d / n + 1.96 * se)))
    same(hazards.hazard_confidence(spark, folder), expected)


def test_profiles(spark, folder):
    same(value.fee_summary(spark, folder), [("HBR", "DLR", 1, 38.0, 1.25), ("RDG", "WEB", 1, 76.0, 2.5)])
    tenures = [(-5, 1, 12), (0, 1, 1), (50, 1, 7), (100, 2, 2), (200, 1, 8), (276, 1, 11), (365, 2, 3), (400, 1, 9), (681, 1, 10), (940, 1, 6)]
    same(profiles.tenure_profile(spark, folder), tenures)
    months = {(2004, 3): (1, 1, 1), (2004, 6): (1, 1, 1), (2004, 9): (1, 1, 1), (2004, 11): (1, 1, 1), (2005, 2): (2, 1, 1), (2005, 12): (2, 1, 0.5), (2006, 3): (1, 1, 1), (2006, 9): (1, 1, 1)}
    # The two stops alone in their month, on days 0 and 50, end curves that hold 1 from there on.
    same(curves.start_month_survival(spark, folder), [(D(*m, 1), n, float(a), float(b)) for m, (n, a, b) in months.items()])
    head = [(r.tenure, r.n_subs, r.n_stopped, r.n_at_risk, r.end_tenure, r.n_days) for r in curves.life_table_head(spark, folder).collect()]
    assert head[:3] == [(0, 1, 1, 10, 49, 50), (50, 1, 1, 9, 99, 50), (100, 2, 1, 8, 199, 100)] and len(head) == 8


def test_stop_reasons(spark, folder):
    reasons = [("HBR", "V", "voluntary", 2, 182.5, 2 / 3), ("HBR", "I", "involuntary", 1, 100.0, 1 / 3), ("RDG", "V", "voluntary", 2, 300.0, 2 / 3), ("RDG", "M", None, 1, 50.0, 1 / 3)]
    same(profiles.stop_reasons_by_market(spark, folder), reasons)
    causes = [(0, 10, 1, 0, 0), (50, 9, 0, 0, 1), (100, 8, 0, 1, 0), (200, 6, 1, 0, 0), (365, 5, 1, 0, 0), (400, 3, 1, 0, 0), (681, 2, 0, 0, 0), (940, 1, 0, 0, 0)]
    same(profiles.cause_specific_hazards(spark, folder), [(t, n, *(float(d / n) for d in stops)) for t, n, *stops in causes])


def test_extract_runs(spark, tmp_path):
    """Four subscriptions seen by two runs and a late correction."""
    first, main, late = T(2006, 9, 30, 23), T(2006, 12, 28, 22), T(2007, 1, 5, 8)
    row = lambda i, at, stop=None, kind=None, tenure=30, market="HBR", channel="DLR": (i, i, D(2006, 8, 1), stop, kind, market, channel, 30.0, tenure, "Plan", at)
    rows = [
        *[row(1, first), row(1, main, D(2006, 12, 1), " v"), row(1, main, D(2006, 12, 1), " v")],  # a copy
        *[row(2, first, kind=""), row(2, main), row(2, late, None, "I")],  # stopped without a date
        *[row(3, main, D(2006, 7, 1), "V", -31), row(4, main, market="XX", channel="??")],
    ]
    spark.createDataFrame(rows, SUBSCRIPTION_SCHEMA).write.parquet(f"{tmp_path}/subscriptions.parquet")
    write_codes(spark, tmp_path)
    runs = [(D(2006, 9, 30), 2, 0, 2, 0), (D(2006, 12, 28), 5, 1, 4, 3), (D(2007, 1, 5), 1, 0, 1, 1)]
    same(profiles.extract_run_summary(spark, str(tmp_path)), runs)
    same(profiles.late_stop_corrections(spark, str(tmp_path)), [(1, D(2006, 12, 1), "V", first, main, 27), (2, None, "I", main, late, None)])
    same(profiles.quarantined_rows_summary(spark, str(tmp_path)), [("missing_stop_date", "HBR", 1, 2), ("negative_tenure", "HBR", 1, 3), ("unknown_market", "XX", 1, 4)])
