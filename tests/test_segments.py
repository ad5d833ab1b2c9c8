"""Segments found by their churn, on made-up counts."""

import random

import pytest

from churnscope.operators.segments import survival_segments

ATTRIBUTES = ["market", "plan"]


def chi_square(part, rest):
    """Log-rank statistic of two lists of (tenure, stopped)."""
    excess = variance = 0.0
    for t in {t for t, stopped in part + rest if stopped}:
        a, b = (sum(u >= t for u, _ in side) for side in (part, rest))
        d_a, d_b = (sum(u == t and stopped for u, stopped in side) for side in (part, rest))
        n, d = a + b, d_a + d_b
        excess += d_a - d * a / n
        variance += d * a / n * (b / n) * (n - d) / (n - 1) if n > 1 else 0
    return excess**2 / variance if variance else 0


def grown(rows, total, depth=4):
    """Segments by splitting lists of (values, tenure, stopped)."""
    best = None
    for place in range(len(ATTRIBUTES)):
        for value in sorted({r[0][place] for r in rows}, key=lambda v: (v is None, v or "")):
            part, rest = [r for r in rows if r[0][place] == value], [r for r in rows if r[0][place] != value]
            if min(len(part), len(rest)) >= total / 100:
                found = chi_square([r[1:] for r in part], [r[1:] for r in rest])
                if found > 15 and (best is None or found > best[0] + 1e-6):
                    best = found, part, rest
    return [rows] if not depth or best is None else grown(best[1], total, depth - 1) + grown(best[2], total, depth - 1)


def test_segments_match_splitting_lists(spark):
    draw = random.Random(12)
    rows = []
    for _ in range(3000):
        values = draw.choice(["A", "B", "C", None]), draw.choice(["one", "two", None])
        daily = 0.001 * (4 if values[0] == "B" else 1) * (3 if values == ("A", "two") else 1)
        life = int(draw.expovariate(daily))
        rows.append((values, min(life, 600), life < 600))
    cells = {}
    for values, tenure, stopped in rows:
        n = cells.setdefault((*values, tenure), [0, 0])
        n[0] += 1
        n[1] += stopped
    table = spark.createDataFrame([(*k, *n) for k, n in cells.items()], "market string, plan string, tenure int, n_subs long, n_stopped long")
    found = {(r.market, r.plan): (r.n_subs, r.segment_subs, r.segment_survival_365) for r in survival_segments(table, ATTRIBUTES).collect()}
    expected = {}
    segments = grown(rows, len(rows))
    assert len(segments) >= 3
    for segment in segments:
        survival = 1.0
        for t in sorted({t for _, t, _ in segment}):
            following = min((u for _, u, _ in segment if u > t), default=t + 100_000)
            if following > 365:
                if t > 365:  # the first tenure lies beyond the day
                    survival = 1.0
                break
            survival *= 1 - sum(u == t and s for _, u, s in segment) / sum(u >= t for _, u, _ in segment)
        for values in {r[0] for r in segment}:
            expected[values] = sum(r[0] == values for r in rows), len(segment), pytest.approx(survival)
    assert found == expected


def test_alike_subscriptions_stay_one_segment(spark):
    rows = [(market, "one", t, 10, 5) for market in "AB" for t in range(50)]
    table = spark.createDataFrame(rows, "market string, plan string, tenure int, n_subs long, n_stopped long")
    assert {(r.n_subs, r.segment_subs) for r in survival_segments(table, ATTRIBUTES).collect()} == {(500, 1000)}
    assert survival_segments(table.limit(0), ATTRIBUTES).count() == 0
