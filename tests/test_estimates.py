"""Approximate profiles, samples, bootstrap intervals and fitted models."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from churnscope.operators import approx, models, resampling
from churnscope.operators.lifetable import life_table
from churnscope.operators.measures import survival_at_days
from churnscope.plans import models as model_plans
from churnscope.plans.curves import life_table as life_table_plan
from churnscope.plans.inputs import current, eligible
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def data_dir(test_data_dir):
    return os.path.join(test_data_dir, "sf0.01")


def test_quantiles_within_rank_error(spark, data_dir):
    rows = eligible(spark, data_dir)
    got = approx.approx_tenure_quantiles(rows).toPandas()
    stops = rows.filter("stopped").select("market", "tenure").toPandas()
    for _, r in got.iterrows():
        group = stops[stops["market"].isna()] if r["market"] is None else stops[stops["market"] == r["market"]]
        values = np.sort(group["tenure"].to_numpy())
        assert r["n_stopped"] == len(values)
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert q in values
            lo, hi = np.searchsorted(values, q, "left"), np.searchsorted(values, q, "right")
            target = p * len(values)
            assert lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values)


def test_distinct_actives_within_five_percent(spark, data_dir):
    cur = current(spark, data_dir, clean=("market",))
    got = {r.market: r.n_active_approx for r in approx.approx_active_by_market(cur).collect()}
    exact = {r.market: r["count"] for r in cur.filter(F.coalesce(F.trim("stop_type"), F.lit("")) == "").groupBy("market").count().collect()}
    assert set(got) == set(exact)
    for market, n in exact.items():
        assert abs(got[market] - n) <= 0.05 * n


def test_full_sample_is_the_life_table(spark, data_dir):
    sampled = model_plans.sampled_life_table(spark, data_dir, fraction=1.0).drop("sample_fraction")
    assert_same_rows(sampled.toPandas(), life_table_plan(spark, data_dir).toPandas())


def test_sample_keeps_whole_subscriptions(spark, data_dir):
    from churnscope.sources import read_subscriptions

    extract = read_subscriptions(spark, data_dir)
    sample = resampling.sample_subscriptions(extract, 0.3)
    per_customer = extract.groupBy("customer_id").count().join(sample.groupBy("customer_id").count().withColumnRenamed("count", "kept"), "customer_id")
    assert per_customer.filter("count != kept").count() == 0
    share = sample.select("customer_id").distinct().count() / extract.select("customer_id").distinct().count()
    assert 0.27 < share < 0.33


def test_bootstrap_intervals_cover_estimates_and_repeat(spark, data_dir):
    rows = eligible(spark, data_dir)
    cells = resampling.tenure_cells(rows, ["market"])
    a = resampling.bootstrap_intervals(cells, ["market"], (90, 365), replicates=60).toPandas()
    b = resampling.bootstrap_intervals(cells, ["market"], (90, 365), replicates=60).toPandas()
    assert_same_rows(a, b)
    point = survival_at_days(life_table(rows, ["market"]), ["market"], [90, 365]).toPandas()
    estimates = a[a["measure"] != "median_tenure"][["market", "measure", "estimate"]]
    point["day"] = "survival_" + point["day"].astype(str)
    assert_same_rows(estimates, point.set_axis(estimates.columns, axis=1))
    survival = a[a["measure"].str.startswith("survival")]
    assert (survival["lower"] <= survival["estimate"] + 1e-12).all()
    assert (survival["estimate"] <= survival["upper"] + 1e-12).all()
    # The largest market's intervals are narrow; small strata may be wide.
    largest = survival[survival["market"] == "HBR"]
    assert len(largest) == 2 and (largest["upper"] - largest["lower"] < 0.05).all()


def test_poisson_draws_have_the_right_moments():
    rng = np.random.default_rng(1)
    for mean in (0.5, 3.0, 40.0, 400.0):
        draws = resampling._poisson_quantile(np.full(20000, mean), rng.random(20000))
        assert abs(draws.mean() - mean) < 0.05 * mean + 0.05
        assert abs(draws.var() - mean) < 0.1 * mean + 0.1


def test_churn_model_beats_chance_on_held_out_subscriptions(spark, data_dir):
    cur = current(spark, data_dir)
    rows = models.churn_training_rows(cur, dt.date(2005, 12, 28))
    held_out = F.pmod(F.xxhash64("customer_id"), F.lit(4)) == 0
    model = models.fit_churn_model(rows.filter(~held_out))
    scored = models.score_churn(model, rows.filter(held_out))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc > 0.6


def test_churn_risk_scores_every_active_subscription(spark, data_dir):
    scored = model_plans.churn_risk_model(spark, data_dir)
    cur = current(spark, data_dir)
    actives = cur.filter((F.coalesce(F.trim("stop_type"), F.lit("")) == "") & (F.col("tenure") >= 0)).count()
    assert scored.count() == actives
    assert scored.filter(~F.col("churn_probability").between(0, 1)).count() == 0


def test_regression_recovers_a_known_effect(spark):
    # Made-up lifetimes: the SLOW channel lives exp(0.7) times longer.
    rng = np.random.default_rng(8)
    n = 6000
    slow = rng.random(n) < 0.5
    life = np.exp(5.0 + 0.7 * slow + 0.5 * np.log(rng.exponential(size=n)))
    censor_at = rng.uniform(100, 1500, n)
    frame = pd.DataFrame(
        {
            "market": "M1",
            "channel": np.where(slow, "SLOW", "FAST"),
            "monthly_fee": 30.0,
            "tenure": np.minimum(life, censor_at).astype(int),
            "stopped": life <= censor_at,
        }
    )
    effects = models.survival_regression(spark.createDataFrame(frame)).toPandas().set_index("term")
    # The most frequent channel is the baseline; the effect is read from the other.
    term = [t for t in effects.index if t.startswith("channel=")]
    assert len(term) == 1
    sign = 1 if term[0] == "channel=SLOW" else -1
    assert abs(sign * effects.loc[term[0], "coefficient"] - 0.7) < 0.15
