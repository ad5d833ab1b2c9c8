"""Models of churn risk and of lifetime, fitted with Spark ML.

Both use distributed Spark ML estimators (gradient aggregation over
partitions), so training data never leaves the executors; only the fitted
coefficients, one number per feature, reach the driver.

Features are the stratum codes (one-hot), the monthly fee and tenure.  A fee
that is null, zero or the 9999 placeholder is treated as unknown: it is set to
the mean known fee and flagged by a separate indicator.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.codes import is_active
from churnscope.operators.state import DATA_CUTOFF

#: Fee values that stand for "unknown" rather than a price.
FEE_PLACEHOLDERS = (0.0, 9999.0)
#: Tenure bands (days) of the risk model; contract ends cluster around a year.
TENURE_SPLITS = (0, 30, 90, 180, 300, 350, 380, 450, 600, 730, 900, 1100)


def _with_fee(df: DataFrame) -> DataFrame:
    fee = F.col("monthly_fee")
    unknown = fee.isNull() | fee.isin(*FEE_PLACEHOLDERS) | (fee < 0)
    return df.withColumn("fee_unknown", unknown.cast("double")).withColumn(
        "fee", F.when(unknown, F.lit(None)).otherwise(fee).cast("double")
    )


def _codes(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit("(none)")) for c in ("market", "channel")})


def _encoding_stages(extra_inputs: list[str]) -> list:
    return [
        StringIndexer(inputCols=["market", "channel"], outputCols=["market_ix", "channel_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["market_ix", "channel_ix"], outputCols=["market_vec", "channel_vec"], handleInvalid="keep"),
        Imputer(inputCols=["fee"], outputCols=["fee_filled"], strategy="mean"),
        VectorAssembler(
            inputCols=["market_vec", "channel_vec", "fee_filled", "fee_unknown", *extra_inputs],
            outputCol="features",
            handleInvalid="keep",
        ),
    ]


def _tenure_features(df: DataFrame, tenure: str = "tenure") -> DataFrame:
    t = F.col(tenure).cast("double")
    cols = {"log_tenure": F.log1p(F.greatest(t, F.lit(0.0)))}
    for lo, hi in zip(TENURE_SPLITS, TENURE_SPLITS[1:]):
        cols[f"band_{lo}"] = ((t >= lo) & (t < hi)).cast("double")
    return df.withColumns(cols)


TENURE_FEATURES = ["log_tenure"] + [f"band_{lo}" for lo in TENURE_SPLITS[:-1]]


def churn_training_rows(current: DataFrame, as_of: dt.date, horizon: int = 365) -> DataFrame:
    """Subscriptions active on ``as_of`` (started by then, not stopped by
    then), described as they stood that day, labelled 1 if they stopped
    within the following ``horizon`` days.  Stops without a date are left
    out, since their timing is unknown."""
    day = F.lit(as_of)
    stopped = ~is_active("stop_type")
    alive = (F.col("start_date") <= day) & (~stopped | (F.col("stop_date") > day))
    label = (stopped & (F.col("stop_date") <= F.date_add(day, int(horizon)))).cast("double")
    return (
        current.filter(alive & ~(stopped & F.col("stop_date").isNull()))
        .withColumn("tenure", F.datediff(day, F.col("start_date")))
        .withColumn("label", label)
    )


def fit_churn_model(training: DataFrame, reg_param: float = 1e-4) -> PipelineModel:
    """Logistic regression of the 365-day stop label on the features."""
    prepared = _tenure_features(_with_fee(_codes(training)))
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100)
    return Pipeline(stages=[*_encoding_stages(TENURE_FEATURES), lr]).fit(prepared)


def score_churn(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``churn_probability`` (chance of stopping within the horizon)."""
    prepared = _tenure_features(_with_fee(_codes(rows)))
    scored = model.transform(prepared)
    return scored.withColumn("churn_probability", vector_to_array("probability")[1])


def churn_risk(
    current: DataFrame, data_cutoff: dt.date = DATA_CUTOFF, horizon: int = 365, reg_param: float = 1e-4
) -> DataFrame:
    """Each active subscription's chance of stopping within ``horizon`` days.

    The model learns from the subscriptions active ``horizon`` days before
    the cutoff, whose outcome over the following ``horizon`` days is fully
    observed, and scores the subscriptions active now.  ``current`` holds
    current-state rows with cleaned codes.
    """
    training = churn_training_rows(current, data_cutoff - dt.timedelta(days=horizon), horizon)
    model = fit_churn_model(training, reg_param)
    active = current.filter(is_active("stop_type") & (F.col("tenure") >= 0))
    return score_churn(model, active).select(
        "customer_id", "market", "channel", "monthly_fee", "tenure", "churn_probability"
    )


def survival_regression(eligible: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Weibull accelerated-failure-time fit of tenure on market, channel and
    fee, with active subscriptions censored.

    The lifetime is ``tenure + 1`` days (the start day counts), as the model
    needs positive times.  Returns one row per term: the coefficient on log
    lifetime and ``time_ratio = exp(coefficient)``, the factor by which the
    term stretches expected lifetime; plus the intercept and the Weibull
    scale.  Codes are compared with the most frequent one (dropped).
    """
    rows = _with_fee(_codes(eligible)).withColumns(
        {"lifetime": F.col("tenure").cast("double") + 1.0, "censor": F.col("stopped").cast("double")}
    )
    # Least frequent code first, so that dropping the last slot makes the most
    # frequent code the baseline every coefficient is compared with.  A code
    # column with a single value carries no contrast and is left out.
    indexer = StringIndexer(
        inputCols=["market", "channel"], outputCols=["market_ix", "channel_ix"], stringOrderType="frequencyAsc"
    ).fit(rows)
    coded = [(c, labels) for c, labels in zip(["market", "channel"], indexer.labelsArray) if len(labels) > 1]
    stages = [
        indexer,
        Imputer(inputCols=["fee"], outputCols=["fee_filled"], strategy="mean"),
    ]
    if coded:
        stages.append(
            OneHotEncoder(
                inputCols=[f"{c}_ix" for c, _ in coded], outputCols=[f"{c}_vec" for c, _ in coded], dropLast=True
            )
        )
    stages += [
        VectorAssembler(
            inputCols=[f"{c}_vec" for c, _ in coded] + ["fee_filled", "fee_unknown"], outputCol="features"
        ),
        AFTSurvivalRegression(featuresCol="features", labelCol="lifetime", censorCol="censor"),
    ]
    aft = Pipeline(stages=stages).fit(rows).stages[-1]
    terms = [f"{c}={label}" for c, labels in coded for label in labels[:-1]]
    terms += ["monthly_fee", "fee_unknown"]
    coefficients = list(aft.coefficients.toArray())
    rows_out = [(t, float(c), math.exp(float(c))) for t, c in zip(terms, coefficients)]
    rows_out.append(("intercept", float(aft.intercept), math.exp(float(aft.intercept))))
    rows_out.append(("scale", float(aft.scale), None))
    session = spark or eligible.sparkSession
    return session.createDataFrame(rows_out, "term string, coefficient double, time_ratio double")
