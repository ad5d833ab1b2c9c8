"""The versions each subscription went through over all extract runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.codes import clean_code
from churnscope.operators.state import with_clean_codes

#: Columns whose change begins a new version.  Tenure grows by itself.
VERSIONED = ("account_id", "start_date", "stop_date", "stop_type", "market", "channel", "monthly_fee", "rate_plan")


def subscription_versions(extract: DataFrame) -> DataFrame:
    """One row per subscription and version, valid from its first extract run
    until the next version's (``valid_to``, null on the last).

    Codes are cleaned first and null equals null, so only real changes count.
    Copies are dropped before the rows of a subscription meet: one copied very
    often reaches them as one row per run.
    """
    rows = with_clean_codes(extract).withColumn("stop_type", F.nullif(clean_code("stop_type"), F.lit("")))
    runs = Window.partitionBy("customer_id").orderBy("extracted_at")
    state = F.struct(*VERSIONED)
    begins = rows.select("customer_id", "extracted_at", *VERSIONED).distinct().withColumn(
        "begins", ~state.eqNullSafe(F.lag(state).over(runs))
    )
    return begins.filter("begins").select(
        "customer_id",
        F.row_number().over(runs).alias("version"),
        F.col("extracted_at").alias("valid_from"),
        F.lead("extracted_at").over(runs).alias("valid_to"),
        *VERSIONED,
    )
