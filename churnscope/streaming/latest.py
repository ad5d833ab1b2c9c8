"""The latest row of every subscription, kept in buckets, and its changes.

A batch is reduced to one row per subscription and joined with the stored rows
of the buckets it touches.  Stored rows carry what they replaced in the batch
that wrote them, so signed changes are read off them and the join runs once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.codes import clean_code, is_stopped
from churnscope.operators.state import MIN_START, current_state

EPOCH = dt.date(1970, 1, 1)

_KEPT = (
    "order_us LONG, eligible BOOLEAN, tenure INT, stopped BOOLEAN, stop_day INT, "
    "stop_type STRING, market STRING, channel STRING, monthly_fee DOUBLE"
)
#: Fields kept per subscription.
FIELDS = [field.split()[0] for field in _KEPT.split(", ")]
LATEST_SCHEMA = f"customer_id LONG, {_KEPT}"
#: As written by a batch, see :func:`upsert_latest`.
CHANGED_SCHEMA = f"{LATEST_SCHEMA}, changed BOOLEAN, replaced STRUCT<{_KEPT}>"


def prepared_rows(extract: DataFrame, min_start: dt.date = MIN_START) -> DataFrame:
    """Derive the kept fields from raw extract rows (cleaned codes,
    eligibility and stop flag, dates as day numbers)."""
    stop = clean_code("stop_type")
    return extract.select(
        "customer_id",
        F.timestamp_diff(
            "MICROSECOND", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), F.col("extracted_at").cast("timestamp_ntz")
        ).alias("order_us"),
        ((F.col("start_date") >= F.lit(min_start)) & (F.col("tenure") >= 0)).alias("eligible"),
        F.col("tenure").cast("int").alias("tenure"),
        is_stopped("stop_type").alias("stopped"),
        F.datediff(F.col("stop_date"), F.lit(EPOCH)).alias("stop_day"),
        F.when(stop != F.lit(""), stop).alias("stop_type"),
        clean_code("market").alias("market"),
        clean_code("channel").alias("channel"),
        F.col("monthly_fee").cast("double").alias("monthly_fee"),
    )


def bucket_of(n_buckets: int) -> Column:
    """The bucket that a subscription's latest row is stored in."""
    return F.pmod(F.xxhash64("customer_id"), F.lit(int(n_buckets))).cast("int")


def newest_rows(rows: DataFrame) -> DataFrame:
    """One prepared row per subscription, the one extracted last."""
    return current_state(rows, order="order_us")


def upsert_latest(stored: DataFrame, newest: DataFrame) -> DataFrame:
    """The latest rows after a batch.  ``changed`` marks those that the batch
    brought, and ``replaced`` holds the row before, null for a new subscription.

    A row older than or as old as the stored one changes nothing, so repeated
    and late-arriving superseded rows are ignored.
    """
    both = newest.select("customer_id", F.struct(*FIELDS).alias("new")).join(
        stored.select("customer_id", F.struct(*FIELDS).alias("old")), "customer_id", "full"
    )
    newer = F.col("new").isNotNull() & (F.col("old").isNull() | (F.col("new.order_us") > F.col("old.order_us")))
    return (
        both.withColumn("changed", newer)
        .withColumn("latest", F.when(F.col("changed"), F.col("new")).otherwise(F.col("old")))
        .select("customer_id", "latest.*", "changed", F.when(F.col("changed"), F.col("old")).alias("replaced"))
    )


def signed_changes(latest: DataFrame) -> DataFrame:
    """Each changed row with ``sign`` 1 and the row it replaced with -1."""
    added = F.struct(F.lit(1).alias("sign"), *FIELDS)
    removed = F.struct(F.lit(-1).alias("sign"), *[F.col(f"replaced.{f}").alias(f) for f in FIELDS])
    both = F.when(F.col("replaced").isNull(), F.array(added)).otherwise(F.array(added, removed))
    return latest.filter("changed").select("customer_id", F.inline(both))
