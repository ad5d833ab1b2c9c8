"""Validation of current subscription rows and profiles of the extract runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.codes import clean_code, is_stopped
from churnscope.operators.strata import broadcast_if_small

#: Validation checks in the order they are tried; a row gets the first that fails.
CHECKS = ("negative_tenure", "unknown_market", "unknown_channel", "unknown_stop_type", "missing_stop_date")


def normalise_codes(current: DataFrame) -> DataFrame:
    """Trim and upper-case market, channel and stop_type; an empty stop_type
    becomes null."""
    stop = clean_code("stop_type")
    return current.withColumns(
        {
            "market": clean_code("market"),
            "channel": clean_code("channel"),
            "stop_type": F.when(stop != F.lit(""), stop),
        }
    )


def validate(current: DataFrame, markets: DataFrame, channels: DataFrame, stop_codes: DataFrame) -> DataFrame:
    """Normalised current rows with ``problem``: null when valid, else the
    first failing check of :data:`CHECKS`.

    The code tables are joined as lookups.  Their keys have few values, so a
    shuffle join would put whole markets into single tasks; each lookup is
    broadcast after its size is checked (see ``strata.broadcast_if_small``),
    and the subscriptions are not shuffled for it.
    """
    rows = normalise_codes(current)
    known_markets = broadcast_if_small(markets.select(F.col("market").alias("_m"), F.lit(True).alias("_known_market")))
    known_channels = broadcast_if_small(channels.select(F.col("channel").alias("_c"), F.lit(True).alias("_known_channel")))
    known_stops = broadcast_if_small(stop_codes.select(F.col("stop_type").alias("_s"), F.lit(True).alias("_known_stop")))
    joined = (
        rows.join(known_markets, rows["market"] == known_markets["_m"], "left")
        .join(known_channels, F.col("channel") == known_channels["_c"], "left")
        .join(known_stops, F.col("stop_type") == known_stops["_s"], "left")
    )
    problem = (
        F.when(F.col("tenure") < 0, F.lit("negative_tenure"))
        .when(F.col("_known_market").isNull(), F.lit("unknown_market"))
        .when(F.col("_known_channel").isNull(), F.lit("unknown_channel"))
        .when(F.col("stop_type").isNotNull() & F.col("_known_stop").isNull(), F.lit("unknown_stop_type"))
        .when(F.col("stop_type").isNotNull() & F.col("stop_date").isNull(), F.lit("missing_stop_date"))
    )
    return joined.withColumn("problem", problem).select(*current.columns, "problem")


def quarantine_summary(validated: DataFrame) -> DataFrame:
    """Failing rows per check and market: count and smallest id."""
    return (
        validated.filter(F.col("problem").isNotNull())
        .groupBy("problem", "market")
        .agg(F.count(F.lit(1)).alias("n"), F.min("customer_id").alias("min_customer_id"))
    )


def extract_run_summary(extract: DataFrame) -> DataFrame:
    """Per extract day: rows, repeated rows, distinct subscriptions, and the
    subscriptions whose latest row over the whole table is from that day.

    Rows equal in ``customer_id`` and ``extracted_at`` are copies, so a repeat
    is a row beyond the first of its ``(customer_id, extracted_at)`` key.
    Each step is an aggregate combined map-side, so copies and frequently
    extracted subscriptions shrink before every shuffle: first to one row per
    key, then to one row per subscription and day.  The window that finds a
    subscription's latest day therefore sees at most one row per extract day.
    """
    keys = extract.groupBy("customer_id", "extracted_at").agg(F.count(F.lit(1)).alias("copies"))
    per_day = keys.groupBy("customer_id", F.to_date("extracted_at").alias("extract_day")).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("keys")
    )
    latest_day = F.max("extract_day").over(Window.partitionBy("customer_id"))
    return (
        per_day.withColumn("_current", F.col("extract_day") == latest_day)
        .groupBy("extract_day")
        .agg(
            F.sum("rows").cast("long").alias("n_rows"),
            (F.sum("rows") - F.sum("keys")).cast("long").alias("n_repeats"),
            F.count(F.lit(1)).alias("n_customers"),
            F.count_if("_current").alias("n_current"),
        )
    )


def late_stop_corrections(extract: DataFrame) -> DataFrame:
    """Subscriptions whose current row is stopped although an earlier extract
    showed them active: when the stop was first seen and the delay from the
    stop date to that extract.

    One aggregate per subscription, combined map-side: the latest row, and the
    latest extract time at which the subscription was shown active.  Copies
    share their extract time, so when the latest row is stopped every active
    row is older.
    """
    latest = extract.groupBy("customer_id").agg(
        F.max("extracted_at").alias("stopped_seen_at"),
        F.max_by(F.struct("stop_date", "stop_type"), "extracted_at").alias("_current"),
        F.max(F.when(~is_stopped("stop_type"), F.col("extracted_at"))).alias("active_seen_at"),
    )
    return latest.filter(is_stopped(F.col("_current.stop_type")) & F.col("active_seen_at").isNotNull()).select(
        "customer_id",
        F.col("_current.stop_date").alias("stop_date"),
        clean_code(F.col("_current.stop_type")).alias("stop_type"),
        "active_seen_at",
        "stopped_seen_at",
        F.datediff(F.to_date("stopped_seen_at"), F.col("_current.stop_date")).alias("delay_days"),
    )
