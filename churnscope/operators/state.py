"""Current state, eligibility and as-of rewrites of the extract.

The extract stacks several runs, so a subscription can have many rows.  Its
*current state* is the row with the latest ``extracted_at``; rows equal in
``customer_id`` and ``extracted_at`` are copies of one another.  Resolving the
current state is the one step whose shuffle grows with the raw table: it is
hash-partitioned on ``customer_id`` (a near-unique key, so no group is hot)
and every later step works on far smaller aggregates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.codes import clean_code, is_stopped

#: First start date whose stops the extract records.  Earlier starters appear
#: only if they survived into 2004, so including them would bias the hazards.
MIN_START = dt.date(2004, 1, 1)
#: Last day covered by the main extract run.
DATA_CUTOFF = dt.date(2006, 12, 28)


def current_state(extract: DataFrame, key: str = "customer_id", order: str = "extracted_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    Rows equal in ``key`` and ``order`` are copies, so whichever copy is kept
    gives the same result.  Written as ``row_number() = 1`` so that Spark
    places a partial top-1 per key before the shuffle: a key holding a large
    share of the rows (a subscription re-extracted or copied many times)
    reaches the shuffle as at most one row per map task, never as one hot
    group.  Columns the caller does not use are pruned below the window, so
    only the needed columns cross the shuffle.
    """
    latest = Window.partitionBy(key).orderBy(F.col(order).desc())
    return extract.withColumn("_latest", F.row_number().over(latest)).filter("_latest = 1").drop("_latest")


def with_clean_codes(df: DataFrame, columns: Sequence[str] = ("market", "channel")) -> DataFrame:
    """Trim and upper-case the given code columns in place."""
    return df.withColumns({c: clean_code(c) for c in columns})


def eligible_subscriptions(current: DataFrame, min_start: dt.date = MIN_START) -> DataFrame:
    """Keep rows that started on or after ``min_start`` with a non-negative
    tenure, and add the boolean ``stopped`` flag.

    ``current`` must already be one row per subscription; eligibility is a
    property of the current row, so this filter runs after deduplication.
    """
    return current.filter((F.col("start_date") >= F.lit(min_start)) & (F.col("tenure") >= 0)).withColumn(
        "stopped", is_stopped("stop_type")
    )


def as_of(eligible: DataFrame, cutoff: Column | dt.date) -> DataFrame:
    """Rewrite eligible subscriptions as they stood on ``cutoff``.

    Later starts are dropped.  A subscription stopped on or before the cutoff
    (or stopped with no stop date) keeps its tenure and its stop; every other
    one counts as active with ``tenure = cutoff - start_date``.
    ``cutoff`` may be a date or a date column (for several cutoffs at once).
    """
    cut = cutoff if isinstance(cutoff, Column) else F.lit(cutoff)
    stopped_then = F.col("stopped") & (F.col("stop_date").isNull() | (F.col("stop_date") <= cut))
    return (
        eligible.filter(F.col("start_date") <= cut)
        .withColumn("tenure", F.when(stopped_then, F.col("tenure")).otherwise(F.datediff(cut, F.col("start_date"))))
        .withColumn("stopped", stopped_then)
    )
