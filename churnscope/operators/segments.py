"""Survival tree: customer segments found by the differences in their churn."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.operators.lifetable import life_table_from_counts, with_anchor_rows

#: Least share of all subscriptions in a segment, least log-rank chi-square of a
#: split, and most splits above a segment.
LEAST_SHARE, LEAST_DIFFERENCE, DEPTH = 0.01, 15.0, 4


def _best_splits(cells: DataFrame, attributes: Sequence[str], total: int) -> list:
    """The split of each segment whose parts differ most, if they do enough."""
    sides = F.array(*[F.struct(F.lit(i).alias("place"), F.col(a).cast("string").alias("value")) for i, a in enumerate(attributes)])
    split = ["segment", "place", "value"]
    part = cells.select("segment", "tenure", "n_subs", "n_stopped", F.inline(sides)).groupBy(*split, "tenure").agg(F.sum("n_subs").alias("a"), F.sum("n_stopped").alias("d_a"))
    whole = cells.groupBy("segment", "tenure").agg(F.sum("n_subs").alias("n"), F.sum("n_stopped").alias("d"))
    # Each part is compared on every tenure of its segment, its own or not.
    days = part.select(*split).distinct().join(whole, "segment").select(*split, "tenure", "n", "d", F.lit(0).alias("a"), F.lit(0).alias("d_a"))
    both = part.select(*split, "tenure", F.lit(0).alias("n"), F.lit(0).alias("d"), "a", "d_a").union(days).groupBy(*split, "tenure").agg(*[F.sum(c).alias(c) for c in ("n", "d", "a", "d_a")])
    down = Window.partitionBy(*split).orderBy(F.desc("tenure"))
    n, d, share = F.col("at_risk"), F.col("d"), F.col("a_at_risk") / F.col("at_risk")
    variance = F.when(n > 1, d * share * (1 - share) * (n - d) / (n - 1)).otherwise(0.0)
    tested = both.withColumns({"at_risk": F.sum("n").over(down), "a_at_risk": F.sum("a").over(down)}).groupBy(*split).agg(
        F.sum("n").alias("n"), F.sum("a").alias("a"), (F.sum("d_a") - F.sum(d * share)).alias("excess"), F.sum(variance).alias("variance")
    )
    least = LEAST_SHARE * total
    differing = tested.withColumn("chi_square", F.try_divide(F.col("excess") * F.col("excess"), "variance")).where(
        (F.col("chi_square") > LEAST_DIFFERENCE) & (F.col("a") >= least) & (F.col("n") - F.col("a") >= least)
    )
    # Both parts of a split in two give the same chi-square up to rounding.
    order = Window.partitionBy("segment").orderBy(F.desc(F.round("chi_square", 6)), "place", F.asc_nulls_last("value"))
    return differing.withColumn("rank", F.row_number().over(order)).where("rank = 1").select(*split).collect()


def survival_segments(cells: DataFrame, attributes: Sequence[str], at: int = 365) -> DataFrame:
    """One row per combination of ``attributes`` with ``n_subs``, and the size and
    survival at day ``at`` of the segment that it falls into.

    ``cells`` has ``n_subs`` and ``n_stopped`` per combination and ``tenure``, and
    is read once per level, so callers keep it stored; subscriptions are not read
    again.  Only the splits themselves, at most ``2 ** DEPTH - 1``, come to the
    driver.  A split sets the subscriptions with one value of one attribute apart.
    """
    total = cells.agg(F.sum("n_subs")).first()[0] or 0
    segment: Column = F.lit(1)
    for _ in range(DEPTH):
        splits = _best_splits(cells.withColumn("segment", segment), attributes, total)
        if not splits:
            break
        name = lambda s: F.col(attributes[s["place"]]).cast("string").eqNullSafe(F.lit(s["value"]))
        parted = reduce(lambda rest, s: F.when(F.col("_segment") == s["segment"], 2 * F.col("_segment") + name(s).cast("int")).otherwise(rest), splits, F.col("_segment"))
        cells, segment = cells.withColumn("_segment", segment).withColumn("_segment", parted), F.col("_segment")
    named = cells.withColumn("segment", segment)
    counts = named.groupBy("segment", "tenure").agg(F.sum("n_subs").alias("n_subs"), F.sum("n_stopped").alias("n_stopped"))
    table = life_table_from_counts(with_anchor_rows(counts, ["segment"]), ["segment"])
    found = table.withColumn("segment_subs", F.sum("n_subs").over(Window.partitionBy("segment"))).where((F.col("tenure") <= at) & (F.col("end_tenure") >= at))
    sizes = named.groupBy("segment", *attributes).agg(F.sum("n_subs").alias("n_subs"))
    return sizes.join(found.select("segment", "segment_subs", F.col("survival").alias(f"segment_survival_{at}")), "segment").drop("segment")
