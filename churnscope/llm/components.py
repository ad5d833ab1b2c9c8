"""Connected components of a large graph by alternating large-star and
small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.session import stored_copy


def _least_neighbours(edges: DataFrame) -> DataFrame:
    """``a`` and ``m``, the smallest of ``a`` and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def _hang(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Moves the far end ``b`` of each edge under the least neighbour of ``a``."""
    return edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node
    with an edge to another one in the two columns of ``edges``.

    A large-star step hangs each node's larger neighbours under its smallest
    one, a small-star step its smaller neighbours; alternating them ends in one
    star per component after a logarithmic number of rounds.  Hubs are reduced
    map-side, and each round is written, so a lost executor repeats one round.
    """
    a, b = edges.columns[:2]
    ends = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    now, seen = stored_copy(ends.where("a > b").distinct(), "edges"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang(both.where("b > a"), _least_neighbours(both)).where("a > b").distinct()
        least = _least_neighbours(large)
        small = _hang(large, least).union(least.select("a", F.col("m").alias("b")))
        now = stored_copy(small.where("a > b").distinct(), "edges")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
