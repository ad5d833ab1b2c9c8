"""Mixing sources to target weights by temperature.

A source's weight is its share of all words raised to an exponent between 0
(equal weights) and 1 (as the corpus is), scaled to sum to one.  The exponent is
found by bisection, so that the mix reaches a target entropy or repeats no
source more often than allowed.  Weights become whole blocks: each source is
dealt into blocks, read in random order as often as its budget lasts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.texts import read_texts, split_words
from churnscope.session import stored_copy

#: Blocks per source: a budget is met to within half a block.
BLOCKS = 1024

#: Most passes over any source for each pass over the least repeated one.
MAX_REPEATS = 2.0

#: Most (source, block) rows that are broadcast, some 50 MB; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

#: Exponents tried in one aggregate, each round narrowing the bracket as often.
SECTIONS = 16


def _block(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BLOCKS)).cast("int")


def _draw(seed: int, number: Column) -> Column:
    """Where a block stands in a pass over its source, in [0, 1): a new random
    order for each pass."""
    return F.pmod(F.xxhash64(F.lit(seed), number.cast("long"), "source", "block"), F.lit(1 << 30)) / float(1 << 30)


def _exponent(sources: DataFrame, entropy: float | None, max_repeats: float) -> float:
    """With an entropy (bits), the largest exponent that reaches it; otherwise
    the smallest one that keeps to ``max_repeats``."""
    share = F.col("share")

    def holds(a: float) -> Column:
        if entropy is None:
            passes = F.pow(share, F.lit(a - 1))
            return F.max(passes) / F.min(passes) <= max_repeats
        powered, total = F.pow(share, F.lit(a)), F.sum(F.pow(share, F.lit(a)))
        return F.log2(total) - F.sum(powered * F.lit(a) * F.log2(share)) / total >= entropy

    low, high = 0.0, 1.0
    for _ in range(5):
        tried = [low + (high - low) * k / SECTIONS for k in range(SECTIONS + 1)]
        held = sources.agg(F.array(*map(holds, tried))).first()[0]
        if entropy is None:
            k = next((k for k, ok in enumerate(held) if ok), SECTIONS)
            low, high = tried[max(k - 1, 0)], tried[k]
        else:
            k = next((k for k in reversed(range(SECTIONS + 1)) if held[k]), 0)
            low, high = tried[k], tried[min(k + 1, SECTIONS)]
    return high if entropy is None else low


def block_passes(docs: DataFrame, entropy: float | None = None, max_repeats: float = MAX_REPEATS, total_words: float | None = None, seed: int = 0) -> DataFrame:
    """How often each block is read: ``source``, ``block``, ``n_passes`` and
    ``passes`` (the source's exact, fractional number of passes).

    Without ``total_words`` the mix is as small as it can be with every source
    read in full at least once, so that no document is lost.
    """
    words = F.greatest(F.sum(F.size(split_words(F.col("text")))), F.lit(1)).alias("n_words")
    blocks = stored_copy(docs.groupBy("source", _block(seed).alias("block")).agg(words), "mix-blocks")
    sources = blocks.groupBy("source").agg(F.sum("n_words").alias("source_words"))
    total = sources.agg(F.sum("source_words")).first()[0] or 1
    shares = sources.withColumn("share", F.col("source_words") / F.lit(float(total)))
    exponent = _exponent(shares, entropy, max_repeats) if total > 1 else 1.0
    raw = F.pow("share", F.lit(exponent - 1))
    least, weight = shares.agg(F.min(raw), F.sum(F.pow("share", F.lit(exponent)))).first()
    scale = 1 / (least or 1) if total_words is None else total_words / total / weight
    last_pass = Window.partitionBy("source").orderBy(_draw(seed, F.floor("passes")), "block")
    return (
        blocks.alias("b")
        .join(shares.withColumn("passes", raw * scale).alias("s"), F.col("b.source").eqNullSafe(F.col("s.source")))
        .select("b.source", "block", "n_words", "source_words", "passes")
        .withColumn("middle", F.sum("n_words").over(last_pass) - F.col("n_words") / 2)
        .select(
            "source",
            "block",
            "passes",
            (F.floor("passes") + (F.col("middle") <= (F.col("passes") - F.floor("passes")) * F.col("source_words")).cast("int")).cast("int").alias("n_passes"),
        )
    )


def mix_sources(docs: DataFrame, seed: int = 0, **target) -> DataFrame:
    """The documents as often as the mix reads them, with ``mix_pass`` (from 1)
    and ``mix_order`` (from 0 to below 1).

    Reading rows by ``mix_order`` keeps the target weights all along.  Targets
    are those of :func:`block_passes`.  Documents without a source form a
    source of their own, empty texts cost nothing, repeated rows are repeated,
    and input columns named like the two new ones are replaced.
    """
    passes = stored_copy(block_passes(docs, seed=seed, **target), "mix-passes")
    sized = F.broadcast if passes.count() <= BROADCAST_ROWS else lambda df: df
    rows = docs.select(F.struct("*").alias("row"), "source", _block(seed).alias("block"))
    planned = rows.alias("r").join(
        sized(passes).alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.block") == F.col("p.block"))
    )
    read = planned.where("n_passes > 0").select("row", "r.source", "r.block", "passes", F.explode(F.sequence(F.lit(1), "n_passes")).alias("number"))
    order = F.least((F.col("number") - 1 + _draw(seed, F.col("number") - 1)) / F.col("passes"), F.lit(1 - 1e-9))
    kept = [name for name in docs.columns if name not in ("mix_pass", "mix_order")]
    return read.select(*[F.col("row").getField(name).alias(name) for name in kept], F.col("number").alias("mix_pass"), order.alias("mix_order"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading plan of the whole corpus: each document's passes and places,
    with no source repeated more than twice as often as another."""
    docs = read_texts(spark, data_dir).select("doc_id", "source", "text")
    return mix_sources(docs).drop("text")
