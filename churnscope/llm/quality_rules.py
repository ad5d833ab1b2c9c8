"""Document quality rules as a bitmask ledger.

Every rule is measured once per document; the ledger keeps the measurements
and one failure bit per rule.  A policy is a named set of rules, so a new
policy version, or the effect of leaving a rule out, is a bit operation on the
ledger and never another pass over the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.texts import read_texts, split_words

#: Rules in bit order: a document fails a rule when its condition holds.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "duplicate_lines": "n_lines >= 4 and 2 * n_dup_lines > n_lines",
    "capitals": "n_words >= 10 and 2 * n_capitals > word_chars",
    "few_distinct_words": "n_words >= 50 and 10 * n_distinct_words < n_words",
}

#: Policy versions: the rules that reject a document.
POLICIES = {
    "base": ("too_few_words", "repeated_windows"),
    "v1": ("too_few_words", "repeated_windows", "symbols", "long_words", "duplicate_lines"),
    "v2": tuple(RULES),
}

WINDOW = 5


def policy_mask(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def _window_hashes(words: Column) -> Column:
    """A 64-bit hash of each window of :data:`WINDOW` words."""
    return F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)]),
    )


def measure(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per input row: ``doc_id``, the columns named in ``keep``, and the
    measurements the rules use.

    Null texts count as empty; repeated rows are measured each.  Only texts
    with a repeated window sort their window hashes; each repeated window then
    covers the words up to the next repeated one, at most its own.
    """
    text = F.coalesce("text", F.lit(""))
    base = docs.select("doc_id", *keep, text.alias("text"), split_words(F.col("text")).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    windows = base.select(
        "doc_id",
        *keep,
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"[A-Z]")).cast("long").alias("n_capitals"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        lines.alias("lines"),
        _window_hashes(F.col("words")).alias("windows"),
    )
    ordered = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = windows.select(
        "*",
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), ordered).alias("ordered"),
    )
    starts = F.array_sort(
        F.transform(
            F.filter(
                "ordered",
                lambda w, k: (w["h"] == F.get(F.col("ordered"), k - 1)["h"]) | (w["h"] == F.get(F.col("ordered"), k + 1)["h"]),
            ),
            lambda w: w["i"],
        )
    )
    covered = F.aggregate(
        "starts",
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(i - acc["last"], F.lit(WINDOW))).alias("n"), i.alias("last")),
        lambda acc: acc["n"],
    )
    return repeated.withColumn("starts", starts).select(
        "doc_id",
        *keep,
        "n_words",
        "word_chars",
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        "n_distinct_words",
        "n_capitals",
    )


def rule_ledger(docs: DataFrame) -> DataFrame:
    """The measurements plus ``failures``, one bit per rule of :data:`RULES`."""
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(0) for k, rule in enumerate(RULES.values())]
    return measure(docs).withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def apply_policy(ledger: DataFrame, policy: str = "v2") -> DataFrame:
    """The ledger with ``kept``: whether no rule of the policy failed."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(policy_mask(policy)) == 0)


def ablation(ledger: DataFrame, policy: str = "v2") -> DataFrame:
    """What each rule of a policy does: documents failing it, and documents
    that only it rejects, which leaving it out would bring back."""
    failed = F.col("failures").bitwiseAND(policy_mask(policy))
    counts = ledger.groupBy(failed.alias("failed")).agg(F.count("*").alias("n_docs"))
    rows = []
    for k, rule in enumerate(RULES):
        if rule in POLICIES[policy]:
            hit = F.when(F.col("failed").bitwiseAND(1 << k) != 0, F.col("n_docs"))
            only = F.when(F.col("failed") == (1 << k), F.col("n_docs"))
            rows.append(F.struct(F.lit(rule).alias("rule"), F.coalesce(F.sum(hit), F.lit(0)).alias("n_failed"), F.coalesce(F.sum(only), F.lit(0)).alias("n_only")))
    return counts.agg(F.array(*rows).alias("rules")).select(F.inline("rules"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failure bits and verdict of the current policy for every
    document; ``base_failed`` tells the two rules that no policy leaves out."""
    ledger = apply_policy(rule_ledger(read_texts(spark, data_dir)))
    return ledger.withColumn("base_failed", F.col("failures").bitwiseAND(policy_mask("base")) != 0)
