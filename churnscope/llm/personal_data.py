"""Personal data: addresses, numbers and what resembles them.

Strict patterns find e-mail and IP addresses, payment cards and phone numbers.
Loose generators propose everything that looks like one of these.  Boosted trees
score the proposals by format and context, and a threshold calibrated on
held-back proposals selects those worth redacting.

The trees learn from the corpus itself, from spans whose use is clear: strict
ones and numbers announced as a phone or an account are personal; order numbers,
failed card checksums and parts of longer codes are not.  The rest is unlabelled.
Each example is shown with and without its context, so that the format alone can
decide where nothing announces a number.  Examples with equal features are counted
and learned from as one with that weight.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import isqrt

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.texts import read_texts, span_digest
from churnscope.session import stored_copy

KINDS = ("email", "ip", "card", "phone")

#: The trees learn from every labelled span.  The strict ones together weigh as much
#: as this many at most, and so do the loose ones, so that neither drowns the other.
TRAINING_SPANS = 10_000

#: Least examples in a leaf of a tree.
LEAF = 5

#: Share of the loose spans at or above the threshold that must be personal data.
PRECISION = 0.95

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

#: Proposals: numbers of seven digits or more with any separators, and addresses
#: with a spelled-out sign.  A number that runs on from a phone number into a
#: card number is proposed in these parts.
NUMBER = re.compile(r"(?<![0-9A-Za-z])[+(]{0,2}[0-9](?:[ ()./-]{0,3}[0-9]){6,}")
PARTS = re.compile(
    r"(?<![0-9])(?:[0-9]{4}[ -]?){3}[0-9]{4}(?![0-9])"
    r"|\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-][0-9]{2,4}){2,3}(?![0-9])"
)
SPELLED = re.compile(r"(?i)\b[a-z0-9._-]{1,64} ?[(\[]at[)\]] ?[a-z0-9-]{1,64}(?: ?[(\[]dot[)\]] ?|\.)[a-z]{2,24}\b")

#: Words that announce personal data (first group) or another use of a number.
CUES = re.compile(
    r"(?i)\b(?:(tel|telephone|phone|call|fax|mobile|cell|mail|e-?mail|contact|card|visa|account|iban|ssn)"
    r"|order|invoice|ref|reference|part|item|isbn|issn|version|ticket|tracking|serial|case|model|sku|batch|lot|patent|doi)\b"
)
SPANS = "array<struct<start:int,end:int,kind:string,features:array<double>,label:double>>"

#: Length of :func:`_features`; the context comes last.
N_FEATURES = 12


def _digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def _luhn(number: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (sum(map(int, number[-1::-2])) + sum(doubled)) % 10 == 0


def strict_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Spans of the strict patterns: leftmost, not overlapping within a kind."""
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, (done := domain.end()), "email"
        at = text.find("@", at + 1)
    if not DIGIT.search(text):
        return
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield *m.span(), "ip"
    for m in CARD.finditer(text):
        if 16 <= len(m[0]) and 16 <= len(number := _digits(m[0])) <= 19 and _luhn(number):
            yield *m.span(), "card"
    for m in PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            yield *m.span(), "phone"


def _features(text: str, start: int, end: int) -> list[float]:
    """Format of a span, and 1 or -1 if the last telling word shortly before it
    announces personal data or another use."""
    span, number = text[start:end], _digits(text[start:end])
    cue = None
    for cue in CUES.finditer(text[max(0, start - 24) : start]):
        pass
    return [
        float(x)
        for x in (
            end - start,
            len(number),
            sum(c in " ()-/" for c in span),
            span.count("."),
            "@" in span or "at)" in span.lower() or "at]" in span.lower(),
            span[0] in "+(",
            max(map(len, re.split(r"[^0-9]+", span))),
            "/" in span,
            13 <= len(number) <= 19 and _luhn(number),
            text[start - 1 : start].isspace(),
            text[end : end + 1].isalnum(),
            0 if cue is None else 1 if cue[1] else -1,
        )
    ]


def _label(features: list[float]) -> float | None:
    """What is known of a loose span: 1 personal, 0 not, None unclear."""
    _, digits, *_, checksum, _, runs_on, context = features
    if runs_on or digits > 19 or digits > 15 and not checksum:
        return 0.0
    return None if context == 0 else float(context > 0)


def proposals(text: str | None) -> list[tuple[int, int, str, list[float], float | None]]:
    """Strict spans, and loose ones of kind ``other`` that touch none of them,
    each with its features and label."""
    text = text or ""
    strict = list(strict_spans(text))
    loose = [m.span() for m in SPELLED.finditer(text)] if "at)" in text or "at]" in text else []
    for m in NUMBER.finditer(text) if DIGIT.search(text) else ():
        loose += [part.span() for part in PARTS.finditer(text, *m.span())] or [m.span()]
    taken = sorted((s, e) for s, e, _ in strict)
    free, k = [], 0
    reach = 0
    for s, e in sorted(loose):
        while k < len(taken) and taken[k][0] < e:
            reach, k = max(reach, taken[k][1]), k + 1
        if reach <= s:
            free.append((s, e))
    known = [(s, e, kind, _features(text, s, e), 1.0) for s, e, kind in strict]
    return known + [(s, e, "other", seen, _label(seen)) for s, e in free for seen in [_features(text, s, e)]]


def _chance() -> Column:
    """A scored proposal's chance of being personal data, in percent steps."""
    return F.round(vector_to_array("probability")[1], 2)


def _scorer(spans: DataFrame):
    """Boosted trees and their threshold, or None where the corpus doesn't show
    both kinds of use or no threshold is precise enough."""
    known = spans.where("span.label is not null").dropDuplicates(["doc_id", "span"])
    bare = F.concat(F.slice("span.features", 1, N_FEATURES - 1), F.array(F.lit(0.0)))
    examples = stored_copy(
        known.select(
            F.explode(F.array("span.features", bare)).alias("features"),
            F.col("span.label").alias("label"),
            (F.col("span.kind") == "other").alias("loose"),
            (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0).alias("held"),
        )
        .groupBy("features", "label", "loose", "held")
        .agg(F.count("*").alias("n"))
        .withColumn("features", array_to_vector("features")),
        "spans",
    )
    # Two examples a span.
    share = {loose: min(1.0, 2 * TRAINING_SPANS / n) for loose, n in examples.groupBy("loose").agg(F.sum("n")).collect()}
    weight = F.col("n") * F.when(F.col("loose"), share.get(True, 1.0)).otherwise(share.get(False, 1.0))
    training = examples.where("not held").withColumn("weight", weight)
    labels, rows, total = training.agg(F.count_distinct("label"), F.count("*"), F.sum("weight")).first()
    if labels < 2:
        return None
    trees = GBTClassifier(maxIter=10, maxDepth=4, weightCol="weight", seed=1)
    # Half an example less, for rounding; and bins enough for Spark to look for splits in all rows.
    trees.setMinWeightFractionPerNode(min(0.49, (LEAF - 0.5) * min(share.values()) / total)).setMaxBins(max(32, isqrt(rows) + 1))
    model = trees.fit(training)
    # At most a hundred rows, one per percent step.
    held = model.transform(examples.where("held and loose")).groupBy(_chance().alias("p")).agg(F.sum(F.col("label") * F.col("n")).alias("hits"), F.sum("n").alias("n")).toPandas().sort_values("p", ascending=False)
    precise = held[held["hits"].cumsum() >= PRECISION * held["n"].cumsum()]
    return (model, max(float(precise["p"].min()), 0.5)) if len(precise) else None


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: array of ``struct(rank, start, end, kind)`` in
    the order of :data:`KINDS`, then of start; selected proposals come last as
    ``other``.

    Null and blank texts have an empty array; repeated rows give one row.  Where
    a corpus gives the trees nothing to learn from, the loose spans selected are
    those that a word before them announces.
    """
    found = stored_copy(docs.select("doc_id", F.udf(proposals, SPANS, useArrow=True)("text").alias("spans")), "proposals")
    spans = found.select("doc_id", F.explode_outer("spans").alias("span"))
    scorer = _scorer(spans)
    chosen = F.col("span.label") == 1
    if scorer:
        model, threshold = scorer
        filled = F.coalesce("span.features", F.array_repeat(F.lit(0.0), N_FEATURES))
        spans = model.transform(spans.withColumn("features", array_to_vector(filled)))
        chosen = (F.col("span.kind") != "other") | (_chance() >= threshold)
    rank = F.array_position(F.array(*map(F.lit, (*KINDS, "other"))), F.col("span.kind"))
    span = F.when(chosen, F.struct(rank.alias("rank"), F.col("span.start").alias("start"), F.col("span.end").alias("end"), F.col("span.kind").alias("kind")))
    return spans.select("doc_id", span.alias("span")).groupBy("doc_id").agg(F.array_sort(F.collect_set("span")).alias("spans"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts per strict kind, a digest of the
    strict spans and the list of all spans as ``kind:start:end``."""
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(read_texts(spark, data_dir)).select(
        "doc_id",
        *map(count, KINDS),
        span_digest(shown(F.filter("spans", lambda s: s["kind"] != "other"))).alias("base_sha256"),
        shown("spans").alias("spans"),
    )
