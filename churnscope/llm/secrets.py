"""Secret scanning: credential patterns plus high-entropy strings.

Named patterns find assignments (``token = "..."``), cloud access keys and
long hex strings.  A sliding-window entropy scan over what these leave of long
strings finds secrets that follow no known format; an allow-list suppresses
strings that are long and mixed but public, such as digests under a checksum
name or sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.texts import read_texts, span_digest

#: Kind, pattern, pattern of values that stand; matches are leftmost and do not overlap.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

#: Least characters of an assigned value.
LEAST_VALUE = 6

#: What looks like a word, a name in CamelCase or a number, between other characters.
WORD = r"(?:[A-Z]{0,4}[a-z]{2,}+(?:[A-Z]{1,4}[a-z]{2,}+)*+[A-Z]*+[0-9]{0,4}|[A-Z]{2,}+[0-9]{0,4}|[0-9]++)(?![A-Za-z0-9])"

#: Candidates of the entropy scan: parts that are no words, with what joins them.
#: Words on either side of a separator belong to the path or slug around a key.
PART = rf"(?!{WORD})[A-Za-z0-9]++"
CANDIDATE = rf"(?<![A-Za-z0-9])(?=[A-Za-z0-9+/_=-]{{20}}){PART}(?:[+/_=-]++{PART})*+={{0,2}}+"

KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20

#: Least entropy in bits of some window, by character class of the candidate.
#: A window of 20 characters holds 4.32 bits at most.
CLASS_BITS = {r"^[0-9a-fA-F]+$": 2.9, r"^[0-9A-Z]+$|^[0-9a-z]+$": 3.4, r"": 3.6}

#: Long mixed strings that are public: identifiers in UUID form or cut from one, and rulers.
ALLOWED = [r"^[0-9a-fA-F]{4,12}(-[0-9a-fA-F]{4,12})+$", r"(?i)abcdef|012345"]

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"


#: Numbers summed in one go.  Appending copies an array, so sums run within
#: blocks and over the blocks, which keeps very long lists fast.
BLOCK = 512


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, also where lambdas read it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running_sums(numbers: Column) -> Column:
    """The sum up to and including each element of an array."""
    summed = lambda part: F.aggregate(part, F.array(F.lit(0)), lambda acc, n: F.concat(acc, F.array(F.element_at(acc, -1) + n)))

    def within_blocks(numbers: Column) -> Column:
        starts = F.when(F.size(numbers) > 0, F.sequence(F.lit(1), F.size(numbers), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: summed(F.slice(numbers, i, BLOCK)))

    def over_blocks(parts: Column) -> Column:
        before = F.slice(summed(F.transform(parts, lambda p: F.element_at(p, -1))), 1, F.size(parts))
        return F.flatten(F.zip_with(parts, before, lambda p, n: F.transform(F.slice(p, 2, BLOCK), lambda x: x + n)))

    return _bound(_bound(numbers, within_blocks), over_blocks)


def find_spans(text: Column, pattern: str, kind: str, stands=None) -> Column:
    """Array of ``struct(start, end, kind, value)`` for each match whose value
    ``stands``.

    A match ends after all earlier matches and the pieces between them.  Offsets
    count code points.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(found, F.slice(F.split(text, pattern, -1), 1, F.size(found)), lambda value, gap: F.char_length(gap) + F.char_length(value))
    spans = F.zip_with(
        found,
        running_sums(steps),
        lambda value, end: F.struct((end - F.char_length(value)).alias("start"), end.alias("end"), F.lit(kind).alias("kind"), value.alias("value")),
    )
    spans = F.filter(spans, lambda s: stands(s["value"])) if stands else spans
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>"))


def replace_matches(text: Column, pattern: str, new, stands=None) -> Column:
    """The text with each match whose value ``stands`` replaced by ``new(value)``."""
    changed = (lambda value: F.when(stands(value), new(value)).otherwise(value)) if stands else new
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), changed)
    joined = F.zip_with(F.split(text, pattern, -1), found, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
    return F.when(text.rlike(pattern), F.array_join(joined, "")).otherwise(text)


def _has_value(assignment: Column) -> Column:
    return F.length(F.regexp_extract(assignment, ASSIGN, 1)) >= LEAST_VALUE


#: Kind, pattern and which matches stand.
NAMED = (("assign", ASSIGN, _has_value), ("access", ACCESS, None), ("hex", HEX, None))


def peak_entropy(value: Column) -> Column:
    """Largest Shannon entropy, in bits, of any window of the string.

    The window slides one character at a time: each step changes two character
    counts and the running sum of ``count * log2(count)``.
    """
    weight = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(0.0)
    index = lambda i: F.instr(F.lit(ALPHABET), F.substring(value, i, F.lit(1)))
    start = F.struct(
        F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"),
        F.lit(0.0).alias("sum"),
        F.lit(0.0).alias("peak"),
    )

    def step(acc: Column, i: Column) -> Column:
        enters, leaves = index(i), F.when(i > WINDOW, index(i - WINDOW)).otherwise(0)
        up = F.get(acc["counts"], enters - 1)
        down = F.get(acc["counts"], leaves - 1)
        total = (
            F.when(enters == leaves, acc["sum"])
            .when(leaves == 0, acc["sum"] + weight(up + 1) - weight(up))
            .otherwise(acc["sum"] + weight(up + 1) - weight(up) + weight(down - 1) - weight(down))
        )
        counts = F.transform(acc["counts"], lambda n, k: n + (k == enters - 1).cast("int") - (k == leaves - 1).cast("int"))
        entropy = F.when(i >= WINDOW, F.log2(F.lit(float(WINDOW))) - total / WINDOW).otherwise(0.0)
        return F.struct(counts.alias("counts"), total.alias("sum"), F.greatest(acc["peak"], entropy).alias("peak"))

    return F.aggregate(F.sequence(F.lit(1), F.char_length(value)), start, step, lambda acc: acc["peak"])


def is_random(value: Column) -> Column:
    """Whether a candidate is long enough, its peak entropy reaches the bound of
    its character class and no allow-list pattern covers it."""
    bound = F.lit(list(CLASS_BITS.values())[-1])
    for pattern, bits in reversed(list(CLASS_BITS.items())[:-1]):
        bound = F.when(value.rlike(pattern), F.lit(bits)).otherwise(bound)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    return F.when((F.char_length(value) >= WINDOW) & ~allowed, peak_entropy(value) >= bound).otherwise(False)


def _without_named(rows: DataFrame, new) -> DataFrame:
    """Adds ``rest``, the text with ``new(value)`` for every named secret."""
    rows = rows.withColumn("rest", F.col("text"))
    for _, pattern, stands in NAMED:
        rows = rows.withColumn("rest", replace_matches(F.col("rest"), pattern, new, stands))
    return rows


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of ``struct(start, end, kind,
    value)`` ordered by start, then by :data:`KINDS`.

    Null and blank texts have an empty array.  Named patterns always stay; the
    entropy scan reads the text with blanks in their place.  Repeated rows are
    scanned each.  Time grows with a text's length, also if it lists very many
    secrets.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    blank = lambda value: F.repeat(F.lit(" "), F.char_length(value))
    spans = [find_spans(F.col("text"), pattern, kind, stands) for kind, pattern, stands in NAMED]
    spans = F.concat(*spans, find_spans(F.col("rest"), CANDIDATE, "entropy", is_random))
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s.alias("span")))
    return _without_named(rows, blank).select("doc_id", F.transform(F.array_sort(keyed), lambda k: k["span"]).alias("secrets"))


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The documents, all rows and columns, with every secret in ``text``
    replaced by ``mark``.  Secrets within others share their mark; null texts
    stay null."""
    marked = lambda value: F.lit(mark)
    found = _without_named(docs.select(F.struct("*").alias("row"), F.col("text").alias("text")), marked)
    text = replace_matches(F.col("rest"), CANDIDATE, marked, is_random)
    return found.select(*[text.alias(name) if name == "text" else F.col("row").getField(name).alias(name) for name in docs.columns])


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per named kind, a digest of the named
    spans and the list of all spans as ``kind:start:end``."""
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(read_texts(spark, data_dir)).select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        span_digest(shown(F.filter("secrets", lambda s: s["kind"] != "entropy"))).alias("base_sha256"),
        shown("secrets").alias("spans"),
    )
