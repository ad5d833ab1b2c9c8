"""Phrase collocations: word sequences that occur together more than their parts suggest.

Counting every phrase of a large corpus would need a counter for each of its
mostly unique word sequences.  A first pass therefore keeps Misra-Gries
summaries, one per hash partition of the phrases, whose capacity exceeds the
partition's mass over the threshold: no frequent phrase can be lost.  A second
pass counts the surviving phrases exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.texts import read_texts
from churnscope.session import stored_copy

#: Least occurrences of a phrase in its language, and most words in it.
FREQUENT, LONGEST = 100, 5

#: A phrase is left out if a longer one has this percentage of its occurrences.
COVERED = 100

#: Phrases reported per language.
REPORTED = 2000

#: Shares in which a language's phrases are ranked.
SHARES = 32

#: Characters handled at once, and phrases combined in a task before they are sent on.
SLICE, BUFFER = 1 << 20, 1 << 22

#: Bits of the filter that carries the surviving phrases to the second pass.
#: It bounds what is broadcast: a fuller filter lets more rare phrases into the
#: exact count and changes no result.
FILTER_BITS = 1 << 27

PIECE_END = re.compile(r"[.,;:!?\x0A-\x0D]")

_draw = np.random.default_rng(13)
_CODES = _draw.integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE, *_STEPS = (_draw.integers(0, 1 << 64, 3, dtype=np.uint64) | np.uint64(1)).tolist()
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IS_END = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\v\f\r"])
_IS_GAP = _IS_END | np.isin(np.arange(256), [ord(" "), ord("\t")])


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatters 64-bit values (two multiply-and-shift steps)."""
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(32)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[str], list[str]]]:
    """Texts and their languages in portions of bounded size; long texts are
    cut where a piece ends."""
    texts, langs, size = [], [], 0
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"]):
            start = 0
            while start < len(text):
                end = PIECE_END.search(text, start + SLICE)
                end = end.end() if end else len(text)
                texts.append(text[start:end])
                langs.append(lang)
                size += end - start
                start = end
                if size >= SLICE:
                    yield texts, langs
                    texts, langs, size = [], [], 0
    if texts:
        yield texts, langs


class _Words:
    """The words of some texts: where each starts and ends in the lower-cased
    bytes, its hash, its piece and its text."""

    def __init__(self, texts: list[str], langs: list[str]):
        encoded = [t.encode("utf-8") for t in texts]
        raw = np.frombuffer(b"\n".join(encoded), dtype=np.uint8)
        gap = np.concatenate([[True], _IS_GAP[raw], [True]])
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(_IS_END[raw])[self.starts]
        self.text = np.searchsorted(np.cumsum([len(t) + 1 for t in encoded]), self.starts, side="right")
        self.langs, seeds = np.unique(np.array(langs, dtype=object), return_inverse=True)
        self.lang = seeds[self.text]
        lowered = _LOWER[raw]
        self.bytes = lowered.tobytes()
        total = np.concatenate([[np.uint64(0)], np.cumsum(_CODES[lowered] * _powers(_BASE, len(raw)), dtype=np.uint64)])
        shift = _powers(pow(_BASE, -1, 1 << 64), len(raw))[self.starts]
        self.hashes = _mix((total[self.ends] - total[self.starts]) * shift + (self.ends - self.starts).astype(np.uint64))
        names = [int.from_bytes(lang.encode("utf-8"), "little") % ((1 << 61) - 1) for lang in self.langs]
        self.seeds = _mix(np.array(names, dtype=np.uint64) + np.uint64(1))[self.lang]

    def phrases(self, n: int, step: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every phrase of ``n`` words within a piece."""
        at = np.arange(max(len(self.starts) - n + 1, 0))
        at = at[self.piece[at] == self.piece[at + n - 1]]
        return at, _mix(self.seeds[at] + sum(self.hashes[at + k] * np.uint64(pow(step, k + 1, 1 << 64)) for k in range(n)))


def _place(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Hash partition (upper half) and key within it (lower half) of phrases."""
    return (hashes >> np.uint64(32)) % np.uint64(parts) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)


def _combined(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)


def _counted(parts: int):
    """Per task: each hash partition's phrases with their counts, and its mass."""

    def portions(held: list[np.ndarray], mass: np.ndarray) -> pd.DataFrame:
        places, counts = np.unique(np.concatenate(held), return_counts=True)
        part = (places >> np.uint64(32)).astype(np.int64)
        mass += np.bincount(part, weights=counts, minlength=parts).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        cut = lambda values: [v.tobytes() for v in np.split(values.astype(np.uint32), first[1:])]
        return pd.DataFrame({"part": part[first], "mass": None, "keys": cut(places), "counts": cut(counts)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mass, held, size = np.zeros(parts, dtype=np.int64), [], 0
        for texts, langs in _slices(batches):
            words = _Words(texts, langs)
            for n in range(1, LONGEST + 1):
                held.append(_place(words.phrases(n, _STEPS[0])[1], parts))
                size += len(held[-1])
            if size >= BUFFER:
                yield portions(held, mass)
                held, size = [], 0
        if size:
            yield portions(held, mass)
        yield pd.DataFrame({"part": np.arange(parts), "mass": mass, "keys": None, "counts": None})[mass > 0]

    return run


class Summary:
    """A mergeable Misra-Gries summary of counted keys.

    With a capacity of at least mass // threshold, what merging takes off any
    count stays below the threshold, so every key that reaches it survives.
    """

    def __init__(self, capacity: int):
        self.capacity, self.error = capacity, 0
        self.keys, self.counts = np.empty(0, dtype=np.uint32), np.empty(0, dtype=np.int64)

    def merge(self, keys: list[np.ndarray], counts: list[np.ndarray]) -> None:
        self.keys, self.counts = _combined(np.concatenate([self.keys, *keys]), np.concatenate([self.counts, *counts]).astype(np.int64))
        excess = len(self.keys) - self.capacity
        if excess > 0:
            cut = np.partition(self.counts, excess - 1)[excess - 1]
            self.error += int(cut)
            self.counts -= cut
            self.keys, self.counts = self.keys[self.counts > 0], self.counts[self.counts > 0]

    def reaching(self, threshold: int) -> np.ndarray:
        """Keys that may have the threshold's count, among them all that do."""
        return self.keys[self.counts + self.error >= threshold]


def _survivors(parts: int):
    """Reads the masses of a hash partition, then merges its counts, and returns
    the partition's segment of the filter."""
    width = FILTER_BITS // parts

    def segment(part: int, summary: Summary) -> pd.DataFrame:
        bits = np.zeros(width, dtype=bool)
        bits[summary.reaching(FREQUENT) % np.uint32(width)] = True
        return pd.DataFrame({"part": [part], "bits": [np.packbits(bits).tobytes()]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, mass, summary, keys, counts, size = None, 0, None, [], [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.part != part:
                    if summary:
                        summary.merge(keys, counts)
                        yield segment(part, summary)
                    part, mass, summary, keys, counts, size = row.part, 0, None, [], [], 0
                if row.keys is None:
                    mass += int(row.mass)
                    continue
                summary = summary or Summary(mass // FREQUENT + 1)
                keys.append(np.frombuffer(row.keys, dtype=np.uint32))
                counts.append(np.frombuffer(row.counts, dtype=np.uint32))
                size += len(keys[-1])
                if size >= max(BUFFER, summary.capacity):
                    summary.merge(keys, counts)
                    keys, counts, size = [], [], 0
        if summary:
            summary.merge(keys, counts)
            yield segment(part, summary)

    return run


def _exactly(parts: int, segments: dict[int, bytes]):
    """Per task: the phrases that pass the filter with their occurrences, and
    the number of words of each language (in the row without a phrase)."""
    width = FILTER_BITS // parts

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = -(-width // 8)
        bits = np.zeros(parts * size, dtype=np.uint8)
        for part, packed in segments.items():
            bits[part * size : (part + 1) * size] = np.frombuffer(packed, dtype=np.uint8)
        for texts, langs in _slices(batches):
            words = _Words(texts, langs)
            yield pd.DataFrame({"lang": words.langs, "phrase": None, "n_words": 0, "f": np.bincount(words.lang, minlength=len(words.langs))})
            for n in range(1, LONGEST + 1):
                at, hashes = words.phrases(n, _STEPS[0])
                place = _place(hashes, parts)
                bit = (place & np.uint64(0xFFFFFFFF)) % np.uint64(width)
                byte = bits[(place >> np.uint64(32)) * np.uint64(size) + (bit >> np.uint64(3))]
                kept = (byte << (bit & np.uint64(7)).astype(np.uint8) & 128) > 0
                if not kept.any():
                    continue
                at, one = at[kept], hashes[kept]
                two = words.phrases(n, _STEPS[1])[1][kept]
                order = np.argsort(one, kind="stable")
                at, one, two = at[order], one[order], two[order]
                first = np.flatnonzero(np.concatenate([[True], (one[1:] != one[:-1]) | (two[1:] != two[:-1])]))
                spans = zip(words.starts[at[first]], words.ends[at[first] + n - 1])
                phrases = [b" ".join(words.bytes[start:end].split()).decode("utf-8") for start, end in spans]
                f = np.diff(np.append(first, len(at)))
                yield pd.DataFrame({"lang": words.langs[words.lang[at[first]]], "phrase": phrases, "n_words": n, "f": f})

    return run


def frequent_phrases(docs: DataFrame) -> DataFrame:
    """``lang``, ``phrase``, ``n_words``, ``f`` for every phrase of up to five
    words with at least a hundred occurrences in its language; the row without
    a phrase holds the language's number of words.

    Null texts count as empty, and a null ``lang`` as ``und``.  Repeated rows
    count each time.  Other columns are ignored.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = texts.mapInPandas(_counted(parts), "part long, mass long, keys binary, counts binary")
    dealt = counted.repartition("part").sortWithinPartitions("part", F.col("keys").isNotNull())
    segments = {row["part"]: bytes(row["bits"]) for row in dealt.mapInPandas(_survivors(parts), "part long, bits binary").collect()}
    exact = texts.mapInPandas(_exactly(parts, segments), "lang string, phrase string, n_words int, f long")
    return exact.groupBy("lang", "phrase", "n_words").agg(F.sum("f").alias("f")).where((F.col("f") >= FREQUENT) | F.col("phrase").isNull())


def _joined(words: Column, start: int | Column, size: int | Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def _decimal(name: str) -> Column:
    return F.col(name).cast("decimal(18,0)")


def collocations(docs: DataFrame) -> DataFrame:
    """The phrases of two to five words that stick together most, per ``lang``:
    ``a`` occurrences against ``l`` and ``r`` of the two parts at the weakest
    cut, among ``n`` words, and ``score``, the thousandfold ratio of ``a`` to
    what independent parts would give.

    Phrases that only occur inside a longer frequent one are left out.  Ties in
    score go to the more frequent phrase, then by alphabet.  A corpus without
    frequent phrases gives no rows.
    """
    counts = stored_copy(frequent_phrases(docs), "phrases")
    known = counts.where("phrase is not null").select("lang", "phrase", "f")
    totals = counts.where("phrase is null").select("lang", F.col("f").alias("n"))
    words = F.split("phrase", " ")
    longer = counts.where("n_words > 1").select("lang", "phrase", "n_words", F.col("f").alias("a"))

    inner = F.expr(
        "flatten(transform(sequence(2, n_words - 1), size -> transform(sequence(1, n_words - size + 1), start -> array_join(slice(split(phrase, ' '), start, size), ' '))))"
    )
    covers = longer.where("n_words > 2").select("lang", "a", F.explode(F.array_distinct(inner)).alias("phrase"))
    covered = covers.groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    candidates = longer.join(covered, ["lang", "phrase"], "left").where(f"most is null or 100 * most < {COVERED} * a").drop("most")

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _joined(words, 1, F.col("k")).alias("first"), _joined(words, F.col("k") + 1, F.col("n_words")).alias("rest")
    )
    part = lambda name, f: known.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    sized = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    scored = sized.withColumn("above", 1000 * _decimal("a") * _decimal("n")).withColumn("below", _decimal("l") * _decimal("r"))
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "a", "l", "r", "n")).alias("cut"))
    best = lambda rows, *keys: rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", *keys).orderBy(F.desc("score"), F.desc("a"), "phrase"))).where(
        F.col("rank") <= REPORTED
    )
    # A language's phrases are ranked in shares first, so that only the best of each meet in one task.
    shares = weakest.select("lang", "phrase", "cut.*").withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
    return best(best(shares, "share")).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return collocations(read_texts(spark, data_dir))
