"""Language identification with character language models.

One interpolated Kneser-Ney trigram model per language is counted over the
whole labelled corpus.  Models lie in sorted arrays of n-gram keys with one
column of log-probabilities per language.  A text gets the language whose model
needs the fewest nats per character; texts that even the best model finds far
more surprising than held-back texts of its language are rejected.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.texts import read_texts

#: Most trigrams kept over all languages (24 bytes each on the driver, 8 + 4 per
#: language in the model), those with the largest share of their language first,
#: so that none is crowded out; the others back off to bigrams, which are all kept.
MAX_GRAMS = 1_000_000

#: Texts that calibrate the scores, dealt evenly over the languages; they are not counted.
CALIBRATION_TEXTS = 5_000

#: Most characters of a calibration text.
CALIBRATION_CHARS = 100_000

#: Calibration texts that give a language its own bound.
OWN_BOUND_TEXTS = 20

#: Characters handled at once.
BLOCK = 1 << 21

UNKNOWN = "und"

#: Bits per character in an n-gram key: three characters fit a 63-bit integer.
BITS = 21
ONE, TWO = (1 << BITS) - 1, (1 << 2 * BITS) - 1


@cache
def _symbols() -> np.ndarray:
    """Code point to lower-case letter; everything else is 0, a break."""
    return np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in map(chr, range(0x110000))], dtype=np.int64)


def _blocks(texts: list[str]) -> Iterator[slice]:
    """Runs of texts of about :data:`BLOCK` characters."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text) + 1
        if size >= BLOCK:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Trigram keys of all texts in a row, and where each text starts.

    Runs of breaks count once; each text has at least one trigram.
    """
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = _symbols()[codes]
    starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])[:-1]]).astype(np.int64)
    keep = letters > 0
    keep[1:] |= letters[:-1] > 0
    keep[starts] = True
    kept = np.flatnonzero(keep)
    letters, starts = letters[kept], np.searchsorted(kept, starts)
    before = np.concatenate([[0], letters[:-1]])
    before[starts] = 0
    first = np.concatenate([[0], before[:-1]])
    first[starts] = 0
    return first << 2 * BITS | before << BITS | letters, starts


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, where = np.unique(keys, return_inverse=True)
    return keys, np.bincount(where, counts, len(keys)).astype(np.int64)


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trigram counts per language, summed over a task's texts."""
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            texts = texts.tolist()
            for part in _blocks(texts):
                parts = held.setdefault(lang, [])
                parts.append(np.unique(_trigrams(texts[part])[0], return_counts=True))
                if len(parts) == 16:
                    held[lang] = [_merged(*map(np.concatenate, zip(*parts)))]
    for lang, parts in held.items():
        keys, counts = _merged(*map(np.concatenate, zip(*parts)))
        yield pd.DataFrame({"lang": lang, "gram": keys, "n": counts})


class _Level(NamedTuple):
    """Sorted keys; per language, log-probabilities and log back-off weights."""

    keys: np.ndarray
    logs: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys


class LanguageModel(NamedTuple):
    languages: list[str]
    trigrams: _Level
    bigrams: _Level
    letters: _Level
    after_two: _Level
    after_one: _Level
    unseen: float
    #: Usual nats per character and the most a text may need beyond it, per language.
    usual: np.ndarray
    slack: np.ndarray
    sharpness: float

    def back_off(self, keys: np.ndarray) -> np.ndarray:
        """Log-probabilities of trigrams that no language has."""
        letter, seen = self.letters.find(keys & ONE)
        one = np.where(seen[:, None], self.letters.logs[letter], self.unseen)
        context, known = self.after_one.find(keys >> BITS & ONE)
        one = one + np.where(known[:, None], self.after_one.logs[context], 0)
        pair, seen = self.bigrams.find(keys & TWO)
        two = np.where(seen[:, None], self.bigrams.logs[pair], one)
        context, known = self.after_two.find(keys >> BITS)
        return two + np.where(known[:, None], self.after_two.logs[context], 0)

    def nats(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per text: cross-entropy per character under each language, length."""
        keys, starts = _trigrams(texts)
        at, seen = self.trigrams.find(keys)
        logs = self.trigrams.logs[at]
        if not seen.all():
            logs[~seen] = self.back_off(keys[~seen])
        length = np.diff(np.append(starts, len(keys)))
        return -np.add.reduceat(logs, starts, axis=0) / length[:, None], length


class _Table(NamedTuple):
    """Values by sorted key."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), default)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], default)


def _discount(once: int, twice: int) -> float:
    return min(max(once / (once + 2 * twice), 0.1), 0.9) if once else 0.5


def _interpolated(keys: np.ndarray, counts: np.ndarray, discount: float, lower, totals: _Table | None = None) -> tuple[_Table, _Table]:
    """One Kneser-Ney order: probabilities by key and back-off weights by
    context, for discounted ``counts`` on top of ``lower(keys)``.

    ``totals`` has the full count of each context where ``keys`` are only a part;
    the rest of a context's count goes to its back-off weight."""
    contexts, where = np.unique(keys >> BITS, return_inverse=True)
    kept = np.bincount(where, counts, len(contexts))
    total = totals.get(contexts, 1) if totals else kept
    weight = (total - kept + discount * np.bincount(where, minlength=len(contexts))) / total
    return _Table(keys, (counts - discount) / total[where] + weight[where] * lower(keys)), _Table(contexts, weight)


def _level(tables: list[_Table], missing) -> _Level:
    """Joins the languages' tables into one sorted array; ``missing(k, keys)``
    fills in what language ``k`` lacks."""
    keys = np.unique(np.concatenate([table.keys for table in tables]))
    logs = np.empty((len(keys), len(tables)), dtype=np.float32)
    for k, table in enumerate(tables):
        column = table.get(keys, np.nan)
        absent = np.isnan(column)
        column[absent] = missing(k, keys[absent])
        logs[:, k] = np.log(column)
    return _Level(keys, logs)


def _build(grams: pd.DataFrame, pairs: pd.DataFrame, rare: dict[str, tuple[int, int]]) -> LanguageModel | None:
    """Kneser-Ney models from each language's most frequent trigrams, all its
    pairs of letters, and how many of all its trigrams occur once and twice.

    Lower orders count the distinct contexts a letter or pair follows, as the
    method asks: ``before`` has them for a pair, and ``after`` has how many
    trigrams, with repeats, start with it.
    """
    if pairs.empty:
        return None
    languages = sorted(rare)
    unseen = 1e-4
    tri, bi, uni, two, one = [], [], [], [], []
    grams_of, pairs_of = dict(list(grams.groupby("lang"))), dict(list(pairs.groupby("lang")))
    for lang in languages:
        own = pairs_of[lang].sort_values("pair")
        totals = _Table(own["pair"].to_numpy(), own["after"].to_numpy())
        own = own[own["before"] > 0]
        keys, n_before = own["pair"].to_numpy(), own["before"].to_numpy()
        letters, n_pairs = np.unique(keys & ONE, return_counts=True)
        discount = lambda counts: _discount((counts == 1).sum(), (counts == 2).sum())
        flat, _ = _interpolated(letters, n_pairs, discount(n_pairs), lambda k: np.full(len(k), unseen))
        second, after_one = _interpolated(keys, n_before, discount(n_before), lambda k: flat.get(k & ONE, unseen))
        own = grams_of.get(lang, grams[:0]).sort_values("gram")
        third, after_two = _interpolated(own["gram"].to_numpy(), own["n"].to_numpy(), _discount(*rare[lang]), lambda k: second.get(k & TWO, unseen), totals)
        for tables, table in ((tri, third), (bi, second), (uni, flat), (two, after_two), (one, after_one)):
            tables.append(table)
    letter = lambda k, keys: uni[k].get(keys & ONE, unseen)
    pair = lambda k, keys: np.where(
        np.isnan(known := bi[k].get(keys & TWO, np.nan)), one[k].get(keys >> BITS & ONE, 1.0) * letter(k, keys), known
    )
    triple = lambda k, keys: two[k].get(keys >> BITS, 1.0) * pair(k, keys)
    full = lambda k, keys: np.ones(len(keys))
    zeros = np.zeros(len(languages))
    return LanguageModel(
        languages,
        _level(tri, triple),
        _level(bi, pair),
        _level(uni, lambda k, keys: np.full(len(keys), unseen)),
        _level(two, full),
        _level(one, full),
        float(np.log(unseen)),
        zeros,
        zeros + np.inf,
        1.0,
    )


def _spread(length: np.ndarray) -> np.ndarray:
    """How much more a short text's cross-entropy varies than a long one's."""
    return 1 + np.sqrt(100 / length)


def _calibrate(model: LanguageModel, texts: list[str], langs: list[str]) -> LanguageModel:
    """Sets the rejection bounds and the sharpness of scores from texts that
    were not counted.

    A bound lies half-way between a language's usual cross-entropy and that of
    its texts with their letters shuffled, and never below what one text in a
    thousand has.  That thousandth is taken over all languages for those with
    fewer than :data:`OWN_BOUND_TEXTS` texts, and so is the whole bound for
    those without any."""
    known = {lang: k for k, lang in enumerate(model.languages)}
    rows = [(t, known[lang]) for t, lang in zip(texts, langs) if lang in known and any(map(str.isalpha, t))]
    if not rows:
        return model
    measure = lambda texts: map(np.concatenate, zip(*(model.nats(texts[part]) for part in _blocks(texts))))
    nats, length = measure([t for t, _ in rows])
    shuffle = random.Random(0)
    noise = list(measure(["".join(shuffle.sample(t, len(t))) for t, _ in rows]))[0].min(axis=1)
    truth = np.array([k for _, k in rows])
    own = nats[np.arange(len(rows)), truth]
    texts_of = [mine if (mine := truth == k).any() else np.full(len(rows), True) for k in range(len(known))]
    usual = np.array([np.median(own[mine]) for mine in texts_of])
    excess = (own - usual[truth]) / _spread(length)
    rare = [np.quantile(excess[mine] if (truth == k).sum() >= OWN_BOUND_TEXTS else excess, 0.999) for k, mine in enumerate(texts_of)]
    slack = np.maximum(rare, [(np.median(noise[mine]) - usual[k]) / 2 for k, mine in enumerate(texts_of)])
    tried = [0.03, 0.1, 0.3, 1.0]
    loss = [-np.log(np.maximum(_shares(nats, length, s)[np.arange(len(rows)), truth], 1e-9)).mean() for s in tried]
    return model._replace(usual=usual, slack=slack, sharpness=tried[int(np.argmin(loss))])


def _shares(nats: np.ndarray, length: np.ndarray, sharpness: float) -> np.ndarray:
    """Probability of each language from the total log-likelihoods."""
    logs = -(nats - nats.min(axis=1, keepdims=True)) * length[:, None] * sharpness
    return np.exp(logs) / np.exp(logs).sum(axis=1, keepdims=True)


def _draw(rows: DataFrame, calibration_texts: int) -> DataFrame:
    """Adds ``drawn``: whether a text calibrates.

    Each language gives a tenth of its different texts, but no more than its even
    part of ``calibration_texts``, and at least one text if it has two different
    ones.  Texts longer than :data:`CALIBRATION_CHARS` are counted instead."""
    mark = F.xxhash64("text")
    fits = F.char_length("text") <= CALIBRATION_CHARS
    lettered = F.when(fits & F.col("text").rlike(r"\p{L}"), mark)
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct(mark), F.min(lettered), F.max(lettered)).collect()
    even = max(calibration_texts // max(len(sizes), 1), OWN_BOUND_TEXTS)
    below = [(lang, drawn_below(n, even), first if first != last else None) for lang, n, first, last in sizes]
    below = rows.sparkSession.createDataFrame(below, "lang string, below long, first long")
    drawn = fits & F.col("first").isNotNull() & ((mark < F.col("below")) | (mark == F.col("first")))
    return rows.join(F.broadcast(below), "lang").select("text", "lang", F.coalesce(drawn, F.lit(False)).alias("drawn"))


def drawn_below(n: int, most: int) -> int:
    """The bound below which 64-bit hashes draw a tenth of ``n`` texts, or about
    ``most`` if that is less."""
    return int(min(0.1, most / max(n, 1)) * (1 << 64)) - (1 << 63)


def fit(labelled: DataFrame, max_grams: int = MAX_GRAMS, calibration_texts: int = CALIBRATION_TEXTS) -> LanguageModel | None:
    """Counts and calibrates the models from ``text`` and ``lang``.

    Rows with a null in either are ignored; repeated texts count each time, but
    calibrate once.  Texts are counted all but for the
    few, chosen by a hash of the text, that calibrate.  None without any text.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    rows = _draw(rows, calibration_texts)
    counted = rows.where("not drawn").select("text", "lang").mapInPandas(_count_batches, "lang string, gram long, n long")
    grams = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).persist()
    try:
        sizes = grams.groupBy("lang").agg(F.sum("n").alias("total"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice"))
        ends = F.array(
            F.struct(F.col("gram").bitwiseAND(TWO).alias("pair"), F.lit(1).alias("before"), F.lit(0).cast("long").alias("after")),
            F.struct(F.shiftright("gram", BITS).alias("pair"), F.lit(0).alias("before"), F.col("n").alias("after")),
        )
        pairs = grams.select("lang", F.inline(ends)).groupBy("lang", "pair").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
        often = grams.join(F.broadcast(sizes), "lang").orderBy(F.desc(F.col("n") / F.col("total")), "lang", "gram").limit(max_grams)
        rare = {row["lang"]: (row["once"], row["twice"]) for row in sizes.collect()}
        model = _build(often.select("lang", "gram", "n").toPandas(), pairs.toPandas(), rare)
    finally:
        grams.unpersist()
    held = rows.where("drawn").select("text", "lang").distinct().toPandas()
    return model and _calibrate(model, held["text"].tolist(), held["lang"].tolist())


def identify(spark: SparkSession, model: LanguageModel | None, text: Column) -> Column:
    """A column ``struct(lang, score, accepted)`` for a text column.

    Null texts and texts without a letter get language ``und`` with score 0 and
    are not accepted, as all texts are when there is no model.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, accepted boolean")
    def predict(column: pd.Series) -> pd.DataFrame:
        model = shared.value
        texts = column.fillna("").tolist()
        out = pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "accepted": False}, index=range(len(texts)))
        if model is None:
            return out
        langs, scores, fits = [], [], []
        for part in _blocks(texts):
            nats, length = model.nats(texts[part])
            best = nats.argmin(axis=1)
            rows = np.arange(len(best))
            langs.append(np.array(model.languages, dtype=object)[best])
            scores.append(_shares(nats, length, model.sharpness)[rows, best])
            fits.append(nats[rows, best] <= model.usual[best] + model.slack[best] * _spread(length))
        lettered = np.fromiter((any(map(str.isalpha, t)) for t in texts), bool, len(texts))
        if len(texts):
            out["lang"] = np.where(lettered, np.concatenate(langs), UNKNOWN)
            out["score"] = np.where(lettered, np.concatenate(scores), 0.0)
            out["accepted"] = np.concatenate(fits) & lettered
        return out

    return predict(text)


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language some model accepts, all columns unchanged.

    The models learn from the documents' own ``lang`` labels."""
    return docs.where(identify(docs.sparkSession, fit(docs), F.col("text"))["accepted"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document.

    A fifth of the documents, chosen by a checksum of the id, is held out from
    fitting, to measure accuracy on."""
    docs = read_texts(spark, data_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    model = fit(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", identify(spark, model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"
    )
