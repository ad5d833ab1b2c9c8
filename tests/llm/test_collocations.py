import random
import re
from collections import Counter

import numpy as np

from churnscope.llm.collocations import Summary, collocations
from tests.llm.rows import documents


def made_up_texts():
    """Texts in three languages (one unnamed) with set phrases, and odd ones."""
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(30)] + ["Ünder", "ÉTÉ", "日本", "x\xa0y"]
    phrases = ["New York City", "in  the\tmiddle of nowhere", "ha ha ha ha", "Tic tac", "one two three four five six"]
    texts, langs = [None, "", " \t\n", ".,;", "word", "New York " * 20000, "a" * 3000], [None, "en", "fr", "en", None, "en", "fr"]
    for i in range(600):
        words = [draw.choice(phrases) if draw.random() < 0.3 else vocabulary[int(34 * draw.random() ** 2)] for _ in range(40)]
        texts.append("".join(w + draw.choice([" ", " ", " ", " ", ", ", ".\n", " \t", "!", "\r"]) for w in words))
        langs.append(draw.choice(["en", "en", "fr", None]))
    return texts, langs


def counted(texts, langs, frequent, reported=2000):
    """The same result from counting every phrase."""
    f, total = Counter(), Counter()
    for text, lang in zip(texts, langs):
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            f.update((lang or "und", *words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    candidates = {p: a for p, a in f.items() if len(p) > 2 and a >= frequent}
    most = Counter()
    for (lang, *words), a in candidates.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                most[(lang, *words[i : i + n])] = max(a, most[(lang, *words[i : i + n])])
    found = {}
    for p, a in candidates.items():
        if most[p] < a:
            lang, n = p[0], total[p[0]]
            cuts = [(1000 * a * n // (f[p[: k + 1]] * f[(lang, *p[k + 1 :])]), k, f[p[: k + 1]], f[(lang, *p[k + 1 :])]) for k in range(1, len(p) - 1)]
            score, _, left, right = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(p[1:]).encode(), left, right, n))
    return {
        (lang, i, phrase.decode(), -a, left, right, n, -score)
        for lang, rows in found.items()
        for i, (score, a, phrase, left, right, n) in enumerate(sorted(rows)[:reported], 1)
    }


def test_collocations_match_counting_every_phrase(spark, monkeypatch):
    texts, langs = made_up_texts()
    docs = documents(spark, texts, lang=langs, phrase="clash", f="clash").repartition(5)
    expected = counted(texts, langs, 100)
    assert len(expected) > 20
    assert {tuple(r) for r in collocations(docs).collect()} == expected
    monkeypatch.setattr("churnscope.llm.collocations.FREQUENT", 7)
    monkeypatch.setattr("churnscope.llm.collocations.REPORTED", 40)
    monkeypatch.setattr("churnscope.llm.collocations.BUFFER", 1000)
    monkeypatch.setattr("churnscope.llm.collocations.FILTER_BITS", 1 << 12)
    assert {tuple(r) for r in collocations(docs).collect()} == counted(texts, langs, 7, 40)


def test_repeated_rows_count_each_time(spark):
    docs = documents(spark, ["as well as", "as well as"] * 60)
    assert [(r.phrase, r.a) for r in collocations(docs).collect()] == [("as well as", 120)]


def test_no_documents(spark):
    assert collocations(documents(spark, [])).count() == 0


def test_summaries_keep_every_frequent_key():
    draw = np.random.default_rng(1)
    keys = np.minimum(draw.zipf(1.3, 200_000), 50_000).astype(np.uint32)
    threshold = 50
    summary = Summary(len(keys) // threshold)
    for part in np.array_split(keys, 40):
        summary.merge(*([v] for v in np.unique(part, return_counts=True)))
    values, counts = np.unique(keys, return_counts=True)
    assert summary.error > 0 and len(summary.keys) <= summary.capacity
    assert set(values[counts >= threshold]) <= set(summary.reaching(threshold))
