import random

import numpy as np
from pyspark.sql import functions as F

from churnscope.llm import language
from churnscope.llm.language import UNKNOWN, fit, identify, keep_identified
from tests.llm.rows import documents, prose

SYLLABLES = {"aa": "ba ko mi tu ra le".split(), "bb": "str ech unt ög lich wer".split(), "cc": "же ни ко та ва ре".split()}


def text(lang, seed, n=60):
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randrange(1, 4))) for _ in range(n))


def test_held_out_texts_and_rejection(spark):
    langs = [lang for lang in SYLLABLES for _ in range(150)]
    docs = documents(spark, [text(lang, i) for i, lang in enumerate(langs)], lang=langs)
    model = fit(docs, calibration_texts=45)
    noise = "".join(random.Random(1).choices("qxzjvwpfy ", k=400))
    odd = [None, "", "12 34 !?", text("aa", 900).upper(), text("bb", 901, 4000), text("cc", 902, 3), noise]
    found = documents(spark, odd, score="clash").select("doc_id", identify(spark, model, F.col("text")).alias("f")).orderBy("doc_id").collect()
    assert [r.f.lang for r in found[:6]] == [UNKNOWN] * 3 + ["aa", "bb", "cc"]
    assert [r.f.accepted for r in found] == [False] * 3 + [True] * 3 + [False]
    assert all(0 <= r.f.score <= 1 for r in found)


def test_tables_without_labels(spark):
    docs = documents(spark, ["some text", None], lang=[None, "en"])
    assert fit(docs) is None and keep_identified(docs).count() == 0
    assert keep_identified(docs.limit(0)).columns == docs.columns


def test_small_tables_reject_too(spark):
    langs = ["aa"] * 40 + ["bb"] * 12 + ["cc"] * 4
    model = fit(documents(spark, [text(lang, i) for i, lang in enumerate(langs)], lang=langs))
    noise = ["".join(random.Random(i).choices(letters, k=400)) for i, letters in enumerate(["qxzjvwpfy ", "öüäßqxyvw ", "щэюфцчъыз "])]
    texts = noise + [text(lang, i) for lang in SYLLABLES for i in range(900, 920)]
    found = documents(spark, texts).select("doc_id", identify(spark, model, F.col("text")).alias("f")).orderBy("doc_id").collect()
    assert [r.f.accepted for r in found] == [False] * 3 + [True] * 60


def test_small_languages_survive_the_trigram_bound(spark):
    langs = ["aa"] * 300 + ["bb"] * 6 + ["cc"] * 6
    docs = documents(spark, [text(lang, i) for i, lang in enumerate(langs)], lang=langs)
    texts = [text(lang, i) for lang in SYLLABLES for i in range(900, 910)]
    for bound in (3, 60):
        model = fit(docs, max_grams=bound)
        found = documents(spark, texts).select("doc_id", identify(spark, model, F.col("text")).alias("f")).orderBy("doc_id").collect()
        assert [r.f.lang for r in found] == [lang for lang in SYLLABLES for _ in range(10)]
    chances = np.exp(model.nats(["ba ko"])[0] * -6)
    assert ((0 < chances) & (chances < 1)).all()


def test_copies_of_a_text_calibrate_once(spark, monkeypatch):
    drawn = []
    monkeypatch.setattr(language, "_calibrate", lambda model, texts, langs: drawn.extend(zip(texts, langs)))
    texts = [prose(seed, 30) for seed in range(300)]
    rows = spark.createDataFrame([(t, "en") for t in texts] + [(texts[0] + "!", "fr"), ("une phrase", "fr")], "text string, lang string")
    often = spark.range(100_000).selectExpr("'the same text each time' as text", "'en' as lang")
    language.fit(rows.union(often), calibration_texts=50)
    assert len(set(drawn)) == len(drawn) <= 100 and {lang for _, lang in drawn} == {"en", "fr"}


def test_large_languages_keep_their_part_of_the_calibration():
    for n in (10**6, 30 * 10**6, 10**12):
        assert abs(n * (language.drawn_below(n, 25) + 2**63) / 2**64 - 25) < 0.01
    assert abs((language.drawn_below(100, 25) + 2**63) / 2**64 - 0.1) < 1e-9
