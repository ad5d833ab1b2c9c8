import math
from collections import Counter

import pytest

from churnscope.llm.mixing import mix_sources
from tests.llm.rows import documents


def corpus(spark):
    """A source with two thirds of all words, a middle one and a small one."""
    sources = ["big"] * 4000 + ["mid"] * 1500 + [None] * 500
    return documents(spark, ["ten words are in each of these many made-up texts"] * len(sources), source=sources, mix_pass="clash", block="clash")


def test_repeat_limit_loses_no_document(spark):
    docs = corpus(spark)
    mixed = mix_sources(docs).collect()
    passes = Counter(r.source for r in mixed)
    assert {r.doc_id for r in mixed} == set(range(6000))
    assert passes["big"] == 4000 and passes[None] == pytest.approx(1000, rel=0.01)
    assert 1 < passes["mid"] / 1500 < 2
    assert len({(r.doc_id, r.mix_pass) for r in mixed}) == len(mixed)
    first = Counter(r.source for r in mixed if r.mix_order < 0.25)
    assert all(first[s] / passes[s] == pytest.approx(0.25, abs=0.06) for s in passes)


def test_entropy_and_total(spark):
    mixed = Counter(r.source for r in mix_sources(corpus(spark), entropy=1.5, total_words=30000.0).collect())
    shares = [n / mixed.total() for n in mixed.values()]
    assert mixed.total() == pytest.approx(3000, rel=0.02)
    assert -sum(p * math.log2(p) for p in shares) == pytest.approx(1.5, abs=0.02)


def test_odd_tables(spark):
    docs = documents(spark, [None, "", "a word", "a word"], source=[None, "x", "x", "y"])
    assert {r.doc_id for r in mix_sources(docs.union(docs)).collect()} == {0, 1, 2, 3}
    assert mix_sources(docs.limit(0)).count() == 0
