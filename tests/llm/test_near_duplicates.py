import itertools
import random
import re

import numpy as np
import pandas as pd

from churnscope.llm.near_duplicates import _alike, _fingerprint, copy_groups, drop_near_copies
from tests.llm.rows import documents, prose


def near_copies():
    """Texts with copies at every similarity, and odd ones."""
    random.seed(11)
    texts = [None, None, "", " \n", "one", "ONE ", "one two", "É é", "é é", "a b c d e", "A B C\td e f"]
    for group in range(12):
        base = [f"w{random.randrange(500)}" for _ in range(random.choice([20, 60, 200]))]
        texts.append(" ".join(base))
        for _ in range(12):
            copy = list(base)
            for _ in range(random.randrange(5)):
                copy[random.randrange(len(copy))] = f"v{random.randrange(500)}"
            texts.append(" ".join(copy))
    return texts


def grouped(texts):
    words = [re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    group = list(range(len(texts)))
    links = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2) if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    for _ in links:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
        if all(group[i] == group[j] for i, j in links):
            break
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_groups_match_comparing_all_pairs(spark, monkeypatch):
    texts = near_copies()
    docs = documents(spark, texts, component_id="clash")
    expected = grouped(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in copy_groups(docs.union(docs)).collect()} == expected
    monkeypatch.setattr("churnscope.llm.near_duplicates.BLOCK_SHINGLES", 300)
    monkeypatch.setattr("churnscope.llm.near_duplicates.BROADCAST_ROWS", 0)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in copy_groups(docs).collect()} == expected
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, g) in expected.items() if i == g}


def test_no_documents(spark):
    assert copy_groups(documents(spark, [])).count() == 0


def test_signatures_tell_long_texts_apart():
    prints = _fingerprint(pd.Series([prose(seed, 1000) for seed in range(12)]))["signature"]
    pairs = list(itertools.combinations(range(12), 2))
    alike = _alike(*(prints[[pair[side] for pair in pairs]].reset_index(drop=True) for side in (0, 1)))
    assert np.mean(alike) < 0.05


def test_long_copies_are_linked(spark):
    words = prose(1, 20_000).split()
    copy = [*words[:9000], "new", *words[9000:]]
    docs = documents(spark, [" ".join(words), prose(2, 20_000), " ".join(copy)])
    assert {r.doc_id: r.component_id for r in copy_groups(docs).collect()} == {0: 0, 1: 1, 2: 0}
