"""Small made-up tables for the tests."""

import random

WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll ledge marsh north ocean plain quarry ridge shore thicket".split()


def prose(seed: int, n: int) -> str:
    """``n`` random words, the same ones for a seed."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(3)) for _ in range(n))


def documents(spark, texts, **columns):
    """Documents with ids from 0, and the other columns of the documents table."""
    rows = [
        (i, text, *(values[i] if isinstance(values, list) else values for values in ({"lang": "en", "source": "a", "n_chars": 1} | columns).values()))
        for i, text in enumerate(texts)
    ]
    names = ["lang", "source", "n_chars", *(c for c in columns if c not in ("lang", "source", "n_chars"))]
    types = {"n_chars": "long"}
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{name} {types.get(name, 'string')}" for name in names)]))
