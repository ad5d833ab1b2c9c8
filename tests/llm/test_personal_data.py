import re

from churnscope.llm.personal_data import find_personal_data
from tests.llm.rows import documents

# All addresses and numbers here are made up for the test.
TEXTS = [
    None,
    "",
    "mail é ana.b+c@mail.example.com, a@b.com_x@d.org @none x@nodot",
    "hosts 10.0.0.1 and 999.1.1.1 and 1.2.3.4.5.6.7.8 v2.0.1",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112 or 4111111111111111 4111111111111111",
    "call +1 (555) 010-9999 or +44 20 7946 0000 or +12 or 555 010 9999",
    "9" * 5000 + " " + "a." * 5000,
]


def luhn(number):
    digits = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in digits) % 10 == 0


def strict(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, holds) in rules.items() for m in re.finditer(pattern, text) if holds(m)]


def test_strict_spans_match_their_patterns(spark):
    docs = documents(spark, TEXTS, spans="clash")
    rows = {r.doc_id: r.spans for r in find_personal_data(docs.union(docs)).collect()}
    assert {i: [(s.kind, s.start, s.end) for s in spans] for i, spans in rows.items()} == {i: strict(t or "") for i, t in enumerate(TEXTS)}
    assert find_personal_data(docs.limit(0)).count() == 0


def test_trees_select_what_resembles_personal_data(spark):
    phones = [f"please call +1 555 01{i:02d} {1000 + i} today" for i in range(90)]
    codes = [f"order no {i:03d}/{5000 + i}/{70 + i} was sent" for i in range(90)]
    texts = phones + codes + ["please call (1 555 0199 4321 today", "order no 999/5999/77 was sent"]
    rows = {r.doc_id: [s.kind for s in r.spans] for r in find_personal_data(documents(spark, texts)).collect()}
    assert rows[180] == ["other"] and rows[181] == []
    assert all(rows[i] == ["phone"] for i in range(90))


def test_trees_learn_from_clear_uses(spark):
    # All numbers and addresses here are made up for the test.
    announced = [f"phone: (555) 01{i:02d} {1000 + 7 * i}" for i in range(60)] + [f"e-mail tom{i} (at) example.org now" for i in range(60)]
    numbers = [str(n) for n in range(4111111111111112, 4111111111111512)]
    announced += [f"paid {n} so" for n in numbers if luhn(n)]
    others = [f"invoice {i:03d}/{5000 + i}/{70 + i} is due" for i in range(60)] + [f"paid {n} so" for n in numbers[:60] if not luhn(n)]
    unclear = {
        "she said (555) 0177 2468 and left": 1,
        "it was eve (at) example.net again": 1,
        "see 123/5123/99 and so on": 0,
        "see 4111111111111113 and so on": 0,
        "+1 (555) 010-9999 4111111111111111 ok": 2,
    }
    rows = {r.doc_id: len(r.spans) for r in find_personal_data(documents(spark, announced + others + list(unclear))).collect()}
    first = len(announced) + len(others)
    assert [rows[first + i] for i in range(len(unclear))] == list(unclear.values())
    assert sum(rows[i] for i in range(len(announced))) >= len(announced) - 2 and sum(rows[i] for i in range(len(announced), first)) <= 2


def test_trees_learn_from_every_span(spark, monkeypatch):
    monkeypatch.setattr("churnscope.llm.personal_data.TRAINING_SPANS", 10)
    test_trees_learn_from_clear_uses(spark)
