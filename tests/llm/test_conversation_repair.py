import hashlib
import itertools
import random
import re

import pytest

from churnscope.llm.conversation_repair import Audits, audit_conversations, audit_repairs, cheapest_audit, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def tried(turns, most_inserted=2):
    """The cheapest audit among all edits of up to five turns.  More than two
    insertions would cost more than deleting every turn."""
    found = []

    def go(i, roles, cost, audit, inserted):
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        if inserted < most_inserted:
            for r in "ua":
                go(i, roles + r, cost + 5, audit + "I", inserted + 1)
        if i < len(turns):
            role, fault = turns[i]
            go(i + 1, roles, cost + 2, audit + "D", inserted)
            if fault != "x":
                more = 5 if fault == "t" else 0
                go(i + 1, roles + role, cost + more, audit + "K", inserted)
                for r in "ua":
                    go(i + 1, roles + r, cost + more + 1, audit + "R", inserted)

    go(0, "", 0, "", 0)
    return min(found)


def test_audits_match_trying_all_edits():
    draw = random.Random(5)
    for _ in range(150):
        turns = [(draw.choice("suaau?"), draw.choice("---tx")) for _ in range(draw.randrange(6))]
        code = "".join(role + fault for role, fault in turns)
        # With a tiny modulus nearly every hash collides.
        assert cheapest_audit(code) == cheapest_audit(code, 7) == tried(turns), code


def test_audits_compare_like_strings():
    draw = random.Random(6)
    for modulus in (3, (1 << 61) - 1):
        audits, nodes = Audits(modulus), {"": None}
        for _ in range(300):
            text = draw.choice([*nodes])
            letter = draw.choice("DIK")
            nodes[letter + text] = audits.before(letter, nodes[text])
        for a, b in itertools.product(nodes, nodes):
            assert Audits.less(nodes[a], nodes[b]) == (a < b)


def test_long_conversations_stay_fast():
    code = "u-a-" * 10_000 + "a-" + "u-a-" * 10_000
    cost, audit = cheapest_audit(code)
    assert (cost, len(audit)) == (2, 40_001)


# Made-up conversations with faults and odd values.
TURNS = [
    *[(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "Bye")],
    *[(2, None, None, None), (2, 3, "", "x."), (2, 3, "system", " \n")],
    *[(3, 0, "system", "Be kind."), (3, 1, "assistant", "I am. ")],
    *[(4, 2, "user", "é" * 50_000 + "?"), (4, 3, "assistant", "Yes.")],
    (None, 0, "user", "lost."),
]


def test_faults_and_repairs(spark):
    turns = spark.createDataFrame([(*t, "clash") for t in TURNS], SCHEMA)
    audits = audit_conversations(turns)
    assert {tuple(r) for r in audits.collect()} == {
        (1, 2, 0, 1, 1, 1, 4, "KKDD"),
        (2, 0, 2, 0, 0, 2, 6, "DDD"),
        (3, 0, 0, 0, 0, 1, 1, "RK"),
        (4, 0, 0, 0, 0, 0, 0, "KK"),
    }
    repaired = {}
    for row in repair_conversations(turns, audits).orderBy("conv_id", "place").collect():
        repaired.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    assert repaired == {1: ["user:Hi.", "assistant:Hello!"], 3: ["user:Be kind.", "assistant:I am. "], 4: ["user:" + "é" * 50_000 + "?", "assistant:Yes."]}
    digests = {r.conv_id: r.repaired_sha256 for r in audit_repairs(turns).collect()}
    assert digests == {i: hashlib.sha256("\n".join(repaired.get(i, [])).encode()).hexdigest() for i in (1, 2, 3, 4)}


def test_no_turns(spark):
    assert audit_repairs(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("fault", ["-", "t"])
def test_repaired_roles_alternate(spark, fault):
    draw = random.Random(8)
    end = {"-": ".", "t": ""}[fault]
    rows = [(c, t, draw.choice(["user", "assistant", "system", "tool"]), f"{c} {t}{end}", "") for c in range(60) for t in range(draw.randrange(1, 9))]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    repaired = repair_conversations(turns, audit_conversations(turns)).orderBy("conv_id", "place").collect()
    for _, group in itertools.groupby(repaired, key=lambda r: r.conv_id):
        assert re.fullmatch("s?(ua)+", "".join(r.role[0] for r in group))
