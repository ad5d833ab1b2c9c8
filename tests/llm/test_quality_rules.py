import re
from collections import Counter

from churnscope.llm.quality_rules import POLICIES, RULES, ablation, apply_policy, measure, policy_mask, rule_ledger
from tests.llm.rows import documents, prose

TEXTS = [
    None,
    "",
    " \t\n ",
    "one two three four",
    prose(1, 60),
    "a b c d e f g h i j a b c d e k",
    "same line\nother line here\nsame line\n\n\nsame line\nand more words to pass",
    "x x x x x x x x x x x x x x",
    "#1 $2 %3 &4 |5 <6> *7 #8 $9 %10 &11",
    "ÀÉ ß ñ 漢字 😀😀 end of it all right now",
    " ".join(["loud WORDS"] * 3000),
]


def counted(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_measurements_match_direct_counting(spark):
    docs = documents(spark, TEXTS, words=["clash"] * len(TEXTS))
    for row in measure(docs).collect():
        got = row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words
        assert got == counted(TEXTS[row.doc_id]), TEXTS[row.doc_id]


def test_policies_and_ablation_read_only_the_ledger(spark):
    ledger = rule_ledger(documents(spark, TEXTS)).cache()
    rows = apply_policy(ledger, "base").collect()
    for row in rows:
        n, _, _, _, repeated = counted(TEXTS[row.doc_id])
        assert row.kept == (n >= 10 and 100 * repeated <= 20 * n)
    effects = {row.rule: row for row in ablation(ledger, "base").collect()}
    assert set(effects) == set(POLICIES["base"])
    bit = {rule: 1 << k for k, rule in enumerate(RULES)}
    mask = policy_mask("base")
    for rule, row in effects.items():
        assert row.n_failed == sum(bool(r.failures & bit[rule]) for r in rows)
        assert row.n_only == sum(r.failures & mask == bit[rule] for r in rows)


def test_no_documents(spark):
    ledger = rule_ledger(documents(spark, []))
    assert ledger.count() == 0
    assert {row.n_failed for row in ablation(ledger).collect()} == {0}
