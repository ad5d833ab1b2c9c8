"""Repairing the structure of conversations.

A trainable conversation is an optional system turn followed by pairs of a user
and an assistant turn.  Broken ones are repaired by the cheapest edits; among
equally cheap ones the audit, a letter per edit, decides: the least string wins.

The search runs from the last turn to the first.  Audits that end alike share
their ends as linked nodes, so a turn adds a few nodes, however long its audits
are.  Each node knows its ancestors at distances of powers of two and a hash of
the letters up to them, so two audits are compared by searching for their
longest common prefix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.session import stored_copy

#: Edits by letter: delete a turn, insert an empty one, keep, or change the role.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}

#: What a truncated turn costs unless it is deleted.
TRUNCATED = 5

#: Next position after a turn of each role: 0 at the start, 1 after the system
#: turn, 2 after a user turn, 3 after an assistant turn.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)

ROLES = {"u": "user", "a": "assistant"}

MODULUS, BASE = (1 << 61) - 1, 1_000_003

#: White space, as in blank texts and after the last character of others.
SPACE = " \t\n\v\f\r"

#: Most characters of a conversation's code whose repair is remembered for others alike.
COMMON = 200


class Node:
    """One edit of an audit, linked to the edits after it."""

    __slots__ = ("letter", "later", "hashes")

    def __init__(self, letter: str, later: list[Node | None], hashes: list[int]):
        self.letter, self.later, self.hashes = letter, later, hashes


class Audits:
    """Audits that share their ends.

    A hash of 2**k letters is combined from those of its halves and remembered
    with them.  If other halves give the same hash, the next free number is taken
    instead, so equal hashes always mean equal letters.
    """

    def __init__(self, modulus: int = MODULUS):
        self.modulus, self.halves = modulus, {}
        self.shifts = [pow(BASE, 1 << level, modulus) for level in range(48)]

    def _hash(self, level: int, left: int, right: int) -> int:
        value = (left * self.shifts[level] + right) % self.modulus
        while self.halves.setdefault((level, value), (left, right)) != (left, right):
            value += 1
        return value

    def before(self, letter: str, node: Node | None) -> Node:
        """The audit that starts with ``letter`` and goes on as ``node``."""
        later, hashes = [node], [ord(letter)]
        while (half := later[-1]) is not None and len(half.hashes) >= len(hashes):
            level = len(hashes) - 1
            hashes.append(self._hash(level, hashes[level], half.hashes[level]))
            later.append(half.later[level])
        return Node(letter, later, hashes)

    @staticmethod
    def less(a: Node | None, b: Node | None) -> bool:
        """Whether audit ``a`` comes first: skips what they begin with in common,
        in steps of falling powers of two, and compares the next letter."""
        for level in range(min(len(a.hashes), len(b.hashes)) - 1 if a and b else -1, -1, -1):
            if a and b and len(a.hashes) > level and len(b.hashes) > level and a.hashes[level] == b.hashes[level]:
                a, b = a.later[level], b.later[level]
        return b is not None and (a is None or a.letter < b.letter)


def _better(one: tuple | None, other: tuple | None) -> bool:
    """Whether the first of two (cost, letter, audit after it) is to be preferred."""
    if one is None or other is None:
        return other is None and one is not None
    return one[:2] < other[:2] or one[:2] == other[:2] and Audits.less(one[2], other[2])


def cheapest_audit(turns: str, modulus: int = MODULUS) -> tuple[int, str]:
    """Cost and audit of the cheapest repair.

    ``turns`` has two characters per turn: the initial of its role, and ``x`` if
    it must be deleted, ``t`` if it is truncated, else ``-``.
    """
    audits = Audits(modulus)

    def settled(found: list[tuple | None]) -> list[tuple[int, Node | None] | None]:
        """Links the best first edit of each position, once turns that could be
        inserted there are taken into account."""
        nodes = [None if f is None else (f[0], f[2] if f[1] == "" else audits.before(f[1], f[2])) for f in found]
        for _ in NEXT:
            for at, steps in enumerate(NEXT):
                after = nodes[steps.get("u", steps.get("a"))]
                inserted = after and (after[0] + COSTS[INSERT], INSERT, after[1])
                if _better(inserted, found[at]):
                    found[at], nodes[at] = inserted, (inserted[0], audits.before(INSERT, after[1]))
        return nodes

    best = settled([(0, "", None) if at in COMPLETE else None for at in range(len(NEXT))])
    for i in range(len(turns) - 2, -1, -2):
        role, fault = turns[i], turns[i + 1]
        extra = TRUNCATED if fault == "t" else 0
        found = []
        for at, steps in enumerate(NEXT):
            edits = [(DELETE, at, 0)]
            if fault != "x":
                edits += [(KEEP, steps[role], extra)] if role in steps else []
                edits += [(REROLE, steps[r], extra) for r in ROLES if r in steps]
            chosen = None
            for letter, after, more in edits:
                edit = (best[after][0] + COSTS[letter] + more, letter, best[after][1])
                if _better(edit, chosen):
                    chosen = edit
            found.append(chosen)
        best = settled(found)
    cost, node = best[0]
    letters = []
    while node is not None:
        letters.append(node.letter)
        node = node.later[0]
    return cost, "".join(letters)


_common_audit = lru_cache(maxsize=100_000)(cheapest_audit)


class _Conversation:
    """What is counted of a conversation, turn by turn."""

    def __init__(self, conv_id):
        self.conv_id, self.codes, self.seen, self.before = conv_id, [], set(), ""
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.first = self.last = None
        self.turns = 0

    def add(self, turn, role: str, end: str, one: int, two: int) -> None:
        fault = "blank" if end == "" else "duplicate" if (one, two) in self.seen else None if end in ".!?" else "truncated"
        self.seen.add((one, two))
        if fault:
            self.counts[fault] += 1
        self.counts["illegal"] += bool(self.codes) and self.before + role not in ("su", "ua", "au")
        self.before = role
        self.codes.append((role or " ") + {None: "-", "truncated": "t"}.get(fault, "x"))
        if not pd.isna(turn) and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1

    def row(self) -> tuple:
        code = "".join(self.codes)
        cost, audit = (_common_audit if len(code) <= COMMON else cheapest_audit)(code)
        gaps = int(self.last) - int(self.first) + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.counts.values(), cost, audit


AUDIT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]


def _audited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Audits of conversations whose turns arrive in order, one after another."""
    now = None
    for batch in batches:
        done = []
        for conv_id, *turn in batch.itertuples(index=False, name=None):
            if now is None or conv_id != now.conv_id:
                if now:
                    done.append(now.row())
                now = _Conversation(conv_id)
            now.add(*turn)
        yield pd.DataFrame(done, columns=["conv_id", *AUDIT])
    if now:
        yield pd.DataFrame([now.row()], columns=["conv_id", *AUDIT])


def _turns(turns: DataFrame) -> DataFrame:
    filled = [F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")]
    return turns.where("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), *filled)


def _id_type(turns: DataFrame) -> str:
    return turns.schema["conv_id"].dataType.simpleString()


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``gaps``, the turn numbers missing between its
    first and last; its ``blank``, ``duplicate`` and ``truncated`` turns, each
    counted by its first fault; ``illegal``, neighbours whose roles don't follow
    each other; and ``cost`` and ``audit`` of the cheapest repair.

    Turns stand in order of ``turn``, nulls first, ties in order of role and
    text.  Null roles and texts count as one space, and so as blank.  Repeated
    rows are duplicate turns.  Rows without ``conv_id`` are left out.  A task
    streams over its sorted turns and keeps some hundred bytes for each turn of
    the conversation at hand, but no texts.
    """
    end = F.rtrim(F.col("text"), F.lit(SPACE))
    same = [F.xxhash64(F.lit(k), "role", "text").alias(f"hash_{k}") for k in (1, 2)]
    ordered = _turns(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    facts = ordered.select("conv_id", "turn", F.substring("role", 1, 1).alias("role"), F.substring(end, -1, 1).alias("end"), *same)
    counts = ", ".join(f"{name} long" for name in AUDIT[:-1])
    return facts.mapInPandas(_audited, f"conv_id {_id_type(turns)}, {counts}, audit string")


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """``conv_id``, ``role`` and ``text`` of repaired turns, from rows that give
    a conversation's audit and then its turns in order.  A row without role
    begins each conversation."""
    conv_id, edits, at = None, iter(""), 0

    def inserted(letter: str | None) -> Iterator[tuple]:
        """Empty turns up to the next edit of an existing turn."""
        nonlocal at, following
        while letter == INSERT:
            role = "a" if at == 2 else "u"
            at = NEXT[at][role]
            yield conv_id, ROLES[role], ""
            letter = next(edits, None)
        following = letter

    following = None
    for key, audit, role, text in rows:
        if audit is not None:
            conv_id, edits, at = key, iter(audit), 0
            yield conv_id, None, None
            yield from inserted(next(edits, None))
            continue
        if following != DELETE:
            if following == REROLE:
                role = ROLES["a" if at == 2 else "u"]
            at = NEXT[at][role[0]]
            yield conv_id, role, text
        yield from inserted(next(edits, None))


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        yield from batch.itertuples(index=False, name=None)


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    done, place = [], 0
    for conv_id, role, text in _edited(_rows(batches)):
        if role is None:
            place = 0
            continue
        done.append((conv_id, place, role, text))
        place += 1
        if len(done) == 1000:
            yield pd.DataFrame(done, columns=["conv_id", "place", "role", "text"])
            done = []
    yield pd.DataFrame(done, columns=["conv_id", "place", "role", "text"])


def _digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    done, now, digest, empty = [], None, None, True
    for conv_id, role, text in _edited(_rows(batches)):
        if role is None:
            if digest:
                done.append((now, digest.hexdigest()))
            now, digest, empty = conv_id, hashlib.sha256(), True
            continue
        digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
        empty = False
    if digest:
        done.append((now, digest.hexdigest()))
    yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])


def _with_audits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Each conversation's audit, followed by its turns in order."""
    first = audits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"), "audit")
    both = first.unionByName(_turns(turns).withColumn("audit", F.lit(None).cast("string")))
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")
    return ordered.select("conv_id", "audit", "role", "text")


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns by :func:`audit_conversations`: ``conv_id``, ``place``
    from 0, ``role`` and ``text``.  Inserted turns are empty."""
    return _with_audits(turns, audits).mapInPandas(_repaired, f"conv_id {_id_type(turns)}, place long, role string, text string")


def audit_repairs(turns: DataFrame) -> DataFrame:
    """The audits and ``repaired_sha256``, the hex digest of each repaired
    conversation's ``role:text`` lines, to compare repairs without their texts."""
    audits = stored_copy(audit_conversations(turns), "audits")
    digests = _with_audits(turns, audits).mapInPandas(_digested, f"conv_id {_id_type(turns)}, repaired_sha256 string")
    return audits.join(digests, "conv_id")
