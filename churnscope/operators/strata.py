"""Joins on stratum keys where null is a stratum of its own, and on accounts of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_strata(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` with null equal to null (``<=>``), keeping the left
    key columns once.  Use for per-stratum results; revenue rates join on
    plain equality instead, so that a null stratum never gets a rate."""
    keys = list(keys)
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    condition = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    if not condition:
        raise ValueError("join_strata needs at least one key")
    return left.join(renamed, condition, how).drop(*[f"_r_{k}" for k in keys])


#: Row bound under which a lookup table is broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``lookup`` marked for broadcast when it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows of the lookup (a code
    table), never the large side.  A larger lookup is returned unmarked and
    joined by shuffle, where adaptive execution can still split skewed
    partitions.
    """
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(lookup)
    return lookup


#: Accounts whose rows are joined where they are; no other account can hold more
#: than a thousandth of them.
LARGEST = 1000


def join_accounts(rows: DataFrame, accounts: DataFrame, size: str = "n_subs") -> DataFrame:
    """Inner join on ``account_id`` in which no account makes a hot task.

    The largest accounts, a bounded number, are broadcast; rows of the others are
    shuffled by account.
    """
    known = accounts.where("account_id is not null")
    largest = known.orderBy(F.desc(size), "account_id").limit(LARGEST)
    there = rows.join(F.broadcast(largest), "account_id")
    elsewhere = rows.join(F.broadcast(largest.select("account_id")), "account_id", "left_anti").join(known, "account_id")
    return there.unionByName(elsewhere)
