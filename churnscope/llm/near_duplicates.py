"""Near-duplicate documents by MinHash.

Two documents are linked if at least three quarters of their distinct five-word
shingles are shared (Jaccard similarity).  Minima of many universal hashes,
grouped in bands, propose candidates; their signatures sort out chance
collisions; whole shingle sets confirm every link; and connected components of
the links are the groups of copies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.components import connected_components
from churnscope.llm.texts import read_texts
from churnscope.session import stored_copy

SHINGLE = 5

#: Percent of shared shingles that links two documents.
SIMILARITY = 75

#: Bands of minima.  Two documents at 75% share all minima of some band with
#: probability 1 - (1 - 0.75 ** 4) ** 32 = 0.999995.
BANDS, ROWS = 32, 4

#: Least share of equal minima that keeps a candidate; the share of a pair at
#: 75% lies below it with a probability of less than 1e-9.
LIKELY = 0.5

#: Shingles compared in one task.  Larger groups are compared block by block.
BLOCK_SHINGLES = 1_000_000

#: Most candidates whose ids are broadcast (some 50 MB) to pick out their texts.
BROADCAST_ROWS = 1_000_000

FINGERPRINT = "n_shingles long, set_a long, set_b long, bands array<long>, signature binary"

_draw = np.random.default_rng(5)
_BYTES = _draw.integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE, _STEP = (_draw.integers(0, 1 << 64, 2, dtype=np.uint64) | np.uint64(1)).tolist()
_FACTORS = _draw.integers(0, 1 << 64, (BANDS * ROWS, 1), dtype=np.uint64) | np.uint64(1)
_TERMS = _draw.integers(0, 1 << 64, (BANDS * ROWS, 1), dtype=np.uint64)
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatters 64-bit values (two multiply-and-shift steps)."""
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(32)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _word_hashes(text: str) -> np.ndarray:
    """One hash per word, equal for words that differ only in the case of A-Z.

    A word's hash is the sum of its bytes' codes times powers of a base,
    counted from its first byte."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    space = np.concatenate([[True], _IS_SPACE[raw], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    length = ends - starts
    place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    values = _BYTES[raw[np.repeat(starts, length) + place]] * _powers(_BASE, int(length.max()))[place]
    return _mix(np.add.reduceat(values, np.cumsum(length) - length) + length.astype(np.uint64))


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text; the whole sequence
    counts as one if it is shorter, and null or blank texts have none."""
    words = _word_hashes(text or "")
    size = min(SHINGLE, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    return np.unique(_mix(sum(words[k : n + k] * np.uint64(pow(_STEP, k + 1, 1 << 64)) for k in range(size)) + np.uint64(size)))


def _minima(values: np.ndarray) -> np.ndarray:
    """The least value of each universal hash ``a * x + b`` modulo 2**64."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for start in range(0, len(values), 2048):
        np.minimum(least, (_FACTORS * values[start : start + 2048] + _TERMS).min(axis=1), out=least)
    return least


def _fingerprint(texts: pd.Series) -> pd.DataFrame:
    """Size and digest of the shingle set, a hash per band, a byte per minimum.

    Minima of long texts are all small, so the bytes come from their hashes."""
    rows = []
    number = np.arange(BANDS, dtype=np.uint64)
    for text in texts:
        values = shingles(text)
        least = _minima(values)
        band = number
        for k in range(ROWS):
            band = _mix(band * np.uint64(_STEP) + least[k::ROWS])
        digest = np.array([values.sum(dtype=np.uint64), _mix(values).sum(dtype=np.uint64)], dtype=np.uint64).view(np.int64)
        rows.append((len(values), digest[0], digest[1], band.view(np.int64), (_mix(least) & np.uint64(255)).astype(np.uint8).tobytes()))
    return pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "bands", "signature"])


def _alike(left: pd.Series, right: pd.Series) -> pd.Series:
    """Share of equal minima of two signatures."""
    if left.empty:
        return pd.Series(dtype="float64")
    a, b = (np.frombuffer(b"".join(s), dtype=np.uint8).reshape(len(s), -1) for s in (left, right))
    return pd.Series((a == b).mean(axis=1))


class _Groups:
    """Disjoint sets of 0 .. n-1, each known by its smallest member."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, x: int, y: int) -> None:
        x, y = self.find(x), self.find(y)
        self.parent[max(x, y)] = min(x, y)


def _linked(sets: list[np.ndarray]) -> list[int]:
    """The group of each shingle set, compared in full.

    An inverted index counts what a set shares with all others at once.  As
    soon as one group holds a tenth of the sets, its members need no
    comparisons of their own: every link that leaves the group is also found
    from its other end.
    """
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    values, where, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = owner[np.argsort(where, kind="stable")]
    starts, own = np.cumsum(count) - count, np.cumsum(size) - size
    groups, main = _Groups(len(sets)), None
    for x in range(len(sets)):
        if main is not None and groups.find(x) == groups.find(main):
            continue
        mine = where[own[x] : own[x] + size[x]]
        mine = mine[count[mine] > 1]
        if not len(mine):
            continue
        n = count[mine]
        at = np.repeat(starts[mine] - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(owners[at], minlength=len(sets))
        links = np.flatnonzero(100 * shared >= SIMILARITY * (size + size[x] - shared))
        for y in links:
            groups.join(x, int(y))
        if main is None and 10 * len(links) > len(sets):
            main = x
    return [groups.find(x) for x in range(len(sets))]


def _links_in_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Confirmed links of one block of candidates, one per document at most."""
    rows = rows.sort_values("doc_id").drop_duplicates("doc_id")
    ids = rows["doc_id"].to_numpy()
    first = ids[_linked([shingles(t) for t in rows["text"]])]
    return pd.DataFrame({"a": ids, "b": first})[ids != first]


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """``doc_id`` and ``candidates``: documents that may be linked share a group.

    Within a band, each document is tied to the bucket's smallest and largest
    id only, so a bucket adds two edges per member, however large it is.
    """
    banded = classes.select("doc_id", F.explode("bands").alias("band"))
    ends = banded.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    tied = banded.join(ends, "band").select("doc_id", F.explode(F.array("low", "high")).alias("other")).where("doc_id != other")
    pairs = tied.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()
    signed = lambda name: classes.select(F.col("doc_id").alias(name), F.col("signature").alias(f"of_{name}"))
    likely = pairs.join(signed("a"), "a").join(signed("b"), "b").where(F.pandas_udf(_alike, "double")("of_a", "of_b") >= LIKELY)
    return connected_components(likely.select("a", "b")).select(F.col("node").alias("doc_id"), F.col("component").alias("candidates"))


def _confirmed_links(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between documents, checked on whole shingle sets.

    A group's documents are dealt into blocks of bounded size, and each pair of
    blocks is one task, so no group meets in one place.
    """
    sizes = classes.select("doc_id", "n_shingles")
    members = stored_copy(_candidate_groups(classes).join(sizes, "doc_id"), "candidates")
    blocks = members.groupBy("candidates").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("n_blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).cast("int")
    others = F.when(F.col("n_blocks") == 1, F.array(F.lit(0))).otherwise(F.array_except(F.sequence(F.lit(0), F.col("n_blocks") - 1), F.array(block)))
    dealt = members.join(blocks, "candidates").select("doc_id", "candidates", block.alias("block"), F.explode(others).alias("other"))
    tasks = dealt.select("doc_id", "candidates", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    sized = F.broadcast if members.count() <= BROADCAST_ROWS else lambda df: df
    texts = docs.select("doc_id", "text").join(sized(members.select("doc_id")), "doc_id", "left_semi")
    return texts.join(tasks, "doc_id").groupBy("candidates", "low", "high").applyInPandas(
        _links_in_block, "a long, b long"
    )


def copy_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id among
    the documents reachable over links, itself included.

    Documents with equal shingle sets are one class from the start and only its
    smallest id is compared further.  Null and blank texts are linked with
    nothing; repeated rows give one row; rows without ``doc_id`` are left out.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    prints = stored_copy(texts.select("doc_id", F.pandas_udf(_fingerprint, FINGERPRINT)("text").alias("p")).select("doc_id", "p.*"), "fingerprints")
    digest = ["n_shingles", "set_a", "set_b"]
    some = prints.where("n_shingles > 0")
    first = some.groupBy(*digest).agg(F.min("doc_id").alias("doc_id"))
    classes = stored_copy(some.join(first.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "classes")
    joined = connected_components(_confirmed_links(texts, classes))
    named = classes.join(joined, F.col("doc_id") == F.col("node"), "left").select(*digest, F.coalesce("component", "doc_id").alias("component_id"))
    full = prints.select("doc_id", *digest).distinct().join(named, digest, "left")
    return full.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents without those whose group has a smaller id; rows without
    ``doc_id`` stay."""
    copies = copy_groups(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of copies of every document; ``kept`` marks one of each."""
    return copy_groups(read_texts(spark, data_dir)).withColumn("kept", F.col("doc_id") == F.col("component_id"))
