"""Near-duplicate embeddings by an inverted multi-index.

Each half of a vector is quantised with a codebook of its own; the two codebooks
span a grid of cells far finer than one codebook could.  A vector lies in the
cell of its nearest centroids and looks for near copies there and in further
cells, in order of the chance that a near copy lies in them, until those chances
add up to the target recall.  Every link is verified by its cosine.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.components import connected_components
from churnscope.llm.texts import read_texts
from churnscope.session import stored_copy

#: Least cosine that links two vectors.
SIMILARITY = 0.98

#: Chance that the visited cells hold a near copy that is just similar enough.
RECALL = 0.9999

#: Vectors a cell should hold, and most centroids per half.  Beyond them cells grow.
CELL, CENTROIDS = 512, 1024

#: Vectors the codebooks are fitted on, drawn from the whole table.
SAMPLE = 32_768

#: Vectors compared with as many others in one task; fuller cells are compared
#: block by block.
BLOCK = 2048

#: Most cells whose sizes are broadcast (some 50 MB).
BROADCAST_ROWS = 1_000_000

#: Ways in which rows of one set of equal vectors are dealt when results are joined.
SALTS = 32

KIND = ["label", "length"]


def _centroids(points: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Lloyd's algorithm from a random start; empty clusters keep their centre."""
    centres = points[np.random.default_rng(0).choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)
        size = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def codebooks(sample: pd.DataFrame, k: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per vector length, the centroids of first and second halves.  Lengths that
    are missing here have one cell for all their vectors."""
    books = {}
    for length, rows in sample.groupby("length"):
        if length > 1:
            points = _unit(rows["embedding"])
            books[length] = _centroids(points[:, : length // 2], k), _centroids(points[:, length // 2 :], k)
    return books


def _chances(half: np.ndarray, centres: np.ndarray, spread: float) -> np.ndarray:
    """Minus the logarithm of the chance that a near copy's half lies nearest to
    each centroid, by the distance to the border that it would have to cross."""
    square = (half**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * half @ centres.T
    home = square.argmin(axis=1)
    norms = (centres**2).sum(axis=1)
    apart = np.sqrt(np.maximum(norms[:, None] + norms - 2 * centres @ centres.T, 1e-18))[home]
    border = (square - square.min(axis=1, keepdims=True)) / (2 * apart * spread)
    costs = np.log(2) + 0.717 * border + 0.416 * border**2  # the normal distribution's tail
    costs[np.arange(len(half)), home] = 0
    return costs


def _visited(first: np.ndarray, second: np.ndarray) -> list[int]:
    """The cells of one vector by multi-sequence traversal: cheapest sum of the
    two halves' costs first, until the chances reach the target recall."""
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    left = np.exp(-first).sum() * np.exp(-second).sum()
    missing = (1 - RECALL) * left
    ahead, cells = [(first[rows[0]] + second[columns[0]], 0, 0)], []
    while ahead and (left > missing or not cells):
        cost, i, j = heapq.heappop(ahead)
        cells.append(int(rows[i]) * len(second) + int(columns[j]))
        left -= np.exp(-cost)
        if j + 1 < len(columns):
            heapq.heappush(ahead, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(ahead, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
    return cells


def _indexed(books: dict[int, tuple[np.ndarray, np.ndarray]]):
    """The cells that each vector visits; the first is the one it lies in."""

    def cells(vectors: pd.Series) -> pd.Series:
        found = pd.Series([[0]] * len(vectors), index=vectors.index)
        for length, rows in vectors.groupby(vectors.map(len)):
            if length in books:
                points, (one, two) = _unit(rows), books[length]
                spread = np.sqrt((2 - 2 * SIMILARITY) / length)
                for start in range(0, len(rows), 1024):
                    part = points[start : start + 1024]
                    first = _chances(part[:, : length // 2], one, spread)
                    second = _chances(part[:, length // 2 :], two, spread)
                    for at, a, b in zip(rows.index[start : start + 1024], first, second):
                        found.at[at] = _visited(a, b)
        return found

    return cells


def _links_in_block(rows: pd.DataFrame) -> pd.DataFrame:
    """What the visitors of a block of vectors find there: the number of linked
    vectors, and for each vector the smallest one it is connected with here."""
    members, visitors = rows[rows["member"]], rows[~rows["member"]]
    if members.empty or visitors.empty:
        return pd.DataFrame({"id": [], "linked": [], "other": []})
    ids, own = members["id"].to_numpy(), visitors["id"].to_numpy()
    linked = (_unit(visitors["embedding"]) @ _unit(members["embedding"]).T >= SIMILARITY) & (own[:, None] != ids)
    count = linked @ members["copies"].to_numpy().astype(np.float64)
    highest = np.iinfo(np.int64).max
    low, low_own = ids.copy(), own.copy()
    while True:
        reached = np.minimum(low_own, np.where(linked, low, highest).min(axis=1))
        back = np.minimum(low, np.where(linked, reached[:, None], highest).min(axis=0))
        if (reached == low_own).all() and (back == low).all():
            break
        low, low_own = back, reached
    found = pd.DataFrame({"id": np.concatenate([own, ids]), "linked": np.concatenate([count, np.zeros(len(ids))]), "other": np.concatenate([low_own, low])})
    return found[(found["linked"] > 0) | (found["id"] != found["other"])]


def _equal_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and what stands for its vector: label, length and two hashes,
    which are null for vectors that are linked with nothing."""
    number = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    usable = F.col("label").isNotNull() & F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0)
    hashed = [F.when(usable, F.xxhash64(F.lit(k), "embedding")).alias(f"hash_{k}") for k in (1, 2)]
    return vectors.where("vec_id is not null").select("vec_id", "label", F.size("embedding").alias("length"), *hashed).distinct()


def _index(vectors: DataFrame, classes: DataFrame) -> DataFrame:
    """One vector of each class with the cells it visits."""
    size = classes.groupBy(*KIND).count().agg(F.max("count"), F.sum("count"), F.max("length")).first()
    wanted = min(SAMPLE, (1 << 23) // (size[2] or 1) + 1)
    first = vectors.select("vec_id", "embedding").join(classes.select(F.col("id").alias("vec_id"), *KIND, "copies"), "vec_id").dropDuplicates(["vec_id"])
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) <= 1_000_000 * wanted // (size[1] or 1)
    sample = first.where(drawn).select("length", "embedding").limit(wanted).toPandas()
    books = codebooks(sample, min(CENTROIDS, int(np.ceil(np.sqrt((size[0] or 1) / CELL)))))
    cells = F.pandas_udf(_indexed(books), "array<int>")("embedding")
    return stored_copy(first.select(F.col("vec_id").alias("id"), *KIND, "copies", "embedding", cells.alias("cells")), "index")


def _found(index: DataFrame) -> DataFrame:
    """Links counted per vector and block, and edges that connect the linked."""
    visits = index.select(*KIND, F.posexplode("cells").alias("place", "cell"))
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    sizes = visits.groupBy(*KIND, "cell").agg(blocks(F.count("*")).alias("visitor_blocks"), blocks(F.count_if(F.col("place") == 0)).alias("member_blocks"), F.count("*").alias("n"))
    shared = stored_copy(sizes.where("n > 1 and member_blocks > 0").drop("n"), "cells")
    sized = F.broadcast if shared.count() <= BROADCAST_ROWS else lambda df: df
    entries = index.select("id", *KIND, "copies", "embedding", F.posexplode("cells").alias("place", "cell")).join(sized(shared), [*KIND, "cell"])
    block = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    role = lambda member, own, other: F.struct(F.lit(member).alias("member"), own.alias("member_block"), other.alias("visitor_block"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    visitor = F.transform(every("member_blocks"), lambda b: role(False, b, block("visitor_blocks")))
    member = F.transform(every("visitor_blocks"), lambda b: role(True, block("member_blocks"), b))
    roles = F.when(F.col("place") == 0, F.concat(visitor, member)).otherwise(visitor)
    dealt = entries.select("id", *KIND, "copies", "embedding", "cell", F.explode(roles).alias("role")).select("*", "role.*").drop("role")
    return dealt.groupBy(*KIND, "cell", "member_block", "visitor_block").applyInPandas(_links_in_block, "id long, linked long, other long")


def vector_copies(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, the number of other vectors of the same label
    with a cosine of at least 0.98, and ``component_id``, the smallest id among
    the vectors reachable over links, itself included.

    Vectors that are null, empty, zero or hold null or non-finite components, and
    those without a label, are linked with nothing; so are vectors of different
    lengths.  Equal vectors are compared once and counted each.  Repeated rows
    give one row; rows without ``vec_id`` are left out.
    """
    rows = stored_copy(_equal_vectors(vectors), "vectors")
    same = [*KIND, "hash_1", "hash_2"]
    classes = rows.where("hash_1 is not null").groupBy(*same).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    found = stored_copy(_found(_index(vectors, classes)), "links")
    linked = found.groupBy("id").agg(F.sum("linked").alias("linked"))
    joined = connected_components(found.where("id != other").select("id", "other")).select(F.col("node").alias("id"), "component")
    results = classes.join(linked, "id", "left").join(joined, "id", "left").where("copies > 1 or linked > 0")
    salt = lambda name: F.pmod(F.xxhash64(name), F.lit(SALTS)).cast("int")
    salts = F.when(F.col("copies") > 1, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(salt("id")))
    named = results.select(*same, (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"), F.explode(salts).alias("salt"))
    full = rows.withColumn("salt", salt("vec_id")).join(named, [*same, "salt"], "left")
    return full.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every vector; ``kept`` marks one of each."""
    return vector_copies(read_texts(spark, data_dir, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
