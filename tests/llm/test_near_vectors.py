import numpy as np

from churnscope.llm.near_vectors import embedding_copies, vector_copies

SCHEMA = "vec_id long, embedding array<float>, label int, component long"


def made_up_vectors():
    """Vectors with copies at every similarity near the bound, and odd ones."""
    draw = np.random.default_rng(7)
    rows = []
    for group in range(60):
        base = draw.normal(size=24)
        for _ in range(draw.integers(1, 12)):
            noise = draw.normal(size=24) * draw.choice([0, 0.05, 0.14, 0.2, 0.3])
            rows.append(((base + noise) * draw.choice([0.1, 1, 30])).astype(np.float32).tolist())
    labels = [int(draw.integers(0, 3)) for _ in rows]
    odd = [None, [], [0.0] * 24, [None] + rows[0][1:], [float("nan")] + rows[0][1:], [float("inf")] + rows[0][1:], rows[0], rows[0][:23], [1.0], [2.0], [-1.0]]
    return rows + odd, labels + [labels[0]] * 6 + [None] + [labels[0]] * 4


def compared(vectors, labels):
    """Links and groups from comparing all pairs."""
    n = len(vectors)
    fine = [bool(v) and None not in v and np.isfinite(v).all() and np.any(v) and label is not None for v, label in zip(vectors, labels)]
    links = {i: set() for i in range(n)}
    for i in range(n):
        for j in range(i):
            if fine[i] and fine[j] and labels[i] == labels[j] and len(vectors[i]) == len(vectors[j]):
                a, b = np.array(vectors[i], dtype=float), np.array(vectors[j], dtype=float)
                if a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.98:
                    links[i].add(j)
                    links[j].add(i)
    group = list(range(n))
    for _ in range(n):
        group = [min([group[i], *(group[j] for j in links[i])]) for i in range(n)]
    return {i: (len(links[i]), group[i]) for i in range(n)}


def test_groups_match_comparing_all_pairs(spark, monkeypatch):
    vectors, labels = made_up_vectors()
    rows = [(i, v, label, 1) for i, (v, label) in enumerate(zip(vectors, labels))]
    table = spark.createDataFrame(rows, SCHEMA)
    expected = compared(vectors, labels)
    assert sum(n for n, _ in expected.values()) > 200
    found = lambda: {r.vec_id: (r.n_links, r.component_id) for r in vector_copies(table.union(table)).collect()}
    assert found() == expected
    monkeypatch.setattr("churnscope.llm.near_vectors.CELL", 4)
    monkeypatch.setattr("churnscope.llm.near_vectors.BLOCK", 5)
    monkeypatch.setattr("churnscope.llm.near_vectors.BROADCAST_ROWS", 0)
    assert found() == expected


def test_fine_grids_find_nearly_all_links(spark, monkeypatch):
    """Recall on vectors that are just similar enough, each with its own partner."""
    draw = np.random.default_rng(2)
    base = draw.normal(size=(3000, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = draw.normal(size=base.shape)
    aside -= (aside * base).sum(axis=1, keepdims=True) * base
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    partner = 0.9801 * base + np.sqrt(1 - 0.9801**2) * aside
    rows = [(i, v.tolist(), 0, 0) for i, v in enumerate(np.concatenate([base, partner]))]
    monkeypatch.setattr("churnscope.llm.near_vectors.CELL", 10)
    found = vector_copies(spark.createDataFrame(rows, SCHEMA))
    assert found.where("n_links = 1 and component_id = vec_id % 3000").count() >= 0.99 * len(rows)


def test_one_vector_repeated_often(spark):
    table = spark.range(20_000).selectExpr("id as vec_id", "array(1f, 2f) as embedding", "'a' as label")
    assert vector_copies(table).where("n_links = 19999 and component_id = 0").count() == 20_000


def test_no_vectors(spark):
    assert vector_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_kept_marks_one_of_each_group(spark, tmp_path):
    spark.createDataFrame([(5, [1.0, 0.0], 1, 0), (3, [1.0, 0.01], 1, 0), (4, [0.0, 1.0], 1, 0)], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = {tuple(r) for r in embedding_copies(spark, str(tmp_path)).collect()}
    assert rows == {(5, 1, 3, False), (3, 1, 3, True), (4, 0, 4, True)}
