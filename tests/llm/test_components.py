import random

from churnscope.llm.components import connected_components


def test_chains_stars_and_loops(spark):
    random.seed(3)
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 700)] + [(7, 7), (9, 8), (8, 9)]
    edges += [(random.randrange(1000, 1400), random.randrange(1000, 1400)) for _ in range(220)]
    group = {x: x for edge in edges for x in edge}
    for _ in range(200):
        for a, b in edges:
            group[a] = group[b] = min(group[a], group[b])
    rows = connected_components(spark.createDataFrame(edges, "x long, y long")).collect()
    linked = {x for a, b in edges if a != b for x in (a, b)}
    assert {r.node: r.component for r in rows} == {x: group[x] for x in linked} and len(rows) == len(linked)
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0
