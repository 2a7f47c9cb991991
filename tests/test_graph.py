"""PageRank and connected components against plain-Python versions."""

import random

from spokewise.operators.graph import connected_components, pagerank


def py_pagerank(nodes, edges, d=0.85, iters=2000):
    n = len(nodes)
    rank = {v: 1 / n for v in nodes}
    out = {}
    for s, t, w in edges:
        out.setdefault(s, {}).setdefault(t, 0.0)
        out[s][t] += w
    for _ in range(iters):
        dangling = sum(rank[v] for v in nodes if v not in out)
        new = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for s, targets in out.items():
            total = sum(targets.values())
            for t, w in targets.items():
                new[t] += d * rank[s] * w / total
        rank = new
    return rank


def test_pagerank_matches(spark):
    rng = random.Random(3)
    nodes = [f"v{i}" for i in range(7)]
    edges = [(rng.choice(nodes), rng.choice(nodes), rng.uniform(0.5, 2.0)) for _ in range(12)]
    edges = [(s, t, w) for s, t, w in edges if s != t]
    v = spark.createDataFrame([(x,) for x in nodes], "id string")
    e = spark.createDataFrame(edges, "src string, dst string, weight double")
    got = {r["id"]: r["rank"] for r in pagerank(v, e).collect()}
    want = py_pagerank(nodes, edges)
    assert abs(sum(got.values()) - 1) < 1e-9
    for k in nodes:
        assert abs(got[k] - want[k]) <= 1e-6 * want[k]


def test_components_match(spark):
    nodes = [f"n{i}" for i in range(9)]
    edges = [("n1", "n0"), ("n2", "n1"), ("n4", "n5"), ("n7", "n6"), ("n6", "n8")]
    v = spark.createDataFrame([(x,) for x in nodes], "id string")
    e = spark.createDataFrame([(a, b, 1.0) for a, b in edges], "src string, dst string, weight double")
    got = {r["id"]: r["component"] for r in connected_components(v, e).collect()}
    assert got == {"n0": "n0", "n1": "n0", "n2": "n0", "n3": "n3", "n4": "n4", "n5": "n4",
                   "n6": "n6", "n7": "n6", "n8": "n6"}


def test_long_chain_is_one_component(spark):
    n = 1500
    v = spark.range(n)
    e = spark.range(1, n).selectExpr("id AS src", "id - 1 AS dst")
    got = connected_components(v, e)
    assert got.count() == n
    assert [r[0] for r in got.select("component").distinct().collect()] == [0]
