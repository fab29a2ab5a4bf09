"""Graph jobs against brute-force solutions on small graphs and the sample tables."""

from __future__ import annotations

import numpy as np

from marketlake.jobs import analytics as jobs
from marketlake.operators import graph
from marketlake.operators.graph import connected_components, projected_pagerank


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_on_a_long_chain_and_a_star(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    star = [("hub", f"leaf{i}") for i in range(30)]
    edges = chain[::-1] + star + [("x", "x"), ("y", "z")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    uf = _union_find([e for e in edges if e[0] != e[1]])
    assert got == uf


def _brute_pagerank(pairs, d=0.85):
    sellers = sorted({s for _, s in pairs})
    idx = {s: i for i, s in enumerate(sellers)}
    by_p = {}
    for p, s in set(pairs):
        by_p.setdefault(p, set()).add(s)
    n = len(sellers)
    w = np.zeros((n, n))
    for ss in by_p.values():
        for a in ss:
            for b in ss:
                if a != b:
                    w[idx[a], idx[b]] += 1
    r = np.full(n, 1.0 / n)
    out = w.sum(axis=1)
    for _ in range(2000):
        dang = r[out == 0].sum()
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * w[i] / out[i]
        r = (1 - d) / n + d * (flow + dang / n)
    return {s: r[idx[s]] for s in sellers}


def test_pagerank_matches_dense_power_iteration(spark):
    # A small made-up graph: one hot seller shared by many buyers, an isolated seller.
    pairs = [(f"p{i}", "hot") for i in range(12)] + [("p1", "a"), ("p2", "a"), ("p2", "b"),
                                                    ("p3", "c"), ("q", "lonely")]
    df = spark.createDataFrame(pairs, "customer_unique_id string, seller_id string")
    got = {r["seller_id"]: r["rank"] for r in
           projected_pagerank(df, "customer_unique_id", "seller_id").collect()}
    exp = _brute_pagerank(pairs)
    assert set(got) == set(exp)
    assert abs(sum(got.values()) - 1) < 1e-9
    for s, v in exp.items():
        assert abs(got[s] - v) <= 1e-6 * v


def test_components_of_the_sample_match_union_find(spark, small):
    pairs = jobs._pairs(spark, small).collect()
    uf = _union_find([("p:" + p, "s:" + s) for p, s in pairs])
    got = jobs.buyer_seller_components(spark, small).collect()
    assert {r["node"]: r["component"] for r in got} == uf
    sizes = {}
    for c in uf.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert all(r["component_size"] == sizes[r["component"]] for r in got)
    assert all(r["node_type"] == ("person" if r["node"].startswith("p:") else "seller") for r in got)


def test_pagerank_of_the_sample_matches_brute_force(spark, small):
    pairs = [tuple(r) for r in jobs._pairs(spark, small).collect()]
    exp = _brute_pagerank(pairs)
    got = {r["seller_id"]: r["rank"] for r in jobs.seller_pagerank(spark, small).collect()}
    assert set(got) == set(exp)
    for s, v in exp.items():
        assert abs(got[s] - v) <= 1e-6 * v


def test_component_rounds_store_few_rows(spark, monkeypatch):
    stored, store = [], graph.materialize

    def counted(df, tag):
        df = store(df, tag)
        stored.append(df.count())
        return df

    monkeypatch.setattr(graph, "materialize", counted)
    edges = spark.range(1000).selectExpr("concat('p', id) AS src", "concat('s', id % 7) AS dst")
    assert connected_components(edges).select("component").distinct().count() == 7
    assert sum(stored) < 4 * 1000


def test_buyers_of_one_seller_take_no_part_in_pagerank_rounds(spark, monkeypatch):
    read, store = [], graph.materialize

    def watched(df, tag):
        if tag == "pagerank-ranks":
            read.append(spark.read.parquet(*df.inputFiles()).count())
        return store(df, tag)

    monkeypatch.setattr(graph, "materialize", watched)
    pairs = (spark.range(1000).selectExpr("concat('p', id) AS p", "concat('s', id % 7) AS s")
                  .union(spark.createDataFrame([("p0", "s1"), ("p1", "s2")], "p string, s string")))
    assert projected_pagerank(pairs, "p", "s", tolerance=1.0).count() == 7
    assert max(read) < 100
