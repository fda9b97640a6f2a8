import numpy as np
import pytest

from martkit.operators.graph import connected_components, hop_distances, pagerank

EDGES = [("a", "b", 3.0), ("b", "c", 1.0), ("c", "a", 2.0), ("a", "c", 1.0), ("c", "d", 1.0),
         ("e", "f", 1.0)]


def test_pagerank_matches_dense_solution(spark):
    edges = spark.createDataFrame(EDGES, "src string, dst string, weight double")
    got = {r["node"]: r["score"] for r in pagerank(edges).collect()}
    nodes = sorted(got)
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, x in EDGES:
        w[idx[d], idx[s]] += x
    out = w.sum(axis=0)
    p = np.where(out > 0, w / np.where(out > 0, out, 1), 0)
    a = np.eye(n) - 0.85 * p - 0.85 * np.outer(np.ones(n), (out == 0).astype(float)) / n
    x = np.linalg.solve(a, np.full(n, 0.15 / n))
    x /= x.sum()
    assert max(abs(got[k] - x[idx[k]]) / x[idx[k]] for k in nodes) < 1e-4


def test_pagerank_raises_when_it_has_not_settled(spark):
    edges = spark.createDataFrame(EDGES, "src string, dst string, weight double")
    with pytest.raises(RuntimeError, match="did not settle"):
        pagerank(edges, max_iterations=5)


def test_components_and_hops(spark):
    edges = spark.createDataFrame(EDGES, "src string, dst string, weight double")
    comp = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert comp == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "e"}
    hops = {r["node"]: r["hops"] for r in hop_distances(edges, "b").collect()}
    assert hops == {"b": 0, "c": 1, "a": 2, "d": 2, "e": None, "f": None}
