"""Graph jobs against plain-Python versions of the same algorithms."""

import collections

import pytest
from pyspark.sql import functions as F

from buzzlens.operators.graph import connected_components, pagerank
from buzzlens.plans import graph
from compare import duck_rows

EDGES_SQL = """
SELECT username, IN_REPLY_TO_SCREEN_NAME_1, COUNT(*) FROM tweets
WHERE username IS NOT NULL AND IN_REPLY_TO_SCREEN_NAME_1 IS NOT NULL GROUP BY ALL
"""


def _py_pagerank(edges, d=0.85, rounds=500):
    nodes = sorted({x for s, t, _ in edges for x in (s, t)})
    n = len(nodes)
    out = collections.defaultdict(float)
    for s, _, w in edges:
        out[s] += w
    r = {v: 1.0 / n for v in nodes}
    for _ in range(rounds):
        dangling = sum(r[v] for v in nodes if out[v] == 0)
        new = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for s, t, w in edges:
            new[t] += d * r[s] * w / out[s]
        r = new
    return r


def _py_components(edges):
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
    groups = collections.defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return {x: min(g, key=lambda s: s.encode()) for g in groups.values() for x in g}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_pagerank_matches_power_iteration(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    _, edges = duck_rows(tables_dir, EDGES_SQL)
    expected = _py_pagerank(edges)
    got = {r.username: r.score for r in graph.reply_pagerank(spark, tables_dir).collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for k, v in expected.items():
        assert abs(got[k] - v) <= max(1e-4 * v, 1e-9), (k, got[k], v)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_components_match_union_find(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    _, edges = duck_rows(tables_dir, EDGES_SQL)
    expected = _py_components([(a, b) for a, b, _ in edges])
    got = {r.username: r.component for r in graph.reply_components(spark, tables_dir).collect()}
    assert got == expected


def test_components_long_chain_and_dangling(spark):
    # A path of 40 nodes in scrambled name order, plus a separate pair and a self-loop.
    names = [f"n{(i * 7) % 40:02d}" for i in range(40)]
    pairs = [(names[i], names[i + 1]) for i in range(39)] + [("x", "y"), ("solo", "solo")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = {r.username: r.component for r in connected_components(df).collect()}
    assert got == {**{n: "n00" for n in names}, "x": "x", "y": "x", "solo": "solo"}
    e = spark.createDataFrame([("a", "b", 1), ("b", "c", 2), ("c", "a", 1), ("a", "d", 1)], "source string, target string, weight long")
    scores = {r.username: r.score for r in pagerank(e).collect()}
    exp = _py_pagerank([("a", "b", 1), ("b", "c", 2), ("c", "a", 1), ("a", "d", 1)])
    assert all(abs(scores[k] - v) <= 1e-4 * v for k, v in exp.items())


def test_unfinished_rounds_raise_and_pairs_are_read_once(spark):
    pairs = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)], "a string, b string")
    with pytest.raises(RuntimeError, match="did not converge"):
        connected_components(pairs, max_rounds=1)
    edges = pairs.select(F.col("a").alias("source"), F.col("b").alias("target"), F.lit(1).alias("weight"))
    with pytest.raises(RuntimeError, match="did not converge"):
        pagerank(edges, max_rounds=2)
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        seen.add(1)
        return value

    got = connected_components(pairs.select(counted("a").alias("a"), "b")).collect()
    assert {r.component for r in got} == {"n000"} and len(got) == 61
    assert seen.value == 60
