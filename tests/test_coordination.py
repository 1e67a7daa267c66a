"""Copy and near-copy detection against brute-force Python versions."""

import collections
import itertools

import pytest
from buzzlens.operators import similarity
from buzzlens.operators.similarity import jaccard_pairs, minhash_jaccard_pairs, overlap_components, overlap_pairs


def _brute_pairs(sets, k=3):
    by_text = collections.defaultdict(set)
    for u, s in sets.items():
        for t in s:
            by_text[t].add(u)
    counts = collections.Counter()
    for users in by_text.values():
        for a, b in itertools.combinations(sorted(users, key=lambda x: x.encode()), 2):
            counts[(a, b)] += 1
    return {p: c for p, c in counts.items() if c >= k}


def test_overlap_pairs_small(spark):
    rows = [("a", 1), ("a", 2), ("a", 3), ("a", 4), ("b", 2), ("b", 3), ("b", 4), ("c", 1), ("c", 2), ("d", 9)]
    rows += [(f"h{i}", 1) for i in range(30)] + [(f"h{i}", 2) for i in range(30)] + [(f"h{i}", 3) for i in range(30)]
    df = spark.createDataFrame(rows, "e string, i long")
    got = {(r.a, r.b): r.n_shared for r in overlap_pairs(df, "e", "i", 3).collect()}
    sets = collections.defaultdict(set)
    for e, i in rows:
        sets[e].add(i)
    exp = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        n = len(sets[a] & sets[b])
        if n >= 3:
            exp[(a, b)] = n
    assert got == exp


def test_overlap_components_without_all_pairs(spark, monkeypatch):
    compared = []
    monkeypatch.setattr(similarity, "overlap_pairs", lambda m, *a: compared.append(m.count()) or overlap_pairs(m, *a))
    crowd = [(f"c{i:02}", t) for i in range(40) for t in range(5)]
    grouped = lambda rows: {
        r.e: r.component for r in overlap_components(spark.createDataFrame(rows, "e string, i long"), "e", "i", 3).collect()
    }
    assert grouped(crowd) == {e: "c00" for e, _ in crowd} and not compared
    # "x" and "y" share 10 to 12, whose largest holders are three other entities.
    hidden = [(e, t) for e in "xy" for t in (10, 11, 12)]
    hidden += [(f"h{t}", i) for t in (10, 11, 12) for i in (t, *range(10 * t, 10 * t + 5))]
    hidden += [(f"k{t}", i) for t in (10, 11, 12) for i in range(10 * t, 10 * t + 5)]
    expected = {e: "c00" for e, _ in crowd} | {"x": "x", "y": "x"} | {f"{e}{t}": f"h{t}" for e in "hk" for t in (10, 11, 12)}
    assert grouped(crowd + hidden) == expected and len(compared) == 1 and compared[0] < len(hidden)


def test_jaccard_pairs_small(spark):
    docs = [("x", ["a", "b", "c", "d", "e"]), ("y", ["a", "b", "c", "d"]), ("z", ["a", "b", "c", "d", "e", "f", "g"]), ("w", ["q"])]
    df = spark.createDataFrame(docs, "d string, t array<string>")
    for method in (jaccard_pairs, minhash_jaccard_pairs):
        got = {(r.a, r.b): r.jaccard for r in method(df, "d", "t").collect()}
        assert got == {("x", "y"): 0.8}
