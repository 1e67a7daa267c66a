"""Ranked search against scoring every document for every item."""

import collections
import math
import random
import re

import pytest

from buzzlens.llm.search import best_matches, terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = {i: i + 32 for i in range(65, 91)}


def plain_terms(text):
    return TERM.findall((text or "").translate(ASCII_LOWER))


def ranked(docs, items, top=20):
    """Every item's best documents, by the formula, from complete scores."""
    counts = [(i, collections.Counter(plain_terms(text))) for i, text in docs]
    holding = collections.Counter(term for _, found in counts for term in found)
    n_docs = sum(bool(found) for _, found in counts)
    n_terms = sum(found.total() for _, found in counts)
    rows = set()
    for item_id, text in items:
        scores = []
        for doc_id, found in counts:
            score = 0
            for term in plain_terms(text):
                if found[term]:
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                    m = 100 - 25 + 25 * found.total() * n_docs // n_terms
                    score += w * (1_000_000_000 * found[term] // (1000 * found[term] + 12 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        rows |= {(item_id, k + 1, s[3], -s[0]) for k, s in enumerate(sorted(scores)[:top])}
    return rows


def made_up(rng, n):
    words = [f"w{i}" for i in range(60)] + ["Äpfel", "äpfel", "漢字", "It", "x_y"]
    weights = [1 / (i + 1) for i in range(len(words))]
    return " ".join(rng.choices(words, weights, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(11)
    texts = [made_up(rng, rng.choice([1, 5, 30, 300])) for _ in range(900)]
    texts += [texts[7]] * 60 + [None, "", " --- ", "w59 " * 3_000]
    rows = [(i * 7 % 1_000 + 2**60, text, 1, "clash") for i, text in enumerate(texts)] + [(None, texts[7], 2, "x")] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, score int, rank string").repartition(4)


@pytest.fixture(scope="module")
def items(spark):
    rng = random.Random(12)
    rows = [(i, made_up(rng, rng.choice([1, 3, 40])), i) for i in range(25)]
    rows += [(25, None, 0), (26, "", 0), (27, "unheard of", 0), (28, "...", 0), (3, rows[3][1], 9)]
    return spark.createDataFrame(rows, "item_id long, text string, doc_id int")


def pairs(df, key):
    return [(r[key], r["text"]) for r in df.collect()]


@pytest.mark.parametrize("batch", [10_000, 50])
def test_equals_complete_scoring(spark, docs, items, batch):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, batch)
    try:
        found = best_matches(docs, items).collect()
    finally:
        spark.conf.set(name, before)
    assert set(map(tuple, found)) == ranked(pairs(docs, "doc_id"), set(pairs(items, "item_id")))
    assert len({(r.item_id, r.rank) for r in found}) == len(found)


def test_items_in_several_passes(docs, items):
    assert set(best_matches(docs, items, 3, query_chars=400).collect()) == set(best_matches(docs, items, 3).collect())


def test_terms_in_stretches(monkeypatch):
    monkeypatch.setattr("buzzlens.llm.search.STRETCH", 10)
    text = "Ein Äpfel, 12 x_y\x7fZ  \n" * 20
    assert [t.decode() for part in terms(text) for t in part] == plain_terms(text)


def test_empty_tables(docs, items):
    assert best_matches(docs.where("false"), items).collect() == []
    assert best_matches(docs, items.where("false")).collect() == []
