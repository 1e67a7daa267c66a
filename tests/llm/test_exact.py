"""Exact duplicates against a plain grouping of made-up texts."""

import collections
import hashlib

import pytest
from pyspark.sql import functions as F

from buzzlens.llm.exact import exact_duplicates, frequent_digests

# Made up: a third of the rows share one text, others occur once to four times.
TEXTS = ["the usual notice"] * 60 + [f"text {i % 37}" for i in range(100)] + ["", None, " ", "Text 1", "ä" * 50_000, "ä" * 50_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i + 2**53, text, "digest", i, "kept") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, row int, keeper string").repartition(5)


def expected(rows):
    groups = collections.defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }


@pytest.mark.parametrize("tracked", [8, 10_000])
def test_equal_texts_keep_the_largest_id(docs, tracked):
    found = exact_duplicates(docs, tracked=tracked).collect()
    assert len(found) == len(TEXTS)
    assert set(map(tuple, found)) == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_frequent_digests_hold_the_text_of_a_third(docs):
    digests = docs.select(F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    found = {r.digest for r in frequent_digests(digests, 8).collect()}
    assert hashlib.sha256(b"the usual notice").hexdigest() in found and len(found) <= 8


def test_texts_compare_after_a_given_change(docs):
    found = {r.doc_id: r for r in exact_duplicates(docs, F.lower(F.trim(F.coalesce("text", F.lit(""))))).collect()}
    ids = {r.text: r.doc_id for r in docs.collect()}
    assert found[ids["text 1"]].keep_id == ids["Text 1"]
    assert found[ids[""]].group_size == 3


def test_rows_without_id_and_repeated_rows_keep_one(spark):
    rows = [(None, "a"), (None, "a"), (5, "a"), (7, "b"), (7, "b"), (None, "c"), (None, "c"), (-3, None)]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = collections.Counter((r.text_sha256, r.keep_id) for r in found if r.kept)
    digest = {text: hashlib.sha256(text.encode()).hexdigest() for text in ("a", "b", "c", "")}
    assert kept == {(digest["a"], 5): 1, (digest["b"], 7): 1, (digest["c"], None): 1, (digest[""], -3): 1}


def test_empty_table(docs):
    assert exact_duplicates(docs.where("false")).collect() == []


def test_no_python_in_the_plan(docs):
    plan = exact_duplicates(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan
