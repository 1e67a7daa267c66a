"""Rows with many keys each are met by sorting, however small their files are."""

import pytest
from pyspark.sql import functions as F

from buzzlens.llm.simhash import close_fingerprints, near_duplicates
from buzzlens.llm.vectors import similar_codes
from buzzlens.operators import graph
from buzzlens.workfiles import stored


def _fingerprints(spark):
    return close_fingerprints(spark.range(9).select(F.col("id").alias("node"), F.col("id").alias("fp")))


def _codes(spark):
    return similar_codes(spark.range(9).select(F.col("id").alias("node"), F.array("id").alias("codes")), 1)


@pytest.mark.parametrize("pairs", [_fingerprints, _codes])
def test_keys_are_not_broadcast(spark, capsys, pairs):
    pairs(spark).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_are_not_broadcast(spark, monkeypatch, capsys):
    kept = []
    monkeypatch.setattr(graph, "stored", lambda df: kept.append(df) or stored(df))
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c d"), (3, "e f g")], "doc_id long, text string")
    found = near_duplicates(docs)
    capsys.readouterr()
    for df in [*kept, found]:
        df.explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
