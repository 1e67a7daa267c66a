"""What jobs send between tasks: numbers and digests instead of texts, whole rows or sketches."""

from pyspark.sql import functions as F

from buzzlens.functions.fernet import decrypt_column
from buzzlens.operators import similarity
from buzzlens.operators.features import account_features
from buzzlens.plans import coordination, sketches
from buzzlens.schemas import TWEETS


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_band_keys_are_not_broadcast(spark, monkeypatch, capsys):
    kept = []
    monkeypatch.setattr(similarity, "stored", lambda df: kept.append(df) or df)
    docs = spark.createDataFrame([("x", ["a", "b"]), ("y", ["a", "b", "c"])], "d string, t array<string>")
    similarity.minhash_jaccard_pairs(docs, "d", "t")
    plan = _plan(kept[-1], capsys)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_shared_texts_are_compared_by_digest(spark, sf0001, monkeypatch):
    seen = []
    monkeypatch.setattr(coordination, "overlap_pairs", lambda m, *a: seen.append(m) or similarity.overlap_pairs(m, *a))
    coordination.copy_text_pairs(spark, sf0001)
    assert {len(r.text_norm) for r in seen[0].limit(50).collect()} == {16}


def test_groups_of_accounts_are_linked_by_numbered_texts(spark, sf0001, monkeypatch):
    kept = []
    monkeypatch.setattr(similarity, "stored", lambda df: kept.append(df.schema) or df)
    coordination.coordinated_groups(spark, sf0001)
    assert kept and all(f.dataType.simpleString() != "string" for s in kept for f in s if f.name in ("_t", "_i"))


def test_distinct_threads_are_counted_exactly(spark):
    n = 20_000
    fixed = {"created_at": "timestamp_ntz'2024-01-01 10:00:00'", "username": "'one'", "lang": "'in'", "conversation_id_str": "string(id)"}
    rows = spark.range(n).selectExpr(*[f"cast({fixed.get(f.name, 'null')} as {f.dataType.simpleString()}) {f.name}" for f in TWEETS.fields])
    found = account_features(rows).first()
    assert (found.thread_ratio, found.active_days, found.n_langs, found.copy_share) == (1.0, 1.0, 1.0, 0.0)


def test_features_keep_no_sketch_of_distinct_values(spark, sf0001, capsys):
    plan = _plan(account_features(spark.read.parquet(f"{sf0001}/tweets.parquet")), capsys)
    assert "percentile_approx" in plan and "approx_count_distinct" not in plan


def test_sample_sorts_no_whole_rows(spark, sf0001, capsys):
    plan = _plan(sketches.review_sample(spark, sf0001), capsys)
    assert "full_text" in plan and "Window" not in plan and "Sort " not in plan


def test_token_is_decoded_once(spark, capsys):
    key = "A" * 43 + "="  # made up for the test
    tokens = spark.range(1).select(F.col("id").cast("string").alias("token"))
    assert _plan(tokens.select(decrypt_column(F.col("token"), key).alias("plain")), capsys).count("unbase64(") == 1
