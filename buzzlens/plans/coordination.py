"""Jobs that find coordinated posting: shared copy-pasted texts and near copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzlens.functions.text import normalize_text
from buzzlens.operators.similarity import minhash_jaccard_pairs, overlap_components, overlap_pairs
from buzzlens.plans.content import normalized_texts
from buzzlens.sources.tables import read_table
from buzzlens.workfiles import stored

MIN_SHARED_TEXTS = 3


def _tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tweets")


def _account_texts(tweets: DataFrame) -> DataFrame:
    """Accounts with their folded texts, which are told apart by 128 bits of their
    SHA-256, so that they needn't travel."""
    digest = F.unhex(F.left(F.sha2("text_norm", 256), F.lit(32)))
    return normalized_texts(tweets).select("username", digest.alias("text_norm"))


def text_pairs(tweets: DataFrame, min_shared: int = MIN_SHARED_TEXTS) -> DataFrame:
    """Pairs of accounts sharing at least ``min_shared`` identical folded texts."""
    return overlap_pairs(_account_texts(tweets), "username", "text_norm", min_shared).select(
        F.col("a").alias("user_a"), F.col("b").alias("user_b"), "n_shared"
    )


def copy_text_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account pairs sharing at least three identical normalized texts."""
    return text_pairs(_tweets(spark, tables_dir))


def coordinated_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts linked through shared copy-pasted texts, grouped by connectivity."""
    comp = stored(overlap_components(_account_texts(_tweets(spark, tables_dir)), "username", "text_norm", MIN_SHARED_TEXTS))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select("username", "component", "group_size")


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of different folded texts whose word sets have Jaccard >= 0.8.

    Candidates come from MinHash banding (see ``minhash_jaccard_pairs``), which keeps
    the work near-linear when a small vocabulary makes every word common; every
    reported pair is verified exactly.
    """
    texts = _tweets(spark, tables_dir).select(normalize_text("full_text").alias("text_norm")).where(F.col("text_norm").isNotNull()).distinct()
    docs = texts.select("text_norm", F.split("text_norm", " ").alias("words"))
    return minhash_jaccard_pairs(docs, "text_norm", "words").select(
        F.col("a").alias("text_a"), F.col("b").alias("text_b"), "jaccard"
    )
