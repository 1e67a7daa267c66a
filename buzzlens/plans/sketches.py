"""Approximate jobs: mergeable sketches for distinct counts and quantiles, and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzlens.operators import detection as det
from buzzlens.operators.activity import row_engagement
from buzzlens.operators.ordered import top_k_per_group
from buzzlens.schemas import TWEET_COLUMNS
from buzzlens.sources.tables import read_table
from buzzlens.workfiles import stored

# HyperLogLog sketch size (log2 of buckets): relative standard error about 0.8%.
HLL_LG_K = 14
# Quantile sketch accuracy: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def _tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tweets")


def approx_daily_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active accounts per day from an HLL sketch per day.

    The sketches are mergeable, so weekly or monthly counts can be had by unioning
    daily sketches without rescanning tweets.
    """
    t = _tweets(spark, tables_dir)
    return t.groupBy(F.to_date("created_at").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("username", HLL_LG_K)).cast("bigint").alias("est_accounts")
    )


def engagement_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of per-tweet engagement per language."""
    t = _tweets(spark, tables_dir).select("lang", row_engagement().alias("e"))
    q = F.percentile_approx("e", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return t.groupBy("lang").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q")).select(
        "lang",
        "n_rows",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def heavy_hitter_accounts(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Accounts writing at least ``share`` of all rows, with their row counts.

    Per-account counts are combined in each task before the shuffle, so the hot
    accounts this looks for cost one partial row per task; the total is a scalar
    subquery over the same scan.
    """
    t = _tweets(spark, tables_dir)
    total = t.select(F.count(F.lit(1))).scalar()
    per = t.where(F.col("username").isNotNull()).groupBy("username").agg(F.count(F.lit(1)).alias("est_rows"))
    return per.where(F.col("est_rows") >= F.lit(share) * total)


def review_sample(spark: SparkSession, tables_dir: str, per_account: int = 5, seed: int = 17) -> DataFrame:
    """Up to ``per_account`` uniformly chosen tweet rows of each flagged account.

    Each row draws a key by hashing its place in the table; the smallest keys per account
    win. They are found among names and keys alone, as a salted top-k, so no task sorts
    whole rows, and a flagged account holding a large share of rows is sampled by many.
    Keys end with the place itself, so no two are equal and no row is kept twice.
    """
    t = _tweets(spark, tables_dir)
    file, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    key = F.struct(F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), row), row, F.xxhash64(file))
    keyed = t.select(*TWEET_COLUMNS, key.alias("_key"))
    keys = keyed.select("username", "_key").join(det.flagged_usernames(t), "username", "left_semi")
    least = top_k_per_group(keys, ["username"], [F.col("_key").asc()], per_account, rank_col="_r", salt_on=["_key"])
    last = stored(least.groupBy("username").agg(F.max("_key").alias("_last")))
    return keyed.join(last, "username").where(F.col("_key") <= F.col("_last")).select(*TWEET_COLUMNS)
