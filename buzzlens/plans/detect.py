"""Detection jobs over the tweet table: activity totals and the flagged accounts.

Each job takes a Spark session and the folder holding the tables, and returns a lazy
DataFrame. ``run_detection`` is the scheduled job: it writes the sorted activity table
and the flagged table side by side, computing the account aggregate once.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzlens.functions.timestamps import require_timestamp
from buzzlens.operators import activity as act
from buzzlens.operators import detection as det
from buzzlens.plans.sqltext import activity_sql, flagged_sql
from buzzlens.sources.tables import read_table
from buzzlens.schemas import POTENTIAL_BUZZERS, TWEET_COLUMNS
from buzzlens.sources.csv import read_csv_typed, write_csv

FIND_BUZZERS_SQL = flagged_sql("tweets")

USER_ACTIVITY_SQL = activity_sql("tweets")

FIND_BUZZERS_DEDUP_SQL = flagged_sql("(SELECT DISTINCT * FROM tweets)")

FLAGGED_TWEETS_SQL = (
    f"SELECT t.* FROM tweets t WHERE t.username IN (SELECT username FROM ({FIND_BUZZERS_SQL}))"
)

BUZZER_ENGAGEMENT_SHARE_SQL = f"""
WITH act AS ({activity_sql('tweets')}), f AS ({FIND_BUZZERS_SQL})
SELECT CAST(COALESCE(SUM(engagement), 0) AS BIGINT) AS total_engagement,
       CAST(COALESCE((SELECT SUM(engagement) FROM f), 0) AS BIGINT) AS flagged_engagement,
       COUNT(*) AS n_accounts,
       (SELECT COUNT(*) FROM f) AS n_flagged,
       CASE WHEN COALESCE(SUM(engagement), 0) = 0 THEN NULL
            ELSE CAST(COALESCE((SELECT SUM(engagement) FROM f), 0) AS DOUBLE) / SUM(engagement)
       END AS share
FROM act
"""


def tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tweets")


def find_buzzers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose engagement is strictly above three times the mean."""
    return det.find_buzzers(tweets(spark, tables_dir))


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity table as the detection job writes it, sorted."""
    return act.sort_activity(act.account_activity(tweets(spark, tables_dir)))


def find_buzzers_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``find_buzzers`` after dropping exact repeated tweet rows."""
    return det.find_buzzers(tweets(spark, tables_dir).select(*TWEET_COLUMNS).distinct())


def flagged_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tweet row of a flagged account, unchanged, repeats kept.

    A left-semi join: the flagged side has one row per flagged account, so it is small
    next to the tweets, and AQE broadcasts it once its measured size allows.
    """
    t = tweets(spark, tables_dir)
    return t.join(det.flagged_usernames(t), on="username", how="left_semi").select(*TWEET_COLUMNS)


def buzzer_engagement_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all engagement that the flagged accounts draw, as one row."""
    activity = act.account_activity(tweets(spark, tables_dir))
    flag = det.above_mean(activity, "engagement", det.DEFAULT_MULTIPLIER)
    return activity.agg(
        F.coalesce(F.sum("engagement"), F.lit(0)).cast("bigint").alias("total_engagement"),
        F.coalesce(F.sum(F.when(flag, F.col("engagement"))), F.lit(0))
        .cast("bigint")
        .alias("flagged_engagement"),
        F.count(F.lit(1)).alias("n_accounts"),
        F.count(F.when(flag, F.lit(1))).alias("n_flagged"),
    ).withColumn(
        "share",
        F.when(
            F.col("total_engagement") != 0,
            F.col("flagged_engagement").cast("double") / F.col("total_engagement"),
        ),
    )


def run_detection(
    spark: SparkSession,
    tweets_df: DataFrame,
    out_dir: str,
    multiplier=det.DEFAULT_MULTIPLIER,
    raw_created_at: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Scheduled detection: write ``user_activity`` (sorted) and ``potential_buzzers``.

    The account aggregate is persisted once and feeds both outputs and the mean. When
    ``raw_created_at`` names a text column, every ``created_at`` must parse or the job
    fails before anything is written. ``fmt="csv"`` writes headed CSV folders (username
    first). Returns the flagged table as written.
    """
    t = tweets_df
    if raw_created_at is not None:
        t = t.where(require_timestamp(F.col("created_at"), F.col(raw_created_at)))
    activity = act.account_activity(t).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sorted_activity = act.sort_activity(activity)
        flagged = det.potential_buzzers(activity, multiplier)
        if fmt == "csv":
            write_csv(sorted_activity, os.path.join(out_dir, "user_activity"))
            write_csv(flagged, os.path.join(out_dir, "potential_buzzers"))
        else:
            sorted_activity.write.mode("overwrite").parquet(os.path.join(out_dir, "user_activity"))
            flagged.write.mode("overwrite").parquet(os.path.join(out_dir, "potential_buzzers"))
    finally:
        activity.unpersist()
    if fmt == "csv":
        return read_csv_typed(spark, os.path.join(out_dir, "potential_buzzers"), POTENTIAL_BUZZERS, null_tokens=None)
    return spark.read.parquet(os.path.join(out_dir, "potential_buzzers"))
