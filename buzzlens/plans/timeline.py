"""Jobs about when accounts post: daily and hourly activity, sessions, bursts, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzlens.operators import flagtimes
from buzzlens.operators import timeline as tl
from buzzlens.operators.activity import activity_aggregates, with_engagement, with_username
from buzzlens.sources.tables import read_table

ENG = "(COALESCE(retweet_count, 0) + COALESCE(reply_count, 0))"

CUMULATIVE_ENGAGEMENT_SQL = f"""
SELECT username, created_at, id_str, CAST({ENG} AS BIGINT) AS engagement,
       CAST(SUM({ENG}) OVER (PARTITION BY username ORDER BY created_at, id_str
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running
FROM tweets WHERE username IS NOT NULL
"""

ROLLING_7D_ENGAGEMENT_SQL = f"""
WITH d AS (SELECT username, CAST(created_at AS DATE) AS day, CAST(SUM({ENG}) AS BIGINT) AS daily
           FROM tweets WHERE username IS NOT NULL GROUP BY ALL)
SELECT a.username, a.day, a.daily, CAST(SUM(b.daily) AS BIGINT) AS rolling_7d
FROM d a JOIN d b ON a.username = b.username AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.username, a.day, a.daily
"""

ACCOUNT_FIRST_LAST_SEEN_SQL = """
SELECT username, MIN(created_at) AS first_seen, MAX(created_at) AS last_seen,
       COUNT(DISTINCT CAST(created_at AS DATE)) AS active_days, COUNT(*) AS n_rows
FROM tweets WHERE username IS NOT NULL GROUP BY username
"""

NEW_ACCOUNTS_DAILY_SQL = """
SELECT day, COUNT(*) AS n_new FROM (
  SELECT username, CAST(MIN(created_at) AS DATE) AS day FROM tweets
  WHERE username IS NOT NULL GROUP BY username) GROUP BY day
"""

POSTING_SESSIONS_SQL = """
WITH r AS (SELECT username, created_at,
             LAG(created_at) OVER (PARTITION BY username ORDER BY created_at) AS prev
           FROM tweets WHERE username IS NOT NULL),
s AS (SELECT *, SUM(CASE WHEN prev IS NULL OR created_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY username ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS sid FROM r)
SELECT username, MIN(created_at) AS session_start, MAX(created_at) AS session_end, COUNT(*) AS n_rows
FROM s GROUP BY username, sid
"""

BURST_ACCOUNTS_SQL = """
WITH r AS (SELECT username, created_at FROM tweets WHERE username IS NOT NULL),
c AS (SELECT a.username, a.created_at, COUNT(*) AS n FROM (SELECT DISTINCT * FROM r) a JOIN r b
        ON a.username = b.username AND b.created_at >= a.created_at
       AND b.created_at < a.created_at + INTERVAL 10 MINUTE GROUP BY ALL)
SELECT username, MAX(n) AS max_10min FROM c GROUP BY username HAVING MAX(n) >= 20
"""

DAILY_BUZZERS_SQL = """
WITH p AS (SELECT CAST(created_at AS DATE) AS day, username, COUNT(full_text) AS tweet_count,
                  CAST(COALESCE(SUM(retweet_count), 0) + COALESCE(SUM(reply_count), 0) AS BIGINT) AS engagement
           FROM tweets WHERE username IS NOT NULL GROUP BY ALL),
m AS (SELECT day, AVG(engagement) AS day_mean FROM p GROUP BY day)
SELECT p.day, p.username, p.tweet_count, p.engagement, m.day_mean
FROM p JOIN m USING (day) WHERE p.engagement > 3 * m.day_mean
"""

ACCOUNT_DAY_ACTIVITY_SQL = """
SELECT username, CAST(created_at AS DATE) AS day, COUNT(*) AS n_rows, COUNT(full_text) AS tweet_count,
       CAST(COALESCE(SUM(retweet_count), 0) AS BIGINT) AS retweet_count,
       CAST(COALESCE(SUM(reply_count), 0) AS BIGINT) AS reply_count,
       CAST(COALESCE(SUM(retweet_count), 0) + COALESCE(SUM(reply_count), 0) AS BIGINT) AS engagement
FROM tweets WHERE username IS NOT NULL GROUP BY ALL
"""

ACCOUNT_HOUR_PROFILE_SQL = """
SELECT username, hour, n_rows, n_rows / SUM(n_rows) OVER (PARTITION BY username) AS share
FROM (SELECT username, CAST(HOUR(created_at) AS INTEGER) AS hour, COUNT(*) AS n_rows
      FROM tweets WHERE username IS NOT NULL GROUP BY ALL)
"""

LANG_MIX_PER_ACCOUNT_SQL = """
SELECT username, lang, n_rows, n_rows / SUM(n_rows) OVER (PARTITION BY username) AS share
FROM (SELECT username, lang, COUNT(*) AS n_rows FROM tweets WHERE username IS NOT NULL GROUP BY ALL)
"""

NIGHT_POSTING_SHARE_SQL = """
SELECT username, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE HOUR(created_at) <= 4) AS night_rows,
       (COUNT(*) FILTER (WHERE HOUR(created_at) <= 4)) / COUNT(*) AS night_share
FROM tweets WHERE username IS NOT NULL GROUP BY username
"""

HOURLY_VOLUME_SQL = """
SELECT date_trunc('hour', created_at) AS hour_start, COUNT(*) AS n_rows, COUNT(DISTINCT username) AS n_accounts,
       CAST(COALESCE(SUM(retweet_count), 0) + COALESCE(SUM(reply_count), 0) AS BIGINT) AS engagement
FROM tweets GROUP BY ALL
"""

LANG_DAILY_SQL = """
SELECT CAST(created_at AS DATE) AS day, lang, COUNT(*) AS n_rows, COUNT(DISTINCT username) AS n_accounts
FROM tweets GROUP BY ALL
"""


# Flags every account anew after each day, so the work grows with accounts times days.
FLAG_HISTORY_SQL = """
WITH days AS (
  SELECT day, ROW_NUMBER() OVER (ORDER BY day) AS i
  FROM (SELECT DISTINCT CAST(created_at AS DATE) AS day FROM tweets)),
totals AS (
  SELECT i, username, COALESCE(SUM(retweet_count), 0) + COALESCE(SUM(reply_count), 0) AS engagement
  FROM days JOIN tweets ON CAST(created_at AS DATE) <= day WHERE username IS NOT NULL GROUP BY i, username),
flagged AS (
  SELECT * FROM totals
  QUALIFY engagement * COUNT(*) OVER (PARTITION BY i) > 3 * SUM(engagement) OVER (PARTITION BY i)),
runs AS (
  SELECT username, MIN(i) AS first, MAX(i) + 1 AS last
  FROM (SELECT username, i, i - ROW_NUMBER() OVER (PARTITION BY username ORDER BY i) AS run FROM flagged)
  GROUP BY username, run)
SELECT username, a.day AS flagged_from, b.day AS flagged_until
FROM runs JOIN days a ON a.i = first LEFT JOIN days b ON b.i = last
"""


def _tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tweets")


def cumulative_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running engagement of each account over time, per tweet row."""
    return tl.cumulative_engagement(_tweets(spark, tables_dir))


def rolling_7d_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day rolling engagement per account on each day it posts."""
    return tl.rolling_engagement(_tweets(spark, tables_dir), 7)


def account_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last post time, active days and rows of each account."""
    return (
        with_username(_tweets(spark, tables_dir))
        .groupBy("username")
        .agg(
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
            F.count_distinct(F.to_date("created_at")).cast("bigint").alias("active_days"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def new_accounts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts first seen on each day."""
    first = with_username(_tweets(spark, tables_dir)).groupBy("username").agg(F.min("created_at").alias("_f"))
    return first.groupBy(F.to_date("_f").alias("day")).agg(F.count(F.lit(1)).alias("n_new"))


def posting_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per account separated by gaps over thirty minutes."""
    return tl.posting_sessions(_tweets(spark, tables_dir), gap_seconds=1800)


def burst_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with at least twenty posts inside some ten-minute span."""
    spans = tl.max_posts_in_span(_tweets(spark, tables_dir), span_seconds=600)
    return spans.where(F.col("max_in_span") >= 20).select("username", F.col("max_in_span").alias("max_10min"))


def daily_buzzers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, accounts whose engagement that day is above three times the day's mean."""
    return tl.daily_flags(_tweets(spark, tables_dir), 3)


def account_day_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and day: rows, tweets, retweets, replies and engagement."""
    per = (
        with_username(_tweets(spark, tables_dir))
        .groupBy("username", F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_rows"), *activity_aggregates())
    )
    return with_engagement(per).select(
        "username", "day", "n_rows", "tweet_count", "retweet_count", "reply_count", "engagement"
    )


def _share_of_account(df: DataFrame, by: str) -> DataFrame:
    """Rows per (account, ``by``) and their share of the account's rows.

    The account totals are a second aggregate over the same partial counts, joined
    back on the account, instead of a window over all of one account's groups.
    """
    per = df.groupBy("username", by).agg(F.count(F.lit(1)).alias("n_rows"))
    totals = per.groupBy("username").agg(F.sum("n_rows").alias("_total"))
    return per.join(totals, "username").select(
        "username", by, "n_rows", (F.col("n_rows") / F.col("_total")).alias("share")
    )


def account_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-of-day posting profile of each account."""
    t = with_username(_tweets(spark, tables_dir)).withColumn("hour", F.hour("created_at"))
    return _share_of_account(t, "hour")


def lang_mix_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each account's posts split across language codes."""
    return _share_of_account(with_username(_tweets(spark, tables_dir)), "lang")


def night_posting_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each account's posts made between 00:00 and 04:59."""
    night = F.hour("created_at") <= 4
    return (
        with_username(_tweets(spark, tables_dir))
        .groupBy("username")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(night, F.lit(1))).alias("night_rows"))
        .withColumn("night_share", F.col("night_rows") / F.col("n_rows"))
    )


def hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, active accounts and engagement per calendar hour."""
    t = _tweets(spark, tables_dir)
    return t.groupBy(F.date_trunc("hour", "created_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("username").cast("bigint").alias("n_accounts"),
        (F.coalesce(F.sum("retweet_count"), F.lit(0)) + F.coalesce(F.sum("reply_count"), F.lit(0)))
        .cast("bigint")
        .alias("engagement"),
    )


def lang_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and active accounts per day and language code."""
    t = _tweets(spark, tables_dir)
    return t.groupBy(F.to_date("created_at").alias("day"), "lang").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("username").cast("bigint").alias("n_accounts")
    )




def flag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each account became flagged and when it lost the flag."""
    return flagtimes.flag_history(read_table(spark, tables_dir, "tweets"))
