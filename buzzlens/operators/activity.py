"""Per-account activity totals.

An account is a username, compared exactly. ``tweet_count`` counts rows that have text,
while the retweet and reply sums take every row, so a tweet whose text is missing still
adds its engagement. Each sum is taken on its own and then added, so a row with one of
the two counts missing still contributes the other. The grouping runs as a partial
aggregate on every input split before the shuffle, so one account holding a large share
of the rows sends only one partial row per split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzlens.functions.ratios import guarded_ratio

ACTIVITY_COLUMNS = [
    "username",
    "tweet_count",
    "retweet_count",
    "reply_count",
    "engagement",
    "engagement_rate",
]
RATIO_COLUMNS = ["retweet_engagement", "reply_engagement"]


def with_username(tweets: DataFrame, key: str = "username") -> DataFrame:
    """Drop rows without an account name; they belong to no account."""
    return tweets.where(F.col(key).isNotNull())


def row_engagement(retweets: str = "retweet_count", replies: str = "reply_count") -> Column:
    """Retweets plus replies of one row, a missing count taken as 0."""
    return (F.coalesce(F.col(retweets), F.lit(0)) + F.coalesce(F.col(replies), F.lit(0))).cast(
        "bigint"
    )


def activity_aggregates() -> list[Column]:
    """Aggregate columns of the activity table, for use inside any ``groupBy``."""
    return [
        F.count("full_text").alias("tweet_count"),
        F.coalesce(F.sum("retweet_count"), F.lit(0)).cast("bigint").alias("retweet_count"),
        F.coalesce(F.sum("reply_count"), F.lit(0)).cast("bigint").alias("reply_count"),
    ]


def with_engagement(totals: DataFrame) -> DataFrame:
    """Add ``engagement`` and ``engagement_rate`` to per-account totals."""
    engagement = (F.col("retweet_count") + F.col("reply_count")).cast("bigint")
    return totals.withColumn("engagement", engagement).withColumn(
        "engagement_rate", guarded_ratio(F.col("engagement"), F.col("tweet_count"))
    )


def account_activity(tweets: DataFrame) -> DataFrame:
    """One row per account: tweet, retweet and reply totals, engagement and its rate."""
    totals = with_username(tweets).groupBy("username").agg(*activity_aggregates())
    return with_engagement(totals).select(*ACTIVITY_COLUMNS)


def with_per_tweet_ratios(activity: DataFrame) -> DataFrame:
    """Add retweets per tweet and replies per tweet, with the same division rules."""
    return activity.withColumn(
        "retweet_engagement", guarded_ratio(F.col("retweet_count"), F.col("tweet_count"))
    ).withColumn("reply_engagement", guarded_ratio(F.col("reply_count"), F.col("tweet_count")))


def sort_activity(activity: DataFrame) -> DataFrame:
    """Most engagement first, then most tweets, then username in code-point order."""
    return activity.orderBy(
        F.col("engagement").desc(), F.col("tweet_count").desc(), F.col("username").asc()
    )
