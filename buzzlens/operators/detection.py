"""Buzzer detection: accounts whose engagement is far above the mean.

The mean is the unweighted average of engagement over accounts. It is computed as a
scalar subquery, so the comparison runs inside the same plan with no collect on the
driver and no cross join; Spark reuses the account aggregate's shuffle for it. The test
``engagement > multiplier * sum / n`` is evaluated exactly as
``engagement * n > multiplier * sum`` in decimals, so an account sitting exactly on the
threshold is never flagged because of floating-point rounding.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzlens.operators.activity import (
    ACTIVITY_COLUMNS,
    RATIO_COLUMNS,
    account_activity,
    with_per_tweet_ratios,
)

DEFAULT_MULTIPLIER = 3

JOIN_COLUMNS = [
    "username",
    "tweet_count_buzzers",
    "retweet_count_buzzers",
    "reply_count_buzzers",
    "engagement_buzzers",
    "engagement_rate_buzzers",
    "retweet_engagement",
    "reply_engagement",
    "tweet_count_user_activity",
    "retweet_count",
    "reply_count",
    "engagement_user_activity",
    "engagement_rate_user_activity",
]

# Renames applied before the join: flagged side and activity side.
FLAGGED_SUFFIXES = {
    "tweet_count": "tweet_count_buzzers",
    "retweet_count": "retweet_count_buzzers",
    "reply_count": "reply_count_buzzers",
    "engagement": "engagement_buzzers",
    "engagement_rate": "engagement_rate_buzzers",
}
ACTIVITY_SUFFIXES = {
    "tweet_count": "tweet_count_user_activity",
    "engagement": "engagement_user_activity",
    "engagement_rate": "engagement_rate_user_activity",
}


def _dec(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def above_mean(
    frame: DataFrame,
    value: str = "engagement",
    multiplier: float | int | str = DEFAULT_MULTIPLIER,
) -> Column:
    """Condition ``value > multiplier * mean(value)`` over all of ``frame``, exactly.

    The mean comes from one scalar subquery over ``frame``. The subquery also reads
    every column of ``frame`` (a cheap ``max`` over the row), so its plan below the
    aggregate is the same as the caller's and Spark reuses the caller's shuffle
    instead of scanning and shuffling the input a second time.
    """
    stats = frame.agg(
        F.struct(
            F.count(F.lit(1)).alias("n"),
            F.sum(_dec(F.col(value))).alias("total"),
            F.max(F.struct(*[F.col(c) for c in frame.columns])).alias("_row"),
        ).alias("s")
    ).scalar()
    m = Decimal(str(multiplier))
    return (_dec(F.col(value)) * _dec(stats["n"])) > (F.lit(m).cast("decimal(38,6)") * stats["total"])


def flag_accounts(activity: DataFrame, multiplier=DEFAULT_MULTIPLIER) -> DataFrame:
    """Accounts of an activity table whose engagement exceeds ``multiplier`` x the mean."""
    return activity.where(above_mean(activity, "engagement", multiplier))


def potential_buzzers(activity: DataFrame, multiplier=DEFAULT_MULTIPLIER) -> DataFrame:
    """The flagged table: activity columns plus retweets and replies per tweet."""
    flagged = flag_accounts(activity, multiplier)
    return with_per_tweet_ratios(flagged).select(*ACTIVITY_COLUMNS, *RATIO_COLUMNS)


def find_buzzers(tweets: DataFrame, multiplier=DEFAULT_MULTIPLIER) -> DataFrame:
    """Flag accounts of a tweet table whose engagement is above ``multiplier`` x the mean."""
    return potential_buzzers(account_activity(tweets), multiplier)


def flagged_usernames(tweets: DataFrame, multiplier=DEFAULT_MULTIPLIER) -> DataFrame:
    """One column ``username`` of the accounts ``find_buzzers`` flags."""
    return find_buzzers(tweets, multiplier).select("username")


def join_buzzers(flagged: DataFrame, activity: DataFrame) -> DataFrame:
    """Inner join of flagged accounts to activity rows under the thirteen published names.

    Spark chooses the strategy: with AQE it broadcasts the flagged side only when its
    measured size is under the broadcast threshold, and otherwise sort-merge joins.
    """
    left = flagged.select("username", *ACTIVITY_COLUMNS[1:], *RATIO_COLUMNS).withColumnsRenamed(
        FLAGGED_SUFFIXES
    )
    right = activity.select(*ACTIVITY_COLUMNS).withColumnsRenamed(ACTIVITY_SUFFIXES)
    return left.join(right, on="username", how="inner").select(*JOIN_COLUMNS)


def preview_buzzers(joined: DataFrame, n: int = 20) -> DataFrame:
    """A repeatable top ``n`` of the joined table, by flagged engagement."""
    return joined.orderBy(
        F.col("engagement_buzzers").desc(),
        F.col("username").asc(),
        F.col("engagement_user_activity").desc(),
        F.col("tweet_count_user_activity").desc(),
    ).limit(n)
