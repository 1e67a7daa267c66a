"""Time-ordered activity: running totals, rolling windows, sessions and bursts.

Work that must follow one account's posts in time is split by wall-clock slices and
stitched through per-slice summaries, so an account with a large share of the rows is
spread over many tasks. Rows are first reduced to one row per (account, timestamp)
with a count, which bounds every slice by its width in distinct timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzzlens.functions.timestamps import epoch_micros
from buzzlens.operators.activity import row_engagement, with_username
from buzzlens.operators.ordered import running_total

MICROS_PER_SECOND = 1_000_000
DEFAULT_SLICE_SECONDS = 3600


def cumulative_engagement(tweets: DataFrame) -> DataFrame:
    """Per tweet row: the account's engagement up to and including this (time, id)."""
    rows = with_username(tweets).select(
        "username", "created_at", "id_str", row_engagement().alias("engagement")
    )
    return running_total(rows, ["username"], ["created_at", "id_str"], "engagement", "running").select(
        "username", "created_at", "id_str", "engagement", "running"
    )


def daily_engagement(tweets: DataFrame) -> DataFrame:
    """Engagement per (account, calendar day)."""
    return (
        with_username(tweets)
        .groupBy("username", F.to_date("created_at").alias("day"))
        .agg(F.sum(row_engagement()).cast("bigint").alias("daily"))
    )


def rolling_engagement(tweets: DataFrame, days: int = 7) -> DataFrame:
    """Per (account, day with posts): that day's engagement and the last ``days`` days'.

    The window runs over the daily totals, at most one row per account and day, so an
    account's window partition is bounded by the calendar, not by its post count.
    """
    daily = daily_engagement(tweets).withColumn(
        "_d", F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    )
    w = Window.partitionBy("username").orderBy("_d").rangeBetween(-(days - 1), 0)
    return daily.select(
        "username", "day", "daily", F.sum("daily").over(w).cast("bigint").alias(f"rolling_{days}d")
    )


def _timestamps(tweets: DataFrame, slice_seconds: int) -> DataFrame:
    return (
        with_username(tweets)
        .groupBy("username", "created_at")
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_us", epoch_micros(F.col("created_at")))
        .withColumn("_slice", F.floor(F.col("_us") / F.lit(slice_seconds * MICROS_PER_SECOND)).cast("bigint"))
    )


def _carry_from_earlier_slices(summary: DataFrame, value: str, out: str) -> DataFrame:
    w = Window.partitionBy("username").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    return summary.withColumn(out, F.max(value).over(w)).select("username", "_slice", out)


def posting_sessions(
    tweets: DataFrame, gap_seconds: int = 1800, slice_seconds: int = DEFAULT_SLICE_SECONDS
) -> DataFrame:
    """Sessions per account: a gap longer than ``gap_seconds`` starts a new session.

    Inside each (account, slice) the previous timestamp comes from ``lag``; the first
    row of a slice takes the latest timestamp of the account's earlier slices. Each row
    then takes the latest session start at or before it, again carried across slices.
    """
    ts = _timestamps(tweets, slice_seconds)
    w = Window.partitionBy("username", "_slice").orderBy("_us")
    ts = ts.withColumn("_prev_local", F.lag("_us").over(w))
    last_in_slice = ts.groupBy("username", "_slice").agg(F.max("_us").alias("_last"))
    carry_last = _carry_from_earlier_slices(last_in_slice, "_last", "_prev_slice_last")
    ts = ts.join(carry_last, ["username", "_slice"])
    prev = F.coalesce(F.col("_prev_local"), F.col("_prev_slice_last"))
    starts = ts.withColumn(
        "_start", F.when(prev.isNull() | (F.col("_us") - prev > F.lit(gap_seconds * MICROS_PER_SECOND)), F.col("_us"))
    )
    w_run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = starts.withColumn("_local_start", F.max("_start").over(w_run))
    start_in_slice = starts.groupBy("username", "_slice").agg(F.max("_start").alias("_s"))
    carry_start = _carry_from_earlier_slices(start_in_slice, "_s", "_carry_start")
    assigned = starts.join(carry_start, ["username", "_slice"]).withColumn(
        "_session", F.coalesce(F.col("_local_start"), F.col("_carry_start"))
    )
    return assigned.groupBy("username", "_session").agg(
        F.min("created_at").alias("session_start"),
        F.max("created_at").alias("session_end"),
        F.sum("_c").cast("bigint").alias("n_rows"),
    ).drop("_session")


def max_posts_in_span(
    tweets: DataFrame, span_seconds: int = 600, slice_seconds: int = DEFAULT_SLICE_SECONDS
) -> DataFrame:
    """Per account: the most rows with created_at inside one half-open span [t, t + span).

    The best span starts at a post. Each (account, timestamp) count is owned by its
    slice and also copied, as look-ahead, into the previous slice when it lies within
    ``span_seconds`` of its slice start, so every owned row sees its whole span.
    """
    if span_seconds > slice_seconds:
        raise ValueError("span must not exceed the slice width")
    ts = _timestamps(tweets, slice_seconds)
    offset = F.col("_us") - F.col("_slice") * F.lit(slice_seconds * MICROS_PER_SECOND)
    copies = F.array(
        F.struct(F.col("_slice").alias("s"), F.lit(True).alias("own")),
        F.when(
            offset < F.lit(span_seconds * MICROS_PER_SECOND),
            F.struct((F.col("_slice") - 1).alias("s"), F.lit(False).alias("own")),
        ),
    )
    rows = ts.select("username", "_us", "_c", F.explode(F.filter(copies, lambda x: x.isNotNull())).alias("k")).select(
        "username", "_us", "_c", F.col("k.s").alias("_s"), F.col("k.own").alias("_own")
    )
    w = Window.partitionBy("username", "_s").orderBy("_us").rangeBetween(0, span_seconds * MICROS_PER_SECOND - 1)
    counted = rows.withColumn("_in_span", F.sum("_c").over(w)).where(F.col("_own"))
    return counted.groupBy("username").agg(F.max("_in_span").cast("bigint").alias("max_in_span"))


def daily_flags(tweets: DataFrame, multiplier: int = 3) -> DataFrame:
    """Per (day, account) whose engagement that day exceeds ``multiplier`` x the day's mean.

    Day means come from a per-day aggregate (one row per calendar day) joined back,
    and the comparison is exact: ``engagement * n > multiplier * total``.
    """
    per = (
        with_username(tweets)
        .groupBy(F.to_date("created_at").alias("day"), "username")
        .agg(
            F.count("full_text").alias("tweet_count"),
            (F.coalesce(F.sum("retweet_count"), F.lit(0)) + F.coalesce(F.sum("reply_count"), F.lit(0)))
            .cast("bigint")
            .alias("engagement"),
        )
    )
    days = per.groupBy("day").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("engagement").cast("decimal(38,0)")).alias("_total")
    )
    j = per.join(days, "day")
    cond = F.col("engagement").cast("decimal(38,0)") * F.col("_n").cast("decimal(38,0)") > F.lit(multiplier).cast(
        "decimal(38,0)"
    ) * F.col("_total")
    return j.where(cond).select(
        "day",
        "username",
        "tweet_count",
        "engagement",
        (F.col("_total").cast("double") / F.col("_n")).alias("day_mean"),
    )
