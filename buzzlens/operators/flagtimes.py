"""When accounts were above the moving threshold, without a row per account and day.

An account's engagement so far changes only on days on which it posts, while the
threshold (a multiple of the mean over all accounts so far) moves every day. Between two
of its days, an account is flagged wherever the threshold lies below a fixed number.
These stretches are found in a range table over the daily thresholds: level k holds the
least and the greatest threshold of every 2**k days in a row, so the next day below or at
least at a number is a few steps away, however many days lie between.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzzlens.operators.detection import DEFAULT_MULTIPLIER
from buzzlens.workfiles import stored

# Above all engagement: the threshold while there is no account.
NEVER = np.iinfo(np.int64).max


class DailyThresholds:
    """Thresholds of consecutive days with tweets, as the largest whole number not above each."""

    def __init__(self, days: list[int], values: list[int]):
        self.days = np.array(days, np.int64)
        self._low, self._high = [np.array(values, np.int64)], [np.array(values, np.int64)]
        while 1 << len(self._low) <= len(days):
            half = 1 << (len(self._low) - 1)
            self._low.append(np.minimum(self._low[-1][:-half], self._low[-1][half:]))
            self._high.append(np.maximum(self._high[-1][:-half], self._high[-1][half:]))

    def next(self, start: np.ndarray, end: np.ndarray, value: np.ndarray, below: bool) -> np.ndarray:
        """The first day from ``start`` on whose threshold is below ``value`` (or not), at most ``end``."""
        at = start.copy()
        for level in reversed(range(len(self._low))):
            # Pass 2**level days at once if none of them is the one looked for.
            fits = at + (1 << level) <= end
            block = np.where(fits, at, 0)
            none = self._low[level][block] >= value if below else self._high[level][block] < value
            at = np.where(fits & none, at + (1 << level), at)
        return at

    def flagged_runs(self, start: np.ndarray, end: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, ...]:
        """For spans of days with an engagement: span number, first day and end of every flagged run."""
        span, at, runs = np.arange(len(start)), start, []
        while len(span):
            first = self.next(at, end[span], value[span], True)
            found = first < end[span]
            span, first = span[found], first[found]
            at = self.next(first, end[span], value[span], False)
            runs.append((span, first, at))
        return tuple(map(np.concatenate, zip(*runs))) if runs else (span, at, at)


def daily_thresholds(per_day: DataFrame, multiplier=DEFAULT_MULTIPLIER) -> DailyThresholds:
    """The threshold after each day, from ``username``, ``day`` and ``engagement`` rows.

    Rows without a username only say that the day has tweets. What returns to the driver
    is one row per calendar day.
    """
    named = per_day.where(F.col("username").isNotNull())
    new = named.groupBy("username").agg(F.min("day").alias("day")).groupBy("day").agg(F.count(F.lit(1)).alias("accounts"))
    sums = per_day.groupBy("day").agg(F.sum(F.when(F.col("username").isNotNull(), F.col("engagement")).cast("decimal(38,0)")).alias("total"))
    numerator, denominator = Decimal(str(multiplier)).as_integer_ratio()
    accounts = total = 0
    days, values = [], []
    for row in sums.join(new, "day", "left").orderBy("day").collect():
        accounts += row["accounts"] or 0
        total += int(row["total"] or 0)
        days.append(row["day"])
        values.append(min(numerator * total // (denominator * accounts), NEVER) if accounts else NEVER)
    return DailyThresholds(days, values)


def flagged_runs(per_day: DataFrame, thresholds: DailyThresholds) -> DataFrame:
    """``username``, ``first``, ``last``: unbroken runs of days with the flag.

    ``per_day`` has one row per ``username`` and ``day`` with the day's ``engagement``; a day
    can be any numbered stretch of time. ``first`` is the place of the run's first day among
    the thresholds' days, ``last`` that of the first day without the flag (their number while
    the account has it at the end).
    """
    shared = per_day.sparkSession.sparkContext.broadcast(thresholds)
    # An account has at most one row per calendar day here, however much it posts.
    days = Window.partitionBy("username").orderBy("day")
    spans = per_day.where(F.col("username").isNotNull()).select(
        "username", "day", F.sum("engagement").over(days).alias("engagement"), F.coalesce(F.lead("day").over(days), F.lit(2**31 - 1)).alias("next_day")
    )

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            start, end = (np.searchsorted(known.days, batch[c].to_numpy()) for c in ("day", "next_day"))
            span, first, last = known.flagged_runs(start, end, batch["engagement"].to_numpy())
            yield pd.DataFrame({"username": batch["username"].to_numpy()[span], "first": first, "last": last})

    lowest = int(thresholds._low[0].min()) if len(thresholds.days) else NEVER
    runs = spans.where(F.col("engagement") > lowest).mapInPandas(find, "username string, first int, last int")
    # A run goes on if the account's next span begins flagged on the day on which the last one ended.
    order = Window.partitionBy("username").orderBy("first")
    begins = F.coalesce(F.lag("last").over(order) != F.col("first"), F.lit(True)).cast("int")
    numbered = runs.withColumn("begins", begins).withColumn("run", F.sum("begins").over(order))
    return numbered.groupBy("username", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def flag_history(tweets: DataFrame, multiplier=DEFAULT_MULTIPLIER) -> DataFrame:
    """``username``, ``flagged_from``, ``flagged_until``: each unbroken run of flagged days.

    A day counts if any tweet was written on it. Flags are those of ``find_buzzers`` over
    all tweets up to the end of the day. ``flagged_until`` is the first day without the
    flag, and null while the account has it on the last day.
    """
    engagement = F.coalesce(F.sum("retweet_count"), F.lit(0)) + F.coalesce(F.sum("reply_count"), F.lit(0))
    dated = tweets.where(F.col("created_at").isNotNull()).withColumn("day", F.unix_date(F.to_date("created_at")))
    per_day = stored(dated.groupBy("username", "day").agg(engagement.cast("bigint").alias("engagement")))
    thresholds = daily_thresholds(per_day, multiplier)
    if not len(thresholds.days):
        return tweets.select("username", F.lit(None).cast("date").alias("flagged_from"), F.lit(None).cast("date").alias("flagged_until")).limit(0)
    date = F.array(*[F.lit(day) for day in thresholds.days.tolist()])
    return flagged_runs(per_day, thresholds).select(
        "username",
        F.date_from_unix_date(F.get(date, "first")).alias("flagged_from"),
        F.date_from_unix_date(F.get(date, "last")).alias("flagged_until"),
    )
