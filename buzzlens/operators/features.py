"""Per-account behaviour features for models.

Every feature is an aggregate over the account's tweet rows, most of them computed in one
grouped pass in which an account with a large share of rows is combined piecewise. Most
accounts have a few rows in a task, so that pass keeps small states only: distinct values
are counted exactly in a pass of their own, where a sketch per account and task would
outweigh the rows. Texts are told apart by 128 bits of their SHA-256.
``FEATURES`` names them with what they measure; the model jobs save this list with the
trained model so scoring uses the same definitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzlens.functions.text import normalize_text
from buzzlens.operators.activity import row_engagement, with_username
from buzzlens.workfiles import stored

# Feature name -> what it measures.
FEATURES = {
    "log_rows": "log(1 + tweet rows)",
    "log_retweets": "log(1 + retweets received)",
    "log_replies": "log(1 + replies received)",
    "log_engagement_per_row": "log(1 + mean retweets plus replies per row)",
    "log_favorites_per_row": "log(1 + mean favourites per row)",
    "active_days": "distinct calendar days with posts",
    "rows_per_day": "rows per active day",
    "span_days": "days from first to last post",
    "night_share": "share of rows posted 00:00-04:59",
    "reply_share": "share of rows that reply to an account",
    "copy_share": "share of rows whose folded text five or more accounts posted",
    "hashtag_share": "share of rows with a hashtag",
    "link_share": "share of rows with a link",
    "mention_share": "share of rows with a mention",
    "mean_length": "mean text length in code points",
    "n_langs": "distinct language codes",
    "thread_ratio": "distinct threads per row",
    "upper_share": "share of texts written wholly in upper case",
    "padded_share": "share of texts with leading or trailing spaces",
    "log_copy_reach": "log(1 + mean accounts posting the same folded text)",
    "log_median_engagement": "log(1 + median retweets plus replies per row)",
    "hour_spread": "standard deviation of the posting hour",
    "log_burst": "log(1 + most rows in one ten-minute slot)",
}

COPY_MIN_ACCOUNTS = 5

# Columns whose distinct values are counted, as numbers that tell these apart.
_COUNTED = {
    "created_at": lambda c: F.xxhash64(F.to_date(c)),
    "lang": F.xxhash64,
    "conversation_id_str": F.xxhash64,
}


def account_features(tweets: DataFrame) -> DataFrame:
    """One row per account (non-null username) with the ``FEATURES`` columns."""
    t = with_username(tweets)
    digest = F.unhex(F.left(F.sha2(normalize_text("full_text"), 256), F.lit(32)))
    posts = stored(t.select("username", digest.alias("_k")).where(F.col("_k").isNotNull()).groupBy("username", "_k").agg(F.count(F.lit(1)).alias("_c")))
    reach = posts.groupBy("_k").agg(F.count(F.lit(1)).alias("_na"))
    copies = (
        posts.join(reach, "_k")
        .groupBy("username")
        .agg(
            F.sum(F.when(F.col("_na") >= COPY_MIN_ACCOUNTS, F.col("_c"))).alias("_copied"),
            (F.sum(F.col("_na") * F.col("_c")) / F.sum("_c")).alias("_reach"),
        )
    )
    held = t.select("username", F.posexplode(F.array(*[F.when(F.col(c).isNotNull(), number(c)) for c, number in _COUNTED.items()])).alias("_i", "_v"))
    distinct = (
        held.where(F.col("_v").isNotNull())
        .distinct()
        .groupBy("username")
        .agg(*[F.count(F.when(F.col("_i") == i, 1)).alias(f"_{c}") for i, c in enumerate(_COUNTED)])
    )
    slots = (
        t.groupBy("username", F.window("created_at", "10 minutes").alias("_w"))
        .agg(F.count(F.lit(1)).alias("_c"))
        .groupBy("username")
        .agg(F.max("_c").alias("_burst"))
    )
    text = F.coalesce(F.col("full_text"), F.lit(""))
    def share(cond):
        return F.avg(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))

    agg = t.groupBy("username").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.coalesce("retweet_count", F.lit(0))).alias("_rt"),
        F.sum(F.coalesce("reply_count", F.lit(0))).alias("_rp"),
        F.avg(row_engagement()).alias("_eng"),
        F.avg(F.coalesce("favorite_count", F.lit(0))).alias("_fav"),
        F.min("created_at").alias("_first"),
        F.max("created_at").alias("_last"),
        share(F.hour("created_at") <= 4).alias("night_share"),
        share(F.col("IN_REPLY_TO_SCREEN_NAME_1").isNotNull()).alias("reply_share"),
        share(text.contains("#")).alias("hashtag_share"),
        share(text.contains("http")).alias("link_share"),
        share(text.contains("@")).alias("mention_share"),
        F.avg(F.length("full_text")).alias("mean_length"),
        share((text == F.upper(text)) & (text != "")).alias("upper_share"),
        share(text != F.trim(text)).alias("padded_share"),
        F.percentile_approx(row_engagement(), 0.5, 1000).alias("_med"),
        F.stddev_pop(F.hour("created_at")).alias("hour_spread"),
    ).join(slots, "username").join(distinct, "username").join(copies, "username", "left")
    return agg.select(
        "username",
        F.log1p("_n").alias("log_rows"),
        F.log1p("_rt").alias("log_retweets"),
        F.log1p("_rp").alias("log_replies"),
        F.log1p("_eng").alias("log_engagement_per_row"),
        F.log1p("_fav").alias("log_favorites_per_row"),
        F.col("_created_at").cast("double").alias("active_days"),
        (F.col("_n") / F.col("_created_at")).alias("rows_per_day"),
        (F.datediff(F.to_date("_last"), F.to_date("_first")) + 0.0).alias("span_days"),
        "night_share",
        "reply_share",
        (F.coalesce("_copied", F.lit(0)) / F.col("_n")).alias("copy_share"),
        "hashtag_share",
        "link_share",
        "mention_share",
        F.coalesce("mean_length", F.lit(0.0)).alias("mean_length"),
        F.col("_lang").cast("double").alias("n_langs"),
        (F.col("_conversation_id_str") / F.col("_n")).alias("thread_ratio"),
        "upper_share",
        "padded_share",
        F.log1p(F.coalesce("_reach", F.lit(0.0))).alias("log_copy_reach"),
        F.log1p("_med").alias("log_median_engagement"),
        F.coalesce("hour_spread", F.lit(0.0)).alias("hour_spread"),
        F.log1p("_burst").alias("log_burst"),
    )
