"""Jobs about accounts: ranks, places, languages, names, drift and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzlens.functions.text import normalize_text
from buzzlens.operators import activity as act
from buzzlens.operators import detection as det
from buzzlens.operators.ordered import top_k_per_group
from buzzlens.operators.ranking import value_ranks
from buzzlens.plans.sqltext import activity_sql, flagged_sql
from buzzlens.sources.tables import read_table

ENG = "(COALESCE(retweet_count, 0) + COALESCE(reply_count, 0))"
FLAGGED = flagged_sql("tweets")

ACCOUNT_RANK_SQL = f"""
SELECT username, engagement, RANK() OVER w AS rank, DENSE_RANK() OVER w AS dense_rank,
       CASE WHEN COUNT(*) OVER () > 1 THEN (RANK() OVER w - 1) / (COUNT(*) OVER () - 1) ELSE 0.0 END AS percent
FROM ({activity_sql('tweets')}) WINDOW w AS (ORDER BY engagement DESC)
"""

LOCATION_BUZZER_COUNTS_SQL = f"""
WITH f AS ({FLAGGED})
SELECT LOCATION_1 AS location,
       COUNT(DISTINCT username) FILTER (WHERE username IN (SELECT username FROM f)) AS n_flagged,
       COUNT(DISTINCT username) AS n_accounts
FROM tweets WHERE LOCATION_1 IS NOT NULL GROUP BY LOCATION_1
HAVING COUNT(DISTINCT username) FILTER (WHERE username IN (SELECT username FROM f)) > 0
"""

HOUR_PROFILE_FLAGGED_SQL = f"""
WITH f AS ({FLAGGED}), h AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24))
SELECT h.hour,
       COUNT(t.username) FILTER (WHERE t.username IN (SELECT username FROM f)) AS flagged_rows,
       COUNT(t.username) FILTER (WHERE t.username NOT IN (SELECT username FROM f)) AS other_rows
FROM h LEFT JOIN tweets t ON HOUR(t.created_at) = h.hour AND t.username IS NOT NULL
GROUP BY h.hour
"""

ENGAGEMENT_ROLLUP_SQL = f"""
SELECT CAST(GROUPING(lang) + GROUPING(LOCATION_1) AS INTEGER) AS level, lang, LOCATION_1 AS location,
       COUNT(*) AS n_rows, CAST(SUM({ENG}) AS BIGINT) AS engagement
FROM tweets GROUP BY ROLLUP (lang, LOCATION_1)
"""

TOP_ACCOUNTS_PER_LOCATION_SQL = f"""
SELECT location, CAST(rank AS INTEGER) AS rank, username, engagement FROM (
  SELECT location, username, engagement,
         ROW_NUMBER() OVER (PARTITION BY location ORDER BY engagement DESC, username) AS rank
  FROM (SELECT LOCATION_1 AS location, username, CAST(SUM({ENG}) AS BIGINT) AS engagement
        FROM tweets WHERE username IS NOT NULL AND LOCATION_1 IS NOT NULL GROUP BY ALL))
WHERE rank <= 3
"""

FLAGGED_SET_DIFF_SQL = f"""
WITH e AS (SELECT DISTINCT username FROM flagged_accounts WHERE username IS NOT NULL),
     c AS (SELECT username FROM ({FLAGGED}))
SELECT COALESCE(e.username, c.username) AS username,
       CASE WHEN e.username IS NOT NULL AND c.username IS NOT NULL THEN 'kept'
            WHEN c.username IS NOT NULL THEN 'new' ELSE 'dropped' END AS status
FROM e FULL OUTER JOIN c ON e.username = c.username
"""

ACTIVITY_DRIFT_SQL = f"""
WITH b AS (SELECT username, MIN(engagement) AS engagement_before FROM account_activity
           WHERE username IS NOT NULL GROUP BY username HAVING COUNT(*) = 1),
     n AS (SELECT username, engagement AS engagement_now FROM ({activity_sql('tweets')}))
SELECT username, engagement_before, engagement_now, engagement_now - engagement_before AS delta
FROM b JOIN n USING (username)
"""

URL_MISMATCH_SQL = """
SELECT DISTINCT id_str, username, tweet_url FROM tweets
WHERE username IS NOT NULL
  AND NOT COALESCE(suffix(tweet_url, '/' || username || '/status/' || id_str), FALSE)
"""

RENAMED_ACCOUNTS_SQL = """
SELECT user_id_str, LIST(DISTINCT username ORDER BY username) AS usernames,
       COUNT(DISTINCT username) AS n_names
FROM tweets WHERE username IS NOT NULL GROUP BY user_id_str HAVING COUNT(DISTINCT username) >= 2
"""

USERNAME_CASE_CONFLICTS_SQL = """
SELECT LOWER(username) AS name_lower, LIST(DISTINCT username ORDER BY username) AS variants,
       COUNT(*) AS n_rows
FROM tweets WHERE username IS NOT NULL GROUP BY LOWER(username) HAVING COUNT(DISTINCT username) >= 2
"""

LABEL_CONSENSUS_SQL = """
SELECT username, COUNT(*) AS n_reviews, COUNT(*) FILTER (WHERE is_buzzer = 1) AS n_positive,
       CASE WHEN 2 * COUNT(*) FILTER (WHERE is_buzzer = 1) > COUNT(*) THEN 1
            WHEN 2 * COUNT(*) FILTER (WHERE is_buzzer = 1) < COUNT(*) THEN 0 END AS label,
       COUNT(DISTINCT is_buzzer) = 1 AS unanimous
FROM account_labels GROUP BY username
"""

THRESHOLD_VS_LABELS_SQL = f"""
WITH l AS ({LABEL_CONSENSUS_SQL}), f AS ({FLAGGED})
SELECT (l.username IN (SELECT username FROM f)) AS flagged, CAST(l.label AS INTEGER) AS label,
       COUNT(*) AS n_accounts
FROM l WHERE l.label IS NOT NULL GROUP BY ALL
"""


def _tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tweets")


def account_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account ranked by engagement (rank, dense rank, percent rank)."""
    activity = act.account_activity(_tweets(spark, tables_dir)).select("username", "engagement")
    return value_ranks(activity, "engagement").select("username", "engagement", "rank", "dense_rank", "percent")


def _flag_column(tweets: DataFrame) -> DataFrame:
    """Tweet rows with a non-null username plus ``flagged`` (set by ``find_buzzers``)."""
    flagged = det.flagged_usernames(tweets).withColumn("flagged", F.lit(True))
    return (
        act.with_username(tweets)
        .join(flagged, "username", "left")
        .withColumn("flagged", F.coalesce(F.col("flagged"), F.lit(False)))
    )


def location_buzzer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged and all accounts per profile location, where any is flagged."""
    rows = _flag_column(_tweets(spark, tables_dir)).where(F.col("LOCATION_1").isNotNull())
    pairs = rows.select(F.col("LOCATION_1").alias("location"), "username", "flagged").distinct()
    return (
        pairs.groupBy("location")
        .agg(
            F.count(F.when(F.col("flagged"), F.lit(1))).alias("n_flagged"),
            F.count(F.lit(1)).alias("n_accounts"),
        )
        .where(F.col("n_flagged") > 0)
    )


def hour_profile_flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per hour of day by flagged accounts and by everyone else (all 24 hours)."""
    rows = _flag_column(_tweets(spark, tables_dir))
    counts = rows.groupBy(F.hour("created_at").alias("hour")).agg(
        F.count(F.when(F.col("flagged"), F.lit(1))).alias("flagged_rows"),
        F.count(F.when(~F.col("flagged"), F.lit(1))).alias("other_rows"),
    )
    hours = rows.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(counts, "hour", "left").select(
        "hour",
        F.coalesce("flagged_rows", F.lit(0)).cast("bigint").alias("flagged_rows"),
        F.coalesce("other_rows", F.lit(0)).cast("bigint").alias("other_rows"),
    )


def engagement_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement by (language, location), by language, and overall, in one result."""
    t = _tweets(spark, tables_dir)
    return t.rollup("lang", "LOCATION_1").agg(
        (F.grouping("lang") + F.grouping("LOCATION_1")).cast("int").alias("level"),
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(act.row_engagement()), F.lit(0)).cast("bigint").alias("engagement"),
    ).select("level", "lang", F.col("LOCATION_1").alias("location"), "n_rows", "engagement")


def top_accounts_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three accounts with the most engagement in each profile location."""
    t = act.with_username(_tweets(spark, tables_dir)).where(F.col("LOCATION_1").isNotNull())
    per = t.groupBy(F.col("LOCATION_1").alias("location"), "username").agg(
        F.sum(act.row_engagement()).cast("bigint").alias("engagement")
    )
    top = top_k_per_group(
        per, ["location"], [F.col("engagement").desc(), F.col("username").asc()], 3, salt_on=["username"]
    )
    return top.select("location", F.col("rank").cast("int").alias("rank"), "username", "engagement")


def location_normalized_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and accounts per location after folding case, spacing and compatibility forms.

    Locations are folded once per distinct spelling, then joined back to the counts,
    so the Python fold runs on the distinct values only.
    """
    t = _tweets(spark, tables_dir).where(F.col("LOCATION_1").isNotNull())
    spellings = t.select("LOCATION_1").distinct().withColumn("location_norm", normalize_text("LOCATION_1"))
    per = t.groupBy("LOCATION_1", "username").agg(F.count(F.lit(1)).alias("_n"))
    j = per.join(spellings, "LOCATION_1").where(F.col("location_norm").isNotNull())
    return j.groupBy("location_norm").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count_distinct("username").cast("bigint").alias("n_accounts"),
    )


def flagged_set_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier flagged accounts against those flagged now: kept, new or dropped."""
    earlier = (
        read_table(spark, tables_dir, "flagged_accounts")
        .where(F.col("username").isNotNull())
        .select(F.col("username").alias("_e"))
        .distinct()
    )
    current = det.flagged_usernames(_tweets(spark, tables_dir)).select(F.col("username").alias("_c"))
    j = earlier.join(current, earlier["_e"] == current["_c"], "full_outer")
    return j.select(
        F.coalesce("_e", "_c").alias("username"),
        F.when(F.col("_e").isNotNull() & F.col("_c").isNotNull(), F.lit("kept"))
        .when(F.col("_c").isNotNull(), F.lit("new"))
        .otherwise(F.lit("dropped"))
        .alias("status"),
    )


def activity_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement change per account between the earlier snapshot and the tweets now."""
    before = (
        read_table(spark, tables_dir, "account_activity")
        .where(F.col("username").isNotNull())
        .groupBy("username")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("engagement").alias("engagement_before"))
        .where(F.col("_n") == 1)
    )
    now = act.account_activity(_tweets(spark, tables_dir)).select(
        "username", F.col("engagement").alias("engagement_now")
    )
    return before.join(now, "username").select(
        "username",
        F.col("engagement_before").cast("bigint").alias("engagement_before"),
        "engagement_now",
        (F.col("engagement_now") - F.col("engagement_before")).cast("bigint").alias("delta"),
    )


def url_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets whose URL does not end with '/<username>/status/<id>'."""
    t = act.with_username(_tweets(spark, tables_dir))
    expected = F.concat(F.lit("/"), F.col("username"), F.lit("/status/"), F.col("id_str"))
    matches = F.coalesce(F.endswith(F.col("tweet_url"), expected), F.lit(False))
    return t.where(~matches).select("id_str", "username", "tweet_url").distinct()


def renamed_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User ids that post under two or more usernames, with the names sorted."""
    names = act.with_username(_tweets(spark, tables_dir)).select("user_id_str", "username").distinct()
    return (
        names.groupBy("user_id_str")
        .agg(F.sort_array(F.collect_list("username")).alias("usernames"))
        .withColumn("n_names", F.size("usernames").cast("bigint"))
        .where(F.col("n_names") >= 2)
    )


def username_case_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usernames that differ only in letter case, with their rows."""
    per = (
        act.with_username(_tweets(spark, tables_dir))
        .groupBy("username")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("name_lower", F.lower("username"))
    )
    return (
        per.groupBy("name_lower")
        .agg(
            F.sort_array(F.collect_list("username")).alias("variants"),
            F.sum("_n").cast("bigint").alias("n_rows"),
        )
        .where(F.size("variants") >= 2)
    )


def consensus_labels(labels: DataFrame) -> DataFrame:
    """One row per reviewed username: reviews, positives, majority label, unanimity."""
    return (
        labels.groupBy("username")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count(F.when(F.col("is_buzzer") == 1, F.lit(1))).alias("n_positive"),
            F.min("is_buzzer").alias("_lo"),
            F.max("is_buzzer").alias("_hi"),
        )
        .select(
            "username",
            "n_reviews",
            "n_positive",
            F.when(F.col("n_positive") * 2 > F.col("n_reviews"), F.lit(1))
            .when(F.col("n_positive") * 2 < F.col("n_reviews"), F.lit(0))
            .cast("int")
            .alias("label"),
            (F.col("_lo") == F.col("_hi")).alias("unanimous"),
        )
    )


def label_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated manual reviews combined into one label per account."""
    return consensus_labels(read_table(spark, tables_dir, "account_labels"))


def threshold_vs_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts of the three-times-mean rule against consensus labels."""
    labels = consensus_labels(read_table(spark, tables_dir, "account_labels")).where(F.col("label").isNotNull())
    flagged = det.flagged_usernames(_tweets(spark, tables_dir)).withColumn("_f", F.lit(True))
    j = labels.join(flagged, "username", "left")
    return j.groupBy(F.coalesce(F.col("_f"), F.lit(False)).alias("flagged"), "label").agg(
        F.count(F.lit(1)).alias("n_accounts")
    )
