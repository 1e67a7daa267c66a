"""Jobs about threads and replies: thread statistics and the weighted reply graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzlens.operators import detection as det
from buzzlens.operators.graph import reply_edges as reply_edge_table
from buzzlens.operators.ordered import top_n
from buzzlens.plans.sqltext import flagged_sql
from buzzlens.sources.tables import read_table

FLAGGED = flagged_sql("tweets")

REPLY_EDGES_SQL = """
SELECT username AS source, IN_REPLY_TO_SCREEN_NAME_1 AS target, COUNT(*) AS weight
FROM tweets WHERE username IS NOT NULL AND IN_REPLY_TO_SCREEN_NAME_1 IS NOT NULL GROUP BY ALL
"""

TOP_REPLY_TARGETS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_rows DESC, target) AS INTEGER) AS rank, target, n_rows, n_accounts
FROM (SELECT IN_REPLY_TO_SCREEN_NAME_1 AS target, COUNT(*) AS n_rows, COUNT(DISTINCT username) AS n_accounts
      FROM tweets WHERE IN_REPLY_TO_SCREEN_NAME_1 IS NOT NULL GROUP BY 1)
QUALIFY rank <= 20
"""

FLAGGED_REPLY_TARGETS_SQL = f"""
SELECT IN_REPLY_TO_SCREEN_NAME_1 AS target, COUNT(DISTINCT username) AS n_flagged, COUNT(*) AS n_rows
FROM tweets WHERE IN_REPLY_TO_SCREEN_NAME_1 IS NOT NULL
  AND username IN (SELECT username FROM ({FLAGGED}))
GROUP BY 1
"""

ACCOUNT_REPLY_RECIPROCITY_SQL = """
SELECT LEAST(username, IN_REPLY_TO_SCREEN_NAME_1) AS user_a, GREATEST(username, IN_REPLY_TO_SCREEN_NAME_1) AS user_b,
       COUNT(*) FILTER (WHERE username < IN_REPLY_TO_SCREEN_NAME_1) AS replies_a_to_b,
       COUNT(*) FILTER (WHERE username > IN_REPLY_TO_SCREEN_NAME_1) AS replies_b_to_a,
       COUNT(*) FILTER (WHERE username < IN_REPLY_TO_SCREEN_NAME_1) > 0
         AND COUNT(*) FILTER (WHERE username > IN_REPLY_TO_SCREEN_NAME_1) > 0 AS mutual
FROM tweets
WHERE username IS NOT NULL AND IN_REPLY_TO_SCREEN_NAME_1 IS NOT NULL AND username <> IN_REPLY_TO_SCREEN_NAME_1
GROUP BY 1, 2
"""

CONVERSATION_STATS_SQL = """
SELECT conversation_id_str, COUNT(*) AS n_rows, COUNT(DISTINCT username) AS n_accounts,
       MIN(created_at) AS first_at, MAX(created_at) AS last_at,
       CAST(COALESCE(SUM(retweet_count), 0) + COALESCE(SUM(reply_count), 0) AS BIGINT) AS engagement
FROM tweets GROUP BY conversation_id_str
"""

TOP_CONVERSATIONS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY engagement DESC, conversation_id_str) AS INTEGER) AS rank,
       conversation_id_str, engagement, n_rows
FROM ({CONVERSATION_STATS_SQL}) QUALIFY rank <= 20
"""

BUZZER_DOMINATED_CONVERSATIONS_SQL = f"""
SELECT conversation_id_str, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE username IN (SELECT username FROM ({FLAGGED}))) AS flagged_rows,
       (COUNT(*) FILTER (WHERE username IN (SELECT username FROM ({FLAGGED})))) / COUNT(*) AS flagged_share
FROM tweets GROUP BY conversation_id_str
HAVING COUNT(*) >= 10 AND 2 * COUNT(*) FILTER (WHERE username IN (SELECT username FROM ({FLAGGED}))) > COUNT(*)
"""


def _tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tweets")


def reply_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted reply graph: replies from each account to each target."""
    return reply_edge_table(_tweets(spark, tables_dir))


def account_reply_reciprocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair of accounts with replies between them: replies each way and whether the
    relation is mutual. One-sided pairs with many replies point at reply campaigns.

    A single aggregate keyed on the ordered pair (no self-join of the reply graph).
    """
    edges = reply_edge_table(_tweets(spark, tables_dir)).where(F.col("source") != F.col("target"))
    a = F.least("source", "target")
    forward = F.col("source") < F.col("target")
    pairs = edges.groupBy(a.alias("user_a"), F.greatest("source", "target").alias("user_b")).agg(
        F.coalesce(F.sum(F.when(forward, F.col("weight"))), F.lit(0)).cast("bigint").alias("replies_a_to_b"),
        F.coalesce(F.sum(F.when(~forward, F.col("weight"))), F.lit(0)).cast("bigint").alias("replies_b_to_a"),
    )
    return pairs.withColumn("mutual", (F.col("replies_a_to_b") > 0) & (F.col("replies_b_to_a") > 0))


def top_reply_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty accounts that receive the most replies."""
    t = _tweets(spark, tables_dir).where(F.col("IN_REPLY_TO_SCREEN_NAME_1").isNotNull())
    per = t.groupBy(F.col("IN_REPLY_TO_SCREEN_NAME_1").alias("target")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("username").cast("bigint").alias("n_accounts")
    )
    return top_n(per, [F.col("n_rows").desc(), F.col("target").asc()]).select("rank", "target", "n_rows", "n_accounts")


def flagged_reply_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets that flagged accounts reply to, by how many flagged accounts do so."""
    t = _tweets(spark, tables_dir)
    rows = t.where(F.col("IN_REPLY_TO_SCREEN_NAME_1").isNotNull()).join(
        det.flagged_usernames(t), "username", "left_semi"
    )
    return rows.groupBy(F.col("IN_REPLY_TO_SCREEN_NAME_1").alias("target")).agg(
        F.count_distinct("username").cast("bigint").alias("n_flagged"), F.count(F.lit(1)).alias("n_rows")
    )


def thread_stats(tweets: DataFrame) -> DataFrame:
    """Per conversation: rows, accounts, first and last post, engagement."""
    return tweets.groupBy("conversation_id_str").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("username").cast("bigint").alias("n_accounts"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        (F.coalesce(F.sum("retweet_count"), F.lit(0)) + F.coalesce(F.sum("reply_count"), F.lit(0)))
        .cast("bigint")
        .alias("engagement"),
    )


def conversation_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, span, participants and engagement of each thread."""
    return thread_stats(_tweets(spark, tables_dir))


def top_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty threads that draw the most engagement."""
    per = thread_stats(_tweets(spark, tables_dir)).select("conversation_id_str", "engagement", "n_rows")
    return top_n(per, [F.col("engagement").desc(), F.col("conversation_id_str").asc()]).select(
        "rank", "conversation_id_str", "engagement", "n_rows"
    )


def buzzer_dominated_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threads of ten or more posts where flagged accounts wrote most of them."""
    t = _tweets(spark, tables_dir)
    flagged = det.flagged_usernames(t).withColumn("_f", F.lit(1))
    rows = t.join(flagged, "username", "left")
    per = rows.groupBy("conversation_id_str").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("_f").alias("flagged_rows")
    )
    return per.where((F.col("n_rows") >= 10) & (F.col("flagged_rows") * 2 > F.col("n_rows"))).withColumn(
        "flagged_share", F.col("flagged_rows") / F.col("n_rows")
    )


