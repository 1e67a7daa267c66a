"""Jobs that check and merge an activity snapshot against the published table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzlens.operators import checks
from buzzlens.sources.tables import read_table

CHECK_CONSTRAINTS_SQL = """
WITH g AS (
  SELECT username, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE tweet_count NOT BETWEEN -2147483648 AND 2147483647
                            OR retweet_count NOT BETWEEN -2147483648 AND 2147483647
                            OR reply_count NOT BETWEEN -2147483648 AND 2147483647
                            OR engagement NOT BETWEEN -2147483648 AND 2147483647) AS n_bad
  FROM account_activity GROUP BY username)
SELECT username, 'null_key' AS rule, n AS n_rows FROM g WHERE username IS NULL
UNION ALL SELECT username, 'repeated_key', n FROM g WHERE username IS NOT NULL AND n > 1
UNION ALL SELECT username, 'already_loaded', n FROM g
  WHERE username IN (SELECT username FROM published_activity)
UNION ALL SELECT username, 'out_of_range', n_bad FROM g WHERE n_bad > 0
"""

UPSERT_USER_ACTIVITY_SQL = """
WITH ok AS (
  SELECT * FROM account_activity
  WHERE username IS NOT NULL
    AND tweet_count BETWEEN -2147483648 AND 2147483647
    AND retweet_count BETWEEN -2147483648 AND 2147483647
    AND reply_count BETWEEN -2147483648 AND 2147483647
    AND engagement BETWEEN -2147483648 AND 2147483647
    AND username IN (SELECT username FROM account_activity WHERE username IS NOT NULL
                     GROUP BY username HAVING COUNT(*) = 1))
SELECT username, tweet_count, retweet_count, reply_count, engagement, engagement_rate FROM ok
UNION ALL
SELECT username, tweet_count, retweet_count, reply_count, engagement, engagement_rate
FROM published_activity WHERE username NOT IN (SELECT username FROM ok)
"""

RECONCILE_PUBLISHED_SQL = """
WITH i AS (
  SELECT username, COUNT(DISTINCT (tweet_count, retweet_count, reply_count, engagement,
                                   engagement_rate)) AS variants,
         MIN((tweet_count, retweet_count, reply_count, engagement, engagement_rate)) AS v
  FROM account_activity WHERE username IS NOT NULL GROUP BY username),
p AS (SELECT username, (tweet_count, retweet_count, reply_count, engagement, engagement_rate) AS v
      FROM published_activity WHERE username IS NOT NULL)
SELECT COALESCE(i.username, p.username) AS username,
       CASE WHEN i.variants > 1 THEN 'conflict'
            WHEN p.username IS NULL THEN 'new'
            WHEN i.username IS NULL THEN 'missing'
            WHEN i.v IS NOT DISTINCT FROM p.v THEN 'same'
            ELSE 'changed' END AS status
FROM i FULL OUTER JOIN p ON i.username = p.username
"""


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the activity snapshot that the keyed activity table would reject."""
    return checks.key_violations(
        read_table(spark, tables_dir, "account_activity"),
        read_table(spark, tables_dir, "published_activity"),
    )


def upsert_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity table after merging the snapshot into the published content."""
    return checks.upsert(
        read_table(spark, tables_dir, "account_activity"),
        read_table(spark, tables_dir, "published_activity"),
    )


def reconcile_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account-by-account status of the snapshot against the published table."""
    return checks.reconcile(
        read_table(spark, tables_dir, "account_activity"),
        read_table(spark, tables_dir, "published_activity"),
    )


def run_upsert(spark: SparkSession, snapshot: DataFrame, db, table: str = "user_activity") -> DataFrame:
    """Merge ``snapshot`` into the keyed database table ``table`` in one commit.

    New content = accepted snapshot rows plus the table's other rows; it replaces the
    table in a single transaction. Rerunning with the same snapshot gives the same
    table. Returns the rejected snapshot rows with their rule (``null_key``,
    ``repeated_key`` or ``out_of_range``).
    """
    from pyspark import StorageLevel

    from buzzlens.schemas import USER_ACTIVITY
    from buzzlens.sinks.jdbc import replace_content

    current = db.read(table, USER_ACTIVITY).persist(StorageLevel.MEMORY_AND_DISK)
    current.count()
    rejected = (
        checks.key_violations(snapshot, current.limit(0))
        .where(F.col("rule") != "already_loaded")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    rejected.count()
    replace_content(db, table, checks.upsert(snapshot, current), USER_ACTIVITY, "username")
    current.unpersist()
    return rejected
