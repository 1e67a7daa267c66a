"""Shared fragments of the DuckDB statements that state what some jobs return.

The statements run over the same Parquet tables registered as views under their table
names; the test-suite compares each job's rows with its statement's rows.
"""

from __future__ import annotations


def ratio_sql(num: str, den: str) -> str:
    """SQL of the guarded ratio: +/-Infinity over zero, NULL for 0/0."""
    return (
        f"CASE WHEN {num} IS NULL OR {den} IS NULL THEN NULL "
        f"WHEN {den} <> 0 THEN CAST({num} AS DOUBLE) / {den} "
        f"WHEN {num} > 0 THEN CAST('inf' AS DOUBLE) "
        f"WHEN {num} < 0 THEN CAST('-inf' AS DOUBLE) END"
    )


# Per-account totals of a tweet relation named ``src``.
ACTIVITY_TOTALS_SQL = """
SELECT username,
       COUNT(full_text) AS tweet_count,
       CAST(COALESCE(SUM(retweet_count), 0) AS BIGINT) AS retweet_count,
       CAST(COALESCE(SUM(reply_count), 0) AS BIGINT) AS reply_count,
       CAST(COALESCE(SUM(retweet_count), 0) + COALESCE(SUM(reply_count), 0) AS BIGINT)
         AS engagement
FROM {src} WHERE username IS NOT NULL GROUP BY username
"""


def activity_sql(src: str = "tweets") -> str:
    """Account activity table of ``src`` (six columns)."""
    return (
        "SELECT username, tweet_count, retweet_count, reply_count, engagement, "
        f"{ratio_sql('engagement', 'tweet_count')} AS engagement_rate "
        f"FROM ({ACTIVITY_TOTALS_SQL.format(src=src)})"
    )


def flagged_sql(src: str = "tweets", multiplier: int = 3) -> str:
    """Flagged accounts of ``src`` (eight columns)."""
    act = activity_sql(src)
    return (
        f"WITH act AS ({act}) "
        "SELECT username, tweet_count, retweet_count, reply_count, engagement, engagement_rate, "
        f"{ratio_sql('retweet_count', 'tweet_count')} AS retweet_engagement, "
        f"{ratio_sql('reply_count', 'tweet_count')} AS reply_engagement "
        f"FROM act WHERE engagement > {multiplier} * (SELECT AVG(engagement) FROM act)"
    )
