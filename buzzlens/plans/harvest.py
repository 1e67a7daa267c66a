"""Bringing new harvest files into the tweet table, with everything derived from it.

The tweet table, the activity table, the flagged table and the records set aside change
in one step, so no reader meets accounts flagged from other tweets than the table holds.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzlens.operators import activity as act
from buzzlens.operators import detection as det
from buzzlens.operators import files, ingest
from buzzlens.plans.ingest import classify_sql
from buzzlens.plans.sqltext import activity_sql, flagged_sql
from buzzlens.schemas import TWEET_COLUMNS
from buzzlens.session import checkpoint_dir
from buzzlens.sinks.versions import VersionedTables
from buzzlens.sources.tables import read_table
from buzzlens.workfiles import stored

TWEETS, ACTIVITY, FLAGGED, REJECTED = "tweets", "user_activity", "potential_buzzers", "rejected_records"

_COLUMNS = ", ".join(TWEET_COLUMNS)
APPLY_HARVEST_SQL = f"""
WITH newest AS (
  SELECT {_COLUMNS} FROM ({classify_sql()}) WHERE reason IS NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY id_str ORDER BY drop_time DESC, drop_file DESC, line_no DESC) = 1),
updated AS (
  SELECT {_COLUMNS} FROM tweets WHERE id_str NOT IN (SELECT id_str FROM newest)
  UNION ALL SELECT {_COLUMNS} FROM newest),
a AS ({activity_sql('tweets')}), b AS ({activity_sql('updated')}),
fa AS ({flagged_sql('tweets')}), fb AS ({flagged_sql('updated')})
SELECT COALESCE(a.username, b.username) AS username,
       a.engagement AS engagement_before, b.engagement AS engagement_after,
       COALESCE(a.username IN (SELECT username FROM fa), FALSE) AS flagged_before,
       COALESCE(b.username IN (SELECT username FROM fb), FALSE) AS flagged_after
FROM a FULL JOIN b ON a.username = b.username
"""


def newest_records(classified: DataFrame) -> DataFrame:
    """The newest valid record of each tweet id, by arrival, file name and line."""
    valid = classified.where(F.col("reason").isNull())
    return files.newest_per_key(valid, "id_str", ["drop_time", "drop_file", "line_no"], TWEET_COLUMNS)


def updated_tweets(tweets: DataFrame, newest: DataFrame) -> DataFrame:
    """``tweets`` with every row of a harvested id replaced by that id's newest record.

    Rows of other ids stay, repeats included; harvested ids that are new come in once.
    """
    stay = tweets.select(*TWEET_COLUMNS).join(newest.select("id_str"), "id_str", "left_anti")
    return stay.select(*TWEET_COLUMNS).unionByName(newest)


def flag_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Engagement and flag of every account in two activity tables, side by side."""

    def state(activity: DataFrame, name: str) -> DataFrame:
        flagged = det.above_mean(activity, "engagement")
        return activity.select("username", F.col("engagement").alias(f"engagement_{name}"), flagged.alias(f"flagged_{name}"))

    both = state(before, "before").join(state(after, "after"), "username", "full_outer")
    flags = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("flagged_before", "flagged_after")]
    return both.select("username", "engagement_before", "engagement_after", *flags)


def run_harvest(tables: VersionedTables, raw: DataFrame) -> DataFrame:
    """Applies raw records to ``tables`` and returns what that changed per account.

    The new version holds the updated tweets, the activity and flagged tables made from
    them, and the invalid records with their reasons. Applying the same records again
    leaves the same tables. The activity before is read from the last version if a
    harvest made it, so the old tweets are not added up again.
    """
    change = tables.change()
    classified = stored(ingest.classify_records(raw))
    newest = stored(newest_records(classified))
    old = tables.read(TWEETS, change.base)
    change.write(REJECTED, classified.where(F.col("reason").isNotNull()))
    tweets = change.write(TWEETS, updated_tweets(old, newest))
    known = ACTIVITY in tables.locations(change.base)
    before = tables.read(ACTIVITY, change.base) if known else stored(act.account_activity(old))
    after = change.write(ACTIVITY, act.sort_activity(act.account_activity(tweets)))
    change.write(FLAGGED, det.potential_buzzers(after))
    change.commit()
    return flag_changes(before, after)


def apply_harvest(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Applies ``tweet_drops`` to the tweets kept in ``folder`` and reports the changes.

    A folder without tweets starts with the table in ``tables_dir``. Without a folder, a
    new one in the session's checkpoint folder is used.
    """
    folder = folder or os.path.join(checkpoint_dir(spark), f"harvest-{uuid.uuid4().hex}")
    tables = VersionedTables(spark, folder)
    if TWEETS not in tables.locations():
        first = tables.change()
        first.write(TWEETS, read_table(spark, tables_dir, "tweets").select(*TWEET_COLUMNS))
        first.commit()
    return run_harvest(tables, read_table(spark, tables_dir, "tweet_drops"))
