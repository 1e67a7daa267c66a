"""The join job: flagged accounts joined to their activity rows.

``run_join`` checks both inputs, joins them under the thirteen published names and
writes the result as one headed CSV file. The jobs below return the pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buzzlens.operators import checks
from buzzlens.operators import detection as det
from buzzlens.operators.activity import ACTIVITY_COLUMNS, RATIO_COLUMNS
from buzzlens.sources.csv import write_single_csv
from buzzlens.sources.tables import read_table, table_path

FLAGGED_REQUIRED = ACTIVITY_COLUMNS + RATIO_COLUMNS
ACTIVITY_REQUIRED = ACTIVITY_COLUMNS

JOIN_BUZZERS_SQL = """
SELECT f.username,
       f.tweet_count AS tweet_count_buzzers, f.retweet_count AS retweet_count_buzzers,
       f.reply_count AS reply_count_buzzers, f.engagement AS engagement_buzzers,
       f.engagement_rate AS engagement_rate_buzzers, f.retweet_engagement, f.reply_engagement,
       a.tweet_count AS tweet_count_user_activity, a.retweet_count, a.reply_count,
       a.engagement AS engagement_user_activity, a.engagement_rate AS engagement_rate_user_activity
FROM flagged_accounts f JOIN account_activity a ON f.username = a.username
"""

VALIDATE_INPUTS_SQL = """
SELECT 'flagged_accounts' AS input_name, TRUE AS present,
       CAST([] AS VARCHAR[]) AS missing_columns, COUNT(*) AS row_count FROM flagged_accounts
UNION ALL
SELECT 'account_activity', TRUE, CAST([] AS VARCHAR[]), COUNT(*) FROM account_activity
"""


def validate_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence, missing required columns and row count of the join's two inputs."""
    reports = []
    for name, required in (
        ("flagged_accounts", FLAGGED_REQUIRED),
        ("account_activity", ACTIVITY_REQUIRED),
    ):
        df = checks.try_read(spark, table_path(tables_dir, name))
        reports.append(checks.inspect_dataset(spark, name, df, required))
    return reports[0].unionByName(reports[1])


def join_buzzers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged accounts inner-joined to activity rows, thirteen published columns."""
    flagged = read_table(spark, tables_dir, "flagged_accounts")
    activity = read_table(spark, tables_dir, "account_activity")
    return det.join_buzzers(flagged, activity)


def preview_buzzers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable top twenty of the joined table."""
    return det.preview_buzzers(join_buzzers(spark, tables_dir))


def run_join(
    spark: SparkSession,
    flagged_path: str,
    activity_path: str,
    output_file: str,
    replace: bool = False,
) -> DataFrame:
    """Check the inputs, join them and write the result as exactly one CSV file.

    A periodic job passes ``replace`` to renew the file of its last run.
    Returns the joined DataFrame read from its inputs (not re-executed by the write).
    """
    flagged = checks.try_read(spark, flagged_path)
    activity = checks.try_read(spark, activity_path)
    report = checks.inspect_dataset(spark, "flagged_accounts", flagged, FLAGGED_REQUIRED).unionByName(
        checks.inspect_dataset(spark, "account_activity", activity, ACTIVITY_REQUIRED)
    )
    checks.require_inputs(report)
    joined = det.join_buzzers(flagged, activity)
    write_single_csv(joined, output_file, replace=replace)
    return joined
