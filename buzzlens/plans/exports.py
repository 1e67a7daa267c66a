"""Export and archive jobs: lossless CSV export and a day-partitioned archive.

Both write to a folder (by default a fresh folder in the session's shared checkpoint
folder) and return the rows read back from what was written, so the result proves the
round trip.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzlens.schemas import TWEET_COLUMNS, TWEETS
from buzzlens.session import checkpoint_dir
from buzzlens.sources.csv import read_csv_typed, write_csv
from buzzlens.sources.tables import read_table


EXPORT_TWEETS_CSV_SQL = f"SELECT {', '.join(TWEET_COLUMNS)} FROM tweets"

ARCHIVE_TWEETS_BY_DAY_SQL = f"SELECT {', '.join(TWEET_COLUMNS)}, CAST(created_at AS DATE) AS day FROM tweets"


def _work_dir(spark: SparkSession, label: str) -> str:
    return os.path.join(checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def export_tweets(spark: SparkSession, tweets: DataFrame, out_dir: str) -> DataFrame:
    """Write ``tweets`` as a headed CSV folder and read it back by header."""
    write_csv(tweets.select(*TWEET_COLUMNS), out_dir)
    return read_csv_typed(spark, out_dir, TWEETS, null_tokens=None)


def export_tweets_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The tweet table exported as CSV and read back without loss."""
    out = out_dir or _work_dir(spark, "tweets-csv")
    return export_tweets(spark, read_table(spark, tables_dir, "tweets"), out)


def archive_by_day(spark: SparkSession, tweets: DataFrame, out_dir: str) -> DataFrame:
    """Write ``tweets`` into one folder per calendar day of ``created_at``.

    Dynamic partition overwrite replaces only the days present in the input, so a
    rerun for a few days leaves the rest of the archive as it was. Spark sorts each
    task's rows by day before writing, so a task keeps one file open at a time.
    """
    (
        tweets.select(*TWEET_COLUMNS)
        .withColumn("day", F.to_date("created_at"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(out_dir)
    )
    return spark.read.parquet(out_dir).select(*TWEET_COLUMNS, F.col("day").cast("date").alias("day"))


def archive_tweets_by_day(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The tweet table archived by day and read back, with its ``day`` column."""
    out = out_dir or _work_dir(spark, "tweets-by-day")
    return archive_by_day(spark, read_table(spark, tables_dir, "tweets"), out)
