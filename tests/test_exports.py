import datetime as dt
import os

from pyspark.sql import functions as F

from buzzlens.plans import exports
from buzzlens.schemas import TWEET_COLUMNS, TWEETS
from compare import assert_same_rows



def test_export_round_trip_tables(spark, odd_dir, scratch):
    back = exports.export_tweets_csv(spark, odd_dir, os.path.join(scratch, "csv"))
    assert back.schema == TWEETS
    assert_same_rows(back, odd_dir, exports.EXPORT_TWEETS_CSV_SQL)


def test_export_awkward_text(spark, scratch):
    # Made-up texts with every awkward CSV case.
    texts = ['a,b', 'say "hi"', "line1\nline2\r\nline3", "trailing\\", "  spaced  ", "😀 emoji", "", None, "NA", '"']
    rows = [
        ("1", dt.datetime(2024, 2, 14, 23, 59, 1, 123456), 3, t, str(i), "in", 0, None, 2, "u", "9", "n", None, " x ", "")
        for i, t in enumerate(texts)
    ]
    df = spark.createDataFrame(rows, TWEETS)
    back = exports.export_tweets(spark, df, os.path.join(scratch, "csv"))
    assert sorted(map(tuple, back.collect()), key=lambda r: r[4]) == sorted(map(tuple, df.collect()), key=lambda r: r[4])


def test_export_empty_writes_header(spark, scratch):
    out = os.path.join(scratch, "empty")
    back = exports.export_tweets(spark, spark.createDataFrame([], TWEETS), out)
    assert back.count() == 0
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert parts
    with open(os.path.join(out, parts[0])) as fh:
        assert fh.readline().strip().split(",") == TWEET_COLUMNS


def test_archive_round_trip_and_partial_rewrite(spark, sf001, scratch):
    out = os.path.join(scratch, "arch")
    back = exports.archive_tweets_by_day(spark, sf001, out)
    assert_same_rows(back, sf001, exports.ARCHIVE_TWEETS_BY_DAY_SQL)
    days = sorted(d for d in os.listdir(out) if d.startswith("day="))
    tweets = spark.read.parquet(os.path.join(sf001, "tweets.parquet"))
    first_day = tweets.select(F.min(F.to_date("created_at"))).first()[0]
    part = tweets.where(F.to_date("created_at") == first_day).limit(3)
    k = part.count()
    assert sorted(d for d in os.listdir(out) if d.startswith("day=")) == days
    exports.archive_by_day(spark, part, out)
    again = spark.read.parquet(out)
    assert again.where(F.col("day") == first_day).count() == k
    assert again.where(F.col("day") != first_day).count() == tweets.where(F.to_date("created_at") != first_day).count()
