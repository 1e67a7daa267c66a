"""A hand-computed table for the null, division, threshold and ordering rules."""

import math

from pyspark.sql.types import LongType, StringType, StructField, StructType

from buzzlens.operators import activity as act
from buzzlens.operators import detection as det

SCHEMA = StructType(
    [
        StructField("username", StringType()),
        StructField("full_text", StringType()),
        StructField("retweet_count", LongType()),
        StructField("reply_count", LongType()),
    ]
)
ROWS = [
    ("amp", "one", 50, 10),
    ("amp", "two", 28, None),
    ("edge", "three", 45, 15),
    ("busy", "four", 1, 0),
    ("busy", "five", 1, 1),
    ("tie_b", "six", 1, 2),
    ("tie_a", "seven", 2, 1),
    ("ghost", None, 2, 1),
    ("zero", "eight", 0, 0),
    ("mute", None, None, None),
    (None, "nine", 1000, 1000),
]

EXPECTED_ACTIVITY = [
    ("amp", 2, 78, 10, 88, 44.0),
    ("edge", 1, 45, 15, 60, 60.0),
    ("busy", 2, 2, 1, 3, 1.5),
    ("tie_a", 1, 2, 1, 3, 3.0),
    ("tie_b", 1, 1, 2, 3, 3.0),
    ("ghost", 0, 2, 1, 3, math.inf),
    ("zero", 1, 0, 0, 0, 0.0),
    ("mute", 0, 0, 0, 0, None),
]


def test_activity_in_order(spark):
    tweets = spark.createDataFrame(ROWS, SCHEMA)
    got = [tuple(r) for r in act.sort_activity(act.account_activity(tweets)).collect()]
    assert got == EXPECTED_ACTIVITY


def test_only_amp_is_flagged_and_edge_is_not(spark):
    tweets = spark.createDataFrame(ROWS, SCHEMA)
    got = [tuple(r) for r in det.find_buzzers(tweets).collect()]
    assert got == [("amp", 2, 78, 10, 88, 44.0, 39.0, 5.0)]


def test_join_thirteen_names(spark):
    tweets = spark.createDataFrame(ROWS, SCHEMA)
    activity = act.account_activity(tweets)
    joined = det.join_buzzers(det.find_buzzers(tweets), activity)
    assert joined.columns == det.JOIN_COLUMNS
    assert [tuple(r) for r in joined.collect()] == [
        ("amp", 2, 78, 10, 88, 44.0, 39.0, 5.0, 2, 78, 10, 88, 44.0)
    ]


def test_no_accounts_flags_nobody(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert det.find_buzzers(empty).count() == 0


def test_three_equal_accounts_flag_nobody(spark):
    rows = [(u, "t", 5, 5) for u in ("a", "b", "c")]
    assert det.find_buzzers(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_late_file_moves_the_flag(spark):
    tweets = spark.createDataFrame(ROWS + [("late", "ten", 200, 0)], SCHEMA)
    assert [r.username for r in det.find_buzzers(tweets).collect()] == ["late"]
