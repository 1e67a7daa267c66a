"""Awkward CSV input: missing-value tokens, ids, counts, timestamps, columns by name."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from buzzlens.plans import detect
from buzzlens.plans.ingest import ingest_csv
from buzzlens.schemas import TWEETS, USER_ACTIVITY
from buzzlens.sources.csv import read_csv_inferred, read_csv_text, read_csv_typed

# Made-up harvest rows; columns deliberately reordered, one extra column.
HEADER = "username,id_str,created_at,full_text,retweet_count,reply_count,extra,conversation_id_str,user_id_str"
ROWS = [
    'NA,007,2024-02-14 23:59:01+07:00,"a, ""quoted""\nline",3.0,,x,1750000000000000001,',
    'bob,1750000000000000001,Wed Feb 14 23:59:01 +0700 2024,null,12, 4,y,1750000000000000001,42',
    'amy,,2024-02-14 10:00:00+00:00,  spaced  ,,N/A,z,2,<NA>',
]


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_typed_read_by_name(spark, scratch):
    path = _write(scratch, "t.csv", [HEADER] + ROWS)
    df = read_csv_typed(spark, path, TWEETS)
    assert df.schema == TWEETS
    rows = {r.id_str: r for r in df.collect()}
    a = rows["007"]
    assert a.username is None
    assert a.created_at == dt.datetime(2024, 2, 14, 23, 59, 1)
    assert a.full_text == 'a, "quoted"\nline'
    assert (a.retweet_count, a.reply_count) == (3, None)
    assert a.conversation_id_str == "1750000000000000001"
    b = rows["1750000000000000001"]
    assert b.full_text is None and b.created_at == dt.datetime(2024, 2, 14, 23, 59, 1)
    assert (b.retweet_count, b.reply_count, b.user_id_str) == (12, 4, "42")
    c = rows[None]
    assert c.full_text == "  spaced  " and c.reply_count is None and c.user_id_str is None
    assert df.select(F.hour("created_at")).first()[0] in (23, 10)


def test_bad_timestamp_fails(spark, scratch):
    path = _write(scratch, "bad.csv", [HEADER, "x,1,not a date,t,1,1,e,1,1"])
    with pytest.raises(Exception):
        read_csv_typed(spark, path, TWEETS).collect()


def test_header_only_gives_empty_typed_table(spark, scratch):
    path = _write(scratch, "empty.csv", [HEADER])
    df = read_csv_typed(spark, path, TWEETS)
    assert df.schema == TWEETS and df.count() == 0


def test_infinity_ratio_and_inference(spark, scratch):
    path = _write(scratch, "act.csv", ["username,tweet_count,retweet_count,reply_count,engagement,engagement_rate", "g,0,2,1,3,inf", "m,0,0,0,0,"])
    rows = {r.username: r for r in read_csv_typed(spark, path, USER_ACTIVITY).collect()}
    assert rows["g"].engagement_rate == math.inf and rows["m"].engagement_rate is None
    inferred = read_csv_inferred(spark, _write(scratch, "ids.csv", ["id", "007"]))
    assert inferred.first()[0] == 7  # inference loses leading zeros; typed reads keep text


def test_ingest_csv_and_detection_to_csv(spark, scratch):
    path = _write(scratch, "t.csv", [HEADER] + ROWS)
    staged = ingest_csv(spark, path, os.path.join(scratch, "staging"))
    assert staged.count() == 3
    flagged = detect.run_detection(spark, staged, os.path.join(scratch, "out"), fmt="csv")
    assert flagged.columns[0] == "username"
    with open([os.path.join(scratch, "out", "user_activity", p) for p in sorted(os.listdir(os.path.join(scratch, "out", "user_activity"))) if p.startswith("part-")][0]) as fh:
        assert fh.readline().startswith("username,tweet_count")


def test_differently_ordered_headers_fail_instead_of_swapping(spark, scratch):
    for name, lines in (("a.csv", "username,lang\nbudi,en\n"), ("b.csv", "lang,username\nen,sari\n")):
        with open(f"{scratch}/{name}", "w") as f:
            f.write(lines)
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_text(spark, scratch).collect()
