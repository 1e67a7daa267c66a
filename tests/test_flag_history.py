"""Flag histories against a recomputation of every day."""

import datetime
import random

import numpy as np
import pytest

from buzzlens.operators.flagtimes import DailyThresholds, flag_history
from buzzlens.plans import detect, timeline
from compare import assert_same_rows


def test_runs_equal_a_scan_of_all_days():
    rng = random.Random(1)
    for n in (1, 2, 7, 8, 33):
        values = [rng.randint(0, 9) for _ in range(n)]
        known = DailyThresholds(list(range(n)), values)
        spans = [(a, rng.randint(a, n), rng.randint(0, 10)) for a in range(n) for _ in range(5)]
        found = set(zip(*(x.tolist() for x in known.flagged_runs(*(np.array(x) for x in zip(*spans))))))
        expected = set()
        for k, (a, b, value) in enumerate(spans):
            days = [d for d in range(a, b) if values[d] < value]
            starts = [d for d in days if d - 1 not in days]
            expected |= {(k, d, next(e for e in range(d, b + 1) if e not in days)) for d in starts}
        assert found == expected


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_daily_flags(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = assert_same_rows(timeline.flag_history(spark, tables_dir), tables_dir, timeline.FLAG_HISTORY_SQL)
    now = {r.username for r in detect.find_buzzers(spark, tables_dir).collect()}
    assert {username for username, _, until in got if until is None} == now


def test_flags_change_on_days_without_a_post(spark):
    # Made up: "a" leads until others catch up, and is ahead again after its last post.
    day = lambda n: datetime.datetime(2024, 1, n, 12)
    rows = [(day(1), name, 0, 0) for name in "bcdef"] + [(day(2), "a", 90, 0), (day(4), "b", 900, 10), (day(5), None, 5, 5)]
    rows += [(day(6), name, 0, None) for name in "ghijklmnopqrstuvwxyzABCDEFGHIJK"]
    tweets = spark.createDataFrame(rows, "created_at timestamp_ntz, username string, retweet_count long, reply_count long")
    found = sorted((r.username, r.flagged_from.day, r.flagged_until and r.flagged_until.day) for r in flag_history(tweets).collect())
    assert found == [("a", 2, 4), ("a", 6, None), ("b", 4, None)]
    assert flag_history(tweets.where("false")).collect() == []
