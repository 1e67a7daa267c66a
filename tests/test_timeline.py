import datetime as dt

import pytest
from pyspark.sql import functions as F

from buzzlens.operators import timeline as tl
from buzzlens.plans import timeline
from compare import assert_same_rows

CASES = [
    (timeline.cumulative_engagement, timeline.CUMULATIVE_ENGAGEMENT_SQL),
    (timeline.rolling_7d_engagement, timeline.ROLLING_7D_ENGAGEMENT_SQL),
    (timeline.account_first_last_seen, timeline.ACCOUNT_FIRST_LAST_SEEN_SQL),
    (timeline.new_accounts_daily, timeline.NEW_ACCOUNTS_DAILY_SQL),
    (timeline.posting_sessions, timeline.POSTING_SESSIONS_SQL),
    (timeline.burst_accounts, timeline.BURST_ACCOUNTS_SQL),
    (timeline.daily_buzzers, timeline.DAILY_BUZZERS_SQL),
    (timeline.account_day_activity, timeline.ACCOUNT_DAY_ACTIVITY_SQL),
    (timeline.account_hour_profile, timeline.ACCOUNT_HOUR_PROFILE_SQL),
    (timeline.night_posting_share, timeline.NIGHT_POSTING_SHARE_SQL),
    (timeline.hourly_volume, timeline.HOURLY_VOLUME_SQL),
    (timeline.lang_daily, timeline.LANG_DAILY_SQL),
    (timeline.lang_mix_per_account, timeline.LANG_MIX_PER_ACCOUNT_SQL),
]


@pytest.mark.parametrize("job, sql", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def _tweets(spark, rows):
    return spark.createDataFrame(
        [(u, dt.datetime.fromisoformat(t), i, None, 1, None) for i, (u, t) in enumerate(rows)],
        "username string, created_at timestamp_ntz, id_str long, full_text string, "
        "retweet_count long, reply_count long",
    ).withColumn("id_str", F.col("id_str").cast("string"))


def test_sessions_cross_slices_and_exact_gap(spark):
    rows = [
        ("a", "2024-01-01 00:50:00"),
        ("a", "2024-01-01 01:20:00"),  # exactly 30 minutes: same session, next slice
        ("a", "2024-01-01 01:50:01"),  # 30 min 1 s: new session
        ("a", "2024-01-01 03:50:00"),
        ("a", "2024-01-01 04:10:00"),
        ("a", "2024-01-01 04:10:00"),
    ]
    got = sorted(tuple(r) for r in tl.posting_sessions(_tweets(spark, rows)).collect())
    T = dt.datetime.fromisoformat
    assert got == [
        ("a", T("2024-01-01 00:50:00"), T("2024-01-01 01:20:00"), 2),
        ("a", T("2024-01-01 01:50:01"), T("2024-01-01 01:50:01"), 1),
        ("a", T("2024-01-01 03:50:00"), T("2024-01-01 04:10:00"), 3),
    ]


def test_burst_window_is_half_open_and_crosses_slices(spark):
    base = dt.datetime(2024, 1, 1, 0, 55)
    rows = [("b", (base + dt.timedelta(seconds=30 * i)).isoformat(sep=" ")) for i in range(20)]
    rows.append(("b", (base + dt.timedelta(minutes=10)).isoformat(sep=" ")))
    got = tl.max_posts_in_span(_tweets(spark, rows), span_seconds=600).collect()
    assert [(r.username, r.max_in_span) for r in got] == [("b", 20)]


def test_running_total_spans_many_slices(spark):
    from buzzlens.operators.ordered import running_total

    df = spark.range(0, 5000).select(
        F.lit("hot").alias("k"), F.col("id").alias("o"), (F.col("id") % 7).alias("v")
    ).union(spark.range(0, 50).select(F.lit("cold").alias("k"), F.col("id").alias("o"), F.lit(1).cast("long").alias("v")))
    got = running_total(df, ["k"], ["o"], "v", "run", num_slices=16)
    one = running_total(df, ["k"], ["o"], "v", "run", num_slices=1)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, got.collect()))
    rows = {(r.k, r.o): r.run for r in got.collect()}
    acc = 0
    for i in range(5000):
        acc += i % 7
        assert rows[("hot", i)] == acc
    assert rows[("cold", 49)] == 50


def test_slices_spread_a_hot_key_and_keep_peers_together(spark):
    from buzzlens.operators.ordered import slice_of

    base = dt.datetime(2024, 3, 10, 1, 0)
    rows = [("hot", base + dt.timedelta(minutes=i // 3)) for i in range(3000)] + [("cold", base)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz")
    sliced = df.withColumn("s", slice_of(df, ["k", "t"], 16)).collect()
    per_slice = {}
    for r in sliced:
        per_slice.setdefault((r.k, r.t), set()).add(r.s)
    assert all(len(v) == 1 for v in per_slice.values())
    hot_slices = {r.s for r in sliced if r.k == "hot"}
    assert len(hot_slices) >= 10
    order = sorted(sliced, key=lambda r: (r.k, r.t))
    assert [r.s for r in order] == sorted(r.s for r in order)
