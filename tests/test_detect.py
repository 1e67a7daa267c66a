import pytest

from buzzlens.plans import detect
from compare import assert_same_rows


@pytest.mark.parametrize(
    "job, sql",
    [
        (detect.find_buzzers, detect.FIND_BUZZERS_SQL),
        (detect.user_activity, detect.USER_ACTIVITY_SQL),
        (detect.find_buzzers_dedup, detect.FIND_BUZZERS_DEDUP_SQL),
        (detect.flagged_tweets, detect.FLAGGED_TWEETS_SQL),
        (detect.buzzer_engagement_share, detect.BUZZER_ENGAGEMENT_SHARE_SQL),
    ],
)
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_user_activity_order(spark, sf001):
    rows = detect.user_activity(spark, sf001).collect()
    keys = [(-r.engagement, -r.tweet_count, r.username.encode("utf-8")) for r in rows]
    assert keys == sorted(keys)
