import pytest

from buzzlens.plans import ingest
from compare import assert_same_rows


@pytest.mark.parametrize(
    "job, sql",
    [
        (ingest.ingest_tweets, ingest.INGEST_TWEETS_SQL),
        (ingest.reject_raw_rows, ingest.REJECT_RAW_ROWS_SQL),
        (ingest.drop_file_audit, ingest.DROP_FILE_AUDIT_SQL),
        (ingest.raw_null_tokens, ingest.RAW_NULL_TOKENS_SQL),
        (ingest.column_null_counts, ingest.COLUMN_NULL_COUNTS_SQL),
        (ingest.dedup_tweets, ingest.DEDUP_TWEETS_SQL),
        (ingest.resent_files, ingest.RESENT_FILES_SQL),
    ],
)
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_merge_matches_sql(spark, sf001):
    assert_same_rows(ingest.merge_drops_into_tweets(spark, sf001), sf001, ingest.MERGE_DROPS_INTO_TWEETS_SQL)


def test_merge_one_row_per_id_on_odd(spark, odd_dir):
    merged = ingest.merge_drops_into_tweets(spark, odd_dir)
    assert merged.count() == merged.select("id_str").distinct().count()


def test_every_raw_row_once(spark, sf001):
    from buzzlens.plans.ingest import tweet_drops

    n = tweet_drops(spark, sf001).count()
    ok = ingest.ingest_tweets(spark, sf001).count()
    bad = ingest.reject_raw_rows(spark, sf001).count()
    assert ok + bad == n and bad > 0
