import base64
import uuid

from pyspark.sql import functions as F

from buzzlens.operators import activity as act
from buzzlens.operators import detection as det
from buzzlens.plans import publish
from buzzlens.plans.protect import replace_quotes, revealed
from buzzlens.schemas import ENCRYPTED_DATA, PUBLISHED_TABLES, conform
from buzzlens.sinks.jdbc import Database
from compare import assert_same_rows

# A key made up for the tests.
KEY = base64.urlsafe_b64encode(bytes(range(32))).decode()


def _db(spark):
    return Database(spark, f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true")


def _tweets(spark):
    # Made-up tweets: an apostrophe in a username and in text, a missing location.
    rows = [
        ("1", "2024-02-14 23:59:01", "it's", "11", "o'k", 5, 1, "x"),
        ("2", "2024-02-14 10:00:00", "two", "12", "o'k", 7, 0, None),
        ("3", "2024-02-15 10:00:00", "three", "13", "amp", 500, 50, "y"),
        ("4", "2024-02-15 11:00:00", "four", "14", "b", 1, 1, None),
        ("5", "2024-02-15 12:00:00", "five", "15", "c", 0, 0, None),
    ]
    df = spark.createDataFrame(
        rows, "conversation_id_str string, created_at string, full_text string, id_str string, "
        "username string, retweet_count long, reply_count long, LOCATION_1 string"
    )
    return df.select(
        "conversation_id_str",
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        F.lit(1).cast("long").alias("favorite_count"),
        "full_text",
        "id_str",
        F.lit("in").alias("lang"),
        F.lit(0).cast("long").alias("quote_count"),
        "reply_count",
        "retweet_count",
        F.concat(F.lit("https://x.example/"), "username", F.lit("/status/"), "id_str").alias("tweet_url"),
        F.lit("9").alias("user_id_str"),
        "username",
        F.lit(None).cast("string").alias("IN_REPLY_TO_SCREEN_NAME_1"),
        "LOCATION_1",
        F.lit(None).cast("string").alias("image_url"),
    )


def _content(read):
    """All published rows, with the protected ids as plain text."""
    tables = {name: read(name) for name in PUBLISHED_TABLES}
    tables["encrypted_data"] = revealed(tables["encrypted_data"], KEY)
    return {name: sorted(map(str, df.collect())) for name, df in tables.items()}


def _expected(tweets):
    activity, flagged = act.account_activity(tweets), det.find_buzzers(tweets)
    made = {
        "user_activity": activity,
        "potential_buzzers": flagged,
        "buzzers_user_activity": det.join_buzzers(flagged, activity),
        "encrypted_data": conform(replace_quotes(tweets), ENCRYPTED_DATA),
    }
    return {name: sorted(map(str, df.collect())) for name, df in made.items()}


def test_publishing_again_replaces_the_content(spark):
    database = f"pub_{uuid.uuid4().hex[:8]}"
    tweets = _tweets(spark)
    # A made-up account without text, whose rates are infinite.
    tweets = tweets.union(tweets.limit(1).withColumn("full_text", F.lit(None).cast("string")).withColumn("username", F.lit("silent")))
    status = [sorted(publish.publish(spark, tweets, KEY, database).collect()) for _ in range(2)]
    assert status[0] == status[1]
    assert [tuple(r) for r in status[0]] == [
        ("buzzers_user_activity", True, 1, 500, 50), ("encrypted_data", True, 6, 518, 53),
        ("potential_buzzers", True, 1, 500, 50), ("user_activity", True, 5, 518, 53),
    ]
    assert _content(lambda name: spark.table(f"{database}.{name}")) == _expected(tweets)
    assert spark.table(f"{database}.user_activity").where("engagement_rate = double('Infinity')").count() == 1
    fewer = tweets.where("username <> 'silent'")
    publish.publish(spark, fewer, KEY, database)
    assert _content(lambda name: spark.table(f"{database}.{name}")) == _expected(fewer)


def test_a_table_that_breaks_a_rule_is_refused_whole(spark):
    database = f"pub_{uuid.uuid4().hex[:8]}"
    tweets = _tweets(spark).withColumn("favorite_count", F.lit(2**31)).withColumn("retweet_count", F.col("retweet_count") * 4_300_000)
    got = {r.table_name: (r.loaded, r.n_rows, r.retweet_total) for r in publish.publish(spark, tweets, KEY, database).collect()}
    assert set(got.values()) == {(False, 0, 0)}


def test_publish_to_a_database_twice(spark):
    db = _db(spark)
    tweets = _tweets(spark)
    for _ in range(2):
        assert all(r.loaded for r in publish.publish(spark, tweets, KEY, url=db.url).collect())
        assert _content(lambda name: db.read(name, PUBLISHED_TABLES[name][0])) == _expected(tweets)


def test_reload_is_refused_whole(spark):
    db = _db(spark)
    tweets = _tweets(spark)
    activity = act.account_activity(tweets)
    publish.create_tables(db)
    from buzzlens.schemas import USER_ACTIVITY
    from buzzlens.sinks.jdbc import load_table

    first = load_table(db, "user_activity", activity.where("username = 'amp'"), USER_ACTIVITY, "username")
    assert first.loaded
    second = load_table(db, "user_activity", activity, USER_ACTIVITY, "username")
    assert (second.loaded, second.violations) == (False, 1)
    assert db.read("user_activity").count() == 1


def test_empty_table_loads_nothing(spark):
    db = _db(spark)
    publish.create_tables(db)
    from buzzlens.schemas import USER_ACTIVITY
    from buzzlens.sinks.jdbc import load_table

    empty = spark.createDataFrame([], USER_ACTIVITY)
    r = load_table(db, "user_activity", empty, USER_ACTIVITY, "username")
    assert (r.loaded, r.rows) == (True, 0)


def test_upsert_replaces_in_one_commit_and_reruns_the_same(spark, sf001):
    from buzzlens.plans import checks
    from buzzlens.schemas import USER_ACTIVITY as UA

    db = _db(spark)
    publish.create_tables(db)
    published = spark.read.parquet(f"{sf001}/published_activity.parquet")
    from buzzlens.sinks.jdbc import load_table

    assert load_table(db, "user_activity", published, UA, "username").loaded
    snapshot = spark.read.parquet(f"{sf001}/account_activity.parquet")
    rejected = checks.run_upsert(spark, snapshot, db)
    # Derby stores non-finite ratios as NULL.

    def finite(row):
        return tuple(None if isinstance(v, float) and (v != v or v in (float("inf"), float("-inf"))) else v for v in row)

    expected = sorted((finite(r) for r in checks.upsert_user_activity(spark, sf001).collect()), key=str)
    got = sorted(map(tuple, db.read("user_activity", UA).collect()), key=str)
    assert got == expected
    assert {r.rule for r in rejected.collect()} <= {"null_key", "repeated_key", "out_of_range"}
    assert rejected.count() > 0
    checks.run_upsert(spark, snapshot, db)
    assert sorted(map(tuple, db.read("user_activity", UA).collect()), key=str) == expected


def test_report_matches_sql(spark, sf001):
    database = f"pub_{uuid.uuid4().hex[:8]}"
    assert_same_rows(publish.publish_tables(spark, sf001, key=KEY, database=database), sf001, publish.PUBLISH_TABLES_SQL)
