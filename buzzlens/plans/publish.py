"""The publish job: four keyed tables made from one run over the tweets.

The activity table, the flagged accounts, the two joined, and the protected tweets
replace what an earlier run published, each table all or nothing. They go to tables of
the Spark catalog, or to a database if a JDBC URL is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from buzzlens.operators import activity as act
from buzzlens.operators import detection as det
from buzzlens.operators.checks import key_violations
from buzzlens.plans.protect import configured_key, protect
from buzzlens.plans.sqltext import activity_sql, flagged_sql
from buzzlens.schemas import PUBLISHED_TABLES, TWEET_COLUMNS
from buzzlens.sinks import catalog, jdbc
from buzzlens.sources.tables import read_table
from buzzlens.workfiles import stored

URL_CONF = "spark.buzzlens.jdbc.url"
DATABASE = "buzzlens"

# What the job reports if no row breaks a rule of its table.
PUBLISH_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, TRUE AS loaded, COUNT(*) AS n_rows, "
    "CAST(COALESCE(SUM(retweet_count), 0) AS BIGINT) AS retweet_total, "
    f"CAST(COALESCE(SUM(reply_count), 0) AS BIGINT) AS reply_total FROM ({rows})"
    for name, rows in {
        "user_activity": activity_sql(),
        "potential_buzzers": flagged_sql(),
        "buzzers_user_activity": f"SELECT a.* FROM ({activity_sql()}) a SEMI JOIN ({flagged_sql()}) f ON a.username = f.username",
        "encrypted_data": "SELECT * FROM tweets",
    }.items()
)


def published_rows(tweets: DataFrame, key: str) -> dict[str, DataFrame]:
    """The rows of each published table, from one set of account totals."""
    activity = stored(act.account_activity(tweets))
    flagged = det.potential_buzzers(activity)
    return {
        "user_activity": act.sort_activity(activity),
        "potential_buzzers": flagged,
        "buzzers_user_activity": det.join_buzzers(flagged, activity),
        "encrypted_data": protect(tweets, key),
    }


def create_tables(db: jdbc.Database) -> list[str]:
    """Create the four keyed database tables where absent; returns the names created."""
    return [name for name, (schema, key) in PUBLISHED_TABLES.items() if db.create_if_absent(name, schema, key)]


def _replace_in_database(db: jdbc.Database, name: str, rows: DataFrame) -> bool:
    schema, key = PUBLISHED_TABLES[name]
    # Written once: protected rows would get other tokens in the check than in the load.
    rows = stored(rows)
    counts = [f.name for f in schema.fields if isinstance(f.dataType, LongType)]
    if key_violations(rows, rows.limit(0), key=key, int_columns=counts).limit(1).count():
        return False
    jdbc.replace_content(db, name, rows, schema, key)
    return True


def publish(
    spark: SparkSession, tweets: DataFrame, key: str, database: str = DATABASE, url: str | None = None
) -> DataFrame:
    """Replaces the content of the four tables and reports each as read back.

    One row per table: ``loaded`` (false if a key or value broke a rule, which leaves the
    table as it was), ``n_rows``, and the totals of ``retweet_count`` and ``reply_count``.
    """
    if url:
        db = jdbc.Database(spark, url)
        create_tables(db)
    else:
        catalog.create_tables(spark, database)
    reports = []
    for name, rows in published_rows(tweets, key).items():
        schema, table_key = PUBLISHED_TABLES[name]
        if url:
            loaded, table = _replace_in_database(db, name, rows), db.read(name, schema)
        else:
            loaded = catalog.replace_content(spark, database, name, rows, schema, table_key)
            table = spark.table(f"{database}.{name}")
        totals = [F.coalesce(F.sum(f"{c}_count"), F.lit(0)).cast("bigint").alias(f"{c}_total") for c in ("retweet", "reply")]
        counted = table.agg(F.count(F.lit(1)).alias("n_rows"), *totals)
        reports.append(counted.select(F.lit(name).alias("table_name"), F.lit(loaded).alias("loaded"), *counted.columns))
    return reports[0].union(reports[1]).union(reports[2]).union(reports[3])


def publish_tables(
    spark: SparkSession, tables_dir: str, url: str | None = None, key: str | None = None, database: str = DATABASE
) -> DataFrame:
    """Publishes everything made from the tweets in ``tables_dir``.

    ``url`` defaults to the session's ``spark.buzzlens.jdbc.url``; without one, the
    tables are in the Spark catalog under ``database``.
    """
    tweets = read_table(spark, tables_dir, "tweets").select(*TWEET_COLUMNS)
    return publish(spark, tweets, configured_key(spark, key), database, url or spark.conf.get(URL_CONF, None))
