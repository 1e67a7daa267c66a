"""Ingest jobs over the raw harvest records and the tweet staging table.

``run_ingest`` is the scheduled job: it types the raw records, writes the valid ones to
the staging table (replacing it) and the invalid ones with their reason to a quarantine
table, from one persisted classification so the raw input is scanned once.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzlens.functions.nulls import NULL_TOKENS
from buzzlens.operators import files, ingest
from buzzlens.schemas import COUNT_COLUMNS, ID_COLUMNS, TWEET_COLUMNS, TWEETS
from buzzlens.sources.csv import read_csv_typed
from buzzlens.sources.tables import read_table


def _token_list() -> str:
    return ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def classify_sql(src: str = "tweet_drops") -> str:
    """DuckDB statement typing raw records with the ingest rules, plus ``reason``."""
    nulled = ", ".join(
        f"CASE WHEN TRIM({c}) IN ({_token_list()}) THEN NULL ELSE {c} END AS {c}"
        for c in TWEET_COLUMNS
    )
    iso = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"
    plat = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z]{2}) (\d{2}) (\d{2}:\d{2}:\d{2}) [+-]\d{4} (\d{4})$"
    ts = (
        f"CASE WHEN regexp_matches(TRIM(created_at), '{iso}') "
        "THEN try_strptime(substr(TRIM(created_at), 1, 19), '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_matches(TRIM(created_at), '{plat}') "
        f"THEN try_strptime(regexp_extract(TRIM(created_at), '{plat}', 5) || '-' || "
        f"regexp_extract(TRIM(created_at), '{plat}', 2) || '-' || "
        f"regexp_extract(TRIM(created_at), '{plat}', 3) || ' ' || "
        f"regexp_extract(TRIM(created_at), '{plat}', 4), '%Y-%b-%d %H:%M:%S') END"
    )
    whole = r"^[+-]?[0-9]+(\.0*)?$"

    def num(c: str) -> str:
        return (
            f"CASE WHEN regexp_matches(TRIM({c}), '{whole}') "
            f"THEN TRY_CAST(regexp_replace(TRIM({c}), '\\.0*$', '') AS BIGINT) END"
        )

    id_bad = " OR ".join(f"({c} IS NOT NULL AND NOT regexp_matches(TRIM({c}), '^[0-9]+$'))" for c in ID_COLUMNS)
    count_bad = " OR ".join(f"({c} IS NOT NULL AND ({num(c)}) IS NULL)" for c in COUNT_COLUMNS)
    typed = []
    for c in TWEET_COLUMNS:
        if c == "created_at":
            typed.append(f"CAST(({ts}) AS TIMESTAMP) AS created_at")
        elif c in COUNT_COLUMNS:
            typed.append(f"{num(c)} AS {c}")
        else:
            typed.append(c)
    return f"""
WITH n AS (SELECT drop_file, drop_time, line_no, {nulled} FROM {src})
SELECT drop_file, drop_time, line_no, {", ".join(typed)},
       CASE WHEN id_str IS NULL OR {id_bad} THEN 'bad_id'
            WHEN ({ts}) IS NULL THEN 'bad_created_at'
            WHEN {count_bad} THEN 'bad_count' END AS reason
FROM n
"""


STAGING_SELECT = ", ".join(["drop_file", "line_no"] + TWEET_COLUMNS)

INGEST_TWEETS_SQL = f"SELECT {STAGING_SELECT} FROM ({classify_sql()}) WHERE reason IS NULL"

REJECT_RAW_ROWS_SQL = f"SELECT drop_file, line_no, reason FROM ({classify_sql()}) WHERE reason IS NOT NULL"

DROP_FILE_AUDIT_SQL = f"""
SELECT drop_file, MAX(drop_time) AS drop_time, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE reason IS NULL) AS n_valid,
       COUNT(*) FILTER (WHERE reason IS NOT NULL) AS n_invalid,
       MIN(created_at) FILTER (WHERE reason IS NULL) AS min_created_at,
       MAX(created_at) FILTER (WHERE reason IS NULL) AS max_created_at
FROM ({classify_sql()}) GROUP BY drop_file
"""

RAW_NULL_TOKENS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS token, COUNT(*) AS n_rows FROM tweet_drops "
    f"WHERE TRIM({c}) = '{t}' HAVING COUNT(*) > 0"
    for c in TWEET_COLUMNS
    for t in NULL_TOKENS
)

COLUMN_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"COUNT(*) AS row_count FROM tweets"
    for c in TWEET_COLUMNS
)

DEDUP_TWEETS_SQL = f"SELECT DISTINCT {', '.join(TWEET_COLUMNS)} FROM tweets"

RESENT_FILES_SQL = f"""
WITH f AS (
  SELECT drop_file, MAX(drop_time) AS t,
         LIST(({", ".join(TWEET_COLUMNS)}) ORDER BY {", ".join(c + " NULLS FIRST" for c in TWEET_COLUMNS)}) AS rows
  FROM tweet_drops GROUP BY drop_file)
SELECT b.drop_file, ARG_MIN(a.drop_file, (a.t, a.drop_file)) AS duplicate_of
FROM f b JOIN f a ON a.rows IS NOT DISTINCT FROM b.rows
  AND (a.t < b.t OR (a.t = b.t AND a.drop_file < b.drop_file))
GROUP BY b.drop_file
"""

MERGE_DROPS_INTO_TWEETS_SQL = f"""
WITH c AS (
  SELECT {", ".join(TWEET_COLUMNS)}, 1 AS prio, drop_time, drop_file, line_no
  FROM ({classify_sql()}) WHERE reason IS NULL
  UNION ALL
  SELECT {", ".join(TWEET_COLUMNS)}, 0, NULL, NULL, NULL FROM tweets)
SELECT {", ".join(TWEET_COLUMNS)} FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id_str
    ORDER BY prio DESC, drop_time DESC, drop_file DESC, line_no DESC) AS rn FROM c)
WHERE rn = 1
"""


def tweet_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tweet_drops")


def ingest_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staging rows of every valid raw record, no deduplication."""
    return ingest.ingest_records(tweet_drops(spark, tables_dir))


def reject_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records ingest quarantines, with the first reason each fails."""
    return ingest.reject_records(tweet_drops(spark, tables_dir))


def drop_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per harvest file: records, valid and invalid counts, created_at span."""
    return files.file_audit(ingest.classify_records(tweet_drops(spark, tables_dir)))


def raw_null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of missing-value tokens per raw column."""
    return files.null_token_counts(tweet_drops(spark, tables_dir))


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvest files whose records repeat an earlier file's records exactly."""
    return files.resent_files(tweet_drops(spark, tables_dir))


def column_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the tweet table, in one scan."""
    t = read_table(spark, tables_dir, "tweets")
    wide = t.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"_n{i}") for i, c in enumerate(TWEET_COLUMNS)],
    )
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
            for i, c in enumerate(TWEET_COLUMNS)
        ]
    )
    return wide.select(F.explode(pairs).alias("p"), "_rows").select(
        "p.column_name",
        F.col("p.null_count").cast("bigint").alias("null_count"),
        F.col("_rows").cast("bigint").alias("row_count"),
    )


def dedup_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct tweet row (all fifteen columns, NULLs equal)."""
    return read_table(spark, tables_dir, "tweets").select(*TWEET_COLUMNS).distinct()


def merge_drops(staging: DataFrame, classified: DataFrame) -> DataFrame:
    """Staging rows upserted with valid drop rows: per id_str its newest version."""
    drops = classified.where(F.col("reason").isNull()).select(
        *TWEET_COLUMNS,
        F.lit(1).alias("_prio"),
        F.col("drop_time").alias("_t"),
        F.col("drop_file").alias("_f"),
        F.col("line_no").alias("_l"),
    )
    stage = staging.select(
        *TWEET_COLUMNS,
        F.lit(0).alias("_prio"),
        F.lit(None).cast("timestamp_ntz").alias("_t"),
        F.lit(None).cast("string").alias("_f"),
        F.lit(None).cast("bigint").alias("_l"),
    )
    return files.newest_per_key(
        drops.unionByName(stage), "id_str", ["_prio", "_t", "_f", "_l"], TWEET_COLUMNS
    )


def merge_drops_into_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging table with each tweet id holding its newest harvested version."""
    return merge_drops(
        read_table(spark, tables_dir, "tweets"),
        ingest.classify_records(tweet_drops(spark, tables_dir)),
    )


def run_ingest(spark: SparkSession, raw: DataFrame, staging_path: str, quarantine_path: str) -> None:
    """Write valid records to ``staging_path`` and invalid ones to ``quarantine_path``."""
    classified = ingest.classify_records(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ingest.valid_records(classified).write.mode("overwrite").parquet(staging_path)
        ingest.rejected_records(classified).write.mode("overwrite").parquet(quarantine_path)
    finally:
        classified.unpersist()


def ingest_csv(spark: SparkSession, csv_path: str, staging_path: str) -> DataFrame:
    """Copy a harvest CSV (headed, any column order, extra columns kept out) into the
    typed Parquet staging table: missing-value tokens become NULL, counts written as
    ``3.0`` become 3, ids stay text, and an unparseable ``created_at`` fails the job
    before anything is written. Returns the staging table as written."""
    typed = read_csv_typed(spark, csv_path, TWEETS)
    typed.write.mode("overwrite").parquet(staging_path)
    return spark.read.parquet(staging_path)


def run_merge(spark: SparkSession, staging_path: str, raw: DataFrame, merged_path: str) -> None:
    """Write the merged tweet table to ``merged_path`` (a different folder than the input)."""
    if os.path.abspath(staging_path) == os.path.abspath(merged_path):
        raise ValueError("write the merged table to a new folder, then switch readers to it")
    merged = merge_drops(spark.read.parquet(staging_path), ingest.classify_records(raw))
    merged.write.mode("overwrite").parquet(merged_path)
