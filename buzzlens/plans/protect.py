"""The protection jobs: identifier columns replaced by Fernet tokens.

Tokens are random, so every evaluation gives new ones. ``run_protection`` writes the
protected table once; every sink must read that written table, never recompute it. Keys
reach the tasks as data, so neither plans nor Spark's event log show them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from buzzlens.functions.fernet import decrypt_column, encrypt_column, key_table, verify_column, with_key
from buzzlens.schemas import SENSITIVE_COLUMNS, TWEET_COLUMNS, TWEETS
from buzzlens.sinks.versions import VersionedTables
from buzzlens.sources.csv import read_csv_typed, write_csv
from buzzlens.sources.tables import read_table

# Session setting that names the file holding the key.
KEY_FILE_CONF = "spark.buzzlens.protect.key_file"

PROTECTED, UNVERIFIED = "encrypted_data", "unverified_data"

# String columns that stay readable in the protected table.
READABLE_COLUMNS = [f.name for f in TWEETS.fields if isinstance(f.dataType, StringType) and f.name not in SENSITIVE_COLUMNS]

PROTECTION_LEAKS_SQL = " UNION ALL ".join(
    f"SELECT '{p}' AS protected_column, '{r}' AS readable_column, COUNT(*) AS n_rows, "
    f"COUNT(*) FILTER (WHERE contains(translate({r}, '''', '\"'), {p})) AS n_leaks "
    f"FROM tweets WHERE {p} <> '' AND {r} IS NOT NULL"
    for p in SENSITIVE_COLUMNS
    for r in READABLE_COLUMNS
)


def configured_key(spark: SparkSession, key: str | None = None) -> str:
    """The explicit key, else the text of the file that ``KEY_FILE_CONF`` names; fails if neither."""
    path = spark.conf.get(KEY_FILE_CONF, None)
    if not key and not path:
        raise ValueError(f"no protection key: pass one or name its file in {KEY_FILE_CONF}")
    return key or spark.read.text(path).first()[0].strip()


def replace_quotes(df: DataFrame, old: str = "'", new: str = '"') -> DataFrame:
    """Every ``old`` character replaced by ``new`` in every string column, one projection."""
    return df.select(
        *[
            (F.translate(F.col(f.name), old, new) if isinstance(f.dataType, StringType) else F.col(f.name)).alias(f.name)
            for f in df.schema.fields
        ]
    )


def _changed(df: DataFrame, columns: Sequence[str], change, names: Sequence[str]) -> DataFrame:
    return df.select(*[(change(F.col(c)) if c in columns else F.col(c)).alias(c) for c in names])


def protect(
    tweets: DataFrame,
    key: str,
    sensitive: Sequence[str] = SENSITIVE_COLUMNS,
    quotes: bool = True,
) -> DataFrame:
    """Replace ``sensitive`` columns with tokens, then every ``'`` with ``"`` in text.

    Tokens for the identifier columns and ``translate`` for the string columns collapse
    into one projection; other columns pass through unchanged.
    """
    keyed = with_key(tweets, _key=key_table(tweets.sparkSession, key))
    tokens = _changed(keyed, sensitive, lambda c: encrypt_column(c, F.col("_key")), tweets.columns)
    return replace_quotes(tokens) if quotes else tokens


def revealed(protected: DataFrame, key: str, sensitive: Sequence[str] = SENSITIVE_COLUMNS) -> DataFrame:
    """``protected`` with the plain text of its tokens, null where one doesn't verify under ``key``."""
    keyed = with_key(protected, _key=key_table(protected.sparkSession, key))
    return _changed(keyed, sensitive, lambda c: decrypt_column(c, F.col("_key")), protected.columns)


def protect_tweets(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """The protected tweet table; fails when no key is given or configured."""
    k = configured_key(spark, key)
    return protect(read_table(spark, tables_dir, "tweets").select(*TWEET_COLUMNS), k)


def run_protection(
    spark: SparkSession, tweets: DataFrame, out_path: str, key: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Write the protected table once to ``out_path`` (Parquet, or headed CSV with
    ``fmt="csv"``) and return it as written, so every sink gets the same tokens."""
    protected = protect(tweets, configured_key(spark, key))
    if fmt == "csv":
        write_csv(protected, out_path)
        return read_csv_typed(spark, out_path, protected.schema, null_tokens=None)
    protected.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def _all_verify(columns: Sequence[str], key: Column) -> Column:
    """Whether every token of a row that isn't null verifies."""
    checks = [F.col(c).isNull() | F.coalesce(verify_column(F.col(c), key), F.lit(False)) for c in columns]
    return F.forall(F.array(*checks), lambda ok: ok)


def run_rotation(
    tables: VersionedTables, protected: DataFrame, old: str, new: str, sensitive: Sequence[str] = SENSITIVE_COLUMNS
) -> DataFrame:
    """Moves ``protected`` from the ``old`` key to the ``new`` one and returns the moved rows.

    A row moves if all its tokens verify under the old key; null stays null. Any other
    row is set aside unchanged, since its tokens were damaged, forged or made with
    another key. Both parts become tables of one new version, so no reader meets a mix
    of keys. ``protected`` may be the current table of that name.
    """
    if old == new:
        raise ValueError("the new key must differ from the old one")
    spark = protected.sparkSession
    keyed = with_key(protected, _old=key_table(spark, old), _new=key_table(spark, new))
    verified = _all_verify(sensitive, F.col("_old"))
    change = tables.change()
    change.write(UNVERIFIED, keyed.where(~verified).select(*protected.columns))
    moved = change.write(
        PROTECTED,
        _changed(
            keyed.where(verified),
            sensitive,
            lambda c: encrypt_column(decrypt_column(c, F.col("_old"), verified=True), F.col("_new")),
            protected.columns,
        ),
    )
    change.commit()
    return moved


def protection_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each readable column of the protected table shows an id that it encrypts.

    One scan and one row of totals for all pairs of columns.
    """
    tweets = read_table(spark, tables_dir, "tweets").select(*TWEET_COLUMNS)
    shown = {c: F.translate(F.col(c), "'", '"') for c in READABLE_COLUMNS}
    pairs = [(p, r) for p in SENSITIVE_COLUMNS for r in READABLE_COLUMNS]
    totals = []
    for i, (p, r) in enumerate(pairs):
        both = (F.col(p) != "") & F.col(r).isNotNull()
        totals += [F.count(F.when(both, 1)).alias(f"n{i}"), F.count(F.when(both & F.contains(shown[r], F.col(p)), 1)).alias(f"l{i}")]
    rows = [
        F.struct(F.lit(p).alias("protected_column"), F.lit(r).alias("readable_column"), F.col(f"n{i}").alias("n_rows"), F.col(f"l{i}").alias("n_leaks"))
        for i, (p, r) in enumerate(pairs)
    ]
    return tweets.agg(*totals).select(F.inline(F.array(*rows)))
