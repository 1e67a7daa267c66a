"""Operators over raw harvest files as units: audits, token profiles, resent files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzlens.functions.nulls import NULL_TOKENS
from buzzlens.schemas import TWEET_COLUMNS


def file_audit(classified: DataFrame) -> DataFrame:
    """Per drop file: arrival time, records, valid and invalid records, created_at span."""
    valid = F.col("reason").isNull()
    return classified.groupBy("drop_file").agg(
        F.max("drop_time").alias("drop_time"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(valid, F.lit(1))).alias("n_valid"),
        F.count(F.when(~valid, F.lit(1))).alias("n_invalid"),
        F.min(F.when(valid, F.col("created_at"))).alias("min_created_at"),
        F.max(F.when(valid, F.col("created_at"))).alias("max_created_at"),
    )


def null_token_counts(
    raw: DataFrame, columns: Sequence[str] = TWEET_COLUMNS, tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Rows per (column, token) whose trimmed value equals the token, where nonzero.

    One aggregate with a conditional count per pair scans the input once; the single
    result row is unpivoted into one row per pair.
    """
    aggs = []
    pairs = []
    for ci, c in enumerate(columns):
        trimmed = F.trim(F.col(c))
        for ti, t in enumerate(tokens):
            alias = f"n_{ci}_{ti}"
            aggs.append(F.count(F.when(trimmed == F.lit(t), F.lit(1))).alias(alias))
            pairs.append(F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("token"), F.col(alias).alias("n_rows")))
    wide = raw.agg(*aggs)
    return (
        wide.select(F.explode(F.array(*pairs)).alias("p"))
        .select("p.column_name", "p.token", F.col("p.n_rows").cast("bigint").alias("n_rows"))
        .where(F.col("n_rows") > 0)
    )


def _row_hash(columns: Sequence[str], salt: str) -> Column:
    parts: list[Column] = [F.lit(salt)]
    for c in columns:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts).cast("decimal(38,0)")


def resent_files(
    raw: DataFrame,
    columns: Sequence[str] = TWEET_COLUMNS,
    file_col: str = "drop_file",
    time_col: str = "drop_time",
) -> DataFrame:
    """Files whose multiset of rows over ``columns`` equals that of an earlier file.

    Each file gets an order-independent fingerprint (row count and two salted sums of
    64-bit row hashes); files sharing a fingerprint are candidates. Every candidate is
    then checked exactly against the earliest file of its fingerprint by comparing the
    per-row multiplicities of both files, so a hash collision can never report a file.
    No pairs are built beyond one per candidate file.
    """
    fp = raw.groupBy(file_col).agg(
        F.max(time_col).alias("_t"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(_row_hash(columns, "a")).alias("_h1"),
        F.sum(_row_hash(columns, "b")).alias("_h2"),
    )
    first = fp.groupBy("_n", "_h1", "_h2").agg(
        F.min(F.struct("_t", file_col)).alias("_first"), F.count(F.lit(1)).alias("_files")
    )
    cand = (
        fp.join(first.where(F.col("_files") > 1), ["_n", "_h1", "_h2"])
        .where(F.col(file_col) != F.col(f"_first.{file_col}"))
        .select(F.col(file_col).alias("_b"), F.col(f"_first.{file_col}").alias("_a"))
    )
    mult = raw.groupBy(file_col, *columns).agg(F.count(F.lit(1)).alias("_m"))
    side_b = mult.join(cand, mult[file_col] == cand["_b"]).select("_a", "_b", *columns, F.col("_m").alias("_mb"))
    side_a = mult.join(cand, mult[file_col] == cand["_a"]).select(
        F.col("_a").alias("_a2"), F.col("_b").alias("_b2"), *[F.col(c).alias(f"_x_{c}") for c in columns], F.col("_m").alias("_ma")
    )
    cond = (F.col("_a") == F.col("_a2")) & (F.col("_b") == F.col("_b2"))
    for c in columns:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_x_{c}"))
    both = side_b.join(side_a, cond, "full_outer")
    mismatched = both.where(~F.col("_ma").eqNullSafe(F.col("_mb"))).select(
        F.coalesce("_b", "_b2").alias("_b")
    )
    return cand.join(mismatched.distinct(), "_b", "left_anti").select(
        F.col("_b").alias("drop_file"), F.col("_a").alias("duplicate_of")
    )


def newest_per_key(
    candidates: DataFrame, key: str, order: Sequence[str], payload: Sequence[str], newest: bool = True
) -> DataFrame:
    """One row per ``key``: the payload of the row greatest (or least) by ``order``.

    An aggregate of ``max_by``/``min_by`` over a struct, so each key is reduced in
    the partial aggregate of every input split before the shuffle.
    """
    pick = F.max_by if newest else F.min_by
    agg = pick(F.struct(*payload), F.struct(*order)).alias("_v")
    return candidates.groupBy(key).agg(agg).select(*[F.col(f"_v.{c}").alias(c) for c in payload])
