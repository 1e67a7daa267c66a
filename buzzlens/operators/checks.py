"""Checks that run before a join or a database load.

``inspect_dataset`` reports whether an input exists, which required columns it lacks and
how many rows it holds. ``key_violations`` lists the rows a keyed 32-bit table would
reject, so a load can refuse them before writing anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from buzzlens.schemas import INT32_MAX, INT32_MIN

INSPECTION_SCHEMA = StructType(
    [
        StructField("input_name", StringType(), False),
        StructField("present", BooleanType(), False),
        StructField("missing_columns", ArrayType(StringType(), False), False),
        StructField("row_count", LongType(), True),
    ]
)

# Rules of the keyed activity table, in report order.
KEY_RULES = ["null_key", "repeated_key", "already_loaded", "out_of_range"]
INT_COLUMNS = ["tweet_count", "retweet_count", "reply_count", "engagement"]


def try_read(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The dataset at ``path``, or None when it does not exist."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e).lower():
            return None
        raise


def inspect_dataset(
    spark: SparkSession, name: str, df: DataFrame | None, required: Sequence[str]
) -> DataFrame:
    """One row: ``name``, whether it exists, required columns it lacks, and its row count.

    Column names match case-insensitively; extra columns are allowed. The row count is a
    Spark aggregate over the dataset, evaluated with the rest of the report.
    """
    if df is None:
        return spark.createDataFrame([(name, False, sorted(required), None)], INSPECTION_SCHEMA)
    have = {c.lower() for c in df.columns}
    missing = sorted(c for c in required if c.lower() not in have)
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("input_name"),
        F.lit(True).alias("present"),
        F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
        F.col("row_count").cast("bigint").alias("row_count"),
    )


def require_inputs(report: DataFrame) -> None:
    """Raise when any inspected input is absent or lacks a required column."""
    bad = report.where(~F.col("present") | (F.size("missing_columns") > 0)).collect()
    if bad:
        details = "; ".join(
            f"{r.input_name}: "
            + ("missing" if not r.present else "lacks " + ", ".join(r.missing_columns))
            for r in bad
        )
        raise ValueError(f"inputs not usable: {details}")


def _out_of_range(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | (F.col(c) < F.lit(INT32_MIN)) | (F.col(c) > F.lit(INT32_MAX))
    return cond


def key_violations(
    incoming: DataFrame,
    loaded: DataFrame,
    key: str = "username",
    int_columns: Sequence[str] = INT_COLUMNS,
) -> DataFrame:
    """Every (key, rule) that appending ``incoming`` to the keyed table ``loaded`` breaks.

    One aggregate per key of the input gives the row count and the out-of-range rows,
    a left join with the table's distinct keys marks keys already loaded, and the
    rules are unpacked from an array so the input is scanned once.
    """
    per_key = incoming.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(_out_of_range(int_columns), F.lit(1))).alias("n_bad"),
    )
    present = loaded.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    present = present.withColumn("_loaded", F.lit(True))
    joined = per_key.join(present, per_key[key] == present["_k"], "left")
    rules = F.array(
        F.when(F.col(key).isNull(), F.struct(F.lit("null_key").alias("rule"), F.col("n").alias("n_rows"))),
        F.when(
            F.col(key).isNotNull() & (F.col("n") > 1),
            F.struct(F.lit("repeated_key").alias("rule"), F.col("n").alias("n_rows")),
        ),
        F.when(
            F.col("_loaded").isNotNull(),
            F.struct(F.lit("already_loaded").alias("rule"), F.col("n").alias("n_rows")),
        ),
        F.when(
            F.col("n_bad") > 0,
            F.struct(F.lit("out_of_range").alias("rule"), F.col("n_bad").alias("n_rows")),
        ),
    )
    return (
        joined.select(F.col(key), F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("v"))
        .select(F.col(key), F.col("v.rule").alias("rule"), F.col("v.n_rows").cast("bigint").alias("n_rows"))
    )


def accepted_rows(
    incoming: DataFrame, key: str = "username", int_columns: Sequence[str] = INT_COLUMNS
) -> DataFrame:
    """Input rows a keyed load accepts: key present, on exactly one row, counts in range."""
    counts = incoming.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    single = counts.where(F.col("_n") == 1).select(key)
    return incoming.where(F.col(key).isNotNull() & ~_out_of_range(int_columns)).join(
        single, on=key, how="left_semi"
    )


def upsert(
    incoming: DataFrame, current: DataFrame, key: str = "username", int_columns=INT_COLUMNS
) -> DataFrame:
    """New table content: accepted incoming rows replace or add; other keys stay."""
    accepted = accepted_rows(incoming, key, int_columns).select(*current.columns)
    kept = current.join(accepted.select(key), on=key, how="left_anti").select(*current.columns)
    return accepted.unionByName(kept)


def reconcile(incoming: DataFrame, current: DataFrame, key: str = "username") -> DataFrame:
    """Per key in either table: conflict, new, missing, same or changed."""
    cols = [c for c in current.columns]
    values = [c for c in cols if c != key]
    inc = (
        incoming.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count_distinct(F.struct(*values)).alias("_variants"),
            F.min(F.struct(*values)).alias("_in"),
        )
    )
    cur = current.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_ck"), F.struct(*values).alias("_cur")
    )
    j = inc.join(cur, inc[key] == cur["_ck"], "full_outer")
    same = F.lit(True)
    for v in values:
        same = same & F.col(f"_in.{v}").eqNullSafe(F.col(f"_cur.{v}"))
    status = (
        F.when(F.col("_variants") > 1, F.lit("conflict"))
        .when(F.col("_ck").isNull(), F.lit("new"))
        .when(F.col(key).isNull(), F.lit("missing"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return j.select(F.coalesce(F.col(key), F.col("_ck")).alias(key), status.alias("status"))
