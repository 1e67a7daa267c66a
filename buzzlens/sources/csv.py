"""CSV in the harvest's dialect: headed, RFC 4180 quoting, multi-line fields.

Fields with a delimiter, quote or newline are quoted, a quote inside a field is doubled,
spaces are never trimmed, NULL is an empty unquoted field and an empty string is ``""``.
Readers bind columns by header name, never by position, and cast by name afterwards,
so reordered or extra columns are harmless.

A multi-line CSV file cannot be split, so read parallelism comes from the number of
files; convert to Parquet at ingest and keep CSV at the edges.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from buzzlens.functions.nulls import NULL_TOKENS, null_if_token
from buzzlens.functions.numbers import parse_whole_number
from buzzlens.functions.timestamps import parse_created_at, require_timestamp

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}

# Writing: an empty string is written as "" (Spark's default), NULL as nothing.
WRITE_OPTIONS = dict(CSV_OPTIONS)
# Reading: a quoted "" is an empty string, an unquoted empty field is NULL. Spark turns
# any field equal to its ``nullValue`` into NULL after parsing, which would also catch
# the quoted "", so the parser's null marker is a NUL character instead: an unquoted
# empty field is reported as that marker and becomes NULL. (A field holding exactly one
# NUL character would read back as NULL too.) Spark names the columns of a folder by one
# file's header; a file that orders them differently fails the read instead of swapping
# its columns.
READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\u0000", "emptyValue": "", "mode": "FAILFAST", "enforceSchema": "false"}


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Every column of a headed CSV as text, named by the header."""
    return spark.read.options(**READ_OPTIONS).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV with types inferred by Spark (two passes over the data).

    Inference turns ``007`` into 7 and can widen ids to doubles; prefer
    ``read_csv_typed`` whenever the schema is known.
    """
    return spark.read.options(**READ_OPTIONS).option("inferSchema", "true").csv(path)


def cast_by_name(text: DataFrame, schema: StructType, strict_time: bool = True) -> DataFrame:
    """Cast a text frame to ``schema`` by column name.

    Whole-number texts (``3`` or ``3.0``) become ``bigint``; timestamps are read in
    either harvest layout (offset ignored) or as plain ``yyyy-MM-dd HH:mm:ss[.f]`` and
    must parse (``strict_time``) or the job fails; ``inf`` and ``-inf`` are read as
    infinities; strings are kept as written.
    """
    lower = {c.lower(): c for c in text.columns}
    cols = []
    guards = []
    for f in schema.fields:
        src = F.col(lower[f.name.lower()]) if f.name.lower() in lower else F.lit(None)
        name = f.dataType.typeName()
        if isinstance(f.dataType, StringType):
            cols.append(src.cast("string").alias(f.name))
        elif name in ("long", "integer"):
            cols.append(parse_whole_number(src.cast("string")).cast(f.dataType).alias(f.name))
        elif name.startswith("timestamp"):
            as_text = src.cast("string")
            parsed = F.coalesce(parse_created_at(as_text), as_text.try_cast(f.dataType))
            if strict_time:
                guards.append(require_timestamp(parsed, src, f.name))
            cols.append(parsed.alias(f.name))
        elif name == "double":
            cols.append(
                F.when(F.lower(F.trim(src)).isin("inf", "+inf", "infinity"), F.lit(float("inf")))
                .when(F.lower(F.trim(src)).isin("-inf", "-infinity"), F.lit(float("-inf")))
                .otherwise(src.cast("string").try_cast("double"))
                .alias(f.name)
            )
        else:
            cols.append(src.cast(f.dataType).alias(f.name))
    out = text
    for g in guards:
        out = out.where(g)
    return out.select(*cols)


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    null_tokens: Sequence[str] | None = NULL_TOKENS,
) -> DataFrame:
    """A headed CSV read by header and cast by name to ``schema``.

    With ``null_tokens`` (the default) the data-frame library's missing-value texts
    become NULL in every column before casting; pass None to keep them as text.
    """
    text = read_csv_text(spark, path)
    if null_tokens:
        text = text.select(*[null_if_token(F.col(c), null_tokens).alias(c) for c in text.columns])
    return cast_by_name(text, schema)


def _as_text(df: DataFrame) -> DataFrame:
    """Render non-string columns as text so the file holds full precision."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            cols.append(F.col(f.name))
        elif f.dataType.typeName() == "double":
            cols.append(
                F.when(F.col(f.name) == float("inf"), F.lit("inf"))
                .when(F.col(f.name) == float("-inf"), F.lit("-inf"))
                .otherwise(F.col(f.name).cast("string"))
                .alias(f.name)
            )
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a headed CSV folder (one file per partition); an empty input writes a header."""
    _as_text(df).write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def write_single_csv(df: DataFrame, final_path: str, keep_order: bool = False, replace: bool = False) -> str:
    """Write ``df`` as exactly one headed CSV file at ``final_path``.

    Only for results known to be small: all rows pass through the one writing task.
    The rows are shuffled into one partition, so everything before the write keeps its
    parallelism (``coalesce(1)`` would pull the upstream join into that task too); with
    ``keep_order`` a sorted input is merged in order instead. The file is written to a
    fresh temporary folder beside the target, renamed into place through the Hadoop
    file system, and that folder is removed. An existing file at ``final_path``
    makes the call fail, unless the caller asks to ``replace`` it: then the new file takes
    its name in one step, so readers meet the old result or the new one.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(final_path)
    fs = target.getFileSystem(conf)
    if fs.exists(target) and not (replace and fs.getFileStatus(target).isFile()):
        raise FileExistsError(f"{final_path} exists; choose a new name or replace the file")
    tmp = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{target.getName()}.{uuid.uuid4().hex}")
    one = df.coalesce(1) if keep_order else df.repartition(1)
    _as_text(one).write.options(**WRITE_OPTIONS).csv(tmp.toString())
    parts = [s.getPath() for s in fs.listStatus(tmp) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file, found {len(parts)}")
    # A checksumming local file system would move a hidden .crc file along with the part.
    checksummed = jvm.java.lang.Class.forName("org.apache.hadoop.fs.ChecksumFileSystem")
    if checksummed.isInstance(fs):
        moved = fs.getRawFileSystem().rename(parts[0], target)
    elif replace:
        how = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        how[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(parts[0], target, how)
        moved = True
    else:
        moved = fs.rename(parts[0], target)
    if not moved:
        raise RuntimeError(f"could not move the result to {final_path}")
    fs.delete(tmp, True)
    return final_path
