"""Keyed tables in the Spark catalog (Parquet files).

``create_tables`` declares the four published tables with their keys where absent.
``replace_content`` writes new rows in parallel to a folder of their own, checks there
that they keep the table's key and 32-bit columns, and then points the table to that
folder. Readers see the old content or the new one, never a part of either, and rows that
break a rule never reach them. Parquet tables cannot enforce a key, hence the check.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructType, TimestampNTZType

from buzzlens.operators.checks import key_violations
from buzzlens.schemas import PUBLISHED_TABLES, conform

_SQL_TYPES = {StringType: "STRING", LongType: "BIGINT", DoubleType: "DOUBLE", TimestampNTZType: "TIMESTAMP_NTZ"}


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {_SQL_TYPES[type(f.dataType)]}" for f in schema.fields)


def create_tables(spark: SparkSession, database: str, location: str | None = None) -> list[str]:
    """Create ``database`` and the four published tables in it where absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`" + (f" LOCATION '{location}'" if location else ""))
    for name, (schema, key) in PUBLISHED_TABLES.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({_ddl(schema)}) USING parquet TBLPROPERTIES ('key' = '{key}')")
    return [f"{database}.{name}" for name in PUBLISHED_TABLES]


def replace_content(spark: SparkSession, database: str, name: str, rows: DataFrame, schema: StructType, key: str) -> bool:
    """Make ``rows`` the content of a table, all of them or none; whether it was done.

    A null or repeated key or a count beyond 32 bits refuses the whole load and leaves
    the table as it was. The rows are computed once.
    """
    path = f"{spark.catalog.getDatabase(database).locationUri}/{name}-{uuid.uuid4().hex}"
    conform(rows, schema).write.parquet(path)
    written = spark.read.schema(schema).parquet(path)
    counts = [f.name for f in schema.fields if isinstance(f.dataType, LongType)]
    if key_violations(written, written.limit(0), key=key, int_columns=counts).limit(1).count():
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        return False
    spark.sql(f"ALTER TABLE `{database}`.`{name}` SET LOCATION '{path}'")
    spark.catalog.refreshTable(f"{database}.{name}")
    return True
