"""Folders of harvest CSV files whose columns differ in order and number.

Spark names the columns of a CSV folder by one file's header. Here the files are grouped by
their headers first, each group is read with its own, and the groups are put together by
name. From every file the driver reads no more than the header line.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from buzzlens.schemas import TWEET_COLUMNS
from buzzlens.sources.csv import READ_OPTIONS
from buzzlens.workfiles import stored

RECORD_COLUMNS = ["drop_file", "line_no", *TWEET_COLUMNS]


def files_by_header(spark: SparkSession, folder: str) -> dict[tuple[str, ...], list[str]]:
    """The paths of a folder's files under each header; files without any line are left out."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = [s.getPath() for s in fs.listStatus(path) if s.isFile() and s.getPath().getName()[0] not in "._"]

    def header(file) -> tuple[str, ...] | None:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(file), "UTF-8"))
        try:
            line = reader.readLine()
        finally:
            reader.close()
        return None if line is None else tuple(next(csv.reader([line.removeprefix("\ufeff")])))

    groups = defaultdict(list)
    with ThreadPoolExecutor(16) as pool:
        for file, names in zip(files, pool.map(header, files)):
            if names:
                groups[names].append(file.toString())
    return groups


def read_harvest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every record as text, with its file's name and its number in that file, from 1.

    Columns that a file lacks are null, and columns that aren't a tweet's are left out. A
    file that has a tweet column twice fails the job.
    """
    text = [StructField(c, StringType()) for c in TWEET_COLUMNS]
    records = spark.createDataFrame([], StructType([StructField("drop_file", StringType()), StructField("_row", LongType()), *text]))
    for names, paths in files_by_header(spark, folder).items():
        if len(set(names)) < len(names):
            raise ValueError(f"a column occurs twice in {paths[0]}")
        exact = [re.sub(r"([\\*?\[\]{}])", r"\\\1", p) for p in paths]
        rows = spark.read.schema(StructType([StructField(n, StringType()) for n in names])).options(**READ_OPTIONS).csv(exact)
        # File names come percent-encoded, but with a plus sign as it is.
        name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
        columns = [F.col(f"`{c}`") if c in names else F.lit(None).cast("string").alias(c) for c in TWEET_COLUMNS]
        # One task reads a whole file in order, so the numbers of its rows have no gaps.
        records = records.union(rows.select(name.alias("drop_file"), F.monotonically_increasing_id().alias("_row"), *columns))
    records = stored(records)
    first = records.groupBy("drop_file").agg(F.min("_row").alias("_first"))
    return records.join(first, "drop_file").withColumn("line_no", F.col("_row") - F.col("_first") + 1).select(*RECORD_COLUMNS)


def load_harvest_files(spark: SparkSession, folder: str, records_path: str) -> DataFrame:
    """Writes the record table of a folder to a new path and returns it as written."""
    read_harvest_files(spark, folder).write.parquet(records_path)
    return spark.read.parquet(records_path)
