"""Intermediate results kept as Parquet in the session's shared checkpoint folder.

``stored`` computes a DataFrame once and returns a reader over the written files. The
plan behind it is cut there, nothing is computed a second time, later reads take only
the columns they need, and a lost executor costs no more than re-reading a file.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame

from buzzlens.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder of the checkpoint folder, and read back."""
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), f"work-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
