"""Ranks over a whole table without a single-partition window.

``value_ranks`` reduces the table to one row per distinct value with its multiplicity,
runs a range-split running total over those values (see ``ordered.running_total``), and
joins the ranks back. A plain ``rank() OVER (ORDER BY ...)`` would pull every row into
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzlens.operators.ordered import running_total


def value_ranks(df: DataFrame, value: str) -> DataFrame:
    """Add ``rank``, ``dense_rank`` and ``percent`` by ``value`` descending.

    rank = 1 + rows with a larger value; dense_rank = 1 + distinct larger values;
    percent = (rank - 1) / (rows - 1), 0 for a single row.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_m")).withColumn("_one", F.lit(1).cast("bigint"))
    hist = hist.withColumn("_desc", -F.col(value))
    above = running_total(hist, [], ["_desc"], "_m", "_rows_above", inclusive=False)
    above = running_total(above, [], ["_desc"], "_one", "_values_above", inclusive=False)
    n = df.select(F.count(F.lit(1))).scalar()
    ranks = above.select(
        value,
        (F.col("_rows_above") + 1).cast("bigint").alias("rank"),
        (F.col("_values_above") + 1).cast("bigint").alias("dense_rank"),
    )
    return df.join(ranks, on=value).withColumn(
        "percent",
        F.when(n > 1, (F.col("rank") - 1).cast("double") / (n - 1)).otherwise(F.lit(0.0)),
    )
