"""Graph jobs over the reply graph: influence scores and connected groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzlens.operators.graph import connected_components, pagerank, reply_edges
from buzzlens.sources.tables import read_table



def reply_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted PageRank (damping 0.85) of every account in the reply graph."""
    return pagerank(reply_edges(read_table(spark, tables_dir, "tweets")))


def reply_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts connected through replies in either direction, by smallest member."""
    e = reply_edges(read_table(spark, tables_dir, "tweets"))
    return connected_components(e.select(F.col("source").alias("a"), F.col("target").alias("b")))
