"""Groups of rows linked through their contents, with equal contents as one node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzlens.operators.graph import connected_components
from buzzlens.workfiles import stored


def content_nodes(rows: DataFrame, row_id: str, content: str) -> DataFrame:
    """``content``, ``node`` (its smallest id) and ``copies`` of each distinct content."""
    return stored(rows.groupBy(content).agg(F.min(row_id).alias("node"), F.count(F.lit(1)).alias("copies")))


def content_components(rows: DataFrame, row_id: str, content: str, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``content`` and ``component_id``, the smallest id that links between nodes reach.

    An id with several contents ties them together. Contents of which no row has an id
    have a null component. Nothing here is broadcast, as all sides grow with ``rows``.
    """
    known = nodes.where(F.col("node").isNotNull()).select(content, "node")
    ties = (
        rows.join(known.hint("merge"), content)
        .where(F.col(row_id) != F.col("node"))
        .select(F.col("node").alias("a"), F.col(row_id).alias("b"))
        .join(known.select(F.col("node").alias("b")).distinct().hint("merge"), "b", "left_semi")
        .select("a", "b")
    )
    reached = connected_components(links.select("a", "b").union(ties), node="node")
    return nodes.join(reached.hint("merge"), "node", "left").select(content, F.coalesce("component", "node").alias("component_id"))
