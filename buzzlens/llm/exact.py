"""Exact duplicates, with the most repeated texts settled before anything is shuffled.

A text that a third of all rows share would send a third of them to one task. So the
frequent digests are found first, by frequent-item summaries of the Misra-Gries kind:
each part of the table keeps a bounded number of counters, and the summaries merge. What
a summary names is only likely frequent, so those few digests are counted exactly and
their winners chosen by a partial aggregate. The winners are broadcast, and every row
with such a digest is settled where it is read. The other digests are rare by then; their
rows meet in an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzlens.workfiles import stored

# Counters of a summary, and so the most digests that can be broadcast (100 bytes each). A
# digest held by more than 1 in 2,000 rows is always found.
TRACKED = 10_000
# Summaries merged side by side before the last merge.
SUMMARIES = 64


def frequent_digests(digests: DataFrame, tracked: int = TRACKED) -> DataFrame:
    """``digest`` of at most ``tracked`` values, all frequent ones among them."""
    summaries = digests.groupBy(F.pmod(F.spark_partition_id(), F.lit(SUMMARIES)).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(digest, {tracked})").alias("summary")
    )
    # Grouped by a constant, no summaries give no row, where a plain total would fail.
    merged = summaries.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(summary, {tracked})").alias("summary"))
    found = merged.select(F.expr(f"approx_top_k_estimate(summary, {tracked})").alias("found"))
    return found.select(F.explode("found.item").alias("digest"))


def exact_duplicates(docs: DataFrame, text: Column | None = None, tracked: int = TRACKED) -> DataFrame:
    """Every row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when ``text`` (default: the column, null as empty) is; pass an
    expression to compare texts after a change. Of equal texts the row with the largest
    ``doc_id`` stays. Exactly one row of each group has ``kept``: rows without an id give
    way to those with one, and among rows that share the id any one stays. Other columns
    are not read, and an empty table gives an empty result.
    """
    whole = F.coalesce(F.col("text"), F.lit("")) if text is None else text
    digests = stored(
        docs.select("doc_id", F.sha2(whole, 256).alias("digest"), F.monotonically_increasing_id().alias("row"))
    )
    keeper = F.max(F.struct("doc_id", "row"))
    winners = stored(
        digests.join(F.broadcast(frequent_digests(digests, tracked)), "digest", "left_semi")
        .groupBy("digest")
        .agg(keeper.alias("keeper"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
    )
    frequent = digests.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    rare = digests.join(F.broadcast(winners), "digest", "left_anti").select(
        "*", keeper.over(group).alias("keeper"), F.count(F.lit(1)).over(group).alias("group_size")
    )
    return frequent.unionByName(rare).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
