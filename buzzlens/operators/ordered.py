"""Order-dependent computations that stay balanced when one key holds most rows.

A window partitioned by an account alone sends all of that account's rows to one task.
The helpers here split every key into slices, do the ordered work inside each slice,
and stitch the slices together through a small per-slice summary:

* ``running_total`` cuts (key, order) into contiguous slices at quantiles of a small
  sample (``slice_of``), so a hot key spans many equal-sized slices while peers (equal
  order values) never straddle a cut. Each slice's offset is the sum of the key's
  earlier slices, from a per-slice summary.
* ``top_k_per_group`` ranks inside (group, salt) first and then only the k survivors
  of each salt, so a hot group is ranked by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _partitions(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _literal(value, dtype) -> Column:
    """A literal of ``dtype``; times go through text so no time zone is applied."""
    name = dtype.typeName()
    if value is None:
        return F.lit(None).cast(dtype)
    if name.startswith("timestamp") or name == "date":
        return F.lit(str(value)).cast(dtype)
    return F.lit(value).cast(dtype)


def slice_of(
    df: DataFrame,
    cols: Sequence[str],
    num_slices: int,
    per_slice_sample: int = 64,
    seed: int = 29,
) -> Column:
    """A column numbering contiguous ranges of ``cols`` (in ascending order) 0..k-1.

    ``k`` is at most ``num_slices``, and less if few distinct values are sampled. Small
    and large inputs are sliced alike.

    The range bounds are quantiles of a small random sample (about
    ``per_slice_sample`` rows per slice) taken once and written into the plan as
    literals, so the slice of a row is a pure function of its values: equal values
    share a slice, and recomputation after a lost executor gives the same slices. The
    lookup is a binary search of depth log2(k) per row.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    n = df.count() if num_slices > 1 else 0
    if n == 0:
        return F.lit(0)
    fraction = min(1.0, per_slice_sample * num_slices / n)
    sample = df.select(*cols).sample(False, fraction, seed).orderBy(*cols).collect()
    picks = sorted({tuple(sample[(i * len(sample)) // num_slices]) for i in range(1, num_slices)} if sample else set())
    if not picks:
        return F.lit(0)
    row = F.struct(*[F.col(c) for c in cols])
    bounds = [F.struct(*[_literal(v, types[c]).alias(c) for c, v in zip(cols, b)]) for b in picks]

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(row >= bounds[mid - 1], search(mid, hi)).otherwise(search(lo, mid - 1))

    return search(0, len(bounds))


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    inclusive: bool = True,
    num_slices: int | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same keys ordered at or before this.

    Rows equal in ``order`` share one value (a RANGE frame). With ``inclusive=False``
    the row's own peers are excluded. ``keys`` may be empty for one global ordering.
    """
    n = _partitions(df, num_slices)
    ordering = [F.col(c) for c in order]
    sliced = df.withColumn("_slice", slice_of(df, [*keys, *order], n))
    part = [*keys, "_slice"]
    w_local = Window.partitionBy(*part).orderBy(*ordering).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    w_peers = Window.partitionBy(*part, *order)
    local = sliced.withColumn("_local", F.sum(value).over(w_local))
    if not inclusive:
        local = local.withColumn("_local", F.col("_local") - F.sum(value).over(w_peers))
    totals = sliced.groupBy(*part).agg(F.sum(value).alias("_slice_total"))
    w_before = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
        if keys
        else Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_slice_total").over(w_before), F.lit(0)))
    return (
        local.join(offsets.select(*part, "_offset"), on=part)
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_slice", "_local", "_offset")
    )


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_buckets: int = 16,
    salt_on: Sequence[str] | None = None,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a total order), with ``rank_col``.

    First ranks within (group, salt), where salt hashes ``salt_on`` (default: every
    column), keeps k rows per salt, then ranks those survivors within the group.
    """
    salt_cols = [F.col(c) for c in (salt_on or df.columns)]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*groups, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*groups).orderBy(*order)
    return (
        survivors.withColumn(rank_col, F.row_number().over(w2))
        .where(F.col(rank_col) <= k)
        .drop("_salt", "_r")
    )


def top_n(df: DataFrame, order: Sequence[Column], n: int = 20, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``df`` by ``order`` with a 1-based ``rank_col``.

    ``orderBy().limit()`` plans as a per-partition top-n merged in one small final
    step; the rank is then numbered over those ``n`` rows only.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
