"""URL rules by a blocked Bloom filter and an exact hash join.

A rule names a host and the beginning of a path, and fits that host and its subdomains.
So a URL can only be listed under one of a few keys: each of its host's suffixes with
each beginning of its path that has the length of some listed path. A Bloom filter, of
which each key touches one small block, sorts out most URLs without a shuffle; the keys
that may be listed go to a join with the list, which removes false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**16 blocks of 512 bits are 4 MB, whatever the length of the list. A longer list makes
# the filter let more through to the join, never less.
BLOCKS = 1 << 16
BITS_PER_KEY = 8

DEFAULT_VERDICT = "allow"
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash, and its bits in the block's eight 64-bit words."""
    h = hashes.astype(np.uint64)
    block = (h % np.uint64(BLOCKS)).astype(np.int64)
    mask = np.zeros((len(h), 8), np.uint64)
    for k in range(BITS_PER_KEY):
        h = h * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k)
        mask[:, k] = np.uint64(1) << (h >> np.uint64(58))
    return block, mask


def build_filter(listed: DataFrame) -> np.ndarray:
    """The filter's blocks over the ``key`` hashes of ``listed``.

    Each task sets its own bits and passes on only the blocks it touched; what reaches
    the driver is at most ``BLOCKS`` rows.
    """

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks = np.zeros((BLOCKS, 8), np.uint64)
        for batch in batches:
            block, mask = _bits(batch["key"].to_numpy(np.int64))
            np.bitwise_or.at(blocks, block, mask)
        touched = np.flatnonzero(blocks.any(1))
        columns = {f"w{k}": blocks[touched, k].astype(np.int64) for k in range(8)}
        yield pd.DataFrame({"block": touched} | columns)

    words = [f"w{k}" for k in range(8)]
    found = (
        listed.select("key")
        .mapInPandas(fill, "block long, " + ", ".join(f"{w} long" for w in words))
        .groupBy("block")
        .agg(*[F.bit_or(w).alias(w) for w in words])
        .toPandas()
    )
    blocks = np.zeros((BLOCKS, 8), np.uint64)
    blocks[found["block"].to_numpy(np.int64)] = found[words].to_numpy(np.int64).astype(np.uint64)
    return blocks


def canonical(url: str = "url") -> list:
    """``host`` and ``path`` columns of a URL column.

    The host stands between the first ``://`` and the next slash, question mark or hash
    sign, with A-Z in lower case; the path reaches from there to the query or fragment.
    Both are empty for a null or for a URL without ``://``.
    """
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"(?s)\A([^/?#]*)", 1), _UPPER, _LOWER)
    return [host.alias("host"), F.regexp_extract(rest, r"(?s)\A[^/?#]*([^?#]*)", 1).alias("path")]


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``action``, ``host`` and ``path``. The longest fitting rule decides;
    of two equal rules, the blocking one. Without one, ``rule`` is null and the URL,
    being unlisted, is allowed. Columns of ``pages`` with one of the new names are
    replaced.
    """
    spark = pages.sparkSession
    keep = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    listed = (
        rules.groupBy(F.col("host").alias("r_host"), F.col("path").alias("r_path"))
        .agg(F.max("action").alias("action"))
        .withColumn("key", F.xxhash64("r_host", "r_path"))
    )
    lengths = [r[0] for r in listed.select(F.length("r_path")).distinct().collect()]
    blocks = spark.sparkContext.broadcast(build_filter(listed))

    def may_be_listed(keys: pd.Series) -> pd.Series:
        block, mask = _bits(keys.to_numpy(np.int64))
        return pd.Series(((blocks.value[block] & mask) == mask).all(1))

    sites = pages.select(*[F.col(c) for c in keep], *canonical(url))
    label = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(label)), lambda i: F.array_join(F.slice(label, i, F.size(label)), ".")
    )
    beginnings = F.array(*[F.lit(n) for n in sorted(lengths)]).cast("array<int>")
    keys = (
        sites.select("host", "path")
        .distinct()
        .withColumn("r_host", F.explode(suffixes))
        .withColumn("n", F.explode(beginnings))
        .where(F.length("path") >= F.col("n"))
        .withColumn("r_path", F.expr("left(path, n)"))
        .withColumn("key", F.xxhash64("r_host", "r_path"))
    )
    possible = keys.where(F.pandas_udf(may_be_listed, "boolean")("key"))
    rule = F.concat("r_host", "r_path")
    verdicts = (
        possible.join(listed.select("r_host", "r_path", "action"), ["r_host", "r_path"])
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length(rule).alias("n"), F.col("action"), rule.alias("rule"))).alias("best"))
    )
    return sites.join(verdicts, ["host", "path"], "left").select(
        *[F.col(c) for c in keep],
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.action", F.lit(DEFAULT_VERDICT)).alias("verdict"),
    )
