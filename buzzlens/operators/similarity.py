"""Exact set-similarity joins by prefix filtering.

Items are put in one global order, rarest first. If two sets share at least ``t``
items, then their first ``|S| - t + 1`` items under that order have an item in common
(Chaudhuri et al., 2006; Bayardo et al., 2007). Candidate pairs are therefore only the
pairs that share an item inside both prefixes: an item common to many sets sorts last
and enters few prefixes, so popular items do not make every pair of their members a
candidate. Each candidate is then verified exactly, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzlens.operators.graph import connected_components
from buzzlens.operators.ordered import top_k_per_group
from buzzlens.workfiles import stored


def overlap_pairs(
    members: DataFrame, entity: str, item: str, min_shared: int, wanted: Callable[[Column, Column], Column] | None = None
) -> DataFrame:
    """Pairs (``a`` < ``b``) of entities whose item sets share at least ``min_shared``
    items, with ``n_shared``. ``members`` holds (entity, item) rows; repeats are ignored.
    Of all pairs, only those that ``wanted`` accepts are compared.

    Items of a single entity are left out at once, and the others are numbered. The
    prefix of a set is all of it but its ``min_shared - 1`` most common items, so it is
    found with a salted top-k per entity (no per-entity numbering of a large set). Items
    in both prefixes are counted while candidates are made, so only the few most common
    items of each side are looked up afterwards.
    """
    m = stored(members.select(F.col(entity).alias("_e"), F.col(item).alias("_t")).distinct())
    common = m.groupBy("_t").agg(F.count(F.lit(1)).alias("_df")).where(F.col("_df") > 1)
    numbered = stored(common.select("_t", "_df", F.monotonically_increasing_id().alias("_i")))
    held = stored(m.join(numbered, "_t").select("_e", "_i", "_df"))
    top = stored(
        top_k_per_group(held, ["_e"], [F.col("_df").desc(), F.col("_i").desc()], min_shared - 1, rank_col="_r", salt_on=["_i"])
        .groupBy("_e")
        .agg(F.collect_list("_i").alias("_top"))
    )
    none = F.array().cast("array<long>")
    prefix = stored(
        held.join(top, "_e", "left")
        .select("_e", "_i", F.coalesce("_top", none).alias("_top"))
        .where(~F.array_contains("_top", F.col("_i")))
        .select("_e", "_i")
    )
    x, y = prefix.select(F.col("_e").alias("a"), "_i"), prefix.select(F.col("_e").alias("b"), "_i")
    asked = wanted(F.col("a"), F.col("b")) if wanted else F.lit(True)
    met = x.join(y.hint("merge"), "_i").where((F.col("a") < F.col("b")) & asked).groupBy("a", "b").agg(F.count(F.lit(1)).alias("_n"))
    cand = stored(
        met.join(top.select(F.col("_e").alias("a"), F.col("_top").alias("_ta")), "a", "left")
        .join(top.select(F.col("_e").alias("b"), F.col("_top").alias("_tb")), "b", "left")
        .select("a", "b", "_n", F.coalesce("_ta", none).alias("_ta"), F.coalesce("_tb", none).alias("_tb"))
    )
    only = lambda one, other, holder: F.transform(
        F.array_except(one, other), lambda i: F.struct(F.col(holder).alias("_e"), i.alias("_i"))
    )
    probes = cand.select("a", "b", F.explode(F.concat(only("_ta", "_tb", "b"), only("_tb", "_ta", "a"))).alias("_p"))
    found = probes.select("a", "b", "_p._e", "_p._i").join(prefix.hint("merge"), ["_e", "_i"]).select("a", "b", F.lit(1).cast("long").alias("_n"))
    known = cand.select("a", "b", (F.col("_n") + F.size(F.array_intersect("_ta", "_tb"))).alias("_n"))
    return known.union(found).groupBy("a", "b").agg(F.sum("_n").alias("n_shared")).where(F.col("n_shared") >= min_shared)


def overlap_components(members: DataFrame, entity: str, item: str, min_shared: int) -> DataFrame:
    """``entity`` and ``component`` (its smallest entity) of all entities that
    ``overlap_pairs`` would link, found without listing all pairs.

    Each entity is first compared with the largest holder of each of its items, which
    takes one row per membership and links most of what belongs together. A link that is
    still missing joins two of the groups found so far, through ``min_shared`` items that
    are held in several groups. Only entities with that many such items are then
    compared in full, and only with those of other groups.
    """
    m = stored(members.select(F.col(entity).alias("_e"), F.col(item).alias("_t")).distinct())
    common = m.groupBy("_t").agg(F.count(F.lit(1)).alias("_df")).where(F.col("_df") > 1)
    held = stored(m.join(common.select("_t", F.monotonically_increasing_id().alias("_i")), "_t").select("_e", "_i"))
    sizes = held.groupBy("_e").agg(F.count(F.lit(1)).alias("_n"))
    largest = held.join(sizes, "_e").groupBy("_i").agg(F.max(F.struct("_n", "_e"))["_e"].alias("_h"))
    links = stored(
        held.join(largest, "_i")
        .where(F.col("_e") != F.col("_h"))
        .groupBy(F.col("_e").alias("a"), F.col("_h").alias("b"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= min_shared)
        .select("a", "b")
    )
    found = stored(connected_components(links, node="_e"))
    rest = held.join(found, "_e", "left").select("_e", "_i", F.coalesce("component", "_e").alias("_g"))
    for _ in range(2):  # entities that leave can leave an item to one group
        split = rest.groupBy("_i").agg(F.min("_g").alias("_a"), F.max("_g").alias("_b")).where(F.col("_a") != F.col("_b"))
        rest = rest.join(split.select("_i"), "_i")
        enough = rest.groupBy("_e").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_shared)
        rest = stored(rest.join(enough.select("_e"), "_e"))
    if not rest.isEmpty():
        apart = rest.select(F.struct("_g", "_e").alias("_e"), "_i")
        more = overlap_pairs(apart, "_e", "_i", min_shared, lambda a, b: a["_g"] != b["_g"])
        found = connected_components(links.union(more.select("a._e", "b._e")), node="_e")
    return found.select(F.col("_e").alias(entity), "component")


def jaccard_pairs(docs: DataFrame, doc: str, tokens: str, threshold_num: int = 4, threshold_den: int = 5) -> DataFrame:
    """Pairs (``a`` < ``b``) of documents whose token sets have Jaccard similarity at
    least ``threshold_num / threshold_den``, with the exact ``jaccard``.

    ``docs`` holds one row per document with an array of tokens. A pair with
    J >= t must share a token within the first ``|x| - ceil(t |x|) + 1`` tokens of
    each, and their sizes differ by at most the factor t (length filter).
    """
    n, d = threshold_num, threshold_den
    sets = docs.select(F.col(doc).alias("_d"), F.array_distinct(tokens).alias("_w")).where(F.size("_w") > 0)
    members = sets.select("_d", F.explode("_w").alias("_t"))
    freq = members.groupBy("_t").agg(F.count(F.lit(1)).alias("_df"))
    ranked = members.join(freq, "_t").join(sets.select("_d", F.size("_w").alias("_size")), "_d")
    ranked = ranked.withColumn("_pos", F.row_number().over(Window.partitionBy("_d").orderBy("_df", "_t")))
    need = F.floor((F.col("_size") * n + (d - 1)) / d)  # ceil(t * size) in integers
    prefix = ranked.where(F.col("_pos") <= F.col("_size") - need + 1)
    x = prefix.select(F.col("_d").alias("a"), "_t", F.col("_size").alias("_sa"))
    y = prefix.select(F.col("_d").alias("b"), "_t", F.col("_size").alias("_sb"))
    cand = (
        x.join(y, "_t")
        .where(
            (F.col("a") < F.col("b"))
            & (F.least("_sa", "_sb") * d >= F.greatest("_sa", "_sb") * n)
        )
        .select("a", "b")
        .distinct()
    )
    wa = sets.select(F.col("_d").alias("a"), F.col("_w").alias("_wa"))
    wb = sets.select(F.col("_d").alias("b"), F.col("_w").alias("_wb"))
    scored = cand.join(wa, "a").join(wb, "b").select(
        "a",
        "b",
        F.size(F.array_intersect("_wa", "_wb")).alias("_i"),
        F.size(F.array_union("_wa", "_wb")).alias("_u"),
    )
    return scored.where(F.col("_i") * d >= F.col("_u") * n).select(
        "a", "b", (F.col("_i") / F.col("_u")).alias("jaccard")
    )


# Of 64 single bits of MinHash values, sets with a Jaccard similarity of 0.8 differ in 6.4
# on average, and in more than 18 about once in 50,000 pairs; unrelated sets differ in 32.
MAX_SKETCH_BITS = 18


def band_keys(hashes: str, bands: int, rows_per_band: int) -> Column:
    """One key per band of ``rows_per_band`` MinHash values of an array of hashes that isn't
    empty, and then a sketch: one bit of each of the first 64 values."""
    draw = np.random.default_rng(11).integers(0, 2**63, (2, bands, rows_per_band), np.uint64)
    factors, shifts = draw[0] * np.uint64(2) + np.uint64(1), draw[1]

    def keys(sets: pa.Array) -> pa.Array:
        starts = np.asarray(sets.offsets)[:-1] - sets.offsets[0].as_py()
        values = np.asarray(sets.flatten()).view(np.uint64)
        out = np.zeros((len(sets), bands + 1), np.uint64)
        for band in range(bands):
            key = np.full(len(sets), band, np.uint64)
            for row, (factor, shift) in enumerate(zip(factors[band], shifts[band])):
                least = np.minimum.reduceat(values * factor + shift, starts)
                key = (key ^ least) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(32)
                if band * rows_per_band + row < 64:
                    out[:, bands] = out[:, bands] << np.uint64(1) | least >> np.uint64(20) & np.uint64(1)
            out[:, band] = key
        return pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * (bands + 1), out.view(np.int64).reshape(-1))

    return F.arrow_udf(keys, "array<long>")(hashes)


def minhash_jaccard_pairs(
    docs: DataFrame,
    doc: str,
    tokens: str,
    threshold_num: int = 4,
    threshold_den: int = 5,
    bands: int = 20,
    rows_per_band: int = 5,
) -> DataFrame:
    """Pairs (``a`` < ``b``) with Jaccard >= ``threshold_num / threshold_den``, found by
    MinHash banding and verified exactly, with the exact ``jaccard``.

    Each document gets ``bands * rows_per_band`` MinHash values (its tokens' 64-bit
    hashes, permuted in as many ways); documents agreeing on all values of some band
    become candidates. A pair with similarity J is a candidate with probability
    ``1 - (1 - J**rows_per_band) ** bands``: for the defaults, at least 0.9996 at
    J = 0.8. Every candidate is checked on its token sets, so no reported pair is
    wrong; only a true pair missed by every band, or whose sketches differ in more than
    ``MAX_SKETCH_BITS``, can be absent. Documents are numbered,
    so that keys travel without them, and keys are met by sorting: Spark sizes them by
    the one row they come from, and would broadcast them all.
    """
    n, d = threshold_num, threshold_den
    sets = stored(
        docs.select(F.monotonically_increasing_id().alias("_n"), F.col(doc).alias("_d"), F.array_distinct(tokens).alias("_w"))
        .where(F.size("_w") > 0)
    )
    hashed = sets.select("_n", F.transform("_w", lambda w: F.xxhash64(w)).alias("_h"))
    banded = hashed.select("_n", band_keys("_h", bands, rows_per_band).alias("_k"))
    keyed = banded.select("_n", F.col("_k")[bands].alias("_s"), F.explode(F.slice("_k", 1, bands)).alias("_key"))
    x, y = (keyed.select(F.col("_n").alias(f"_{i}"), F.col("_s").alias(f"_s{i}"), "_key") for i in "xy")
    alike = F.bit_count(F.col("_sx").bitwiseXOR(F.col("_sy"))) <= MAX_SKETCH_BITS
    cand = stored(x.join(y.hint("merge"), "_key").where((F.col("_x") < F.col("_y")) & alike).select("_x", "_y").distinct())
    side = lambda number, text, words: sets.select(F.col("_n").alias(number), F.col("_d").alias(text), F.col("_w").alias(words))
    scored = cand.join(side("_x", "_dx", "_wx"), "_x").join(side("_y", "_dy", "_wy"), "_y").select(
        F.least("_dx", "_dy").alias("a"),
        F.greatest("_dx", "_dy").alias("b"),
        F.size(F.array_intersect("_wx", "_wy")).alias("_i"),
        F.size(F.array_union("_wx", "_wy")).alias("_u"),
    )
    return scored.where((F.col("a") < F.col("b")) & (F.col("_i") * d >= F.col("_u") * n)).select(
        "a", "b", (F.col("_i") / F.col("_u")).alias("jaccard")
    )
