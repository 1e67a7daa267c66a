"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation is learned that turns vectors into balanced binary codes, so that vectors at
a small angle differ in few bits. Codes are cut into four parts of 16 bits, and two
vectors meet if some part of their codes differs by at most one bit. One rotation misses
many pairs at the smallest linked cosine, so more are learned from other starts until
trial pairs at that cosine meet. Candidates are then compared by their original vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzlens.llm.groups import content_components, content_nodes
from buzzlens.workfiles import stored

MIN_COSINE = 0.9
BITS = 64
# Vectors from which the rotation is learned; every vector is indexed.
MAX_TRAINING_VECTORS = 20_000
ROUNDS = 30
# Share of the trial pairs, all at the smallest linked cosine, that have to meet.
MIN_FOUND = 0.99
TRIAL_PAIRS = 4_000
# Codes around the mean tell vectors apart that all point one way, even linked ones. From
# this many rotations on, codes are taken around the origin, where only the angle counts.
CENTRED_ROTATIONS = 8
MAX_ROTATIONS = 64


def learn_rotation(projected: np.ndarray, start: int, rounds: int = ROUNDS) -> np.ndarray:
    """The rotation of ``projected`` that loses least by keeping signs only, from a random start."""
    rotation = np.linalg.qr(np.random.default_rng(start).normal(size=(projected.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ rotation > 0, 1.0, -1.0).T @ projected)
        rotation = (left @ right).T
    return rotation


def sign_codes(unit: np.ndarray, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """The signs of ``(unit - mean) @ projection`` as a 64-bit code per row."""
    signs = np.zeros((len(unit), BITS), np.uint8)
    signs[:, : projection.shape[1]] = (unit - mean) @ projection > 0
    return np.packbits(signs, axis=1, bitorder="little").view("<i8").reshape(-1)


def trial_pairs(unit: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of ``unit``, and each turned towards another one until their cosine is ``cosine``."""
    one, other = unit[np.random.default_rng(7).integers(len(unit), size=(2, TRIAL_PAIRS))]
    away = other - unit.mean(0)
    away -= (away * one).sum(1, keepdims=True) * one
    length = np.linalg.norm(away, axis=1, keepdims=True)
    turned = cosine * one + np.sqrt(max(1 - cosine**2, 0.0)) * away / np.where(length > 0, length, 1.0)
    return one, turned / np.linalg.norm(turned, axis=1, keepdims=True)


def learn_codes(unit: np.ndarray, min_cosine: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Mean and projection of as many codes as it takes for pairs at ``min_cosine`` to meet."""
    mean = unit.mean(0)
    centred = unit - mean
    directions = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :BITS]
    projected = centred @ directions
    one, turned = trial_pairs(unit, min_cosine)
    met = np.zeros(len(one), bool)
    learned: list[tuple[np.ndarray, np.ndarray]] = []
    while met.mean() < MIN_FOUND:
        k = len(learned)
        if k == MAX_ROTATIONS:
            raise RuntimeError(f"{k} rotations find only {met.mean():.3f} of the pairs at cosine {min_cosine}")
        if k < CENTRED_ROTATIONS:
            learned.append((mean, directions @ learn_rotation(projected, 7 + k)))
        else:
            around = np.linalg.qr(np.random.default_rng(7 + k).normal(size=(len(mean),) * 2))[0]
            learned.append((np.zeros_like(mean), around[:, :BITS]))
        apart = sign_codes(one, *learned[-1]) ^ sign_codes(turned, *learned[-1])
        met |= (np.bitwise_count(apart.view("<u2").reshape(-1, BITS // 16)) <= 1).any(1)
    return learned


def binary_codes(vectors: list[np.ndarray], learned: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """A row of codes per vector; other lengths than the learned one are cut or filled with zeros."""
    table = np.zeros((len(vectors), len(learned[0][0])))
    for row, vector in zip(table, vectors):
        n = min(len(vector), len(row))
        row[:n] = vector[:n]
        row /= np.linalg.norm(row) or 1.0
    return np.stack([sign_codes(table, *code) for code in learned], axis=1)


def similar_codes(codes: DataFrame, n_codes: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of ``node`` values with a part that differs by at most one bit, each once.

    One side is entered under its parts, the other looks up its own parts and those one
    bit away. A pair is taken from the first part that brings it together. The join is a
    sort-merge join: Spark sizes the many keys of a vector by the one row they come from,
    and would broadcast them all.
    """
    parts = [(f"code{k}", shift) for k in range(n_codes) for shift in range(0, BITS, 16)]
    flat = codes.select("node", *[F.col("codes")[k].alias(f"code{k}") for k in range(n_codes)])
    keys = [F.expr(f"shiftrightunsigned({c}, {shift}) & 65535L | {i << 16}L") for i, (c, shift) in enumerate(parts)]
    entered = flat.withColumn("key", F.explode(F.array(*keys)))
    looked_up = entered.withColumn("key", F.explode(F.array("key", *[F.col("key").bitwiseXOR(F.lit(1 << i)) for i in range(16)])))
    first = " ".join(
        f"WHEN bit_count(shiftrightunsigned(a.{c} ^ b.{c}, {shift}) & 65535L) <= 1 THEN {i}" for i, (c, shift) in enumerate(parts)
    )
    met = entered.alias("a").join(
        looked_up.hint("merge").alias("b"), F.expr(f"a.key = b.key AND a.node < b.node AND shiftright(a.key, 16) = CASE {first} END")
    )
    return met.select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def near_duplicate_vectors(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Rows are linked if the cosine of their vectors is at least ``min_cosine``, computed
    in double precision. Equal vectors are one node and are linked without pairing
    them. Null, empty and zero vectors and vectors with null or non-finite components
    link with nothing, and so do rows without ``vec_id``, whose component is null.
    """
    spark = embeddings.sparkSession
    rows = stored(
        embeddings.select(
            "vec_id",
            F.when(
                F.expr(
                    "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) "
                    "AND exists(embedding, x -> x <> 0)"
                ),
                F.col("embedding").cast("array<double>"),
            ).alias("vector"),
        )
    )
    usable = rows.where(F.col("vector").isNotNull() & F.col("vec_id").isNotNull())
    nodes = content_nodes(usable, "vec_id", "vector")
    total = nodes.count()
    share = MAX_TRAINING_VECTORS / max(total, 1)
    sample = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < share * (1 << 30)).select("vector").toPandas()["vector"]
    width = int(sample.map(len).mode().max()) if len(sample) else 1
    alike = [v / np.linalg.norm(v) for v in sample if len(v) == width]
    learned = learn_codes(np.stack(alike), min_cosine) if alike else [(np.zeros(1), np.ones((1, 1)))]

    def code(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(binary_codes(list(vectors), learned)))

    coded = stored(nodes.select("node", F.pandas_udf(code, "array<long>")("vector").alias("codes")))
    met = similar_codes(coded, len(learned))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    unit = nodes.select("node", "vector", norm.alias("norm"), "copies")
    side = lambda name: unit.select(*[F.col(c).alias(f"{name}_{c}" if c != "node" else name) for c in unit.columns])
    dot = F.aggregate(F.zip_with("a_vector", "b_vector", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    links = stored(
        met.join(side("a"), "a")
        .join(side("b"), "b")
        .where(dot / (F.col("a_norm") * F.col("b_norm")) >= min_cosine)
        .select("a", "b", "a_copies", "b_copies")
    )
    others = (
        links.select(F.col("a").alias("node"), F.col("b_copies").alias("n"))
        .union(links.select("b", "a_copies"))
        .groupBy("node")
        .agg(F.sum("n").alias("n"))
    )
    counted = nodes.join(others, "node", "left").select(
        "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    component = content_components(usable, "vec_id", "vector", nodes, links)
    linked = counted.join(component, "vector")
    found = rows.join(linked, (rows["vector"] == linked["vector"]) & rows["vec_id"].isNotNull(), "left").select(
        rows["vec_id"],
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", rows["vec_id"]).alias("component_id"),
    )
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
