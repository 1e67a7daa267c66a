"""A quality classifier: random Fourier features of document statistics, ridge, isotonic.

A few statistics describe each text. Random cosine features of them approximate a
Gaussian kernel, so a linear ridge fit is a smooth nonlinear classifier. Its normal
equations are sums over rows: every task adds up its own rows, and only those sums
travel. A separate part of the labelled rows calibrates the fit into a probability by
isotonic regression over a fixed number of score bins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzlens.llm.languages import held_out
from buzzlens.llm.quality_rules import repeated_words
from buzzlens.llm.words import words
from buzzlens.workfiles import stored

FEATURES = 256
RIDGE = 1e-3
BINS = 1000

# Classes of bytes: capitals, small letters, digits, blanks, line ends, ends of
# sentences, commas and quotes, other ASCII marks; bytes from 128 on belong to letters.
_CLASSES = np.full(256, 7)
for _number, _members in enumerate(
    (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t\r\v\f", b"\n", b".!?", b",;:'\"()-")
):
    _CLASSES[list(_members)] = _number
_CLASSES[128:] = 1
N_STATISTICS = 16


def statistics(text: str | None) -> list[float]:
    """Shares and logarithms that describe a text; null counts as empty."""
    text = text or ""
    tokens = words(text)
    data = np.frombuffer(text.encode(), np.uint8)
    count = np.bincount(_CLASSES, np.bincount(data, minlength=256), 8)
    n, size = max(len(tokens), 1), max(len(data), 1)
    lines = [line for line in text.split("\n") if line.strip()]
    ended = sum(line.rstrip()[-1] in ".!?…\"'”’" for line in lines)
    return [
        *(count / size).tolist(),
        math.log1p(len(tokens)),
        math.log1p(size / n),
        math.log1p(len(tokens) / max(len(lines), 1)),
        len(set(tokens)) / n,
        repeated_words(tokens) / n,
        len(set(lines)) / max(len(lines), 1),
        ended / max(len(lines), 1),
        count[0] / max(count[0] + count[1], 1),
    ]


@dataclass
class QualityModel:
    """Scaling, random projection, linear weights and calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    projection: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    at: np.ndarray
    value: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.scale, -6, 6)
        waves = np.cos(scaled @ self.projection + self.phase) * np.sqrt(2 / len(self.phase))
        return np.hstack([waves, np.ones((len(stats), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated probabilities; a thousandth of the raw score keeps its order in flat stretches."""
        raw = np.clip(self.features(stats) @ self.weights, -0.5, 1.5)
        return 0.999 * np.interp(raw, self.at, self.value) + 0.001 * (raw + 0.5) / 2


def isotonic(at: np.ndarray, total: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing fit to means ``total / weight`` by pooling adjacent violators.

    Returns the weighted centre and the value of each pooled block.
    """
    blocks: list[list[float]] = []
    for x, t, w in zip(at, total, weight):
        blocks.append([x * w, t, w])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    table = np.array(blocks).reshape(-1, 3)
    return table[:, 0] / table[:, 2], table[:, 1] / table[:, 2]


def _sums(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Normal equations over ``stats`` and ``label``: each task sums its rows."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = len(model.phase) + 1
        total = np.zeros((size, size + 1))
        for batch in batches:
            if len(batch):
                x = model.features(np.stack(batch["stats"]))
                total += x.T @ np.hstack([x, batch["label"].to_numpy(float)[:, None]])
        yield pd.DataFrame({"i": np.arange(size), "sums": list(total)})

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": part["i"].iloc[:1], "sums": [np.stack(part["sums"]).sum(0)]})

    kind = "i int, sums array<double>"
    found = rows.select("stats", "label").mapInPandas(add, kind).groupBy("i").applyInPandas(merge, kind).toPandas()
    total = np.stack(found.sort_values("i")["sums"])
    return total[:, :-1], total[:, -1]


def train(rows: DataFrame) -> QualityModel:
    """Learns from ``row_hash``, ``stats`` and ``label`` (0 to 1).

    A quarter of the rows, by ``row_hash``, only calibrates. Without any row, every
    score is about one half.
    """
    random = np.random.default_rng(11)
    columns = [F.col("stats")[k] for k in range(N_STATISTICS)]
    moments = rows.agg(*[F.mean(c) for c in columns], *[F.stddev_pop(c) for c in columns], F.count(F.lit(1))).first()
    n = moments[-1]
    mean = np.array(moments[:N_STATISTICS], float) if n else np.zeros(N_STATISTICS)
    scale = np.array(moments[N_STATISTICS:-1], float) if n else np.ones(N_STATISTICS)
    model = QualityModel(
        mean,
        np.where(scale > 1e-9, scale, 1.0),
        random.normal(size=(N_STATISTICS, FEATURES)) / math.sqrt(N_STATISTICS),
        random.uniform(0, 2 * math.pi, FEATURES),
        np.zeros(FEATURES + 1),
        np.array([0.0]),
        np.array([0.5]),
    )
    if not n:
        return model
    calibrates = F.pmod("row_hash", F.lit(4)) == 0
    left, right = _sums(rows.where(~calibrates), model)
    model.weights = np.linalg.solve(left + RIDGE * max(left[-1, -1], 1.0) / FEATURES * np.eye(len(left)), right)

    def bins(stats: pd.Series) -> pd.Series:
        raw = np.clip(model.features(np.stack(stats)) @ model.weights, -0.5, 1.5)
        return pd.Series(np.floor((raw + 0.5) / 2 * (BINS - 1)).astype(np.int64))

    steps = (
        rows.where(calibrates)
        .groupBy(F.pandas_udf(bins, "long")("stats").alias("bin"))
        .agg(F.sum("label").alias("total"), F.count(F.lit(1)).alias("n"))
        .toPandas()
        .sort_values("bin")
    )
    if len(steps):
        at = (steps["bin"].to_numpy(float) + 0.5) / (BINS - 1) * 2 - 0.5
        model.at, model.value = isotonic(at, steps["total"].to_numpy(float), steps["n"].to_numpy(float))
    return model


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); repeated labels of one document
    are averaged and null ones left out. Every third document by a hash of its id is
    held out from learning, and so are documents without an id. The texts are read
    once; only their statistics are kept and joined.
    """

    def describe(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(text) for text in texts])

    described = stored(
        docs.select(
            "doc_id", held_out("doc_id", 3, 1).alias("held_out"), F.pandas_udf(describe, "array<double>")("text").alias("stats")
        )
    )
    known = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.mean("quality").alias("label"))
    model = train(
        stored(described.where(~F.col("held_out")).join(known, "doc_id").select(F.xxhash64("doc_id").alias("row_hash"), "stats", "label"))
    )

    def score(stats: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(stats)))

    scored = described.select("doc_id", "held_out", F.pandas_udf(score, "double")("stats").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
