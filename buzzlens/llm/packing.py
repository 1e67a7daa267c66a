"""Packing tokenized documents into training sequences with little empty space.

Documents longer than a sequence are cut into full pieces and a rest. The pieces are
packed by minimum bin slack: a sequence starts with the longest piece left, and a
subset-sum over the lengths still available, held as the bits of one number per step,
finds the fullest combination to go with it. Only how many pieces there are of each
length matters for that, so the search runs over a table of at most ``capacity`` counts,
and a combination is repeated for as long as its pieces last. Spark does the rest: it
counts, numbers the pieces of each length, and looks up the place of each number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzzlens.llm.tokens import WordTokenizer
from buzzlens.llm.words import releasing, text_parts
from buzzlens.workfiles import stored

CAPACITY = 2048
END_ID = 0


def fullest(room: int, available: dict[int, int]) -> list[int]:
    """Lengths from ``available`` (length: count), longest first, that fill ``room`` best.

    Bit s of a state says that some choice among the lengths so far sums to s. Counts
    enter as powers of two, so the number of steps grows with their logarithm.
    """
    full = (1 << (room + 1)) - 1
    reach, steps = 1, []
    for length in sorted(available, reverse=True):
        left, chunk = min(available[length], room // length), 1
        while left > 0:
            taken = min(chunk, left)
            steps.append((length, taken, reach))
            reach |= (reach << (length * taken)) & full
            left, chunk = left - taken, 2 * chunk
        if reach >> room:
            break
    best, chosen = reach.bit_length() - 1, []
    for length, taken, before in reversed(steps):
        if not before >> best & 1:
            chosen += [length] * taken
            best -= length * taken
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """How many sequences hold which lengths: (repeats, {length: pieces in each})."""
    left, plan = dict(counts), []
    while left:
        first = max(left)
        rest = dict(left)
        rest[first] -= 1
        chosen = [first, *fullest(capacity - first, {k: n for k, n in rest.items() if n and k <= capacity - first})]
        pattern = {k: chosen.count(k) for k in dict.fromkeys(chosen)}
        repeats = min(left[k] // n for k, n in pattern.items())
        plan.append((repeats, pattern))
        for k, n in pattern.items():
            left[k] -= repeats * n
            if not left[k]:
                del left[k]
    return plan


def _places(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Rows (length, first number, pieces per sequence, first sequence, offset), sorted."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for repeats, pattern in plan:
        offset = 0
        for length, n in pattern.items():
            rows.append((length, used.get(length, 0), n, sequence, offset))
            used[length] = used.get(length, 0) + repeats * n
            offset += length * n
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length``, ``token_ids`` of every document.

    A document is its ids followed by one end id, so a null or empty text is one piece
    of length 1. ``token_ids`` holds the ids as little-endian unsigned 32-bit numbers.
    """

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    names = ["doc_id", "piece", "start", "length", "token_ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path)
        for batch in batches:
            doc_ids = iter(batch.column(0).to_pylist())
            for texts in text_parts(batch.column(1)):
                rows = []
                for ids, doc_id in zip(tokenizer.encode(texts), doc_ids):
                    ids = np.append(ids, END_ID).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start : start + capacity]
                        rows.append((doc_id, piece, start, len(part), part.tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(*column) for column in zip(zip(*rows), types)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        releasing(cut), "doc_id long, piece int, start long, length long, token_ids binary"
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with ``length``) plus ``sequence_id`` and ``offset``.

    The pieces are computed once. Pieces of one length are interchangeable; they are
    numbered inside slices that a hash of the row spreads evenly, so that a length
    which most rows share is numbered by many tasks. Repeated rows are packed as often
    as they occur. An empty input gives an empty result.
    """
    spark = pieces.sparkSession
    n_slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = stored(pieces.withColumn("_slice", F.pmod(F.xxhash64(*pieces.columns), F.lit(n_slices)).cast("int")))
    sizes = sliced.groupBy("length", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_slice")) - F.col("_n")
    firsts = sizes.select("length", "_slice", before.alias("_first"))
    counts = {r["length"]: r["n"] for r in sliced.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = _places(plan_sequences(counts, capacity))
    span = 1 << 44
    keys = places[:, 0] * span + places[:, 1]

    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        row = places[np.searchsorted(keys, length.to_numpy() * span + number.to_numpy(), "right") - 1]
        nth = number.to_numpy() - row[:, 1]
        return pd.DataFrame(
            {"sequence_id": row[:, 3] + nth // row[:, 2], "offset": row[:, 4] + nth % row[:, 2] * length.to_numpy()}
        )

    local = F.row_number().over(Window.partitionBy("length", "_slice").orderBy(*[F.col(c) for c in pieces.columns]))
    numbered = sliced.withColumn("_local", local).join(firsts, ["length", "_slice"])
    looked_up = F.pandas_udf(place, "sequence_id long, offset long")("length", F.col("_first") + F.col("_local") - 1)
    return numbered.select(*pieces.columns, looked_up.alias("_place")).select(
        *pieces.columns, "_place.sequence_id", "_place.offset"
    )
