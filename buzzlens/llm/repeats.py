"""Removal of long byte strings that occur earlier in the corpus, by a run-length index.

A string of ``WINDOW`` bytes is removed wherever an equal one starts earlier. Equal
strings are brought together through anchors: of all ``GRAM``-byte grams in a window,
the one with the smallest hash (leftmost of equals) is the window's anchor, so equal
windows have equal anchors at equal places.

1. The anchors of all texts are counted. Windows whose anchor is unique do not repeat.
2. What surrounds a repeated anchor, as far as windows belong to it, is its context.
   Contexts travel to the anchor's partition, equal ones of a slice of texts only once.
   Anchors that occur very often send each window by itself, so that neither the copies
   of a passage nor what stands around it pile up in one place.
3. Each partition builds a Burrows-Wheeler transform of its differing contexts, keeps
   match lengths at the heads of its runs only, and streams them through the text:
   inside a run, the match of the next position is one byte shorter. Matches of
   ``WINDOW`` bytes or more join windows into classes, whose first member stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzlens.llm.words import releasing, slices, text_parts

WINDOW = 100
GRAM = 24
SPREAD = WINDOW - GRAM + 1
# In a context, the anchor's gram is replaced by the eight bytes of its hash.
MATCH = WINDOW - GRAM + 8
# Bytes whose anchors are found at a time; longer texts are taken in stretches.
STRETCH = 1 << 27
# From this many occurrences on, an anchor's windows are dealt out one by one.
FREQUENT = 1_000
# About how many contexts are indexed at a time.
INDEXED_ROWS = 2_500
# Contexts sent, and bytes of text returned, at a time.
SENT_ROWS = 5_000
RETURNED_BYTES = 1_000_000

# Rows without an id get one made from their text, and this bit in ``th``.
_NO_ID = 1 << 30
# What is sent of a gram's hash; a chance equality costs a comparison, nothing else.
_GRAM_BITS = (1 << 48) - 1
_PLACE = np.uint64((1 << 28) - 1)
_FACTORS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on, by doubling."""
    h, size = data.astype(np.uint64) + np.uint64(1), 1
    for factor in _FACTORS:
        step = min(size, GRAM - size)
        right = h[step:]
        h = h[:-step] * np.uint64(factor) + (right ^ (right >> np.uint64(29)))
        size += step
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, gram hash and packed place of every anchor of ``texts``.

    From the lowest bit: 32 bits for the anchor's position, then seven each for how far
    before it its first window starts and how many windows more it has.
    """
    none = np.empty(0, np.int64)
    if sum(map(len, texts)) >= STRETCH + WINDOW:
        found = [(none, none, none)]
        for number, text in enumerate(texts):
            for begin in range(0, len(text), STRETCH):
                _, gram, packed = anchors([text[begin : begin + STRETCH + WINDOW - 1]])
                found.append((np.full(len(gram), number), gram, packed + begin))
        return tuple(map(np.concatenate, zip(*found)))
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < WINDOW:
        return none, none, none
    ends = np.cumsum([len(t) for t in texts])
    hashes = gram_hashes(data)
    low, width = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * width <= SPREAD:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    low = np.minimum(low[: len(hashes) - SPREAD + 1], low[SPREAD - width :])
    start = np.arange(len(low))
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))[: len(low)]
    start = start[start + WINDOW <= ends[owner]]
    if not len(start):
        return none, none, none
    place, owner = (low[start] & _PLACE).astype(np.int64), owner[start]
    heads = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    last = np.append(heads[1:], len(start)) - 1
    place, owner, first = place[heads], owner[heads], start[heads]
    local = place - (ends[owner] - np.array([len(t) for t in texts])[owner])
    packed = local | (place - first) << 32 | (start[last] - first) << 39
    return owner, hashes[place].astype(np.int64), packed


def suffix_order(text: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of joined strings in order, and the first seven bytes from each position.

    ``left`` tells how many bytes of its string remain. A string's end sorts before any
    byte; equal suffixes of two strings sort as the strings do.
    """
    head = np.zeros(len(text), np.int64)
    padded = np.append(text.astype(np.int64) + 1, np.zeros(7, np.int64))
    for k in range(7):
        head = head << 9 | np.where(left > k, padded[k : k + len(text)], 0)
    rank, step = np.unique(head, return_inverse=True)[1], 7
    while step < left.max():
        next_rank = np.append(rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64))
        rank = np.unique(rank * (len(text) + 1) + np.where(left > step, next_rank, 0), return_inverse=True)[1]
        step *= 2
    return np.argsort(rank, kind="stable"), head


def common_bytes(a: np.ndarray, b: np.ndarray, head: np.ndarray, left: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` have in common."""
    limit, same = np.minimum(left[a], left[b]), np.zeros(len(a), np.int64)
    going = np.arange(len(a))
    while len(going):
        x, y = head[a[going] + same[going]], head[b[going] + same[going]]
        equal = sum((x >> 9 * k == y >> 9 * k).astype(np.int64) for k in range(7))
        same[going] += equal
        going = going[(equal == 7) & (same[going] < limit[going])]
    return np.minimum(same, limit)


def earlier_windows(strings: list[bytes]) -> np.ndarray:
    """For each byte of the joined ``strings``, whether the ``MATCH`` bytes from there on are in an earlier one."""
    text = np.frombuffer(b"".join(strings), np.uint8)
    length = np.array([len(s) for s in strings])
    left = np.repeat(np.cumsum(length), length) - np.arange(len(text))
    order, head = suffix_order(text, left)
    begins = np.zeros(len(text), bool)
    begins[np.cumsum(length) - length] = True
    letter = np.where(begins[order], np.int64(-1), text[order - 1])
    # Run heads of the transform; the ends of strings are letters of their own.
    runs = np.flatnonzero((letter != np.append(-1, letter[:-1])) | (letter < 0))
    sampled = np.full(len(text), -1)
    inner = runs[runs > 0]
    sampled[order[runs]] = 0
    sampled[order[inner]] = common_bytes(order[inner], order[inner - 1], head, left)
    # Stream: each position continues the match of the last sampled one before it.
    at = np.arange(len(text))
    source = np.maximum.accumulate(np.where(sampled >= 0, at, 0))
    match = sampled[source] - (at - source)
    classes = np.flatnonzero(match[order] < MATCH)
    first = np.minimum.reduceat(order, classes)
    earlier = np.empty(len(text), bool)
    earlier[order] = order != np.repeat(first, np.diff(np.append(classes, len(text))))
    return earlier


def union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans merged where they overlap or touch, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            if end > merged[-1][1]:
                merged[-1] = (merged[-1][0], end)
        else:
            merged.append((start, end))
    return merged


_ROW = ["key", "context", "d", "th", "start", "end"]
_ROW_TYPE = "key long, context binary, d long, th int, start long, end long"


def _compress(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Texts as compressed bytes: they are shuffled whole, and plain text is bulky."""
    pack = zstandard.ZstdCompressor(level=3).compress
    for texts in batches:
        for part in text_parts(texts):
            yield pa.array([pack(text.encode()) for text in part], pa.binary())


def _expand(data: bytes) -> bytes:
    return zstandard.decompress(data)


def _in_order(rows: pd.DataFrame, *within: str) -> pd.DataFrame:
    """``rows`` by document, those without an id last, then by the columns ``within``."""
    keys = [rows[c].to_numpy(np.int64) for c in reversed(["d", "th", *within])]
    return rows.iloc[np.lexsort([*keys, rows["th"].to_numpy(np.int64) & _NO_ID])]


def _send_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        d, th, texts = batch.columns
        row = 0
        for part in text_parts(texts, 250_000):
            owner, gram, packed = anchors([text.encode() for text in part])
            of = pa.array(owner + row)
            row += len(part)
            found = [pa.array(gram & _GRAM_BITS), d.take(of), th.take(of), pa.array(packed)]
            yield pa.RecordBatch.from_arrays(found, ["gram", "d", "th", "place"])


def _send_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """First contexts of each slice of texts, and spans already known to repeat."""
    for batch in batches:
        batch = _in_order(batch)
        row = 0
        for part in slices(map(_expand, batch["data"]), 16_000_000):
            seen: dict[bytes, tuple] = {}
            rows = []
            for data, (d, th, places) in zip(part, batch[["d", "th", "places"]].iloc[row : row + len(part)].itertuples(index=False)):
                repeats = []
                for packed in sorted(places.tolist(), key=lambda packed: packed & 0xFFFFFFFF):
                    place, frequent = packed & 0xFFFFFFFF, packed >> 46
                    start = place - (packed >> 32 & 127)
                    end = start + (packed >> 39 & 127) + WINDOW
                    after = place + GRAM
                    gram = xxhash.xxh64_digest(data[place:after])
                    for a, b in [(i, i + WINDOW) for i in range(start, end - WINDOW + 1)] if frequent else [(start, end)]:
                        context = data[a:place] + gram + data[after:b]
                        name = blake2b(context, digest_size=16).digest()
                        owner = seen.get(name)
                        if owner is None:
                            seen[name] = (d, th, a)
                            key = xxhash.xxh64_digest(context) if frequent else gram
                            rows.append((int.from_bytes(key, "little", signed=True), context, d, th, a, b))
                        elif owner != (d, th, a):
                            repeats.append((a, b))
                rows += [(d ^ k, None, d, th, a, b) for k, (a, b) in enumerate(union(repeats))]
                if len(rows) >= SENT_ROWS:
                    yield pd.DataFrame(rows, columns=_ROW)
                    rows = []
            row += len(part)
            yield pd.DataFrame(rows, columns=_ROW)


def _find_repeats(rows: pd.DataFrame) -> pd.DataFrame:
    """Spans of ``rows`` whose windows occur in earlier contexts of the same anchor."""
    known = rows["context"].isna()
    spans = [rows.loc[known, ["d", "th", "start", "end"]]]
    rows = _in_order(rows[~known], "start").drop_duplicates(["d", "th", "start", "end"])
    copies = rows.duplicated("context")
    spans.append(rows.loc[copies, ["d", "th", "start", "end"]])
    rows = rows[~copies]
    rows = rows[rows.duplicated("key", keep=False)].reset_index(drop=True)
    if len(rows):
        earlier = earlier_windows(rows["context"].tolist())
        length = rows["context"].map(len).to_numpy()
        first = np.cumsum(length) - length
        owner = np.repeat(np.arange(len(rows)), length)
        # The last windows of a context end before it does, so runs never cross contexts.
        edge = np.diff(np.concatenate([[0], earlier.astype(np.int8), [0]]))
        begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        of = owner[begin]
        shift = rows["start"].to_numpy()[of] - first[of]
        found = rows.loc[of, ["d", "th"]].assign(start=begin + shift, end=end - 1 + WINDOW + shift)
        spans.append(found)
    return pd.concat(spans, ignore_index=True)


def _by_whole_keys(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Sorted ``rows`` in parts that divide no key: an index takes many times the memory of its texts."""
    keys = rows["key"].to_numpy()
    ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(rows))
    cuts = np.unique(ends[np.searchsorted(ends, np.append(np.arange(INDEXED_ROWS, len(rows), INDEXED_ROWS), len(rows)))])
    for start, end in zip(np.append(0, cuts[:-1]), cuts):
        yield rows.iloc[start:end]


def _match_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Works through rows sorted by key, a batch at a time, never dividing a key."""
    waiting = pd.DataFrame(columns=_ROW)
    for batch in batches:
        rows = pd.concat([waiting, batch], ignore_index=True) if len(waiting) else batch
        whole = rows["key"] != rows["key"].iloc[-1] if len(rows) else []
        if any(whole):
            yield from map(_find_repeats, _by_whole_keys(rows[whole]))
            waiting = rows[~whole]
        else:
            waiting = rows
    if len(waiting):
        yield from map(_find_repeats, _by_whole_keys(waiting))


def _cut(batches: Iterator[tuple[pa.Array, pa.Array]], as_text: bool) -> Iterator[pa.Array]:
    def made(rows: list[tuple]) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(column) for column in zip(*rows)], ["n_bytes", "n_removed", "n_spans", "kept"])

    for texts, spans in batches:
        rows, size = [], 0
        for packed, found in zip(texts, spans):
            data = _expand(packed.as_py())
            merged = union([(s["start"], s["end"]) for s in found.as_py() or []])
            edges = [0, *(x for span in merged for x in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(data), len(data) - len(kept), len(merged), kept.decode("utf-8", "ignore") if as_text else kept))
            size += len(data)
            if size >= RETURNED_BYTES:
                yield made(rows)
                rows, size = [], 0
        if rows:
            yield made(rows)


def _cut_documents(docs: DataFrame, as_text: bool) -> DataFrame:
    """``row`` (columns of ``docs`` but ``text``), ``has_text``, ``doc_id`` and the struct ``cut`` of each row.

    What is left of a text is in ``cut.kept``, as bytes or ``as_text``.
    """
    text = F.coalesce("text", F.lit(""))
    rest = [c for c in docs.columns if c != "text"]
    keyed = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text)).alias("d"),
        (F.xxhash64(text).bitwiseAND((1 << 24) - 1) + F.when(F.col("doc_id").isNull(), _NO_ID).otherwise(0)).cast("int").alias("th"),
        text.alias("text"),
        F.col("text").isNotNull().alias("has_text"),
        F.struct(*rest).alias("row"),
    )
    found = keyed.select("d", "th", "text").mapInArrow(releasing(_send_anchors), "gram long, d long, th int, place long")
    data = F.coalesce(F.arrow_udf(releasing(_compress), "binary")("text"), F.lit(b""))
    base = keyed.select("d", "th", data.alias("data"), "has_text", "row")
    counts = found.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    flag = F.when(F.col("n") >= FREQUENT, F.lit(1 << 46)).otherwise(F.lit(0))
    places = (
        found.join(counts, "gram")
        .groupBy("d", "th")
        .agg(F.collect_set(F.col("place").bitwiseOR(flag)).alias("places"))
    )
    contexts = base.join(places, ["d", "th"]).select("d", "th", "data", "places").mapInPandas(releasing(_send_contexts), _ROW_TYPE)
    spans = (
        contexts.repartition("key")
        .sortWithinPartitions("key")
        .mapInPandas(releasing(_match_contexts), "d long, th int, start long, end long")
        .groupBy("d", "th")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )

    def cut_all(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return _cut(batches, as_text)

    cut = F.arrow_udf(releasing(cut_all), f"n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}")
    return base.join(spans, ["d", "th"], "left").select(
        "row", "has_text", F.when(F.col("th") < _NO_ID, F.col("d")).alias("doc_id"), cut("data", "spans").alias("cut")
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (bytes) of every row.

    Earlier means a smaller ``doc_id``, or the same document and an earlier start. Rows
    without ``doc_id`` come last. Rows sharing a ``doc_id`` are ordered by a hash of
    their texts; rows equal in both are one document, which does not repeat itself.
    Null texts are empty. Matches never cross texts, and are judged on the input.
    """
    return _cut_documents(docs, False).select("doc_id", "cut.*")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with every ``text`` cut as in ``remove_repeats``, and ``n_chars`` (if any) to match.

    A character of which a cut took some bytes goes as a whole. Null texts stay null,
    and a text of which nothing is left stays as an empty one.
    """
    cut = _cut_documents(docs, True).select("row", F.when(F.col("has_text"), F.col("cut.kept")).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[(new[c] if c in new else F.col("row")[c]).alias(c) for c in docs.columns])
