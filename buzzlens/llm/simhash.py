"""SimHash near-duplicates, found through signatures with one bit left out.

A text's fingerprint has each bit that is set in over half of the hashes of its word
shingles. Two fingerprints at most three bits apart differ by at most one bit in one of
their two 32-bit halves. So each half is indexed 32 times, each time without one of its
bits; fingerprints that are close share such a key, are met by an equality join, and
are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzlens.llm.groups import content_components, content_nodes
from buzzlens.llm.words import releasing, text_parts
from buzzlens.workfiles import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

_LANES = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number with each bit that is set in over half of ``hashes``.

    Eight counters share one 64-bit lane sum, in blocks small enough not to overflow.
    """
    n = len(hashes)
    if not n:
        return 0
    blocks = np.arange(0, n, 255)
    counts = np.empty((8, 8), np.int64)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, blocks)
        counts[:, bit] = sums.view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    return int(np.packbits((2 * counts > n).reshape(-1), bitorder="little").view("<u8")[0])


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 without words."""
    tokens = text.encode().lower().split() if text else []
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    k = min(shingle_words, len(tokens))
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[: len(tokens) - k + 1]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), (ends[k - 1 :] - 1).tolist())]
    return majority_bits(np.array(hashes, np.uint64))


def simhash(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed long; null and empty texts give 0."""

    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in text_parts(texts):
                yield pa.array(np.array([fingerprint(t, shingle_words) for t in part], np.uint64).astype(np.int64))

    return F.arrow_udf(releasing(hashed), "long")(F.col(text) if isinstance(text, str) else text)


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of ``node`` values whose ``fp`` differ in 1 to 3 bits.

    ``prints`` has one row per distinct ``fp``. Each pair is reported once, by the key
    that leaves out the only differing bit of a half (or its first bit, if none
    differs). The join is a sort-merge join: Spark sizes the 64 keys of a fingerprint
    by the one row they come from, and would broadcast them all.
    """
    keyed = prints.select("node", "fp", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("i")).select(
        "node",
        "fp",
        "i",
        F.expr(
            "(if(i < 32, fp, shiftrightunsigned(fp, 32)) & 4294967295L & ~shiftleft(1L, i % 32)) "
            "| shiftleft(cast(i AS bigint), 32)"
        ).alias("key"),
    )
    a, b = keyed.alias("a"), keyed.select("node", "fp", "key").hint("merge").alias("b")
    near = a.join(
        b,
        F.expr(
            f"a.key = b.key AND a.fp < b.fp AND bit_count(a.fp ^ b.fp) <= {MAX_BITS} AND a.i = "
            "CASE bit_count((a.fp ^ b.fp) & 4294967295L) "
            "WHEN 0 THEN 0 "
            "WHEN 1 THEN bit_count(((a.fp ^ b.fp) & 4294967295L) - 1) "
            "ELSE 32 + if(shiftrightunsigned(a.fp ^ b.fp, 32) = 0, 0, "
            "bit_count(shiftrightunsigned(a.fp ^ b.fp, 32) - 1)) END"
        ),
    )
    return near.select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` per row.

    Documents are linked if their fingerprints differ in at most three bits;
    ``component_id`` is the smallest ``doc_id`` that links reach. Equal fingerprints
    are one node of the graph, so copies are never paired with each other. Rows that
    share a ``doc_id`` are one document with several texts. Rows without ``doc_id``
    are fingerprinted, link nothing, and belong to the component of their fingerprint
    if another row has it (else null).
    """
    prints = stored(docs.select("doc_id", simhash("text").alias("fp")))
    nodes = content_nodes(prints, "doc_id", "fp")
    links = close_fingerprints(nodes.where(F.col("node").isNotNull()))
    component = content_components(prints, "doc_id", "fp", nodes, links)
    return prints.join(component.hint("merge"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
