"""Ranked search for the documents that best match each of a set of texts.

Each task turns a block of documents into impact lists: per query term, the documents
that hold it, those first to which it gives most. A query reads its lists from the top,
all at the same depth. For every document that it meets it looks up at once what the
other lists give, and where in them it stands. So each list has a best position, up to
which every document is known, often beyond the depth that was read. A document not met
yet stands behind all best positions, and what the lists give there adds up to a bound on
its score. Reading stops when that bound is strictly below the last of the best scores,
so documents that tie with it are all seen.

The best scores carry over from block to block, which lets later blocks stop sooner, and
only each task's best rows are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzlens.operators.ordered import top_k_per_group
from buzzlens.workfiles import stored

TOP = 20
# About how many characters of query texts are searched for in one pass over the documents.
QUERY_CHARS = 5_000_000
# Texts are cut into terms in stretches of about this many bytes.
STRETCH = 4_000_000
# Positions of each list that a query reads first; each later step doubles them.
FIRST_STEP = 32

# ASCII letters in lower case, digits and all other bytes as they are, the rest as spaces.
_TERM_BYTES = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256)).lower()


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of ``text`` in order, in lists of bounded size; none for null."""
    data = (text or "").encode().translate(_TERM_BYTES)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + STRETCH)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end, one range after the other."""
    length = end - start
    return np.repeat(end - np.cumsum(length), length) + np.arange(length.sum())


@dataclass
class Corpus:
    """What weights depend on: documents with a term, all their terms, weight per query term."""

    n_documents: int
    n_terms: int
    weights: np.ndarray

    def impacts(self, length: np.ndarray, owner: np.ndarray, term: np.ndarray, count: np.ndarray) -> np.ndarray:
        """What ``count`` uses of ``term`` give document ``owner``, which has ``length`` terms."""
        # Whole numbers of any size: length times documents can exceed 64 bits.
        scaled = [75 + 25 * n * self.n_documents // self.n_terms for n in length.tolist()]
        return self.weights[term] * (1_000_000_000 * count // (1_000 * count + 12 * np.array(scaled, np.int64)[owner]))


class ImpactLists:
    """Per term, its documents by falling impact; per document, its places in these lists."""

    def __init__(self, n_docs: int, n_terms: int, owner: np.ndarray, term: np.ndarray, impact: np.ndarray):
        order = np.lexsort((-impact, term))
        self.document, self.term, self.impact = owner[order], term[order], impact[order]
        self.start = np.searchsorted(self.term, np.arange(n_terms + 1))
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.first = np.searchsorted(owner, np.arange(n_docs + 1))

    def search(self, query: np.ndarray, uses: np.ndarray, merge, kth) -> None:
        """Hands documents and their scores to ``merge`` until none left can reach ``kth()``."""
        weight = np.zeros(len(self.start), np.int64)
        weight[query] = uses
        begin, end = self.start[query], self.start[query + 1]
        best, depth, step = begin.copy(), 0, FIRST_STEP
        unseen = np.ones(len(self.place) + 1, bool)
        met = np.zeros(len(self.first), bool)
        while (best < end).any():
            read = ranges(np.minimum(begin + depth, end), np.minimum(begin + depth + step, end))
            new = np.unique(self.document[read])
            new = new[~met[new]]
            if len(new):
                met[new] = True
                # Direct access: every place of the new documents, in all lists.
                length = self.first[new + 1] - self.first[new]
                places = self.place[ranges(self.first[new], self.first[new + 1])]
                unseen[places] = False
                gain = self.impact[places] * weight[self.term[places]]
                merge(new, np.add.reduceat(gain, np.cumsum(length) - length))
            # Best positions: move each list on past all that is known.
            for i in np.flatnonzero(best < end):
                ahead = unseen[best[i] : end[i]]
                skipped = int(ahead.argmax())
                best[i] = best[i] + skipped if ahead[skipped] else end[i]
            bound = np.where(best < end, self.impact[best - 1] * uses, 0).sum()
            if bound < kth():
                return
            depth, step = depth + step, 2 * step


def _search_blocks(
    batches: Iterator[pd.DataFrame], queries: list[tuple[np.ndarray, np.ndarray]], corpus: Corpus, top: int
) -> Iterator[pd.DataFrame]:
    empty = np.empty(0, np.int64)
    # Per query the best rows so far: score, whether the id is missing, id.
    best = [(empty, empty, empty)] * len(queries)
    for batch in batches:
        size = batch["terms"].map(len).to_numpy(np.int64)
        owner = np.repeat(np.arange(len(batch)), size)
        term = np.concatenate([empty, *batch["terms"]]).astype(np.int64)
        count = np.concatenate([empty, *batch["counts"]]).astype(np.int64)
        impact = corpus.impacts(batch["n"].to_numpy(), owner, term, count)
        lists = ImpactLists(len(batch), len(corpus.weights), owner, term, impact)
        unnamed, ids = batch["unnamed"].to_numpy(np.int64), batch["id"].to_numpy()
        for number, (query, uses) in enumerate(queries):

            def merge(new: np.ndarray, score: np.ndarray) -> None:
                if len(best[number][0]) == top:
                    good = score >= best[number][0][-1]
                else:
                    good = score > 0
                if good.any():
                    added = score[good], unnamed[new[good]], ids[new[good]]
                    rows = [np.concatenate(pair) for pair in zip(best[number], added)]
                    order = np.lexsort((rows[2], rows[1], -rows[0]))[:top]
                    best[number] = tuple(column[order] for column in rows)

            def kth() -> int:
                return best[number][0][-1] if len(best[number][0]) == top else 0

            lists.search(query, uses, merge, kth)
    for number, (score, unnamed, ids) in enumerate(best):
        yield pd.DataFrame({"query": number, "score": score, "unnamed": unnamed > 0, "id": ids})


def _search(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    spark = docs.sparkSession
    texts = items.collect()
    used = [Counter(term for part in terms(item["text"]) for term in part) for item in texts]
    numbers = {term: i for i, term in enumerate(dict.fromkeys(term for found in used for term in found))}
    queries = [
        (np.array([numbers[term] for term in found], np.int64), np.array(list(found.values()), np.int64)) for found in used
    ]
    shared = spark.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = shared.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                n, found = 0, Counter()
                for part in terms(text):
                    n += len(part)
                    found.update(map(numbers.get, part))
                found.pop(None, None)
                rows.append((n, list(found.keys()), list(found.values())))
            counted = pd.DataFrame(rows, columns=["n", "terms", "counts"])
            yield batch[["id", "unnamed"]].assign(**{c: counted[c].to_numpy() for c in counted})

    # An id beside a missing one would pass through pandas as a rounded number.
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.col("doc_id").isNull().alias("unnamed"), "text"
    )
    counted = stored(rows.mapInPandas(count, "id long, unnamed boolean, n long, terms array<int>, counts array<long>"))
    size = counted.where("n > 0").agg(F.count(F.lit(1)).alias("n"), F.sum("n").alias("terms")).first()
    holding = np.zeros(len(numbers), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    weights = [math.floor(1_000 * math.log((2 * size["n"] + 2) / (2 * n + 1))) for n in holding.tolist()]
    corpus = Corpus(size["n"], size["terms"] or 1, np.array(weights, np.int64))
    plan = spark.sparkContext.broadcast((queries, corpus))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _search_blocks(batches, *plan.value, top)

    found = counted.where(F.size("terms") > 0).mapInPandas(search, "query int, score long, unnamed boolean, id long")
    order = [F.col("score").desc(), F.col("unnamed"), F.col("id")]
    ranked = top_k_per_group(found, ["query"], order, top)
    names = spark.createDataFrame(
        [(i, item["item_id"]) for i, item in enumerate(texts)], f"query int, item_id {items.schema['item_id'].dataType.simpleString()}"
    )
    return ranked.join(F.broadcast(names), "query").select(
        "item_id", F.col("rank").cast("int"), F.when(~F.col("unnamed"), F.col("id")).alias("doc_id"), "score"
    )


def best_matches(docs: DataFrame, items: DataFrame, top: int = TOP, query_chars: int = QUERY_CHARS) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id``, ``score`` of the ``top`` documents for each item.

    A term of an item gives a document more, the rarer it is and the oftener the document
    uses it, less in longer documents. Only scores above 0 count, and equal ones go to the
    smaller ``doc_id``, rows without an id last. Each row of ``docs`` is a document, so
    repeated rows rank side by side. Equal rows of ``items`` are one item; rows that share
    only the ``item_id`` are ranked apart. Items without a term (or null) find nothing.

    The items of one pass are broadcast, so they are divided into passes of about
    ``query_chars`` characters; each pass reads all documents.
    """
    items = stored(items.select("item_id", "text").where(F.length("text") > 0).distinct())
    passes = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / query_chars) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = _search(docs, items.where(part == 0), top)
    for i in range(1, passes):
        found = found.union(_search(docs, items.where(part == i), top))
    return found
