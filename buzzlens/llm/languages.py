"""Language identification by unigram pieces, summed over all segmentations.

A word can be cut into pieces of a public vocabulary in many ways. Each language gives
every piece a probability; a word's probability is the sum over all its segmentations
of the product of their pieces, which a forward pass over the word's characters adds
up. The piece probabilities are learned by expectation maximization from texts whose
language is known. A text's language is the one that makes its words likeliest.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzlens.llm.words import WordNumbers, releasing, slices, text_parts
from buzzlens.workfiles import stored

UNKNOWN = "und"
# Texts to learn from, per language; a hash of the id picks them if there are more.
MAX_TRAINING_TEXTS = 1_000
ROUNDS = 3
SMOOTHING = 0.1
# Longer runs of letters are scored in stretches of this many characters.
MAX_WORD = 48
# Words whose segmentations are held in memory at once.
LATTICE_WORDS = 4_000
# Words whose scores a task keeps for later texts.
REMEMBERED_WORDS = 250_000
# Path sums are kept multiplied by this for each character passed. The product of many
# rare pieces would be 0 without it; a whole stretch stays below the largest double.
PER_CHARACTER = 2.0**20

_WORD_START = "▁"
# What is no letter becomes a space, for ASCII; other bytes stay.
_SPACED = bytes(i if i > 127 or chr(i).isalpha() else 32 for i in range(256))


def vocabulary_pieces(path: str) -> list[str]:
    """The distinct lower-case pieces of a ``sentencepiece`` model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = {
        model.id_to_piece(i).lower()
        for i in range(model.get_piece_size())
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
    }
    return sorted(names)


def letter_words(text: str) -> list[bytes]:
    """Runs of letters in lower case, as UTF-8, long ones in stretches."""
    text = text.lower()
    if not text.isascii():
        for char in set(text):
            if not (char.isascii() or char.isalpha()):
                text = text.replace(char, " ")
    found = text.encode().translate(_SPACED).split()
    if not found or len(max(found, key=len)) <= MAX_WORD:
        return found
    whole = [word.decode() for word in found]
    return [word[i : i + MAX_WORD].encode() for word in whole for i in range(0, len(word), MAX_WORD)]


class Pieces:
    """A vocabulary as a tree of characters, walked for many positions at once."""

    def __init__(self, names: list[str]):
        prefixes = sorted({name[:k] for name in names for k in range(len(name) + 1)} | {""})
        state = dict(zip(prefixes, range(len(prefixes))))
        arcs = sorted((state[p[:-1]] << 32 | ord(p[-1]), state[p]) for p in prefixes if p)
        self.arcs, self.heads = np.array(arcs, np.int64).reshape(-1, 2).T.copy()
        self.piece = np.full(len(prefixes), -1)
        self.piece[[state[name] for name in names]] = np.arange(len(names))
        self.unknown = len(names)

    def step(self, states: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """The state after each character, or -1 where no piece goes on like that."""
        if not len(self.arcs):
            return np.full(len(states), -1)
        key = states << 32 | chars
        at = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
        return np.where(self.arcs[at] == key, self.heads[at], -1)


class Lattice:
    """All ways to cut a list of words into pieces: one edge per piece occurrence."""

    def __init__(self, words: list[bytes], pieces: Pieces):
        marked = [_WORD_START + word.decode() for word in words]
        length = np.fromiter(map(len, marked), np.int64, len(marked))
        self.last = np.cumsum(length + 1) - 1
        self.first = self.last - length
        chars = np.frombuffer((" ".join(marked) + " ").encode("utf-32-le"), np.uint32).astype(np.int64)
        start = np.delete(np.arange(len(chars)), self.last)
        node, state = start, np.zeros(len(start), np.int64)
        edges = []
        while len(start):
            state = pieces.step(state, chars[node])
            node = node + 1
            piece = np.where(state >= 0, pieces.piece[state], -1)
            if not edges:  # any single character is a piece
                piece[piece < 0] = pieces.unknown
            used = piece >= 0
            edges.append((start[used], node[used], piece[used]))
            # The space after a word is in no piece, so no path leaves its word.
            on = state >= 0
            start, node, state = start[on], node[on], state[on]
        self.start, self.end, self.piece = (np.concatenate(x) for x in zip(*edges))
        self.scale = PER_CHARACTER ** (self.end - self.start)[:, None]
        self._place = np.arange(len(chars)) - np.repeat(self.first, length + 1)

    def _steps(self, node: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Edges by the place of their ``node`` in its word, with where each node begins."""
        place = self._place[node]
        order = np.argsort(place * len(self._place) + node, kind="stable")
        cuts = np.flatnonzero(np.diff(place[order], prepend=-1, append=-1))
        steps = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            edges = order[a:b]
            steps.append((edges, np.flatnonzero(np.diff(node[edges], prepend=-1))))
        return steps

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """For each node and language, the scaled sum over all paths from its word's start."""
        total = np.zeros((int(self.last[-1]) + 1, weights.shape[1]))
        total[self.first] = 1.0
        for edges, heads in self._steps(self.end):
            moved = total[self.start[edges]] * weights[self.piece[edges]] * self.scale[edges]
            total[self.end[edges[heads]]] = np.add.reduceat(moved, heads)
        return total

    def backward(self, weights: np.ndarray) -> np.ndarray:
        """For each node and language, the scaled sum over all paths to its word's end."""
        total = np.zeros((int(self.last[-1]) + 1, weights.shape[1]))
        total[self.last] = 1.0
        for edges, heads in reversed(self._steps(self.start)):
            moved = total[self.end[edges]] * weights[self.piece[edges]] * self.scale[edges]
            total[self.start[edges[heads]]] = np.add.reduceat(moved, heads)
        return total


@dataclass
class LanguageModel:
    """Piece probabilities, one row per piece and a last one for unknown characters."""

    languages: list[str]
    pieces: Pieces
    weights: np.ndarray

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Log-probability of each word in each language."""
        lattice = Lattice(words, self.pieces)
        passed = (lattice.last - lattice.first)[:, None]
        return np.log(lattice.forward(self.weights)[lattice.last]) - passed * np.log(PER_CHARACTER)

    def expected_counts(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each language is expected to use each piece in counted words."""
        lattice = Lattice(words, self.pieces)
        forward, backward = lattice.forward(self.weights), lattice.backward(self.weights)
        node_word = np.searchsorted(lattice.last, lattice.start)
        share = counts / forward[lattice.last]
        edge = self.weights[lattice.piece] * lattice.scale
        used = forward[lattice.start] * edge * backward[lattice.end] * share[node_word]
        return np.stack([np.bincount(lattice.piece, used[:, k], len(self.weights)) for k in range(used.shape[1])], 1)


def _training_words(texts: DataFrame, languages: list[str]) -> DataFrame:
    """``word`` and ``counts`` (one per language) over the training texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                for part in slices(rows["text"]):
                    found = Counter(word for text in part for word in letter_words(text))
                    yield pd.DataFrame({"lang": lang, "word": list(found.keys()), "n": list(found.values())})

    words = texts.select("lang", "text").mapInPandas(releasing(count), "lang string, word binary, n long")
    return words.groupBy("word").agg(
        F.array(*[F.sum(F.when(F.col("lang") == name, F.col("n")).otherwise(0)).cast("double") for name in languages]).alias("counts")
    )


def train(texts: DataFrame, pieces_path: str, max_texts: int = MAX_TRAINING_TEXTS) -> LanguageModel:
    """Learns from ``texts`` (``doc_id``, ``text``, ``lang``); rows with a null are left out.

    Takes up to about ``max_texts`` texts of each language. The counted words stay
    distributed; what returns to the driver in each round is one expected count per
    piece and language.
    """
    spark = texts.sparkSession
    known = texts.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    names = vocabulary_pieces(pieces_path)
    pieces = Pieces(names)
    model = LanguageModel(languages, pieces, np.full((len(names) + 1, len(languages)), 1.0 / (len(names) + 1)))
    if not languages:
        return model
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, max_texts / n)]), F.col("lang"))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    words = stored(_training_words(picked, languages))
    for _ in range(ROUNDS):
        shared = spark.sparkContext.broadcast(model)

        def expect(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(shared.value.weights)
            for batch in batches:
                for i in range(0, len(batch), LATTICE_WORDS):
                    part = batch.iloc[i : i + LATTICE_WORDS]
                    total += shared.value.expected_counts(part["word"].tolist(), np.stack(part["counts"]))
            used = np.flatnonzero(total.any(1))
            yield pd.DataFrame({"piece": used, "counts": list(total[used])})

        sums = words.mapInPandas(releasing(expect), "piece long, counts array<double>").groupBy("piece").agg(
            *[F.sum(F.col("counts")[k]).alias(f"c{k}") for k in range(len(languages))]
        )
        found = sums.toPandas()
        counts = np.full_like(model.weights, SMOOTHING)
        counts[found["piece"].to_numpy(np.int64)] += found.drop(columns="piece").to_numpy(float)
        model = LanguageModel(languages, pieces, counts / counts.sum(0))
    return model


def predict_language(text: str | Column, model: LanguageModel, spark) -> Column:
    """Struct of ``lang_pred`` and ``score``, the probability of that language.

    Null texts and texts without a letter are ``und`` with score 0; so is every text
    if the model has learned no language. Languages are equally likely beforehand, and
    equal scores go to the first in alphabetical order. A text in a script that no
    language was learned in gets the language that finds it least unlikely. Rows are
    judged one by one, so repeated rows get equal predictions.
    """
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        table = [np.empty((0, len(model.languages)))]

        def learn(new: list[bytes]) -> None:
            parts = [model.word_scores(new[i : i + LATTICE_WORDS]) for i in range(0, len(new), LATTICE_WORDS)]
            table[0] = np.concatenate([table[0], *parts])

        def forget() -> None:
            table[0] = np.empty((0, len(model.languages)))

        def judge(texts: list[str]) -> pa.Array:
            found = [letter_words(text) if model.languages else [] for text in texts]
            length = np.fromiter(map(len, found), np.int64, len(found))
            scores = table_rows([word for words in found for word in words])
            text = np.repeat(np.arange(len(found)), length)
            total = np.stack([np.bincount(text, column, len(found)) for column in scores.T] or [np.zeros(len(found))], 1)
            best = np.where(length > 0, total.argmax(1), len(model.languages))
            sure = 1.0 / np.exp(total - total.max(1, keepdims=True)).sum(1)
            return pa.StructArray.from_arrays([pa.array(names[best]), np.where(length > 0, sure, 0.0)], ["lang_pred", "score"])

        def table_rows(words: list[bytes]) -> np.ndarray:
            rows = numbers.of(words)
            return table[0][rows]

        numbers = WordNumbers(learn, forget, REMEMBERED_WORDS)
        for texts in batches:
            yield from map(judge, text_parts(texts))

    # Called non-deterministic so that Spark does not predict again to filter by the result.
    judge_texts = F.arrow_udf(releasing(predict), "lang_pred string, score double").asNondeterministic()
    return judge_texts(F.col(text) if isinstance(text, str) else text)


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a hash of the id puts a row into ``fold``; rows without id are in none."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def pieces_file(folder: str | None = None) -> str:
    """The public vocabulary file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def identify(docs: DataFrame, pieces_path: str | None = None) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every document.

    Every fifth document by a hash of its id is held out from learning, and so are
    documents without an id.
    """
    model = train(docs.where(F.col("doc_id").isNotNull() & ~held_out("doc_id", 5, 0)), pieces_path or pieces_file())
    judged = docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), predict_language("text", model, docs.sparkSession).alias("p"))
    return judged.select("doc_id", "held_out", "p.lang_pred", "p.score")
