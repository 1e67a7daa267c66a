"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

The distinct words of many texts lie in one flat array of symbols. In each round every
word finds its best pair (lowest rank, leftmost of equals), all words merge theirs at
once, and the array is compacted; words without a mergeable pair are done. One merge
per word and round keeps the order of the sequential algorithm, so results are equal.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from buzzlens.llm.words import Spellings, WordNumbers, slices

# Words merged together, and characters of text looked at together.
MERGED_WORDS = 50_000
SLICE_CHARS = 1_000_000

_SPACE = "▁"
_NO_RANK = np.int64(1) << 62


class PieceModel:
    """Pieces, merge table and byte ids of a ``sentencepiece`` BPE model with byte fallback."""

    def __init__(self, path: str):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(library.get_piece_size())
        names = {
            library.id_to_piece(i): i
            for i in ids
            if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))
        }
        # Characters that only occur inside pieces get numbers beyond the vocabulary.
        extra = sorted({c for name in names for c in name} - names.keys())
        symbols = names | dict(zip(extra, range(len(ids), len(ids) + len(extra))))
        self.size, self.span = len(ids), len(ids) + len(extra) + 1
        self.unknown = self.span - 1
        self.chars = np.full(sys.maxunicode + 1, self.unknown, np.int32)  # symbol of each code point
        single = [(ord(name), i) for name, i in symbols.items() if len(name) == 1]
        self.chars[[c for c, _ in single]] = [i for _, i in single]
        score = {name: library.get_score(i) for name, i in names.items()}
        rank = {s: r for r, s in enumerate(sorted(set(score.values()), reverse=True))}
        merges = [
            (symbols[name[:k]] * self.span + symbols[name[k:]], rank[score[name]], i)
            for name, i in names.items()
            for k in range(1, len(name))
            if name[:k] in symbols and name[k:] in symbols
        ]
        table = np.array(sorted(merges), np.int64).reshape(-1, 3)
        self.pairs, self.ranks, self.merged = table[:, 0], table[:, 1], table[:, 2]
        self.bytes = np.zeros(256, np.int64)
        spelled = [b""] * len(ids)
        for i in ids:
            if library.is_byte(i):
                value = int(library.id_to_piece(i)[1:-1], 16)
                self.bytes[value], spelled[i] = i, bytes([value])
            elif not library.is_control(i):
                spelled[i] = library.id_to_piece(i).replace(_SPACE, " ").encode()
        self.text = Spellings()
        length = np.fromiter(map(len, spelled), np.int64, len(spelled))
        self.text.append(np.frombuffer(b"".join(spelled), np.uint8), length)
        joined = "".join(name for name in names if len(name) > 1)
        # White space that no longer piece holds stands alone, besides words.
        alone = "".join(c for c in "\n\t" if c not in joined)
        self._words = re.compile(f"[{alone}]|{_SPACE}*[^{_SPACE}{alone}]+|{_SPACE}+" if alone else f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")

    def words(self, text: str) -> list[str]:
        """Parts of a text, spaces as marks, that no merge can cross."""
        return self._words.findall(_SPACE + text.replace(" ", _SPACE)) if text else []

    def _best(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each symbol with the next one of its word."""
        key = symbols[:-1] * self.span + symbols[1:]
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        fits = (self.pairs[at] == key) & (word[:-1] == word[1:])
        return np.append(np.where(fits, self.ranks[at], _NO_RANK), _NO_RANK), np.append(self.merged[at], 0)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``words`` end to end, and how many each has."""
        length = np.fromiter(map(len, words), np.int64, len(words))
        every = "".join(words)
        symbols = self.chars[np.frombuffer(every.encode("utf-32-le"), np.uint32)].astype(np.int64)
        char = np.arange(len(every))  # where each symbol begins, for characters without id
        word = np.repeat(np.arange(len(words)), length)
        done = []
        while len(symbols):
            rank, result = self._best(symbols, word) if len(symbols) > 1 else (np.array([_NO_RANK]), np.array([0]))
            heads = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.minimum.reduceat(rank, heads)
            size = np.diff(heads, append=len(word))
            finished = np.repeat(lowest == _NO_RANK, size)
            done.append((word[finished], symbols[finished], char[finished]))
            # The leftmost pair of lowest rank in each word that goes on.
            hits = np.flatnonzero((rank == np.repeat(lowest, size)) & ~finished)
            hits = hits[np.diff(word[hits], prepend=-1) != 0]
            symbols[hits] = result[hits]
            keep = ~finished
            keep[hits + 1] = False
            symbols, char, word = symbols[keep], char[keep], word[keep]
        word, symbols, char = (np.concatenate(x) for x in zip(*done)) if done else (np.empty(0, np.int64),) * 3
        order = np.argsort(word, kind="stable")
        word, symbols, char = word[order], symbols[order], char[order]
        missing = np.flatnonzero(symbols >= self.size)
        if len(missing):
            spelled = [self.bytes[list(every[c].encode())] for c in char[missing]]
            times = np.ones(len(symbols), np.int64)
            times[missing] = [len(s) for s in spelled]
            word, symbols = np.repeat(word, times), np.repeat(symbols, times)
            symbols[np.repeat(np.isin(np.arange(len(times)), missing), times)] = np.concatenate(spelled)
        return symbols, np.bincount(word, minlength=len(words))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts before it."""
        flat, _ = self.text.spell(ids)
        return flat.astype(np.uint8).tobytes().decode("utf-8", "replace").removeprefix(" ")


class PieceEncoder:
    """Encodes texts, looking up words that it has merged before."""

    def __init__(self, path: str):
        self.model = PieceModel(path)
        self._spellings = Spellings()
        self._numbers = WordNumbers(self._learn, self._spellings.clear)

    def _learn(self, new: list[str]) -> None:
        for i in range(0, len(new), MERGED_WORDS):
            self._spellings.append(*self.model.merge(new[i : i + MERGED_WORDS]))

    def encode(self, texts):
        """An array of ids for each of ``texts`` (null: no ids), in order."""
        for part in slices(texts, SLICE_CHARS):
            found = [self.model.words(text) for text in part]
            flat, length = self._spellings.spell(self._numbers.of([word for words in found for word in words]))
            ends = np.concatenate([[0], np.cumsum(length)])[np.cumsum([0, *map(len, found)])]
            for a, b in zip(ends[:-1], ends[1:]):
                yield flat[a:b]


def _parts(batches: Iterator[pd.Series]) -> Iterator[list[str]]:
    """The texts of all batches in smaller lists, so that few results wait in memory."""
    for texts in batches:
        yield from slices(texts, SLICE_CHARS)


def piece_ids(text: str | Column, model_path: str) -> Column:
    """Ids of a text column, without begin or end ids; null and empty texts have none."""

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = PieceEncoder(model_path)
        for part in _parts(batches):
            yield pd.Series(list(encoder.encode(part)), dtype=object)

    return F.pandas_udf(encode, "array<int>")(F.col(text) if isinstance(text, str) else text)


def piece_text(ids: str | Column, model_path: str) -> Column:
    """The text that a column of ids stands for."""

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = PieceModel(model_path)
        for arrays in batches:
            yield pd.Series([model.decode(np.asarray(ids, np.int64)) for ids in arrays], dtype=object)

    return F.pandas_udf(decode, "string")(F.col(ids) if isinstance(ids, str) else ids)


def piece_round_trip(text: str | Column, model_path: str) -> Column:
    """Struct of the ``ids`` of a text column and the ``text`` they decode to.

    Spark would encode every text twice if ``piece_text`` took the result of
    ``piece_ids`` and both were selected.
    """

    def there_and_back(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = PieceEncoder(model_path)
        for part in _parts(batches):
            ids = list(encoder.encode(part))
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "text": [encoder.model.decode(i) for i in ids]})

    return F.pandas_udf(there_and_back, "ids array<int>, text string")(F.col(text) if isinstance(text, str) else text)
