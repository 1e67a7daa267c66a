"""Words as maximal runs of bytes other than space and the controls tab to carriage return."""

from __future__ import annotations

import ctypes
import functools
from itertools import repeat

import numpy as np
import pyarrow as pa


def words(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8; none for null.

    ``bytes.split`` cuts at exactly 0x20 and 0x09-0x0D, where ``str.split`` would also
    cut at other Unicode spaces.
    """
    return text.encode().split() if text else []


def word_codes(tokens: list[bytes]) -> np.ndarray:
    """One number per word, equal for equal words, below the number of words."""
    place = dict(zip(tokens, range(len(tokens))))
    return np.fromiter(map(place.__getitem__, tokens), np.int64, len(tokens))


def slices(texts, chars: int = 4_000_000):
    """Consecutive lists of ``texts`` (null as empty) of about ``chars`` characters each.

    Work that holds every word of a slice at once stays within bounded memory; one
    text is never divided.
    """
    part, size = [], 0
    for text in texts:
        part.append("" if text is None else text)
        size += len(part[-1])
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def text_parts(column: pa.Array, chars: int = 500_000):
    """The texts of an Arrow column in ``slices``, of which one at a time becomes strings."""
    return slices((text.as_py() for text in column), chars)


def releasing(work):
    """``work``, a generator over batches, that hands freed memory back to the system at its end.

    Spark keeps a task's Python process for later tasks, and with it all that the process
    once needed.
    """

    @functools.wraps(work)
    def run(batches):
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
        if trim:
            trim(0)

    return run


class WordNumbers:
    """Numbers words as they come and asks ``learn`` once about each batch of new ones.

    ``learn`` gets a list of words and returns nothing; it appends what it finds out
    about them to the caller's own arrays, in order. When ``limit`` words are known,
    ``forget`` is called and numbering starts again, so memory stays bounded.
    """

    def __init__(self, learn, forget, limit: int = 600_000):
        self._known: dict[str, int] = {}
        self._learn, self._forget, self._limit = learn, forget, limit

    def of(self, tokens: list[str]) -> np.ndarray:
        """The numbers of ``tokens``; numbers from earlier calls may have lapsed."""
        numbers = self._look_up(tokens)
        missing = np.flatnonzero(numbers < 0).tolist()
        if missing:
            new = list(dict.fromkeys(tokens[i] for i in missing))
            if len(self._known) + len(new) > self._limit:
                self._known.clear()
                self._forget()
                missing, new = range(len(tokens)), list(dict.fromkeys(tokens))
            self._learn(new)
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
            numbers[missing] = self._look_up([tokens[i] for i in missing])
        return numbers

    def _look_up(self, tokens: list[str]) -> np.ndarray:
        return np.fromiter(map(self._known.get, tokens, repeat(-1)), np.int64, len(tokens))


class Spellings:
    """Number sequences of varying length, one per word, laid end to end."""

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        self.flat = np.empty(0, np.int32)
        self.start = np.empty(0, np.int64)
        self.length = np.empty(0, np.int64)

    def append(self, flat: np.ndarray, length: np.ndarray) -> None:
        """Adds words whose numbers follow each other in ``flat``."""
        first = len(self.flat) + np.cumsum(length) - length
        self.flat = np.concatenate([self.flat, flat.astype(np.int32)])
        self.start = np.concatenate([self.start, first])
        self.length = np.concatenate([self.length, length])

    def spell(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequences of the given words joined, and the length of each."""
        length = self.length[numbers]
        ends = np.cumsum(length)
        total = int(ends[-1]) if len(ends) else 0
        return self.flat[np.repeat(self.start[numbers] - ends + length, length) + np.arange(total)], length
