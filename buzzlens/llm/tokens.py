"""Token ids of whole texts, by a ``tokenizers`` file.

The library splits a normalized text into words and encodes each word alone, so a text
of plain Latin characters is encoded here by looking up its words, each of which the
library has encoded once. Every other text is handed to the library as it is.
"""

from __future__ import annotations

import os
import re

import numpy as np

from buzzlens.llm.words import Spellings, WordNumbers, slices

# Latin letters and numbers, after lower-casing.
_LETTERS = "a-zªµºß-öø-ÿā-įı-ňŊ-ž"
_NUMBERS = "0-9²³¹¼-¾"
# Characters that lower-casing and composition leave single, and spaces that all agree on.
_PLAIN = re.compile("[\t\n\r\x20-\x7e¡-¬®-įı-ňŊ-ž–—‘’“”…]*")
# The word pattern that the vocabulary was built with.
_WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^\\s{_LETTERS}{_NUMBERS}]+")


class WordTokenizer:
    """Encodes texts with a lower-casing word-level BPE file, without special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        self._special = [token.content for token in self._library.get_added_tokens_decoder().values()]
        names = map(self._library.id_to_token, range(self._library.get_vocab_size()))
        self._ends_word = np.array([name.endswith("</w>") for name in names])
        self._spellings = Spellings()
        self._numbers = WordNumbers(self._learn, self._spellings.clear)

    def _learn(self, new: list[str]) -> None:
        lines = [" ".join(new[i : i + 10_000]) for i in range(0, len(new), 10_000)]
        ids = np.concatenate([e.ids for e in self._library.encode_batch_fast(lines, add_special_tokens=False)])
        self._spellings.append(ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1))

    def _plain(self, text: str) -> bool:
        return _PLAIN.fullmatch(text) is not None and not any(token in text for token in self._special)

    def encode(self, texts):
        """An array of ids for each of ``texts`` (null: no ids), in order."""
        for part in slices(texts):
            plain = [self._plain(text) for text in part]
            found = [_WORDS.findall(text.lower()) if ok else [] for text, ok in zip(part, plain)]
            flat, length = self._spellings.spell(self._numbers.of([word for words in found for word in words]))
            ends = np.concatenate([[0], np.cumsum(length)])[np.cumsum([0, *map(len, found)])]
            for i, text in enumerate(part):
                if plain[i]:
                    yield flat[ends[i] : ends[i + 1]]
                else:
                    yield np.array(self._library.encode(text, add_special_tokens=False).ids, np.int32)
