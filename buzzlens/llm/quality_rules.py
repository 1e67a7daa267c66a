"""Line-first cleaning: judge lines, drop the failing ones, then judge what is left.

Every line of a text is tested by three rules. A line fails as

* punctuation: a quarter of its words or more carry runs of symbols or repeated
  marks, or it is a shout of capitals, or a fragment of few words with no end mark
  inside a longer text;
* navigation: separators such as ``|`` or ``>`` stand between its words as in a menu;
* boilerplate: it holds a phrase of site furniture, or repeats an earlier line.

Failing lines leave the text. It is kept if enough of its words stand in lines that pass.
Before that, a plain base test rejects texts of few words and texts made mostly of
repeated word triples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzlens.llm.words import releasing, text_parts, word_codes, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_KEPT_SHARE = 0.5

# Phrases of site furniture, lower case.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "cookie policy",
    "enable javascript",
    "privacy policy",
    "sign up for our newsletter",
    "skip to content",
    "terms of service",
    "terms of use",
)

_SYMBOLS = "#*$%&|<>"
# A mark said twice or more in a row.
_REPEATED_MARKS = tuple(2 * mark for mark in "#*$%&<>~^=_!?")
_SEPARATORS = tuple(f" {mark} " for mark in "|>»·•/")
_END_MARK = re.compile(r"""[.!?:;…。！？]["'”’»)\]]*\s*$""")
_BLANK = " \t\n\v\f\r"

VERDICT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept_share double, kept boolean, cleaned string"
)


def line_fails(line: str, n_words: int, long_text: bool, noise: list[str], separators: list[str]) -> bool:
    """Whether the punctuation, navigation or boilerplate rule removes a line.

    ``noise`` and ``separators`` are the repeated marks and menu separators that the
    whole text holds at all.
    """
    if 4 * sum(map(line.count, noise)) >= n_words:
        return True
    if n_words >= 5 and line.isupper():
        return True
    if long_text and n_words < 4 and not _END_MARK.search(line):
        return True
    if 5 * sum(map(line.count, separators)) >= n_words:
        return True
    lower = line.lower()
    return any(phrase in lower for phrase in BOILERPLATE)


def repeated_words(tokens: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more, first ones included."""
    n = len(tokens)
    if n < 4:
        return 0
    code = word_codes(tokens)
    pair = code[:-2] * n + code[1:-1]
    if n > 2_000_000:  # three codes no longer fit one 64-bit number
        pair = np.unique(pair, return_inverse=True)[1]
    _, which, count = np.unique(pair * n + code[2:], return_inverse=True, return_counts=True)
    starts = count[which] > 1
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift : n - 2 + shift] |= starts
    return int(covered.sum())


def judge(text: str | None) -> tuple:
    """The fields of ``VERDICT`` for one text; null counts as empty."""
    text = text or ""
    tokens = words(text)
    n = len(tokens)
    seen: set[str] = set()
    repeats = passed = 0
    left = []
    noise = [mark for mark in _REPEATED_MARKS if mark in text]
    separators = [mark for mark in _SEPARATORS if mark in text]
    for line in text.split("\n"):
        in_line = len(line.encode().split())
        if not in_line:
            left.append(line)
        elif line in seen:
            repeats += 1
        else:
            seen.add(line)
            if not line_fails(line, in_line, n >= MIN_WORDS, noise, separators):
                passed += in_line
                left.append(line)
    repeated = repeated_words(tokens)
    base_failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n
    share = passed / n if n else 0.0
    return (
        n,
        len(text) - sum(map(text.count, _BLANK)),
        sum(map(text.count, _SYMBOLS)),
        repeats,
        repeated,
        base_failed,
        share,
        not base_failed and share >= MIN_KEPT_SHARE,
        "\n".join(left),
    )


def _verdicts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    fields = [f.split()[0] for f in VERDICT.split(", ")]
    for texts in batches:
        for part in text_parts(texts):
            yield pa.StructArray.from_arrays([pa.array(values) for values in zip(*map(judge, part))], fields)


def quality_verdict(text: str | Column) -> Column:
    """A struct of counts, the verdict ``kept`` and the text ``cleaned`` of failing lines.

    Null and empty texts have no words, fail the base test and are not kept. Rows are
    judged one by one, so repeated rows get equal verdicts.
    """
    # Called non-deterministic so that Spark does not judge again to filter by the verdict.
    verdicts = F.arrow_udf(releasing(_verdicts), VERDICT).asNondeterministic()
    return verdicts(F.col(text) if isinstance(text, str) else text)


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row per document with its word, symbol and repetition counts and verdict."""
    verdict = docs.select("doc_id", quality_verdict("text").alias("v"))
    return verdict.select(
        "doc_id",
        "v.n_words",
        "v.word_chars",
        "v.n_symbols",
        "v.n_dup_lines",
        "v.n_repeat_words",
        "v.base_failed",
        "v.kept",
        "v.kept_share",
    )
