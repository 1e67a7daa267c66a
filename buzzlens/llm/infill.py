"""Texts rearranged for fill-in-the-middle training, cut at whole lines.

Two cuts divide a text's lines into prefix, middle and suffix. Where a cut lies in the
text is looked up in a skip list over the lines: every lane above the first has one link
for several links of the lane below, and each link knows how many lines and how many code
points it passes. Walking down the lanes by these widths reaches any line in a logarithmic
number of steps and gives its exact place, which may be far into a very long text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
# Links of a lane that one link of the next lane passes.
FANOUT = 8


class LineIndex:
    """A skip list over the lines of a text, each with its line break."""

    def __init__(self, text: str):
        chars = np.fromiter(map(len, text.split("\n")), np.int64) + 1
        chars[-1] -= 1
        if not chars[-1]:  # the text is empty or ends with a line break
            chars = chars[:-1]
        units = np.ones(len(chars), np.int64)
        self.n = len(chars)
        self.lanes = [(units.tolist(), chars.tolist())]
        while len(units) > FANOUT:
            heads = np.arange(0, len(units), FANOUT)
            units, chars = np.add.reduceat(units, heads), np.add.reduceat(chars, heads)
            self.lanes.append((units.tolist(), chars.tolist()))

    def offset(self, rank: int) -> int:
        """How many code points the first ``rank`` lines have."""
        link = passed = place = 0
        for units, chars in reversed(self.lanes):
            link *= FANOUT
            while link < len(units) and passed + units[link] <= rank:
                passed += units[link]
                place += chars[link]
                link += 1
        return place


def _rearrange(
    batches: Iterator[tuple[pd.Series, ...]], infill_percent: int, suffix_first_percent: int
) -> Iterator[pd.DataFrame]:
    for text, *draws in batches:
        rows = []
        for whole, first, second, infill, order in zip(text, *draws):
            lines = LineIndex(whole)
            if not whole or infill % 100 >= infill_percent or any(mark in whole for mark in (PREFIX, SUFFIX, MIDDLE)):
                rows.append((lines.n, "plain", None, None, whole))
                continue
            a, b = sorted(lines.offset(draw % (lines.n + 1)) for draw in (first, second))
            prefix, middle, suffix = whole[:a], whole[a:b], whole[b:]
            if order % 100 < suffix_first_percent:
                form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
            else:
                form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
            rows.append((lines.n, form, a, b - a, output))
        made = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        yield made.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})


def fill_in_middle(
    docs: DataFrame, seed: int = SEED, infill_percent: int = 100, suffix_first_percent: int = 50
) -> DataFrame:
    """``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output`` of every row.

    ``n`` counts the lines. A text takes the form ``psm`` (prefix, suffix, middle) or
    ``spm`` (suffix first), each part after its mark. It stays as it is (``plain``, with
    null widths) if it is empty or null, already holds a mark, or is not among the
    ``infill_percent``. Cuts and form depend on ``seed`` and ``doc_id`` alone, so repeated
    ids are cut at the same draws; rows without an id share one draw. Other columns are
    not read.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(drawn, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]

    def rearrange(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        return _rearrange(batches, infill_percent, suffix_first_percent)

    kinds = "n long, form string, prefix_chars long, middle_chars long, output string"
    made = F.pandas_udf(rearrange, kinds)(F.coalesce("text", F.lit("")), *draws)
    return docs.select("doc_id", made.alias("made")).select("doc_id", "made.*")


def restored(output: str | Column, form: str | Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    whole, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    # Before the first mark there is nothing.
    parts = F.split(whole, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(whole)
    )
