"""Infilling against line cuts by a regular expression, and back to the exact text."""

import hashlib
import random
import re

import pytest

from buzzlens.llm.infill import LineIndex, fill_in_middle, restored


# Made up: every mix of line breaks, marks in the text, wide characters, a very long text.
TEXTS = [
    None, "", "\n", "one line", "a\nb\n", "\n\n\nä\n", "x <P> y\nz", "<S", "P>\n<", "😀\r\n漢字\n\x00", "end <M>", "<P",
    *("\n".join("wörd " * (i % 4) for i in range(n)) for n in (3, 8, 9, 64, 65, 700)), "line of text\n" * 40_000,
]


def lines_of(text):
    return re.findall(r"[^\n]*\n|[^\n]+", text)


def test_offsets_equal_the_lengths_of_the_lines_before():
    rng = random.Random(3)
    for text in [t or "" for t in TEXTS] + ["".join(rng.choices("a\nö", k=rng.randint(0, 300))) for _ in range(200)]:
        lines, index = lines_of(text), LineIndex(text)
        assert index.n == len(lines)
        ranks = range(len(lines) + 1) if len(lines) < 1_000 else rng.sample(range(len(lines)), 50)
        for rank in ranks:
            assert index.offset(rank) == sum(map(len, lines[:rank]))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i - 4, text, "plain", 1) for i, text in enumerate(TEXTS * 6)] + [(None, "a\nb\nc", "x", 2)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, form string, n int").repartition(3)


def cut(doc_id, text):
    """The contract of the operator in plain Python."""
    drawn = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, _, h4 = (int(drawn[k : k + 8], 16) for k in range(0, 32, 8))
    lines = lines_of(text)
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h4 % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_at_lines_and_restored(docs):
    made = fill_in_middle(docs)
    rows = made.select("*", restored("output", "form").alias("text")).collect()
    key = lambda row: tuple((x is None, x) for x in row)
    whole = [(r.doc_id, r.text or "") for r in docs.collect()]
    assert sorted([(r.doc_id, r.text, *r[1:6]) for r in rows], key=key) == sorted([(i, t, *cut(i, t)) for i, t in whole], key=key)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_share_of_infilled_texts(docs):
    assert {r.form for r in fill_in_middle(docs, infill_percent=0).collect()} == {"plain"}
    assert {r.form for r in fill_in_middle(docs, suffix_first_percent=100).collect()} == {"plain", "spm"}


def test_empty_table(docs):
    assert fill_in_middle(docs.where("false")).collect() == []
