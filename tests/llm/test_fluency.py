"""The backoff automaton against a plain recursive definition of the same probabilities."""

import collections
import math
import random
import zlib

import numpy as np
import pytest

from buzzlens.llm import fluency

END = b"<end>"


class PlainModel:
    """Counts in dictionaries, and a recursion from long histories to short ones."""

    def __init__(self, texts):
        self.counts = collections.Counter()
        for text in texts:
            tokens = words_of(text)
            for i, word in enumerate(tokens):
                history = ([END] + tokens[:i])[-2:]
                for start in range(len(history) + 1):
                    self.counts[*history[start:], word] += 1
        single = {k: n for k, n in self.counts.items() if len(k) == 1}
        self.total, self.distinct = sum(single.values()), len(single)

    def chance(self, history, word):
        if not history:
            return (self.counts[word,] + 0.5) / (self.total + 0.5 * (self.distinct + 1))
        seen = self.counts[tuple(history)]
        aside = (seen + 1) ** fluency.ASIDE[len(history) - 1]
        return (self.counts[*history, word] + aside * self.chance(history[1:], word)) / (seen + aside)

    def score(self, text):
        tokens = words_of(text)
        return sum(math.log10(self.chance(([END] + tokens[:i])[-2:], word)) for i, word in enumerate(tokens))


def words_of(text):
    return [*(text or "").encode().lower().split(), END]


@pytest.fixture(params=[1, 3, 8192])
def readers(request, monkeypatch):
    monkeypatch.setattr(fluency, "READERS", request.param)


def made_up_texts(n=120):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("a b c d e f g".split(), k=rng.randrange(12))) for _ in range(n)]
    return [*texts, None, "", "  \t", "A b\u00a0C", "x", "x", "a b c " * 400, "never seen before"]


def test_scores_equal_a_recursive_backoff(spark, readers, monkeypatch):
    monkeypatch.setattr(fluency, "BLOCK_BYTES", 700)
    monkeypatch.setattr(fluency, "SHARD_BYTES", 900)
    texts = made_up_texts()
    held_out = [zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(texts))]
    model = PlainModel(t for t, out in zip(texts, held_out) if not out)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in fluency.score_documents(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i].held_out == held_out[i] and math.isclose(found[i].score, model.score(text), rel_tol=1e-9), i


def test_chances_after_any_words_sum_to_one():
    """Every known word, the end and one unknown word, after every pair of words."""
    texts = [t for t in made_up_texts(40) if t and "never" not in t]
    known = sorted({w.decode() for t in texts for w in words_of(t)} - {END.decode()})
    asked = [f"{a} {b} {c}" for a in known for b in known for c in [*known, "unknown"]] + [f"{a} {b}" for a in known for b in known]
    own = fluency.BlockCounts(texts + asked, np.array([True] * len(texts) + [False] * len(asked)), 60)
    automaton = fluency.BackoffAutomaton(
        own, own.word_counts, own.sequence_counts, int(own.word_counts.sum()), int((own.word_counts > 0).sum())
    )
    added = np.split(automaton.read_all(), np.cumsum(own.lengths)[:-1])[len(texts) :]
    total = collections.Counter()
    for text, parts in zip(asked, added):
        total[tuple(text.split(" ")[:2])] += 10 ** parts[2]
    assert len(total) == len(known) ** 2 and all(math.isclose(t, 1, rel_tol=1e-9) for t in total.values())


def test_sorted_keys_come_back():
    for keys in ([5], [0, 0, 7], [1, 2**40, 2**64 - 1], sorted(random.Random(1).choices(range(2**50), k=999))):
        keys = np.array(keys, np.uint64)
        assert (fluency._unpack_sorted(fluency._pack_sorted(keys)) == keys).all()


def test_all_equal_and_dense_keys_come_back():
    for keys in ([3, 3, 3], [*range(500)], [2**64 - 1], [0, *range(2**40, 2**40 + 99)]):
        keys = np.array(keys, np.uint64)
        assert (fluency._unpack_sorted(fluency._pack_sorted(keys)) == keys).all()


@pytest.mark.parametrize("bits", [38, 46, 52, 64])
def test_sorted_keys_take_two_bits_more_than_their_mean_gap(bits):
    keys = np.sort(np.random.default_rng(1).integers(0, 2**bits, 20_000, np.uint64))
    assert 8 * len(fluency._pack_sorted(keys)) / len(keys) < bits - math.log2(len(keys)) + 2.1


def test_a_large_count_does_not_widen_the_small_ones():
    counts = np.random.default_rng(1).choice(np.array([0, 1, 2], np.uint64), 20_000, p=[0.2, 0.75, 0.05])
    counts[::5000] = 2**40
    packed = fluency._pack(counts)
    assert (fluency._unpack(packed) == counts).all() and len(packed) < len(counts) / 4


def test_only_six_characters_part_words():
    texts = [f"a{chr(c)}B" for c in range(0x3100)] + [" \t", " lead", "trail \n ", None]
    own = fluency.BlockCounts(texts, np.ones(len(texts), bool), 60)
    assert own.lengths.tolist() == [len(words_of(t)) for t in texts]
    assert len(own.words) == len({w for t in texts for w in words_of(t)})
    assert own.word_counts[0] == len(texts)
