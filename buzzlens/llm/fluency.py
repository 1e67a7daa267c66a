"""Language-model scores by a backoff automaton over sequences of up to three words.

A state stands for the last two words read, for the last word, or for none. An arc reads
one more word, adds the logarithm of its probability after that state's words, and leads
to the state of the words then last. A state has arcs only for the words that follow it in
the training texts. For any other word its failure arc adds the weight set aside for such
words and leads to the state that knows one word less; the state without words has an arc
for every word. A text's score is what one reading from left to right adds up.

The counts of a large corpus fit no machine, and no document needs them all. Documents
are dealt into blocks. A block counts its own words and sequences and sends these counts,
packed and sorted, to shards of the key space; a shard adds up what all blocks sent and
answers each block with the totals for its keys, in the order in which it sent them.
With that, a block can build the part of the automaton that its documents visit.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzlens.llm.languages import held_out
from buzzlens.workfiles import stored

# After one or two words seen n times, (n + 1) ** ASIDE more uses are set aside for words that
# never followed them; the first number is for one word, the second for two.
ASIDE = (1.0, 1.0)
# Bytes of text in a block, and bytes of all texts for which there is one shard.
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 16 << 20

# Keys of sequences have this many bits more than the size of all texts in bytes, so fewer
# than one key in a hundred thousand is shared by chance, at every size.
SPARE_BITS = 16
# Places in a block's tokens that are read side by side.
READERS = 4096

_END = np.uint64(0)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _joined(history: np.ndarray, word: np.ndarray, bits: int) -> np.ndarray:
    """The key of the sequence that a word forms with the words before it."""
    return ((history * _MIX ^ (word >> np.uint64(7))) * _MIX + word) >> np.uint64(64 - bits)


class BlockCounts:
    """The tokens of some texts, and how often their keys occur in the training ones.

    A word's key is its hash; the key of two or three words mixes theirs. Texts follow each
    other with an end token after each. A text is read as if an end token stood before it,
    and nothing before that one counts.
    """

    def __init__(self, texts: list[str | None], learned: np.ndarray, bits: int):
        # A space is added after each text, and those before its first word go. Cut at its spaces,
        # it then ends with one empty word: the end token.
        spaced = pa.array([f"{text or ''} " for text in texts], pa.large_string())
        tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(pc.ascii_lower(spaced)))
        codes = tokens.flatten().dictionary_encode()
        number = codes.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, number), np.uint64, len(number)) | np.uint64(1)
        hashes[number == b""] = _END
        self.bits = bits
        self.lengths = tokens.value_lengths().to_numpy().astype(np.int64)
        weight = np.repeat(learned, self.lengths).astype(np.float64)
        self.words, back = np.unique(hashes, return_inverse=True)
        self.word = back.astype(np.int32)[codes.indices.to_numpy()]
        self.word_counts = np.bincount(self.word, weight, len(self.words)).astype(np.uint64)
        self.before = np.concatenate([np.zeros(1, np.int32), self.word[:-1]])
        pairs = _joined(self.words[self.before], self.words[self.word], bits)
        # Where a third word belongs to the sequence: not at the first token of a text.
        self.third = np.flatnonzero(self.before)
        triples = _joined(pairs[self.third - 1], self.words[self.word[self.third]], bits)
        self.sequences, place = np.unique(np.concatenate([pairs, triples]), return_inverse=True)
        place = place.astype(np.int32)
        self.pair, self.triple = place[: len(pairs)], place[len(pairs) :]
        weight = np.concatenate([weight, weight[self.third]])
        self.sequence_counts = np.bincount(place, weight, len(self.sequences)).astype(np.uint64)


class BackoffAutomaton:
    """The states and arcs that the texts of a block can meet.

    ``words`` and ``sequences`` are the corpus totals of the block's keys. States are
    numbered: words first, then sequences (of which those of two words are used), and
    last the state that knows no word.
    """

    def __init__(self, own: BlockCounts, words: np.ndarray, sequences: np.ndarray, n_tokens: int, n_words: int):
        n, self.root = len(own.words), len(own.words) + len(own.sequences)
        self.own = own
        seen = np.concatenate([words, sequences]).astype(np.float64)
        aside = np.concatenate([(words + 1.0) ** ASIDE[0], (sequences + 1.0) ** ASIDE[1]])
        self.key = np.concatenate([own.words, own.sequences])
        uses = seen + aside
        share = aside / uses
        self.failure_weight = np.log10(share)
        self.failure = np.full(self.root, self.root, np.int32)
        self.failure[n + own.pair] = own.word

        root = (words + 0.5) / (n_tokens + 0.5 * (n_words + 1))
        self.root_weight = np.log10(root)
        # The state before each sequence's last word, and the sequence without its first word.
        state, shorter = np.empty(len(own.sequences), np.int32), np.empty(len(own.sequences), np.int32)
        state[own.pair], shorter[own.pair] = own.before, own.word
        state[own.triple], shorter[own.triple] = n + own.pair[own.third - 1], own.pair[own.third]
        arcs = np.flatnonzero(sequences > 0)
        state, shorter, three = state[arcs], shorter[arcs], state[arcs] >= n
        share = share[state]
        chance = np.zeros(len(own.sequences))
        chance[arcs] = sequences[arcs] / uses[state]
        chance[arcs[~three]] += share[~three] * root[shorter[~three]]
        chance[arcs[three]] += share[three] * chance[shorter[three]]
        self.arcs, self.weight = own.sequences[arcs], np.log10(chance[arcs])
        # Keys are spread evenly, so the leading bits of one nearly tell its place among the arcs.
        self.leading = np.uint64(max(own.bits - len(arcs).bit_length(), 0))
        lead = (self.arcs >> self.leading).astype(np.int64)
        heads = np.bincount(lead + 1, minlength=(1 << own.bits - int(self.leading)) + 1)
        self.heads = np.cumsum(heads, dtype=np.int32)
        # After an end token, nothing before it counts.
        pair = np.where(three, shorter, arcs)
        self.target = np.where(self.failure[n + pair] > 0, n + pair, 0)

    def _find(self, key: np.ndarray) -> np.ndarray:
        """The number of each key's arc, or -1."""
        lead = (key >> self.leading).astype(np.int64)
        at, end = self.heads[lead], self.heads[lead + 1]
        arc, left = np.full(len(key), -1), np.arange(len(key))
        while len(left := left[at[left] < end[left]]):
            same = self.arcs[at[left]] == key[left]
            arc[left[same]] = at[left[same]]
            left = left[~same]
            at[left] += 1
        return arc

    def read(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states that reading one word each leads to, and the log10 probabilities added."""
        state, added = state.copy(), np.zeros(len(state))
        left = np.arange(len(state))
        while len(left):
            known = state[left] < self.root
            last, left = left[~known], left[known]
            added[last] += self.root_weight[word[last]]
            state[last] = word[last]
            key = _joined(self.key[state[left]], self.own.words[word[left]], self.own.bits)
            arc = self._find(key)
            found = arc >= 0
            there, arc, left = left[found], arc[found], left[~found]
            added[there] += self.weight[arc]
            state[there] = self.target[arc]
            added[left] += self.failure_weight[state[left]]
            state[left] = self.failure[state[left]]
        return state, added

    def read_all(self) -> np.ndarray:
        """What every token of the block adds.

        Many readers each take a stretch of the tokens. A state depends on two words at most, so
        a reader that starts two tokens early arrives in the right state. What it added for
        these two is overwritten by the reader before it, which comes to them later.
        """
        tokens = self.own.word
        stretch = -(-len(tokens) // READERS)
        starts = np.arange(0, len(tokens), max(stretch, 1))
        state, added = np.zeros(len(starts), np.int64), np.zeros(len(tokens))
        for step in range(-2, stretch):
            at = starts + step
            inside = np.flatnonzero((at >= 0) & (at < len(tokens)))
            state[inside], added[at[inside]] = self.read(state[inside], tokens[at[inside]])
        return added


def _shares(keys: np.ndarray, shards: int, bits: int) -> np.ndarray:
    """Where each shard's part of the sorted keys begins, and the end."""
    bounds = [(s << bits) // shards for s in range(shards)]
    return np.append(np.searchsorted(keys, np.array(bounds, np.uint64)), len(keys))


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers, most of them small, compressed.

    A letter for the width and how many there are come first, then the lowest bytes of all
    numbers, then their second bytes and so on, so that a few large ones cost the others little.
    """
    kind = np.min_scalar_type(values.max(initial=0))
    digits = values.astype(kind).view(np.uint8).reshape(-1, kind.itemsize).T
    return kind.char.encode() + np.int64(len(values)).tobytes() + pa.compress(digits.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    kind, n = np.dtype(data[:1].decode()), int(np.frombuffer(data, np.int64, 1, 1)[0])
    digits = np.frombuffer(pa.decompress(data[9:], n * kind.itemsize, "zstd"), np.uint8)
    return np.ascontiguousarray(digits.reshape(kind.itemsize, n).T).view(kind).ravel()


def _pack_sorted(keys: np.ndarray) -> bytes:
    """Sorted keys in at most two bits each more than the mean gap between them needs.

    The low bits of each key, as many as the mean gap has, are written as they are. The high
    bits grow slowly from key to key, so a row of bits holds them all: a one for each key, after
    a zero for each step up. How many low bits and keys there are and the first key come first.
    """
    above = keys - keys[0]
    low = max((int(above[-1]) // len(keys)).bit_length() - 1, 0)
    ones = (above >> np.uint64(low)).astype(np.int64) + np.arange(len(keys))
    steps = np.zeros(ones[-1] + 1, np.uint8)
    steps[ones] = 1
    lows = np.unpackbits(above.view(np.uint8).reshape(-1, 8), axis=1, count=low, bitorder="little")
    head = bytes([low]) + np.int64(len(keys)).tobytes() + keys[:1].tobytes()
    return head + np.packbits(lows).tobytes() + np.packbits(steps).tobytes()


def _unpack_sorted(data: bytes) -> np.ndarray:
    low, n, first = data[0], int(np.frombuffer(data, np.int64, 1, 1)[0]), np.frombuffer(data, np.uint64, 1, 9)
    body = np.frombuffer(data, np.uint8, offset=17)
    lows = np.packbits(np.unpackbits(body, count=n * low).reshape(n, low), axis=1, bitorder="little")
    above = np.zeros((n, 8), np.uint8)
    above[:, : lows.shape[1]] = lows
    high = np.flatnonzero(np.unpackbits(body[-(-n * low // 8) :])) - np.arange(n)
    return first + (above.view(np.uint64).ravel() | high.astype(np.uint64) << np.uint64(low))


def add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[list[np.ndarray], int, int]:
    """Totals of equal keys for each part, their sum, and how many keys have any."""
    keys = np.concatenate([k for k, _ in parts])
    distinct, back = np.unique(keys, return_inverse=True)
    total = np.bincount(back, np.concatenate([n for _, n in parts]), len(distinct))
    ends = np.cumsum([len(k) for k, _ in parts])[:-1]
    return np.split(total[back].astype(np.uint64), ends), int(total.sum()), int((total > 0).sum())


def score_documents(docs: DataFrame) -> DataFrame:
    """Token counts, base score and model score (both log10) of every document.

    Learns from the documents that are not held out (every fifth by a hash of the id;
    documents without an id are learned from). Null texts are empty: their only token
    is the end.
    """
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, shards = total_bytes // BLOCK_BYTES + 1, total_bytes // SHARD_BYTES + 1
    bits = min(64, total_bytes.bit_length() + SPARE_BITS)
    dealt = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"),
        # An id beside a missing one would pass through pandas as a rounded number.
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        F.col("doc_id").isNull().alias("unnamed"),
        "text",
        held_out("doc_id", 5, 1).alias("held_out"),
    )

    def ordered(part: pd.DataFrame) -> pd.DataFrame:
        return part.sort_values(["unnamed", "id", "text"], kind="stable", ignore_index=True)

    def count(part: pd.DataFrame) -> pd.DataFrame:
        block = part["block"].iloc[0]
        part = ordered(part)
        own = BlockCounts(part["text"].tolist(), ~part["held_out"].to_numpy(bool), bits)
        rows = []
        for kind, keys, counts, width in (
            (0, own.words, own.word_counts, 64),
            (1, own.sequences, own.sequence_counts, bits),
        ):
            cuts = _shares(keys, shards, width)
            rows += [
                (kind, shard, block, _pack_sorted(keys[a:b]), _pack(counts[a:b]))
                for shard, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))
                if b > a
            ]
        return pd.DataFrame(rows, columns=["kind", "shard", "block", "keys", "counts"])

    def total(part: pd.DataFrame) -> pd.DataFrame:
        arrays = [(_unpack_sorted(k), _unpack(n)) for k, n in zip(part["keys"], part["counts"])]
        answers, tokens, distinct = add_up(arrays)
        found = part[["kind", "shard", "block"]].assign(totals=[_pack(a) for a in answers], tokens=0, distinct=0)
        found.iloc[0, 4:] = [tokens, distinct]
        return found

    sent = dealt.groupBy("block").applyInPandas(count, "kind int, shard int, block int, keys binary, counts binary")
    answers = stored(
        sent.groupBy("kind", "shard").applyInPandas(
            total, "kind int, shard int, block int, totals binary, tokens long, distinct long"
        )
    )
    sizes = answers.where("kind = 0").agg(F.sum("tokens"), F.sum("distinct")).first()
    n_tokens, n_words = sizes[0] or 0, sizes[1] or 0

    def score(part: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        part = ordered(part)
        own = BlockCounts(part["text"].tolist(), ~part["held_out"].to_numpy(bool), bits)
        totals = totals.sort_values(["kind", "shard"])
        words, sequences = (
            np.concatenate([np.empty(0), *map(_unpack, totals.loc[totals["kind"] == kind, "totals"])])
            for kind in (0, 1)
        )
        automaton = BackoffAutomaton(own, words, sequences, n_tokens, n_words)
        heads = np.cumsum(own.lengths) - own.lengths
        return pd.DataFrame(
            {
                "id": part["id"],
                "unnamed": part["unnamed"],
                "held_out": part["held_out"],
                "n_tokens": own.lengths,
                "n_known": np.add.reduceat((words > 0)[own.word].astype(np.int64), heads),
                "train_tokens": n_tokens,
                "base_score": np.add.reduceat(automaton.root_weight[own.word], heads),
                "score": np.add.reduceat(automaton.read_all(), heads),
            }
        )

    scored = (
        dealt.groupBy("block")
        .cogroup(answers.select("block", "kind", "shard", "totals").groupBy("block"))
        .applyInPandas(
            score,
            "id long, unnamed boolean, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )
    return scored.select(F.when(~F.col("unnamed"), F.col("id")).alias("doc_id"), *scored.columns[2:])
