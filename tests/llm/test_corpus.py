"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, URLs and vectors are made up for the tests.
"""

import collections
import hashlib
import math
import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from buzzlens.llm import (
    fluency, languages, packing, pieces, quality_model, quality_rules, repeats, simhash, urls, vectors,
)

FILES = os.environ["TOKENIZER_DIR"]
WORDS = os.path.join(FILES, "word_bpe_49k.json")
PIECES = os.path.join(FILES, "piece_bpe_32k.model")
SYLLABLES = {"en": "the er ing on and th of is", "de": "sch ein ü keit der ung ß ver"}


def sentence(rng, lang="en", n=12):
    syllables = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n)).capitalize() + "."


def odd_texts():
    rng = random.Random(5)
    passage = " ".join(sentence(rng) for _ in range(4))
    texts = [None, "", " \n\t", "½ 12 !!", "Ünï 漢字\x00 a̱ <|endoftext|>", "word", "a" * 300, passage, passage]
    texts += [sentence(rng, lang) + "\n" + (passage if i % 3 == 0 else sentence(rng, lang, 90)) for i, lang in enumerate(["en", "de"] * 12)]
    return texts + [" ".join(sentence(rng) for _ in range(400))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en" if i % 2 else "de", "clash", 1.5) for i, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double").repartition(3)


def empty(docs):
    return docs.where("false")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_packing_holds_every_id_once(docs):
    cut = packing.token_pieces(docs, WORDS, 256)
    rows = packing.pack(cut, 256).collect()
    library = Tokenizer.from_file(WORDS)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(odd_texts())}
    found, sequences = collections.defaultdict(dict), collections.defaultdict(list)
    for r in rows:
        found[r.doc_id][r.start] = np.frombuffer(r.token_ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {i: [x for _, part in sorted(p.items()) for x in part] for i, p in found.items()} == ids
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 256
    # No more sequences than first-fit over decreasing lengths needs.
    room: list[int] = []
    for length in sorted((r.length for r in rows), reverse=True):
        place = next((k for k, left in enumerate(room) if left >= length), None)
        if place is None:
            room.append(256 - length)
        else:
            room[place] -= length
    assert -(-sum(map(len, ids.values())) // 256) <= len(sequences) <= len(room)
    assert packing.pack(packing.token_pieces(empty(docs), WORDS)).count() == 0


def test_fullest_matches_exhaustive_search():
    rng = random.Random(1)
    for _ in range(50):
        items = [rng.randint(1, 30) for _ in range(8)]
        best = max(s for m in range(256) if (s := sum(x for k, x in enumerate(items) if m >> k & 1)) <= 50)
        chosen = packing.fullest(50, dict(collections.Counter(items)))
        assert sum(chosen) == best and not collections.Counter(chosen) - collections.Counter(items)


def test_languages_of_unseen_texts(spark, docs):
    rng = random.Random(9)
    rows = [(i, sentence(rng, lang, 30), lang) for i, lang in enumerate(["en", "de"] * 40)]
    found = by_id(languages.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string"), PIECES))
    unseen = [i for i, r in found.items() if r.held_out]
    assert unseen and all(found[i].lang_pred == rows[i][2] for i in unseen)
    odd = by_id(languages.identify(docs, PIECES))
    assert [odd[i].lang_pred for i in range(4)] == ["und"] * 4 and len(odd) == docs.count()
    assert languages.identify(empty(docs), PIECES).count() == 0


def test_word_probability_sums_all_segmentations():
    pieces_of = {"a": 0, "b": 1, "ab": 2, "ba": 3, "aba": 4, "▁a": 5}
    unknown = 0.01
    weights = np.array([0.3, 0.2, 0.1, 0.15, 0.05, 0.04, unknown])[:, None]

    def total(text):
        return 1.0 if not text else sum(weights[n, 0] * total(text[len(p):]) for p, n in pieces_of.items() if text.startswith(p))

    model = languages.LanguageModel(["x"], languages.Pieces(list(pieces_of)), weights)
    words = ["abab", "a", "bbaaba"]
    # The mark before a word is unknown by itself and begins one piece.
    expected = [unknown * total(w) + (weights[5, 0] * total(w[1:]) if w[0] == "a" else 0) for w in words]
    assert np.allclose(np.exp(model.word_scores([w.encode() for w in words]))[:, 0], expected)


def test_simhash_groups(spark, docs):
    def plain(text):
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = by_id(simhash.near_duplicates(docs))
    prints = {i: plain(t) for i, t in enumerate(odd_texts())}
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == prints
    rng = random.Random(3)
    codes = [rng.getrandbits(64) for _ in range(40)]
    codes += [c ^ sum(1 << b for b in rng.sample(range(64), k)) for c in codes for k in (1, 2, 3, 4)]
    signed = [(i, c - (1 << 64) if c >> 63 else c) for i, c in enumerate(codes)]
    pairs = simhash.close_fingerprints(spark.createDataFrame(signed, "node long, fp long")).collect()
    expected = {(i, j) for i in range(200) for j in range(i) if 0 < (codes[i] ^ codes[j]).bit_count() <= 3}
    assert len(pairs) == len(expected) and {(max(p), min(p)) for p in pairs} == expected
    assert simhash.near_duplicates(empty(docs)).count() == 0


def test_url_rules(spark):
    cases = [
        (None, "", "", None, "allow"), ("no scheme", "", "", None, "allow"),
        ("http://A.NET/x?q", "a.net", "/x", "net/", "block"), ("http://a.net", "a.net", "", None, "allow"),
        ("http://m.example.net/en/1#f", "m.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://xnet/", "xnet", "/", None, "allow"), ("http://b.org/fr/", "b.org", "/fr/", "org/fr/", "allow"),
    ]
    pages = spark.createDataFrame([(i % 3, c[0], "clash") for i, c in enumerate(cases)], "page_id long, url string, host string")
    rules = spark.createDataFrame(list(urls.RULES), "action string, host string, path string")
    got = urls.judge_urls(pages, rules).select("url", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, got), key=str) == sorted(cases, key=str)
    assert urls.judge_urls(pages, rules.where("false")).where("verdict = 'allow'").count() == len(cases)


def without_earlier_windows(texts):
    """Removed bytes and the rest of each text, by comparing every window with all earlier ones."""
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = True
            seen.add(data[p : p + 100])
        expected[i] = (int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone]))
    return expected


def test_repeats_match_brute_force(docs):
    got = by_id(repeats.remove_repeats(docs))
    assert {i: (r.n_removed, bytes(r.kept)) for i, r in got.items()} == without_earlier_windows(odd_texts())
    assert repeats.remove_repeats(empty(docs)).count() == 0


def test_repeats_after_repeated_rows(spark):
    rng = random.Random(8)
    passages = [sentence(rng, n=40) for _ in range(60)]
    # The first texts repeat passages of their own, and their rows are in the table twice.
    texts = [" ".join(f"{p} {sentence(rng)} {p}" for p in passages[5 * i : 5 * i + 5]) for i in range(6)]
    texts += [f"{sentence(rng)} {p} {sentence(rng)}" for p in passages[30:] * 2]
    rows = [*enumerate(texts), *enumerate(texts[:6])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = repeats.remove_repeats(table.repartition(4, "doc_id")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = without_earlier_windows(texts)
    assert len(got) == len(rows) and all((r.n_removed, bytes(r.kept)) == expected[r.doc_id] for r in got)


def test_quality_scores_of_unseen_texts(spark, docs):
    rng = random.Random(2)
    rows = [(i, sentence(rng, n=40) if i % 2 else "### ".join(sentence(rng, n=40).split())) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2, "x") for i, _ in rows] + [(None, 1, "x"), (3, None, "x")], "doc_id long, quality int, text string")
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(quality_model.score_documents(table, labels))
    assert all(r.predicted == i % 2 for i, r in found.items() if r.held_out)
    odd = quality_model.score_documents(docs, labels.where("false")).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)


def test_pieces_equal_the_library(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    got = by_id(docs.select("doc_id", pieces.piece_ids("text", PIECES).alias("ids")).withColumn("back", pieces.piece_text("ids", PIECES)))
    for i, text in enumerate(odd_texts()):
        ids = library.encode(text or "")
        assert got[i].ids == ids and got[i].back == library.decode(ids)
    both = by_id(docs.select("doc_id", pieces.piece_round_trip("text", PIECES).alias("coded")))
    assert {i: (r.coded.ids, r.coded.text) for i, r in both.items()} == {i: (r.ids, r.back) for i, r in got.items()}


def test_fluency_counts_and_base(docs):
    counts, tokens = collections.Counter(), {}
    for i, text in enumerate(odd_texts()):
        tokens[i] = [*(text or "").encode().lower().split(), None]
        if zlib.crc32(str(i).encode()) % 5 != 1:
            counts.update(tokens[i])
    total = sum(counts.values())
    got = by_id(fluency.score_documents(docs))
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9) and got[i].score < 0
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
    assert fluency.score_documents(empty(docs)).count() == 0


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 64))
    table = [(i, (centres[i % 30] + 0.1 * rng.normal(size=64)).tolist()) for i in range(150)]
    table += [(150, table[0][1]), (151, None), (152, [0.0] * 64), (153, [float("nan")] * 64), (154, [None] * 64)]
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>")).collect()}
    x = np.array([v for _, v in table[:151]], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = (x @ x.T >= 0.9).sum(1) - 1
    assert sum(got[i].n_links for i in range(151)) >= 0.9 * near.sum() and all(got[i].n_links <= near[i] for i in range(151))
    assert all(got[i].component_id == i % 30 for i in range(150)) and got[150].component_id == 0
    assert all(got[i].n_links == 0 and got[i].kept for i in range(151, 155))


def test_vectors_just_above_the_threshold_are_linked(spark):
    rng = np.random.default_rng(11)
    one, away = rng.normal(size=(2, 3000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    away -= (away * one).sum(1, keepdims=True) * one
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    cosine = rng.uniform(0.9001, 0.93, size=(3000, 1))
    x = np.concatenate([one, cosine * one + np.sqrt(1 - cosine**2) * away])
    near = (x @ x.T >= 0.9).sum() - len(x)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = vectors.near_duplicate_vectors(table).agg(F.sum("n_links")).first()[0]
    assert near >= 6000 and 0.97 * near <= found <= near, found / near


def test_quality_rules():
    rng = random.Random(6)
    good = "\n".join(sentence(rng, n=15) for _ in range(6))
    assert quality_rules.judge(good)[-2:] == (True, good)
    assert not quality_rules.judge(good.replace(" ", " | "))[-2] and not quality_rules.judge(good.upper())[-2]
    n_words, word_chars, symbols, lines, repeated, failed, _, kept, _ = quality_rules.judge("a b c\na b c\n#x")
    assert (n_words, word_chars, symbols, lines, repeated, failed, kept) == (7, 8, 1, 1, 6, True, False)
    assert quality_rules.judge(None)[0] == 0 and quality_rules.judge("")[-3:] == (0.0, False, "")


def test_failing_lines_leave_the_text(spark):
    rng = random.Random(7)
    lines = [sentence(rng, n=15) for _ in range(8)]
    menu = "Home | News | Sport | Contact"
    text = "\n".join([menu, *lines[:4], "", "Read our privacy policy here.", *lines[4:], lines[0]])
    docs = spark.createDataFrame([(1, text, 5, "x")], "doc_id long, text string, n_chars long, kept string")
    cleaned = "\n".join([*lines[:4], "", *lines[4:]])
    assert corpus_pipeline.apply_quality_rules(spark, docs, "").collect() == [(1, cleaned, len(cleaned), "x")]


def test_judging_documents_counts_as_plain_loops_do(docs):
    got = by_id(quality_rules.judge_documents(docs))
    for i, text in enumerate(t or "" for t in odd_texts()):
        words = text.encode().split()
        triples = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = collections.Counter(triples)
        repeated = {k + j for k, t in enumerate(triples) if often[t] > 1 for j in range(3)}
        full = [line for line in text.split("\n") if line.encode().split()]
        expected = (len(words), sum(len(w.decode()) for w in words), sum(map(text.count, "#*$%&|<>")), len(full) - len(set(full)), len(repeated))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.base_failed and r.kept)
    assert quality_rules.judge_documents(empty(docs)).count() == 0


def test_pipeline_stages_keep_columns(spark, docs):
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns, name
    assert 0 < kept.count() < docs.count()
    packed = corpus_pipeline.pack_sequences(spark, kept, "").collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in kept.collect()} and all(r.length <= 2048 for r in packed)


def test_each_language_is_predicted_once(spark, docs):
    plan = corpus_pipeline.identify_language(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_stages_on_an_empty_table(spark, docs):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty(docs), "").count() == 0, name


def test_text_in_a_script_that_was_not_learned(spark):
    rng = random.Random(10)
    rows = [(i, sentence(rng, lang, 30), lang) for i, lang in enumerate(["en", "de"] * 20)]
    rows.append((99, "これは一度も学習されていない文字で書かれたとても長い文です" * 3, None))
    found = by_id(languages.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string"), PIECES))
    assert found[99].lang_pred in ("en", "de") and 0.5 <= found[99].score <= 1


def test_large_ids_beside_missing_ones(spark):
    rng = random.Random(12)
    passage = sentence(rng, n=60)
    ids = [None, 2**53 + 1, 2**62 + 1, 2**63 - 1, None, -5]
    # The first row without an id repeats what the others say, as it comes after them.
    docs = spark.createDataFrame([(i, f"{k} {passage}") for k, i in enumerate(ids)], "doc_id long, text string").coalesce(1)
    for made in (packing.token_pieces(docs, WORDS), fluency.score_documents(docs), repeats.remove_repeats(docs)):
        assert sorted((r.doc_id for r in made.collect()), key=lambda i: (i is None, i or 0)) == [-5, *ids[1:4], None, None]
    cut = repeats.remove_repeats(docs).collect()
    assert [r.doc_id for r in cut if not r.n_removed] == [-5]


def test_anchors_of_long_texts_in_stretches(monkeypatch):
    texts = [(t or "").encode() for t in odd_texts()]
    whole = set(zip(*(a.tolist() for a in repeats.anchors(texts)[:2])))
    monkeypatch.setattr(repeats, "STRETCH", 1_000)
    parts = repeats.anchors(texts)
    assert set(zip(*(a.tolist() for a in parts[:2]))) == whole
    windows = sum(max(len(t) - repeats.WINDOW + 1, 0) for t in texts)
    assert sum((packed >> 39 & 127) + 1 for packed in parts[2].tolist()) == windows
