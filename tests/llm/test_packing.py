"""Packing: every token lands in exactly one place, and little room is wasted."""

from __future__ import annotations

import os
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from elrwatch.llm import packing
from elrwatch.session import cut_lineage

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(docs, pieces):
    """All tokens of ``docs`` (id, text) are placed once; returns the share of padding."""
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    ids = {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for d, t in docs}
    own, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        own[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    assert own.keys() == ids.keys()
    for doc, parts in own.items():
        at = 0
        for p in sorted(parts, key=lambda p: p.start):
            assert p.start == at and p.length > 0 and p.doc_tokens == len(ids[doc])
            at += p.length
            assert p.ids_crc32 == zlib.crc32(np.array(ids[doc][p.start : at], "<u4").tobytes())
        assert at == len(ids[doc])
    padding = 0
    for parts in sequences.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 2048
        padding += 2048 - at
    return padding / (2048 * len(sequences))


def test_every_token_is_packed_once(spark):
    rng = np.random.default_rng(3)
    words = ["Alpha", "béta,", "gamma-7", "don't", "<|endoftext|>", "x.", "漢字", "DELTA.", "...,", "\x1cq\xa0z", "…", "…,", "été!!", "e\u0301.", "#"]
    docs = [(i, " ".join(rng.choice(words, int(n)))) for i, n in enumerate(rng.integers(1, 900, 700))]
    docs += [(1000, None), (1001, ""), (1002, "alpha " * 9000), (1003, "y" * 50000), (1004, "alpha " * 2047)]
    docs += [(2000 + i, "same text") for i in range(50)]
    frame = spark.createDataFrame([(d, t, "extra", 1) for d, t in docs], "doc_id long, text string, tail string, rank int")
    assert check(docs, packing.pack(frame, TOKENIZER).collect()) < 0.02


def test_word_cache_matches_the_tokenizer_after_every_letter():
    words = packing.WordTokens(TOKENIZER)
    letters = [chr(i) for i in range(0x110000) if chr(i).isalpha() and i < 0x3000]
    texts = ["BELGESİ.", *(f"a{letter}." for letter in letters)]
    expected = words.tokenizer.encode_batch(texts, add_special_tokens=False)
    wrong = [t for t, ids, e in zip(texts, words.of(texts), expected) if ids != np.array(e.ids, "<u4").tobytes()]
    assert wrong == []


def test_texts_encoded_together_match_the_tokenizer():
    words = packing.WordTokens(TOKENIZER)
    rng = np.random.default_rng(5)
    letters = list("aszéßйΣİK\u0301\u0338\u093c '.,;|<>-7 \n\x1c\x85\xa0漢क़") + ["'s", "'ll", "<|endoftext|>", "the", " "]
    texts = [None, "", *("".join(rng.choice(letters, int(n))) for n in rng.integers(1, 40, 5000)), " "]
    expected = words.tokenizer.encode_batch([text or "" for text in texts], add_special_tokens=False)
    wrong = [t for t, ids, e in zip(texts, words.of(texts), expected) if ids != np.array(e.ids, "<u4").tobytes()]
    assert wrong == []


def test_marks_after_common_letters_take_no_call_for_each_word():
    words = packing.WordTokens(TOKENIZER)
    expected = words.tokenizer.encode("Alpha, café. (gamma) мир!", add_special_tokens=False).ids
    single, normalized = [], words.normalized
    words.normalized = lambda text: single.append(text) or normalized(text)
    assert words.of(["Alpha, café. (gamma) мир!"]) == [np.array(expected, "<u4").tobytes()]
    assert single == []


def test_known_words_take_few_bytes_each():
    words = packing.WordTokens(TOKENIZER)
    texts = [" ".join(f"{a}{b}{c}{d}" for b in "abcdefghij" for c in "klmnopqrst" for d in "aeiouvwxyz") for a in "bcdfghjklmnp" * 5]
    words.of(texts[:1])
    tracemalloc.start()
    words.of(texts)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 60 * 12_000


def test_texts_reach_the_tokenizer_in_small_batches(spark, monkeypatch):
    monkeypatch.setattr(packing, "ROWS_AT_ONCE", 7)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, seen = spark.conf.get(setting), []
    monkeypatch.setattr(packing, "cut_lineage", lambda df: seen.append(spark.conf.get(setting)) or cut_lineage(df))
    docs = [(i, f"text {i}") for i in range(40)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    check(docs, packing.pack(frame, TOKENIZER).collect())
    assert seen == ["7"] and spark.conf.get(setting) == before


def test_words_are_right_after_the_table_starts_anew(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 20)
    monkeypatch.setattr(packing, "WORDS_AT_ONCE", 7)
    words = packing.WordTokens(TOKENIZER)
    rng = np.random.default_rng(8)
    for _ in range(20):
        texts = [" ".join("".join(rng.choice(list("abé.-"), 3)) for _ in range(9)), None, ""]
        expected = words.tokenizer.encode_batch([text or "" for text in texts], add_special_tokens=False)
        assert words.of(texts) == [np.array(e.ids, "<u4").tobytes() for e in expected]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, TOKENIZER).collect() == []


@pytest.mark.parametrize("seed", range(4))
def test_patterns_meet_the_demand_in_few_sequences(seed):
    rng = np.random.default_rng(seed)
    demand = rng.integers(0, 3000, 64) * rng.integers(0, 2, 64)
    chosen = packing.cutting_patterns(demand)
    sizes = np.arange(1, 65)
    assert all(pattern @ sizes <= 64 for pattern, _ in chosen)
    assert (sum(pattern * count for pattern, count in chosen) == demand).all()
    # Prices under which no pattern is worth more than a sequence bound every packing from below.
    prices = packing.generate_columns(demand)[2]
    assert packing.price_pattern(prices, 64)[0] <= 1 + 1e-6
    assert sum(count for _, count in chosen) <= prices @ demand + 64
