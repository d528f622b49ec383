"""Streaming tokens: equal to merging everything at once, and to the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from elrwatch.llm import stream_bpe

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_TEXTS = [
    None,
    "",
    "  \t\n ",
    "BELGESİ. don't WE'LL x́ ΑΣ",
    "a<|endoftext|>b <|STARTOFTEXT|> x<|startoftext|>",
    "...,!!--" * 900,
    "y" * 5000,
    "漢字 😀😁é\xa0z\x1cq࢏",
    "".join(random.Random(1).choices("etaoinshr", k=6000)),
]


@given(st.data())
@settings(max_examples=300, deadline=None)
def test_tokens_are_final_once_they_leave_the_window(data):
    merges, made = [], [0, 1]
    for _ in range(data.draw(st.integers(1, 9))):
        left, right = data.draw(st.sampled_from(made)), data.draw(st.sampled_from(made))
        if (left, right) not in [m[:2] for m in merges]:
            merges.append((left, right, made[-1] + 1))
            made.append(made[-1] + 1)
    transducer = stream_bpe.Transducer(merges)
    symbols = data.draw(st.lists(st.integers(0, 1), min_size=3 * transducer.window, max_size=5 * transducer.window))
    whole = transducer.merged(symbols.copy())
    assert list(transducer.encode(symbols)) == whole
    together, window = transducer.merged_together(np.array(symbols * 2), np.repeat([0, 1], len(symbols)))
    assert together.tolist() == whole * 2 and window.tolist() == [0] * len(whole) + [1] * len(whole)


def test_two_merges_of_one_token_are_refused():
    with pytest.raises(ValueError):
        stream_bpe.sufficient_lookahead([(0, 1, 5), (1, 0, 5)])


def test_ids_and_text_match_the_library(spark):
    library = Tokenizer.from_file(TOKENIZER)
    rows = [(i, text, b"extra", 1) for i, text in enumerate(ODD_TEXTS)] + [(0, None, b"extra", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids binary, n_tokens int")
    expected = []
    for doc, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc, np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)))
    encoded = stream_bpe.encode_texts(docs, TOKENIZER)
    got = stream_bpe.decode_ids(encoded, TOKENIZER).collect()
    assert sorted((r.doc_id, bytes(r.ids), r.text) for r in got) == sorted(expected)
    assert stream_bpe.decode_ids(encoded.limit(0), TOKENIZER).count() == 0


def test_decoder_takes_ids_cut_anywhere_and_gives_readable_text():
    encoder = stream_bpe.StreamEncoder(TOKENIZER)
    ids = b"".join(encoder.encode("Ça va 😀 漢字<|endoftext|>"))
    decoder = stream_bpe.StreamDecoder(TOKENIZER, readable=True)
    text = "".join(decoder.feed(ids[i : i + 3]) for i in range(0, len(ids), 3)) + decoder.feed(b"", last=True)
    assert text == "ça va 😀 漢字 <|endoftext|>"
