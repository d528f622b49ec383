"""Byte-pair encoding against the tiktoken library, and decoding as an exact round trip."""

from __future__ import annotations

import os

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from elrwatch.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
LIBRARY = tiktoken.Encoding(
    "ranks", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={}
)
ENCODER = byte_bpe.BytePairEncoder(RANKS)


def ids(text):
    return [ENCODER.ranks[t] for piece in ENCODER.pieces(text) for t in ENCODER.encode(piece.encode())]


@settings(max_examples=1500, deadline=None)
@given(
    st.one_of(
        st.text(max_size=80),
        st.text("ab", max_size=200),
        st.text("thernsiouæé", max_size=300),
        st.text("=-_ \n", max_size=200),
        st.lists(st.sampled_from(["ing", "tion", "ABC", "zq", "0", "12", "ΔΣ", "漢"]), max_size=60).map("".join),
    )
)
def test_same_ids_as_the_library(text):
    assert ids(text) == LIBRARY.encode_ordinary(text)


def test_long_runs_without_a_break():
    for text in ("a" * 30011, "ab" * 15000 + "c", "=" * 20001, "thequickbrownfox" * 2000, " " * 9999 + "x"):
        assert ids(text) == LIBRARY.encode_ordinary(text)


def test_documents_round_trip(spark):
    # The text with a special token's name is made up to show that it is read as plain characters.
    texts = [None, "", " ", "\n\n", "It's <|endoftext|> 1234 déjà vu 😀\r\n\tx", "word " * 50000, "word", "word"]
    rows = [(i, text, "unused", i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, decoded int")
    got = {row.doc_id: row for row in byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).collect()}
    for i, text in enumerate(texts):
        assert list(got[i].ids) == LIBRARY.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == (text or "").encode()
    assert byte_bpe.encode(docs.limit(0), RANKS).count() == 0
