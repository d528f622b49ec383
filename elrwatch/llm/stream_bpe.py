"""Token ids of texts from a bounded-lookahead transducer, and texts from ids.

A merge list fixes how far a merge can reach: text far enough to the right of a token can no longer
change it. ``sufficient_lookahead`` computes that distance from the merges alone. The encoder reads
a run of letters symbol by symbol, keeps a window of a few such distances, and emits every token
that lies further than one distance from the window's end. So a run of any length takes the same
memory, and its ids are those of merging the whole run at once.

The decoder reads the ids as bytes, cut anywhere, and returns text as soon as its characters are
complete.
"""

from __future__ import annotations

import codecs
import functools
import itertools
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elrwatch.llm.packing import tokenizer_file
from elrwatch.llm.text import table, text_slices

END_OF_WORD = "</w>"
# Words whose ids a worker keeps before it starts anew.
KNOWN_WORDS = 250_000
# Longer words are encoded each time rather than kept, which bounds the cache in bytes too.
CACHED_BYTES = 64
# About how much of a text is normalised and split at a time.
PIECE_CHARACTERS = 1_000_000
# Characters for which every Unicode version agrees on class, case and composition; words with others
# are split by the tokenizers library itself.
UNUSUAL = regex.compile(r"[^\x00-\u024F\u2010-\u2027\u20A0-\u20B8\u4E00-\u9FA5\uAC00-\uD7A3]")
ENCODED = "doc_id bigint, ids binary"
# Rows decoded at a time.
ROWS_AT_ONCE = 1000
SPACE = re.compile(r"[\x20\x09-\x0D]")


def sufficient_lookahead(merges: Iterable[tuple[int, int, int]]) -> int:
    """Symbols to the right of a position after which no text can change whether a token ends there.

    ``merges`` are (left, right, merged) in order of rank. A merge across a position needs its right
    token whole. That token is only in doubt if an earlier merge can join its end to what follows,
    which in turn needs a token of its own, and so on: a chain of ever earlier merges. The result is
    the length of the longest chain. ``reach`` holds it for the merges seen so far that start with a
    token; ``inside`` for those that start with a token's last part before the token was made.
    """
    length, reach, inside, longest = {}, {}, {}, 1
    for left, right, merged in merges:
        if merged in length:
            raise ValueError(f"two merges make token {merged}")
        own = length.get(right, 1) + max(reach.get(right, 0), inside.get(right, 0))
        inside[merged] = max(reach.get(right, 0), inside.get(right, 0))
        length[merged] = length.get(left, 1) + length.get(right, 1)
        reach[left] = max(reach.get(left, 0), own)
        longest = max(longest, own)
    return longest


class Transducer:
    """Turns streams of symbols into tokens, by merges given as (left, right, merged) in order of rank."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        left, right, self.made = np.array(merges, np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        self.rank = np.argsort(keys)
        self.keys = keys[self.rank]
        self.rank_of = dict(zip(keys.tolist(), range(len(merges))))
        self.none = len(merges)
        self.length = np.ones(1 + max(map(max, merges), default=0), np.int64)
        for a, b, merged in merges:
            self.length[merged] = self.length[a] + self.length[b]
        self.lookahead = sufficient_lookahead(merges)
        self.window = 2 * (self.lookahead + int(self.length.max()))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in the merge list; ``none`` for pairs that never merge."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), self.none - 1)
        return np.where(self.keys[at] == keys, self.rank[at], self.none)

    def merged(self, tokens: list[int]) -> list[int]:
        """``tokens`` of one window after all merges, earliest in the list first and leftmost first."""
        rank, none = self.rank_of.get, self.none
        ranks = [rank(a << 32 | b, none) for a, b in zip(tokens, tokens[1:])]
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            tokens[at] = int(self.made[best])
            del tokens[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank(tokens[at - 1] << 32 | tokens[at], none)
            if at < len(ranks):
                ranks[at] = rank(tokens[at] << 32 | tokens[at + 1], none)
        return tokens

    def merged_together(self, tokens: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``merged`` for many short windows at once: their tokens, and the window of each.

        ``window`` numbers the windows in ascending order. Every round does the earliest merge of each
        window, leftmost first; windows without one are finished and put aside.
        """
        if len(tokens) == 0 or self.none == 0:
            return tokens, window
        rank = np.full(len(tokens), self.none)
        rank[:-1] = np.where(window[1:] == window[:-1], self.ranks(tokens[:-1], tokens[1:]), self.none)
        done = []
        while len(tokens):
            starts = np.flatnonzero(np.diff(window, prepend=window[0] - 1))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(tokens)))
            going = best < self.none
            if not going.all():
                done.append((tokens[~going], window[~going]))
                tokens, window, rank, best = tokens[going], window[going], rank[going], best[going]
                if not len(tokens):
                    break
            at = np.flatnonzero(rank == best)
            at = at[np.diff(window[at], prepend=window[0] - 1) > 0]
            tokens[at] = self.made[rank[at]]
            stay = np.ones(len(tokens), bool)
            stay[at + 1] = False
            at -= np.arange(len(at))
            tokens, window, rank = tokens[stay], window[stay], rank[stay]
            changed = np.concatenate((at, at[at > 0] - 1))
            after = np.minimum(changed + 1, len(tokens) - 1)
            joined = (window[changed] == window[after]) & (after > changed)
            rank[changed] = np.where(joined, self.ranks(tokens[changed], tokens[after]), self.none)
        tokens, window = map(np.concatenate, zip(*done))
        order = np.argsort(window, kind="stable")
        return tokens[order], window[order]

    def encode(self, symbols: Iterable[int]) -> Iterator[int]:
        """The tokens of ``symbols``, each as soon as no later symbol can change it."""
        symbols, held = iter(symbols), []
        while True:
            held += itertools.islice(symbols, self.window - len(held))
            tokens = self.merged(held.copy())
            if len(held) < self.window:
                yield from tokens
                return
            end = 0
            for token in tokens:
                after = end + int(self.length[token])
                if after > len(held) - self.lookahead:
                    break
                yield token
                end = after
            del held[:end]


def read_file(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def special_tokens(content: dict) -> dict[str, int]:
    return {token["content"]: token["id"] for token in content["added_tokens"]}


def text_pieces(text: str, characters: int = PIECE_CHARACTERS) -> Iterator[str]:
    """``text`` in pieces of about ``characters``, cut only before white space."""
    start = 0
    while start < len(text):
        cut = SPACE.search(text, start + characters)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


class StreamEncoder:
    """Ids of texts, as the tokenizers library gives them without extra special tokens.

    Words are cut at ASCII white space, which no token crosses. The file's normaliser and split pattern
    cut a word into runs of letters, digits or marks, and the transducer encodes each run. Strings of
    special tokens in a text become those tokens.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        content = read_file(path)
        vocabulary = content["model"]["vocab"]
        self.runs = regex.compile(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.transducer = Transducer([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in content["model"]["merges"]])
        self.symbols = np.array([vocabulary[c] for c in byte_characters()])
        self.final = np.array([vocabulary[c + END_OF_WORD] for c in byte_characters()])
        self.special = special_tokens(content)
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.known: dict[bytes, bytes] = {}
        self.known_runs: dict[str, bytes] = {token: i.to_bytes(4, "little") for token, i in self.special.items()}

    def split(self, words: list[str]) -> list[list[str]]:
        """The runs of each word, normalised; a special token is a run of its own."""
        text = " ".join(words)
        if not UNUSUAL.search(text) and not self.at_special.search(text):
            return list(map(self.runs, unicodedata.normalize("NFC", text).lower().split(" ")))
        if len(words) > 1:
            return [self.split([word])[0] for word in words]
        runs = []
        for part in self.at_special.split(text):
            part, special = (part, True) if part in self.special else (self.library.normalizer.normalize_str(part), False)
            cuts = self.library.pre_tokenizer.pre_tokenize_str(part)
            runs += [part] if special else [part[a:b] for _, (a, b) in cuts]
        return [runs]

    def learn_runs(self, runs: list[str]) -> None:
        """Encode runs that each fit into the transducer's window, all at once."""
        data = [run.encode() for run in runs]
        ends = np.cumsum([len(own) for own in data])
        values = np.frombuffer(b"".join(data), np.uint8)
        symbols = self.symbols[values]
        symbols[ends - 1] = self.final[values[ends - 1]]
        window = np.repeat(np.arange(len(runs)), np.diff(ends, prepend=0))
        tokens, window = self.transducer.merged_together(symbols, window)
        ids = tokens.astype("<u4").tobytes()
        cuts = (4 * np.searchsorted(window, np.arange(len(runs) + 1))).tolist()
        self.known_runs.update((run, ids[a:b]) for run, a, b in zip(runs, cuts, cuts[1:]))

    def run_ids(self, run: str) -> bytes:
        """Ids of a run of any length."""
        if run in self.known_runs:
            return self.known_runs[run]
        data = run.encode()
        symbols = itertools.chain(map(self.symbols.tolist().__getitem__, data[:-1]), (int(self.final[data[-1]]),))
        return np.fromiter(self.transducer.encode(symbols), "<u4").tobytes()

    def encode(self, text: str | None) -> Iterator[bytes]:
        """The text's ids as little-endian 32-bit bytes, in pieces."""
        known = self.known.get
        for piece in text_pieces(text or ""):
            words = piece.encode().split()
            yield b"".join([ids if (ids := known(word)) is not None else self.word_ids(word) for word in words])

    def word_ids(self, word: bytes) -> bytes:
        return b"".join(map(self.run_ids, self.split([word.decode()])[0]))

    def learn(self, words: Iterable[bytes]) -> None:
        """Keep the ids of all short words, so that texts of them are encoded by looking words up."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
            self.known_runs = {token: self.known_runs[token] for token in self.special}
        new = [word for word in set(words).difference(self.known) if len(word) <= CACHED_BYTES]
        if new:
            split = self.split([word.decode() for word in new])
            runs = set(itertools.chain.from_iterable(split)).difference(self.known_runs)
            if runs:
                self.learn_runs(list(runs))
            self.known.update((word, b"".join(map(self.known_runs.__getitem__, own))) for word, own in zip(new, split))


class StreamDecoder:
    """Text from ids given as little-endian 32-bit bytes that may be cut anywhere.

    Its state is what is left of a cut id and of a cut character. A tokenizer file without a decoder
    has its tokens joined by spaces, as the tokenizers library does; with ``readable`` the bytes that
    the tokens stand for come back instead, with a space after each word.
    """

    def __init__(self, path: str, readable: bool = False):
        content = read_file(path)
        tokens = {i: token for token, i in (content["model"]["vocab"] | special_tokens(content)).items()}
        if readable:
            byte_of = {c: i for i, c in enumerate(byte_characters())}
            plain = {i: t.removesuffix(END_OF_WORD) for i, t in tokens.items()}
            self.pieces = {
                i: (bytes(byte_of[c] for c in plain[i]) if byte_of.keys() >= set(plain[i]) else plain[i].encode())
                + b" " * (t != plain[i])
                for i, t in tokens.items()
            }
        else:
            self.pieces = {i: b" " + token.encode() for i, token in tokens.items()}
        self.readable = readable
        self.reset()

    def reset(self) -> None:
        self.started, self.rest, self.characters = self.readable, b"", codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: bytes, last: bool = False) -> str:
        """The text that ``ids`` completes; ``last`` ends the stream."""
        ids = self.rest + ids
        whole = len(ids) // 4 * 4
        self.rest = ids[whole:]
        data = b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4", whole // 4).tolist()))
        if data and not self.started:
            data, self.started = data[1:], True
        text = self.characters.decode(data, last)
        if last:
            self.reset()
        return text


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary: itself for
    printable Latin-1 bytes, else the next free one from U+0100 on."""
    shown = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(byte) if byte in shown else chr(next(spare)) for byte in range(256)]


@functools.cache
def loaded_encoder(path: str) -> StreamEncoder:
    """The encoder of a tokenizer file, read once per worker."""
    return StreamEncoder(path)


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian 32-bit numbers) of each row's ``text``.

    A null text is an empty one, without tokens. Repeated rows stay repeated; other columns are left out.
    """

    def encode(batches):
        encoder = loaded_encoder(tokenizer_path)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in text_slices(texts):
                own = texts[start:end]
                encoder.learn(itertools.chain.from_iterable(text.encode().split() for text in own if text))
                ids = pa.array([b"".join(encoder.encode(text)) for text in own], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, ENCODED)


def decode_ids(encoded: DataFrame, tokenizer_path: str, readable: bool = False) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``text`` of its ids; null ids are none. See ``StreamDecoder``."""

    def decode(batches):
        decoder = StreamDecoder(tokenizer_path, readable)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                own = batch.slice(start, ROWS_AT_ONCE)
                texts = pa.array([decoder.feed(ids or b"", last=True) for ids in own.column(1).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*own.columns, texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"{ENCODED}, text string")


def streamed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens and digests of every document's ids and of the text decoded from them."""
    path = tokenizer_file("word_bpe_49k.json")
    decoded = decode_ids(encode_texts(table(spark, root, "documents"), path), path)
    return decoded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
