"""Packing documents into fixed-length token sequences by cutting-stock column generation.

A document is cut into full sequences and one tail shorter than a sequence. The tails are packed:

1. Counting tails by length gives a histogram with fewer bins than a sequence has tokens, whatever
   the corpus size. A linear program over patterns (which length classes share a sequence) covers
   it; a knapsack over the program's prices supplies each new pattern.
2. The rounded pattern counts say where the r-th tail of every length goes. Tails are ranked in
   parallel and each looks up its own place, so no task or driver handles the documents together.
3. One tail in sixteen, chosen by document id, is kept out of the patterns as filler. The fillers
   form one long token stream that is cut to fill the gaps the patterns leave; what remains of it
   fills sequences of its own. Only fillers are ever cut in the middle.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from elrwatch.llm.text import rows_per_batch, table, text_slices
from elrwatch.session import cut_lineage

SEQUENCE = 2048
CLASS_WIDTH = 16
FILLER_ONE_IN = 16
# Gaps below this many tokens are padded rather than filled with a scrap of a document.
SMALLEST_PIECE = 8
END_OF_DOCUMENT = 1
# Texts of about so many characters are encoded together, so that they share the look-up of their words.
CHARACTERS = 2_000_000
# Documents handed to a worker at a time.
ROWS_AT_ONCE = 2000
# Words whose ids a worker keeps before it starts anew.
KNOWN_WORDS = 500_000
# Words given to the tokenizer in one call, which takes some hundred bytes for each.
WORDS_AT_ONCE = 10_000
MARKS = ".,;:!?#*$%&|"
# Lower-case letters that the tokenizer neither changes nor joins to a mark.
LETTERS = "a-zß-öø-ÿа-џ"
plain = re.compile(f"[{LETTERS}]+").fullmatch

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)


class WordTokens:
    """Token ids of each white-space separated word, kept in a few arrays rather than an object a word.

    The tokenizer drops white space and never joins characters across it, so a text's ids are its
    words' ids in a row. It also cuts between a letter and a punctuation mark, so a word's ids are
    those of its letters and of the marks after them. That holds for the letters as the tokenizer
    sees them: a capital dotted I becomes an i and a combining dot, which is joined to the marks.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.normalized = self.tokenizer.normalizer.normalize_str
        # The same merges without the search for characters to change and places to cut.
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.CharDelimiterSplit(" "), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        # The known words, the ids of all of them in a row, and where those of each word end.
        self.known, self.ids, self.ends = pa.array([], pa.large_string()), np.empty(0, "<u4"), np.empty(0, np.int64)

    def encoded(self, words: list[str]) -> list[bytes]:
        """The ids of each word. All words made of letters take two calls; each ends with an end-of-word token."""
        found = {}
        unchanged = list(filter(plain, words))
        stems = {word.rstrip(MARKS) for word in set(words).difference(unchanged)}.difference(unchanged)
        for tokenizer, texts in (self.merges, unchanged), (self.tokenizer, list(filter(str.isalpha, stems))):
            if texts:
                ids = np.array(tokenizer.encode_batch_fast([" ".join(texts)], add_special_tokens=False)[0].ids, "<u4")
                ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
                if len(ends) == len(texts):
                    data, ends = ids.tobytes(), ends.tolist()
                    found.update((text, data[a:b]) for text, a, b in zip(texts, [0, *ends], ends))
        return [self.looked_up(word, found) for word in words]

    def looked_up(self, word: str, found: dict[str, bytes]) -> bytes:
        if word not in found:
            letters = word.rstrip(MARKS)
            if letters not in ("", word) and self.normalized(letters)[-1:].isalpha():
                found[word] = self.looked_up(letters, found) + self.looked_up(word[len(letters) :], found)
            else:
                found[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        return found[word]

    def places(self, words: pa.Array) -> np.ndarray:
        """Which of the known words each of these different ``words`` is; new ones are encoded first."""
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        place = pc.fill_null(pc.index_in(words, self.known), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        missing = np.flatnonzero(place < 0)
        place[missing] = len(self.known) + np.arange(len(missing))
        new = words.take(pa.array(missing))
        ids, sizes = [self.ids], []
        for start in range(0, len(new), WORDS_AT_ONCE):
            own = self.encoded(new.slice(start, WORDS_AT_ONCE).to_pylist())
            ids.append(np.frombuffer(b"".join(own), "<u4"))
            sizes += [len(word) // 4 for word in own]
        self.known, self.ids = pa.concat_arrays([self.known, new]), np.concatenate(ids)
        last = self.ends[-1] if len(self.ends) else 0
        self.ends = np.concatenate((self.ends, last + np.cumsum(sizes, dtype=np.int64)))
        return place

    def of(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text. Every different word is looked up once for all of them."""
        lowered = pc.ascii_lower(pa.array([text or "" for text in texts], pa.large_string()))
        # A space between a letter and a mark changes no id, and leaves fewer different words.
        lowered = pc.replace_substring_regex(lowered, f"([{LETTERS}])([{MARKS}])", r"\1 \2")
        split = pc.ascii_split_whitespace(lowered)
        words = split.values.dictionary_encode()
        # Each word of the texts in turn: how many ids it has, and how many come before it.
        word = self.places(words.dictionary)[words.indices.to_numpy()]
        count = np.diff(self.ends, prepend=0)[word]
        before = np.concatenate(([0], np.cumsum(count)))
        places = np.repeat(self.ends[word] - before[1:], count) + np.arange(before[-1])
        data = self.ids[places].tobytes()
        bounds = (4 * before[split.offsets.to_numpy()]).tolist()
        return [data[a:b] for a, b in zip(bounds, bounds[1:])]


def tokenized(docs: DataFrame, tokenizer_path: str, sequence: int) -> DataFrame:
    """Per document: token count, a checksum per full sequence and for the tail, fillers' tail ids."""
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    size = 4 * sequence

    def encode(batches):
        words = WordTokens(tokenizer_path)
        for batch in batches:
            rows = defaultdict(list)
            texts = batch.column(1).to_pylist()
            encoded = (ids for a, b in text_slices(texts, CHARACTERS) for ids in words.of(texts[a:b]))
            for ids, filler in zip(encoded, batch.column(2).to_pylist()):
                ids += end
                full = len(ids) // size * size
                rows["doc_tokens"].append(len(ids) // 4)
                rows["full_crcs"].append([zlib.crc32(ids[i : i + size]) for i in range(0, full, size)])
                rows["tail"].append((len(ids) - full) // 4)
                rows["tail_crc"].append(zlib.crc32(ids[full:]))
                rows["tail_ids"].append(ids[full:] if filler else None)
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.binary()]
            made = [pa.array(values, kind) for values, kind in zip(rows.values(), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *made], ["doc_id", "filler", *rows])
            # Else Arrow keeps the memory of its largest steps while other objects need more.
            pa.default_memory_pool().release_unused()

    filler = F.xxhash64("doc_id") % FILLER_ONE_IN == 0
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", filler.alias("filler")).mapInArrow(
        encode,
        "doc_id bigint, filler boolean, doc_tokens bigint, full_crcs array<bigint>, tail bigint, tail_crc bigint, "
        "tail_ids binary",
    )


def ranked(tails: DataFrame) -> DataFrame:
    """``tails`` with ``rank``, counting from 0 within each (filler, tail length).

    Ranks are taken within small random groups and shifted by the groups' sizes, so a length that
    a third of all documents share is still spread over many tasks.
    """
    groups = max(64, int(tails.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    salted = tails.withColumn("salt", F.pmod(F.xxhash64("doc_id", "tail_crc", F.lit("salt")), F.lit(groups)))
    keys = ["filler", "tail", "salt"]
    before = Window.partitionBy("filler", "tail").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift")
    shifts = salted.groupBy(keys).count().select(*keys, shift)
    inside = Window.partitionBy(keys).orderBy("doc_id", "tail_crc", "doc_tokens")
    return (
        salted.withColumn("place", F.row_number().over(inside) - 1)
        .join(shifts, keys)
        .withColumn("rank", F.col("place") + F.col("shift"))
        .drop("salt", "place", "shift")
    )


def price_pattern(prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of classes 1..n (class c has size c) within ``capacity``."""
    best, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for size in range(1, capacity + 1):
        options = prices[:size] + best[size - 1 :: -1][: len(prices[:size])]
        item = int(np.argmax(options))
        if options[item] > best[size - 1] + 1e-12:
            best[size], taken[size] = options[item], item + 1
        else:
            best[size] = best[size - 1]
    pattern, size = np.zeros(len(prices)), capacity
    while size > 0:
        if taken[size]:
            pattern[taken[size] - 1] += 1
            size -= taken[size]
        else:
            size -= 1
    return best[capacity], pattern


def generate_columns(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Patterns (as columns), how often to use each, and the price of each class at the optimum.

    ``demand[i]`` pieces have size i + 1 and a sequence holds ``len(demand)`` units. The simplex
    method keeps one pattern per class and stops when no pattern is worth more than a sequence, so
    ``prices @ demand`` is then a lower bound on the sequences needed.
    """
    n = len(demand)
    columns = np.diag([float(n // size) for size in range(1, n + 1)])
    inverse = np.diag(1 / np.diag(columns))
    use = inverse @ demand
    for _ in range(50 * n):
        prices = np.maximum(inverse.sum(axis=0), 0)
        value, pattern = price_pattern(prices, n)
        if value <= 1 + 1e-7:
            break
        entering = inverse @ pattern
        ratios = np.where(entering > 1e-9, use / np.where(entering > 1e-9, entering, 1), np.inf)
        leaving = int(np.argmin(ratios))
        use = np.maximum(use - ratios[leaving] * entering, 0)
        use[leaving] = ratios[leaving]
        columns[:, leaving] = pattern
        pivot = inverse[leaving] / entering[leaving]
        inverse -= np.outer(entering, pivot)
        inverse[leaving] = pivot
    return columns, use, prices


def cutting_patterns(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns and whole numbers of uses that meet every class's demand exactly.

    The program's optimum is rounded down and the few pieces left over are packed largest first.
    """
    n = len(demand)
    columns, use, _ = generate_columns(demand)
    left = demand.astype(np.int64).copy()
    chosen = []
    for pattern, count in zip(columns.T.astype(np.int64), np.floor(use + 1e-9).astype(np.int64)):
        # A pattern may hold more of a class than is left to place.
        count = min([count, *(left[pattern > 0] // pattern[pattern > 0])])
        if count > 0:
            chosen.append((pattern, int(count)))
            left -= pattern * count
    while left.any():
        pattern, room = np.zeros(n, np.int64), n
        for item in range(n - 1, -1, -1):
            pattern[item] = min(left[item], room // (item + 1))
            room -= pattern[item] * (item + 1)
        count = int(min(left[pattern > 0] // pattern[pattern > 0]))
        chosen.append((pattern, count))
        left -= pattern * count
    return chosen


class Layout:
    """Where the r-th tail of every length goes; its size depends on the sequence length alone."""

    def __init__(self, counts: dict[int, int], filler_counts: dict[int, int], sequence: int, width: int):
        self.sequence = sequence
        lengths = np.arange(sequence)
        self.count = np.array([counts.get(i, 0) for i in lengths], np.int64)
        self.klass = np.maximum(-(-lengths // width), 1) - 1
        classes = sequence // width
        demand = np.bincount(self.klass[1:], self.count[1:], classes)
        # Rank of a class's first tail of each length among all tails of the class.
        total = np.concatenate(([0], np.cumsum(self.count[1:])))
        first_of_class = np.concatenate(([0], np.cumsum(demand))).astype(np.int64)
        self.first_rank = np.concatenate(([0], total[:-1] - first_of_class[self.klass[1:]]))
        self.ends, self.first_of_class = total, first_of_class

        starts = np.zeros(classes, np.int64)  # tails of each class placed so far
        slots = [[] for _ in range(classes)]  # per class: first rank, first sequence, slots before it
        gaps, sequences = [], 0
        for pattern, count in cutting_patterns(demand):
            before = []
            for item in np.flatnonzero(pattern):
                for _ in range(pattern[item]):
                    slots[item].append((starts[item], sequences, tuple(before)))
                    before.append((int(item), int(starts[item])))
                    starts[item] += count
            cuts = {0, count}
            for item, start in before:
                edges = self.ends - first_of_class[item] - start
                cuts.update(int(e) for e in edges[(edges > 0) & (edges < count)])
            edges = sorted(cuts)
            for a, b in zip(edges, edges[1:]):
                gaps.append((sequences + a, b - a, sequence - sum(self.length(i, s + a) for i, s in before)))
            sequences += count
        self.slots, self.slot_starts = slots, [np.array([s[0] for s in own], np.int64) for own in slots]
        self.sequences = sequences

        gaps = np.array([g for g in gaps if g[2] >= SMALLEST_PIECE], np.int64).reshape(-1, 3)
        self.gap_first, self.gap_size = gaps[:, 0], gaps[:, 2]
        self.gap_start = np.concatenate(([0], np.cumsum(gaps[:, 1] * gaps[:, 2])))
        filler = np.array([filler_counts.get(i, 0) for i in lengths], np.int64)
        self.filler_start = np.concatenate(([0], np.cumsum(filler * lengths)))
        self.filler_index = np.concatenate(([0], np.cumsum(filler)))
        self.index = np.concatenate(([0], np.cumsum(self.count)))
        self.own_sequences = -(-max(0, int(self.filler_start[-1] - self.gap_start[-1])) // sequence)
        self.documents = int(self.index[-1] + self.filler_index[-1])

    def length(self, item: int, rank: int) -> int:
        """Length of the tail with this rank within its class."""
        return int(np.searchsorted(self.ends, self.first_of_class[item] + rank, "right"))

    def place(self, length: int, rank: int) -> tuple[int, int]:
        """Sequence and offset of a whole tail."""
        item = int(self.klass[length])
        rank += int(self.first_rank[length])
        slot = int(np.searchsorted(self.slot_starts[item], rank, "right")) - 1
        start, sequence, before = self.slots[item][slot]
        copy = rank - int(start)
        return int(sequence) + copy, sum(self.length(i, s + copy) for i, s in before)

    def cut(self, length: int, rank: int):
        """(start, length, sequence, offset) of each piece of a filler tail."""
        position, done = int(self.filler_start[length]) + length * rank, 0
        while done < length:
            at = position + done
            if at < self.gap_start[-1]:
                run = int(np.searchsorted(self.gap_start, at, "right")) - 1
                size = int(self.gap_size[run])
                copy, inside = divmod(at - int(self.gap_start[run]), size)
                sequence, offset = int(self.gap_first[run]) + copy, self.sequence - size + inside
            else:
                copy, offset = divmod(at - int(self.gap_start[-1]), self.sequence)
                sequence = self.sequences + copy
            piece = min(length - done, self.sequence - offset)
            yield done, piece, sequence, offset
            done += piece

    def full_sequence(self, filler: bool, length: int, rank: int, number: int) -> int:
        """An id of its own for each full sequence cut from a document."""
        index = int(self.index[-1] + self.filler_index[length] if filler else self.index[length]) + rank
        return self.sequences + self.own_sequences + number * self.documents + index


def pack(docs: DataFrame, tokenizer_path: str, sequence: int = SEQUENCE) -> DataFrame:
    """Every piece of every document (columns doc_id, text) with its place in a sequence.

    ``start`` counts the document's tokens before the piece. A null text is an empty one: only the
    end-of-document token. Repeated rows and ids are packed as separate documents.
    """
    with rows_per_batch(docs.sparkSession, ROWS_AT_ONCE):
        tails = cut_lineage(tokenized(docs, tokenizer_path, sequence))
    counts: dict[bool, dict[int, int]] = {False: {}, True: {}}
    for filler, tail, count in tails.groupBy("filler", "tail").count().collect():
        counts[filler][tail] = count
    layout = Layout(counts[False], counts[True], sequence, CLASS_WIDTH)
    names = [field.split()[0] for field in PIECES.split(", ")]

    def place(batches):
        for batch in batches:
            pieces = []
            for row in batch.to_pylist():
                doc, tail, rank, total = row["doc_id"], row["tail"], row["rank"], row["doc_tokens"]
                for number, crc in enumerate(row["full_crcs"]):
                    own = layout.full_sequence(row["filler"], tail, rank, number)
                    pieces.append((doc, number * sequence, sequence, crc, total, own, 0))
                if tail and row["filler"]:
                    for start, length, own, offset in layout.cut(tail, rank):
                        crc = zlib.crc32(row["tail_ids"][4 * start : 4 * (start + length)])
                        pieces.append((doc, total - tail + start, length, crc, total, own, offset))
                elif tail:
                    pieces.append((doc, total - tail, tail, row["tail_crc"], total, *layout.place(tail, rank)))
            columns = zip(*pieces) if pieces else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return ranked(tails).mapInArrow(place, PIECES)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_documents(docs: DataFrame) -> DataFrame:
    return pack(docs, tokenizer_file("word_bpe_49k.json"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(table(spark, root, "documents"))
