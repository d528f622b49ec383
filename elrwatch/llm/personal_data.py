"""Personal data in texts: strict patterns, and more identifiers found by their context.

Strict patterns find e-mail and IP addresses, payment cards and phone numbers. These are the seeds
of a bootstrapped search for identifiers that the patterns miss, such as a phone number in a local
format. The word before an identifier is a context. A context scores by the share of what follows
it that is known, or likely, to be of one kind; a candidate scores by the contexts it appears in,
wherever it appears. After a few rounds, candidates with a high score are personal data too.

Everything is column functions over one row, and joins of the few mentions found in the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from elrwatch.llm.text import bind, parts_of, table, walk
from elrwatch.session import cut_lineage

KINDS = ["email", "ip", "card", "phone"]

# Matches can't start within a run of their own characters, unless the last match ended there;
# saying so, and never giving characters back, keeps the search linear in long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# What context may show to be personal: other words with an @, and numbers of 7 to 19 digits.
NUMBER = r"(?<![\w.@+-])[+(]?[0-9](?:[().-]{0,2}[0-9]){6,18}+(?![\w@-])"
CANDIDATE = rf"(?<![^\s@])[^\s@]++@[^\s@]++|{NUMBER}"
# Groups of digits with single spaces between them, which end with a whole group. A number that is
# long enough without its neighbours is matched alone.
SPACED = (
    rf"{NUMBER}|(?<![\w.@+-])[+(]?[0-9](?:(?:[().-]{{0,2}}|\)?\x20\(?)[0-9]){{6,18}}"
    r"(?![\w@-]|[().]{1,2}[0-9])"
)

ROUNDS = 3
# Share of a context's mentions that must be of one kind; one unknown is always added to them.
CONFIDENCE = 0.75
CONTEXT_CHARACTERS = 64

MENTION = "struct<start:int,end:int,value:string,word:string>"
SPAN = "struct<kind:string,start:int,end:int>"
# Steps of a bisection in any array that a row can hold.
JUMPS = [1 << bit for bit in range(28, -1, -1)]


def word_before(gap: Column) -> Column:
    tail = F.translate(F.right(gap, F.lit(CONTEXT_CHARACTERS)), "\t\n\x0b\x0c\r", "     ")
    return F.lower(F.substring_index(F.rtrim(tail), " ", -1))


def find(text: Column, pattern: str, valid: Callable[[Column], Column]) -> Column:
    """Start, end (exclusive), value and preceding word of each match that is ``valid``."""
    pieces = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        F.split(text, pattern, -1),
        lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")),
    )

    def step(at: Column, piece: Column) -> tuple[Column, Column]:
        start = at + F.length(piece["gap"])
        end = start + F.length(piece["value"])
        mention = F.struct(
            start.alias("start"),
            end.alias("end"),
            piece["value"].alias("value"),
            word_before(piece["gap"]).alias("word"),
        )
        return end, F.when(valid(piece["value"]), mention)

    return walk(pieces, MENTION, step)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Every second digit from the right is doubled and its digits added; the sum ends in 0."""
    reverse = F.split(F.reverse(number), "")
    parts = F.transform(reverse, lambda d, i: d.cast("int") * (1 + i % 2))
    digit_sum = lambda total, part: total + part % 10 + F.floor(part / 10).cast("int")
    return F.aggregate(parts, F.lit(0), digit_sum) % 10 == 0


def is_card(value: Column) -> Column:
    return F.when(F.length(digits(value)).between(16, 19), passes_luhn(digits(value))).otherwise(False)


def overlaps(known: Column, mention: Column) -> Column:
    """Whether ``mention`` overlaps one of ``known``, which lie in order and apart from each other."""
    passed = F.aggregate(
        F.lit(JUMPS),
        F.lit(0),
        lambda at, jump: F.when(F.get(known, at + jump - 1)["end"] <= mention["start"], at + jump).otherwise(at),
    )
    return F.coalesce(F.get(known, passed)["start"] < mention["end"], F.lit(False))


def with_mentions(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``key`` (of id and text), mentions per kind and other ``candidate`` mentions."""
    text, none = F.col("text"), F.array().cast(f"array<{MENTION}>")
    numbers = text.rlike("[0-9]")
    only = lambda gate, found: F.when(gate, found).otherwise(none)
    found = docs.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("key"), F.coalesce("text", F.lit("")).alias("text")
    ).select(
        "*",
        only(text.contains("@"), find(text, EMAIL, lambda v: v.isNotNull())).alias("email"),
        only(numbers, find(text, IP, lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))).alias("ip"),
        only(numbers, find(text, CARD, is_card)).alias("card"),
        only(text.contains("+"), find(text, PHONE, lambda v: F.length(digits(v)).between(8, 15))).alias("phone"),
        # A long last group may also be the whole number, so it stays a candidate of its own.
        F.concat(
            only(numbers | text.contains("@"), find(text, CANDIDATE, lambda v: v.isNotNull())),
            only(numbers, find(text, SPACED, lambda v: v.contains(" "))),
        ).alias("candidate"),
    )
    is_new = lambda known, c: ~reduce(or_, [overlaps(known[kind], c) for kind in KINDS])
    others = bind(F.struct(*KINDS), lambda known: F.filter("candidate", lambda c: is_new(known, c)))
    return found.drop("text").withColumn("candidate", others)


def span_of(kind: Column, mention: Column) -> Column:
    return F.struct(kind.alias("kind"), mention["start"].alias("start"), mention["end"].alias("end"))


def outermost(spans: Column) -> Column:
    """``spans`` without those that lie inside a longer one."""
    longest_first = lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s.alias("span"))
    # A span lies inside an earlier one if it ends no later than all before it.
    step = lambda reached, s: (F.greatest(reached, -s["back"]), F.when(-s["back"] > reached, s["span"]))
    return walk(F.sort_array(F.transform(spans, longest_first)), SPAN, step)


def discover(found: DataFrame) -> DataFrame:
    """``key`` and the ``added`` spans (kind, start, end) that contexts show to be personal data."""
    known = [found.select(F.lit(kind).alias("kind"), F.explode(kind).alias("m")) for kind in KINDS]
    seeds = known[0].unionByName(known[1]).unionByName(known[2]).unionByName(known[3])
    mentions = found.select("key", F.explode("candidate").alias("m"))
    size = F.length(digits(F.col("m.value")))
    kinds = F.when(F.col("m.value").contains("@"), F.array(F.lit("email"))).otherwise(
        F.filter(
            F.array(F.when(size >= 12, F.lit("card")), F.when(size <= 15, F.lit("phone"))), lambda k: k.isNotNull()
        )
    )
    # Every candidate counts once towards what follows a word, whatever kinds it may be of.
    follows = (
        seeds.select("m.word").unionByName(mentions.select("m.word")).groupBy("word").agg(F.count("*").alias("total"))
    )
    seeded = seeds.groupBy("kind", "m.word").agg(F.count("*").cast("double").alias("seeds"))
    edges = cut_lineage(
        mentions.select(F.explode(kinds).alias("kind"), "m.word", "m.value")
        .groupBy("kind", "word", "value")
        .count()
        # What a later round finds can make a context of a word that no seed follows.
        .join(seeded, ["kind", "word"], "left")
        .fillna(0.0, ["seeds"])
        .join(follows, "word")
    )
    scores = edges.select("kind", "value").distinct().withColumn("score", F.lit(0.0))
    for _ in range(ROUNDS):
        contexts = (
            edges.join(scores, ["kind", "value"])
            .groupBy("kind", "word")
            .agg(((F.first("seeds") + F.sum(F.col("count") * F.col("score"))) / (F.first("total") + 1)).alias("share"))
        )
        scores = cut_lineage(
            edges.join(contexts.where(F.col("share") >= CONFIDENCE), ["kind", "word"])
            .groupBy("kind", "value")
            .agg((1 - F.exp(F.sum(F.log(1 - F.least("share", F.lit(0.999)))))).alias("score"))
            .unionByName(edges.select("kind", "value", F.lit(0.0).alias("score")))
            .groupBy("kind", "value")
            .agg(F.max("score").alias("score"))
        )
    best = scores.groupBy("value").agg(F.max(F.struct("score", "kind")).alias("best"))
    accepted = best.where(F.col("best.score") >= CONFIDENCE).select("value", "best.kind")
    return (
        mentions.withColumn("value", F.col("m.value"))
        .join(accepted, "value")
        .groupBy("key")
        .agg(F.collect_set(span_of(F.col("kind"), F.col("m"))).alias("added"))
        .withColumn("added", outermost(F.col("added")))
    )


def as_text(spans: Column) -> Column:
    """``kind:start:end`` by kind and start, joined by commas."""
    fields = lambda s: [s[name].alias(name) for name in ("start", "end", "kind")]
    rank = lambda s: F.array_position(F.lit(KINDS), s["kind"]).alias("rank")
    order = F.transform(spans, lambda s: F.struct(rank(s), *fields(s)))
    return F.array_join(
        F.transform(F.sort_array(order), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``key``, mentions per kind, ``base`` spans and ``spans`` with the discovered ones.

    Positions count code points from 0. A null text has no spans. Every row of ``docs`` (columns
    doc_id, text) comes back, repeated ones too; other columns are not read.
    """
    found = cut_lineage(with_mentions(docs))
    spans = [F.transform(kind, partial(span_of, F.lit(kind))) for kind in KINDS]
    return (
        found.join(discover(found), "key", "left")
        .withColumn("base", F.concat(*spans))
        .withColumn("spans", F.when(F.col("added").isNull(), F.col("base")).otherwise(F.concat("base", "added")))
        .drop("added", "candidate")
    )


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind, as in ``[email]``.

    Other columns stay, but for ``n_chars``, which is counted again. Where spans overlap, the first
    one's kind is shown.
    """
    found = personal_data(docs).where(F.size("spans") > 0)
    spans = found.select(F.col("key").alias("_key"), "spans").dropDuplicates(["_key"])
    rows = docs.select(F.struct("*").alias("_row")).withColumn("_key", F.xxhash64("_row.doc_id", "_row.text"))
    text = F.col("_row.text")

    def step(at: Column, span: Column) -> tuple[Column, Column]:
        shown = F.struct(at.alias("after"), span["start"].alias("start"), span["kind"].alias("kind"))
        return F.greatest(at, span["end"]), F.when(span["start"] >= at, shown)

    def masked_part(shown: Column) -> Column:
        """The text from the end of the span before these up to the last of them."""
        first, last = shown[0]["after"], F.element_at(shown, -1)["start"]
        between = lambda own, s: F.substring(own, s["after"] - first + 1, s["start"] - s["after"])
        replaced = lambda own, s: F.concat(between(own, s), F.lit("["), s["kind"], F.lit("]"))
        part = F.substring(text, first + 1, last - first)
        return bind(part, lambda own: F.array_join(F.transform(shown, lambda s: replaced(own, s)), ""))

    by_start = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    shown = walk(F.sort_array(F.transform("spans", by_start)), "struct<after:int,start:int,kind:string>", step)
    end = F.array_max(F.transform("spans", lambda s: s["end"]))
    rest = F.substring(text, end + 1, F.length(text))
    parts = F.transform(parts_of(shown), masked_part)
    masked = F.when(F.col("spans").isNull(), text).otherwise(F.concat(F.array_join(parts, ""), rest))
    changed = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return (
        rows.join(spans, "_key", "left")
        .select("_row", masked.alias("_text"))
        .select(*[changed.get(name, F.col(f"_row.`{name}`")).alias(name) for name in docs.columns])
    )


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts of the strict patterns, their digest, and all spans."""
    return personal_data(table(spark, root, "documents")).select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(as_text(F.col("base")), 256).alias("base_sha256"),
        as_text(F.col("spans")).alias("spans"),
    )
