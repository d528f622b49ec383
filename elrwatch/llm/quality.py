"""Quality rules applied as a short-circuit cascade.

Each rule is a pass condition on a document. A sample gives every rule's cost and the share of
documents it rejects; the rules then run in order of rejections per second, and the first one a
document fails ends its evaluation. The order changes only the work done, never the verdict.

Everything is built-in column functions over one row, so no document leaves its partition.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from elrwatch.llm.text import bind, table

WINDOW = 8
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"

# Rows, about, of the sample on which costs and rejections are estimated, and the tasks they fill.
SAMPLE_ROWS = 2000
SAMPLE_PARTS = 8

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def covered_words(windows: Column) -> Column:
    """How many words lie in windows whose hash occurs more than once in ``windows``.

    Sorting (hash, place) puts equal windows side by side; each repeated window then covers its
    eight words up to where the next repeated one starts. The cost is that of two sorts.
    """

    def repeated(pairs: Column) -> Column:
        last = F.size(pairs) - 1
        same = lambda i, j: pairs[i]["h"] == pairs[j]["h"]
        at = F.filter(
            F.sequence(F.lit(0), last),
            lambda i: ((i > 0) & same(F.greatest(i - 1, F.lit(0)), i)) | ((i < last) & same(F.least(i + 1, last), i)),
        )
        return F.sort_array(F.transform(at, lambda i: pairs[i]["i"]))

    def length(places: Column) -> Column:
        following = F.slice(places, F.lit(2), F.size(places))
        # The last window has none after it; ``least`` skips that null.
        steps = F.zip_with(following, places, lambda after, here: F.least(after - here, F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return bind(bind(pairs, repeated), length)


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SPACES), lambda word: word != "")


def measures_of(text: Column, words: Column) -> Column:
    """The measures of a text and its number of lines with a word, as one struct."""

    def measure(lines: Column, windows: Column) -> Column:
        repeated = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.when(repeated, covered_words(windows)).otherwise(0).cast("long").alias("n_repeat_words"),
            F.size(lines).alias("n_lines"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    hashed = lambda i: F.xxhash64(F.slice(words, i, F.lit(WINDOW)))
    windows = F.when(
        F.size(words) > WINDOW, F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), hashed)
    ).otherwise(F.array().cast("array<bigint>"))
    return bind(lines, lambda own: bind(windows, lambda runs: measure(own, runs)))


def base_failed(m: Column) -> Column:
    """Too short, or more than 30% of the words lie in repeated eight-word windows."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def rules(text: Column, words: Column, m: Column) -> dict[str, Column]:
    """Name of each rule and the condition that a good document meets, given its measures ``m``.

    All are shares or means, so they judge long and short documents alike.
    """
    capitals = F.length(F.regexp_replace(text, r"\P{Lu}+", ""))
    words_where = lambda condition: F.size(F.filter(words, condition))
    return {
        "symbols": m["n_symbols"] <= 0.1 * m["n_words"],
        "word_length": m["word_chars"].between(2.5 * m["n_words"], 12 * m["n_words"]),
        "repeated_lines": m["n_dup_lines"] <= 0.5 * m["n_lines"],
        "capitals": capitals <= 0.3 * m["word_chars"],
        "words_with_letters": words_where(lambda word: word.rlike(r"\p{L}")) >= 0.7 * m["n_words"],
        "stuttering": words_where(lambda word, i: word == F.get(words, i - 1)) <= 0.2 * m["n_words"],
    }


def order_rules(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second on a sample of documents, best first."""
    text, words, m = F.col("text"), F.col("words"), F.col("m")
    # Hashes spread evenly over a million steps; only the chosen rows move.
    steps = F.lit(-(-1_000_000 * sample_rows // max(docs.count(), 1)))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < steps)
    sample = chosen.select(F.coalesce("text", F.lit("")).alias("text")).repartition(SAMPLE_PARTS)
    sample = sample.withColumn("words", words_of(text)).withColumn("m", measures_of(text, words)).persist()
    try:
        sample.count()
        value = {}
        for name, condition in rules(text, words, m).items():
            rejected = F.count_if(~condition)
            sample.agg(rejected).first()
            began = time.perf_counter()
            count = sample.agg(rejected).first()[0]
            value[name] = count / (time.perf_counter() - began)
        return sorted(value, key=lambda name: -value[name])
    finally:
        sample.unpersist()


def verdict(text: Column, order: list[str]) -> Column:
    """The measures of a text with ``failed_rule``, the first rule in ``order`` it fails, else null.

    Which of several failed rules that is depends on the order, and so on measured times.
    """

    def cascade(words: Column, m: Column) -> Column:
        conditions = rules(text, words, m)
        failed = F.when(base_failed(m), "base")
        for name in order:
            failed = failed.when(~conditions[name], name)
        measures = [m[name].alias(name) for name in MEASURES]
        return F.struct(*measures, base_failed(m).alias("base_failed"), failed.alias("failed_rule"))

    return bind(words_of(text), lambda words: bind(measures_of(text, words), lambda m: cascade(words, m)))


def judge(docs: DataFrame, order: list[str] | None = None) -> DataFrame:
    """``document`` (the input row) and its ``verdict``; a null text counts as empty.

    Every row of ``docs`` (columns doc_id, text) is judged by itself, repeated ones too.
    Packing the input row keeps any column it has, whatever its name.
    """
    order = order or order_rules(docs)
    text = F.coalesce("document.text", F.lit(""))
    return docs.select(F.struct("*").alias("document")).withColumn("verdict", verdict(text, order))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass every rule, with their columns unchanged."""
    return judge(docs).where("verdict.failed_rule IS NULL").select("document.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(table(spark, root, "documents").select("doc_id", "text")).select(
        "document.doc_id",
        *[f"verdict.{name}" for name in (*MEASURES, "base_failed")],
        F.col("verdict.failed_rule").isNull().alias("kept"),
    )
