"""Quality measures against a plain Python version, and what the cascade rejects."""

from __future__ import annotations

import re
from collections import Counter

from elrwatch.llm import quality

PROSE = (
    "The clerk opened the old ledger and found that three pages had been cut out with care. "
    "Nobody in the office could say when it had happened or who had kept the key that winter."
)


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if count[window] > 1 for k in range(8)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_measures_match_a_plain_count(spark):
    repeated = "one two three four five six seven eight nine\n"
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "word",
        "a b c d e f g h",
        "ha " * 9,
        "ha " * 40,
        repeated * 3 + "tail",
        repeated + PROSE + "\n" + repeated + PROSE,
        "Ünïcode 漢字 😀 é joined ### | <b>\n\n \nÜnïcode 漢字 😀 é joined ### | <b>",
        " ".join(str(i % 97) for i in range(20000)),
        "x" * 200000,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row.document.doc_id: tuple(row.verdict[m] for m in quality.MEASURES) for row in quality.judge(docs).collect()}
    assert got == {i: plain_measures(text) for i, text in enumerate(texts)}


def test_rules_keep_prose_and_reject_junk(spark):
    junk = {
        "symbols": " ".join(w + "###" for w in PROSE.split()),
        "capitals": PROSE.upper(),
        "stuttering": " ".join(f"{w} {w} {w}" for w in PROSE.split()),
        "words_with_letters": PROSE + " " + " ".join(str(i) for i in range(60)),
        "base": PROSE[:40],
    }
    # Extra columns share names with the operator's own; they come back untouched.
    rows = [(name, text, 7, None) for name, text in {"good": PROSE, **junk}.items()]
    docs = spark.createDataFrame(rows, "doc_id string, text string, words int, kept string")
    judged = {row.document.doc_id: row.verdict.failed_rule for row in quality.judge(docs).collect()}
    assert judged == {"good": None, **{name: name for name in junk}}
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert kept.collect() == docs.where("doc_id = 'good'").collect()
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_rule_order_does_not_change_verdicts(spark):
    texts = [PROSE, PROSE.upper() + " ###" * 40, PROSE + "\n" + PROSE]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    names = quality.order_rules(docs)
    verdicts = [
        [row.verdict.failed_rule is None for row in quality.judge(docs, order).collect()] for order in (names, names[::-1])
    ]
    assert verdicts[0] == verdicts[1] == [True, False, False]
