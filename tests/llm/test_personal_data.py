"""Strict patterns against Python's, and identifiers found by context. All data is made up."""

from __future__ import annotations

import re

from elrwatch.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text or ""):
            number = re.sub("[^0-9]", "", match[0])
            good = {
                "email": True,
                "ip": all(int(part) <= 255 for part in match[0].split(".")) if kind == "ip" else False,
                "card": 16 <= len(number) <= 19 and luhn(number),
                "phone": 8 <= len(number) <= 15,
            }[kind]
            if good:
                found.append(f"{kind}:{match.start()}:{match.end()}")
    return ",".join(found)


def test_strict_patterns_match_python(spark):
    texts = [
        None,
        "",
        "éü😀 a.b+c@d-e.co.uk_x@y.org, z@nodot q@@r.s a@b.c@d.e",
        "1.2.3.4.5.6.7.8 256.1.1.1 001.02.0003.255 9.9.9 10.0.0.1.",
        "4111 1111 1111 1111 and 4111-1111-1111-1112, 41111111111111114111 5500005555555559",
        "+1 (017) 555-7713 or +123 ++4930123456 +1.....2 +12345678 9012345678",
        "x" * 100000 + " " + "7" * 60000 + " me@x.io " + "+" * 5000 + "@" * 5000,
        " ".join(f"u{i}@mail{i}.example.com 10.0.{i % 300}.1" for i in range(400)),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, email string")
    got = personal_data.personal_data(docs).select("doc_id", personal_data.as_text(personal_data.F.col("base")))
    assert dict(map(tuple, got.collect())) == {i: plain_spans(text) for i, text in enumerate(texts)}


def test_one_text_with_very_many_addresses(spark):
    text = " ".join(f"u{i}@mail.example.com" for i in range(50_000)) + " Tel. 030-5559123 " * 10_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    got = personal_data.personal_data(docs).select(personal_data.as_text(personal_data.F.col("base"))).first()[0]
    assert got == plain_spans(text)
    masked = personal_data.without_personal_data(docs).first().text
    assert masked == re.sub(PLAIN["email"], "[email]", text)


def test_contexts_reveal_other_identifiers(spark):
    texts = [f"Write to someone or call Tel. +49 30 5550{i:03} before noon" for i in range(8)]
    texts += ["You can also call Tel. 030-5559123 today", "Part no. 030-5551111 is sold out", "Again 030-5559123 here"]
    texts += [f"Part no. {i}0-5550000 and order 1234567{i}" for i in range(1, 9)]
    docs = spark.createDataFrame([(i, t, None, 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, n_chars long")
    cleaned = {row.doc_id: row for row in personal_data.without_personal_data(docs).collect()}
    assert cleaned[0].text == "Write to someone or call Tel. [phone] before noon"
    assert cleaned[8].text == "You can also call Tel. [phone] today"
    assert cleaned[10].text == "Again [phone] here"
    assert cleaned[10].n_chars == len("Again [phone] here")
    assert all(cleaned[i].text == texts[i] for i in (9, *range(11, 19)))
    rows = [(None, "a@b.cd", None, 1), (None, "a@b.cd", None, 1), (5, None, "x", None)]
    odd = personal_data.without_personal_data(spark.createDataFrame(rows, docs.schema))
    assert sorted(map(tuple, odd.collect()), key=str) == sorted([(None, "[email]", None, 7)] * 2 + [(5, None, "x", None)], key=str)
    assert personal_data.without_personal_data(docs.limit(0)).count() == 0


def test_identifiers_found_by_context_reveal_further_contexts(spark):
    texts = [f"Tel. +49 30 5550{i:03} before noon" for i in range(60)]
    texts += [f"Tel. 030-55591{i:02} or desk 030-55591{i:02} today" for i in range(12)]
    texts += ["Ask at desk 030-5557777 today", "Part no. 030-5551111 is sold out"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cleaned = {row.doc_id: row.text for row in personal_data.without_personal_data(docs).collect()}
    assert cleaned[60] == "Tel. [phone] or desk [phone] today"
    # No strict match ever follows "desk", only numbers that "Tel." has revealed.
    assert cleaned[72] == "Ask at desk [phone] today"
    assert cleaned[73] == texts[73]


def test_contexts_reveal_numbers_written_with_spaces(spark):
    texts = [f"Tel. +49 30 5550{i:03} before noon" for i in range(30)]
    texts += ["Tel. 030 555 9123 today", "Tel. (743) 555-3824 today", "Tel. 030-5559124 12 people", "Part 030 555 1111 is sold out"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cleaned = {row.doc_id: row.text for row in personal_data.without_personal_data(docs).collect()}
    assert [cleaned[i] for i in range(30, 34)] == ["Tel. [phone] today"] * 2 + ["Tel. [phone] 12 people", texts[33]]
