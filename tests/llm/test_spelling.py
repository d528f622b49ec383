"""Spelling variants: equal to comparing every pair of words."""

from __future__ import annotations

import random

from elrwatch.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    shared = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[shared + (len(a) == len(b)) :] == b[shared + 1 :]


def plain_variants(counts: dict[str, int]) -> dict[str, tuple]:
    near = {a: [b for b in counts if one_apart(a, b)] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = {}
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows[word] = (form[word], root, n, len(near[word]), counts.get(form[word]))
    return rows


def test_variants_equal_comparing_all_pairs(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("aabcé", k=rng.randint(5, 8))) for _ in range(900)}
    words |= {"a" * k for k in range(5, 60)} | {"ab" * k for k in range(3, 20)} | {"\U0001F600abcd", "\U0001F601abcd", "\U0001F600abcde"}
    counts = {word: rng.choice([3, 4, 7, 15, 40, 100]) for word in words}
    found = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    rows = found.collect()
    assert len(rows) == len(counts)
    assert {row.word: tuple(row[1:]) for row in rows} == plain_variants(counts)


def test_words_are_counted_over_all_texts(spark):
    texts = ["Colour colour-COLOUR, color", "color color color colr", None, "", "12 !?", "Été ÉTÉÉÉ étééé"]
    docs = spark.createDataFrame([(text, "extra") for text in texts] + [("color's", "extra")] * 2, "text string, word string")
    counts = spelling.word_counts(docs).collect()
    assert sorted(map(tuple, counts)) == [("color", 6), ("colour", 3)]
    variants = {row.word: row for row in spelling.spelling_variants(docs).collect()}
    assert variants["colour"].form == variants["colour"].root == "color" and variants["color"].form is None
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_pivots_are_the_cheapest_grams_without_a_common_letter():
    rng = random.Random(4)
    for _ in range(300):
        prefix = sorted(rng.sample(range(12), rng.randint(3, 7)))
        first, second = ({position: rng.randint(1, 9) for position in prefix} for _ in range(2))
        a, b = spelling.pivots(prefix, list(first.values()), list(second.values()))
        assert b - a >= 2
        assert first[a] + second[b] == min(first[x] + second[y] for x in prefix for y in prefix if y - x >= 2)
