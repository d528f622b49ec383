"""Language prediction against a plain version; the texts are made up for the test."""

from __future__ import annotations

import re

import numpy as np
import pytest

from elrwatch.llm import language

SCHEMA = "doc_id long, text string, lang string, score string"


def plain_vector(text, dimensions):
    letters = re.sub(" +", " ", "".join(c if c.isalpha() else " " for c in f" {text.lower()} "))
    vector = lambda letter: np.random.default_rng(ord(letter)).integers(0, 2, dimensions, np.int8) * 2.0 - 1
    total = np.zeros(dimensions)
    for i in range(len(letters) - 2):
        a, b, c = letters[i : i + 3]
        total += np.roll(vector(a), 2) * np.roll(vector(b), 1) * vector(c)
    return total


def sentences(letters, count, seed):
    rng = np.random.default_rng(seed)
    words = ["".join(rng.choice(list(letters), int(n))) for n in rng.integers(2, 8, 60)]
    return [" ".join(rng.choice(words, 12)) for _ in range(count)]


def test_same_result_as_plain_cosines(spark):
    texts = {"aa": sentences("abcdefghij", 20, 1), "bb": sentences("fghijklmno", 20, 2), "cc": sentences("äöüßжщ漢字xyz", 20, 3)}
    learn = [(i, text, lang, None) for lang, own in texts.items() for i, text in enumerate(own[:12])]
    learn += [(90, None, "aa", None), (91, "no language given", None, None), (92, "123 !", "dd", None)]
    asked = [text for own in texts.values() for text in own[12:]] + ["A, b.\n\nC", "Élan 7 vital", "x" * 300_000]
    prototypes = language.learn_prototypes(spark.createDataFrame(learn, SCHEMA), dimensions=128)
    assert list(prototypes) == ["aa", "bb", "cc"]
    sums = {lang: sum(plain_vector(text, 128) for text in own[:12]) for lang, own in texts.items()}
    docs = spark.createDataFrame([(i, text, None, "x") for i, text in enumerate(asked)], SCHEMA)
    got = {row.doc_id: row for row in language.predict_language(docs, prototypes, "doc_id").collect()}
    for i, text in enumerate(asked[:-1]):
        own = plain_vector(text, 128)
        cosines = {k: own @ v / np.linalg.norm(own) / np.linalg.norm(v) for k, v in sums.items()}
        assert got[i].lang_pred == max(cosines, key=cosines.get)
        assert got[i].score == pytest.approx(max(0, max(cosines.values())), abs=1e-4)
    assert [got[i].lang_pred for i in range(24)] == ["aa"] * 8 + ["bb"] * 8 + ["cc"] * 8
    assert len(got) == len(asked)


def test_odd_rows_and_ties(spark):
    text = "the same words in both"
    prototypes = language.learn_prototypes(spark.createDataFrame([(1, text, "zz", None), (2, text, "yy", None)], SCHEMA))
    rows = [(1, None), (2, ""), (3, "12 34 !?"), (4, text), (4, text), (None, text)]
    docs = spark.createDataFrame([(i, text, None, None) for i, text in rows], SCHEMA)
    got = language.predict_language(docs, prototypes, "doc_id").collect()
    assert sorted(((row.doc_id, row.lang_pred, round(row.score, 4)) for row in got), key=str) == sorted(
        [(i, "und", 0.0) for i in (1, 2, 3)] + [(4, "yy", 1.0), (4, "yy", 1.0), (None, "yy", 1.0)], key=str
    )
    empty = docs.limit(0)
    assert language.learn_prototypes(empty) == {}
    assert language.predict_language(empty, prototypes, "doc_id").count() == 0
    assert {row.lang_pred for row in language.predict_language(docs, {}, "doc_id").collect()} == {"und"}
