"""The corpus pipeline from raw documents to packed sequences; the texts are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline


def test_stages_keep_each_good_document_once(spark, tmp_path):
    rng = np.random.default_rng(8)
    letters = list("abcdefghijklmnoprstuvw")
    vocabulary = ["".join(rng.choice(letters, int(n))) for n in rng.integers(2, 9, 3000)]
    prose = lambda n: " ".join(rng.choice(vocabulary, n))
    texts = [f"{prose(60)}\n{prose(40)}" for _ in range(12)]
    notice = prose(55)
    rows = [(i, text, "en", "s", len(text)) for i, text in enumerate(texts)]
    rows += [(20, texts[0], "en", "s", None), (21, texts[1].upper().lower(), None, None, 1)]
    rows += [(22, texts[2] + "\n" + notice, "en", "s", 1), (23, f"{prose(50)} write to jo@example.org\n{notice}", "en", "s", 1)]
    rows += [(24, texts[3] + "\nonly these few words are new", "en", "s", 1)]
    rows += [(30, "### " * 50, "en", "s", 1), (31, "too short", "en", "s", 1), (32, None, "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    current, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, current, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        current = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = {row.doc_id: row for row in current.collect()}
        if name != "packing":
            assert dict(current.dtypes) == dict(docs.dtypes)
    good = set(range(12)) | {20, 21, 22, 23, 24}
    assert set(kept["quality_rules"]) == good
    # Whole copies go with their lines; what is new in a document stays.
    assert set(kept["line_dedup"]) == good - {20, 21}
    assert kept["line_dedup"][22].text == notice
    assert kept["line_dedup"][24].text == "only these few words are new"
    assert notice not in kept["line_dedup"][23].text
    assert set(kept["near_copies"]) == set(kept["line_dedup"])
    assert kept["personal_data"][23].text.endswith("write to [email]")
    assert set(kept["packing"]) == set(kept["personal_data"])


def test_run_returns_the_last_stage(spark, tmp_path):
    text = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200))
    spark.createDataFrame([(1, text), (2, "short")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert {row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1}


def test_stopped_run_goes_on_after_its_last_finished_stage(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    calls = []

    def first(spark, docs, sf_dir):
        calls.append("first")
        return docs.where("text IS NOT NULL")

    def second(spark, docs, sf_dir):
        calls.append("second")
        if calls.count("second") == 1:
            raise RuntimeError("stopped")
        return docs.distinct()

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", first), ("second", second)])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work")
    assert [tuple(row) for row in corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work").collect()] == [(1, "a")]
    assert calls == ["first", "second", "second"]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
