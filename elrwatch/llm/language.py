"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1 fixed by its code point. A run of three letters is
the element-wise product of its letters' vectors, each rotated by its place in the run; a text is
the sum over its runs. A language's prototype is the sum over its training texts, and a text takes
the language whose prototype has the largest cosine with it.

Prototypes have ``dimensions`` numbers per language whatever the corpus size. Training sums run
counts inside each task, so only one vector per language and task is shuffled.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from elrwatch.llm.text import table, text_slices

DIMENSIONS = 512
RUN = 3
UNDETERMINED = "und"
SPACE = 32


class RunVectors:
    """Turns texts into letter runs, and runs into vectors."""

    def __init__(self, dimensions: int):
        self.dimensions = dimensions
        self.is_letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
        self.row: dict[int, int] = {}
        self.letters = np.empty((0, dimensions), np.int8)

    def letter_rows(self, codes: np.ndarray) -> np.ndarray:
        present, where = np.unique(codes, return_inverse=True)
        new = [int(c) for c in present if int(c) not in self.row]
        if new:
            drawn = [np.random.default_rng(c).integers(0, 2, self.dimensions, np.int8) * 2 - 1 for c in new]
            self.row.update({c: len(self.row) + i for i, c in enumerate(new)})
            self.letters = np.vstack([self.letters, *drawn]).astype(np.int8)
            self.rotated = [np.roll(self.letters, RUN - 1 - place, axis=1) for place in range(RUN)]
        return np.array([self.row[int(c)] for c in present], np.int64)[where]

    def runs(self, *texts: str) -> tuple[np.ndarray, np.ndarray]:
        """Distinct letter runs of the texts and their counts; other characters act as one space."""
        joined = " \0 ".join(text.replace("\0", " ") for text in texts)
        codes = np.frombuffer(f" {joined.lower()} ".encode("utf-32-le", "replace"), "<u4")
        codes = np.where(self.is_letter[codes] | (codes == 0), codes, SPACE).astype(np.uint64)
        blank = codes == SPACE
        codes = codes[~(blank & np.concatenate(([False], blank[:-1])))]
        if len(codes) < RUN:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        keys = np.zeros(len(codes) - RUN + 1, np.uint64)
        for place in range(RUN):
            keys = (keys << np.uint64(21)) | codes[place : place + len(keys)]
        if len(texts) > 1:
            # No run reaches from one text into the next.
            ends = np.flatnonzero(codes == 0)
            keys = np.delete(keys, [end - place for end in ends for place in range(RUN) if 0 <= end - place < len(keys)])
        return np.unique(keys, return_counts=True)

    def bundle(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        total = np.zeros(self.dimensions, np.float64)
        for start in range(0, len(keys), 4096):
            part = keys[start : start + 4096]
            bound = None
            rows = [
                self.letter_rows((part >> np.uint64(21 * (RUN - 1 - place))) & np.uint64(0x1FFFFF))
                for place in range(RUN)
            ]
            for place in range(RUN):
                vectors = self.rotated[place][rows[place]]
                bound = vectors if bound is None else bound * vectors
            total += counts[start : start + 4096].astype(np.float32) @ bound.astype(np.float32)
        return total


def learn_prototypes(docs: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """Unit prototype vector of each non-null ``lang`` in ``docs`` (columns text, lang)."""

    def partial_sums(batches):
        vectors = RunVectors(dimensions)
        sums = defaultdict(lambda: np.zeros(dimensions))
        for batch in batches:
            texts = defaultdict(list)
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts[lang].append(text)
            for lang, own in texts.items():
                for start, end in text_slices(own):
                    sums[lang] += vectors.bundle(*vectors.runs(*own[start:end]))
        for lang, total in sums.items():
            yield pa.RecordBatch.from_pydict(
                {"lang": [lang] * dimensions, "place": range(dimensions), "value": total}
            )

    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sums = (
        labelled.mapInArrow(partial_sums, "lang string, place bigint, value double")
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
    )
    prototypes: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(dimensions))
    for lang, place, value in sums.collect():
        prototypes[lang][place] = value
    return {k: v / np.linalg.norm(v) for k, v in sorted(prototypes.items()) if v.any()}


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray], *keep: str) -> DataFrame:
    """``keep`` columns of ``docs`` with ``lang_pred`` and ``score`` (the cosine, 0 to 1).

    A null text, one without a letter, or any text when nothing was learned gets ``und`` and
    score 0. Equal cosines go to the first language in alphabetical order. Other columns of
    ``docs`` are neither read nor returned.
    """
    languages = list(prototypes)
    matrix = np.array([prototypes[x] for x in languages])
    kept = docs.select(*keep, F.col("text").alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    returned = [*kept.columns[:-1], "lang_pred", "score"]

    def predict(batches):
        vectors = RunVectors(matrix.shape[-1]) if languages else None
        for batch in batches:
            names, scores = [], []
            for text in batch.column(batch.num_columns - 1):
                keys, counts = vectors.runs(text.as_py() or "") if languages else ((), ())
                name, score = UNDETERMINED, 0.0
                if len(keys):
                    vector = vectors.bundle(keys, counts)
                    cosines = matrix @ vector / max(np.linalg.norm(vector), 1e-12)
                    best = int(np.argmax(cosines))
                    name, score = languages[best], float(min(max(cosines[best], 0.0), 1.0))
                names.append(name)
                scores.append(score)
            columns = [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, returned)

    return kept.mapInArrow(predict, f"{schema}, lang_pred string, score double")


def is_held_out() -> Column:
    """A quarter of the documents, chosen by id, that take no part in training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the documents not held out."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang", is_held_out().alias("held_out"))
    prototypes = learn_prototypes(docs.where(~F.col("held_out")))
    return predict_language(docs, prototypes, "doc_id", "held_out")
