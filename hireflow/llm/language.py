"""Naming the language of texts with a string kernel.

Two texts are alike when they share n-grams: for every n the kernel counts the
n-grams present in both, divided by the geometric mean of what each has, and
blends these spectra. A few landmark texts stand in for all training texts
(Nystroem's method), and one ridge regression per language, against all
others, is fitted in the space that they span. Because the kernel is an inner
product, landmarks and regressions fold into one weight per n-gram and
language, and texts are scored by one matrix product per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.llm.arrays import flat_bytes, text_pieces
from hireflow.llm.text import table

UNDETERMINED = "und"
# Bins per n-gram length in bytes, and each spectrum's part of the kernel.
_SPECTRA = ((1, 256, 0.2), (2, 4096, 0.3), (3, 8192, 0.5))


def spectra(texts: list[bytes]) -> np.ndarray:
    """One row per text: which n-grams it has, scaled so that inner products are kernel values."""
    data, starts = flat_bytes(texts, 3)
    doc = np.repeat(np.arange(len(texts)), np.diff(starts))
    grams, parts = data.astype(np.uint32), []
    for n, bins, part in _SPECTRA:
        codes = grams
        if n > 1:
            grams = (grams[:-1] << np.uint32(8)) | data[n - 1:]
            codes = (grams * np.uint32(2654435761)) >> np.uint32(32 - int(np.log2(bins)))
        present = np.zeros(len(texts) * bins, dtype=np.float32)
        present[doc[:len(codes)] * bins + codes] = 1
        present = present.reshape(len(texts), bins)
        parts.append(present * np.sqrt(part / np.maximum(present.sum(1, keepdims=True), 1)))
    return np.hstack(parts)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Per text and language: near 1 for its own language, near 0 for others."""
        return np.clip(spectra(texts) @ self.weights[:-1] + self.weights[-1], 0, 1)


def fit(texts: list[bytes], languages: list[str], landmarks: int = 256, ridge: float = 1e-3) -> LanguageModel:
    """Kernel ridge regression, one language against the rest, over landmark texts."""
    names = sorted(set(languages))
    rng = np.random.default_rng(7)
    picked = rng.permutation(len(texts))[:landmarks]
    features = np.vstack([spectra(texts[i:i + 256]) for i in range(0, len(texts), 256)])
    marks = features[picked]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    usable = values > 1e-6 * values[-1]
    whiten = vectors[:, usable] / np.sqrt(values[usable])
    mapped = np.hstack([features @ (marks.T @ whiten), np.ones((len(texts), 1))])
    targets = (np.array(languages)[:, None] == np.array(names)).astype(np.float64)
    solved = np.linalg.solve(mapped.T @ mapped + ridge * len(texts) * np.eye(mapped.shape[1]), mapped.T @ targets)
    return LanguageModel(names, np.vstack([marks.T @ (whiten @ solved[:-1]), solved[-1:]]).astype(np.float32))


def training_sample(docs: DataFrame, docs_per_language: int) -> tuple[list[bytes], list[str]]:
    """About `docs_per_language` texts of each language, chosen by a hash of their ids."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return [], []
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, docs_per_language / n).otherwise(share)
    chosen = known.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    rows = chosen.select("doc_id", "text", "lang").collect()
    rows.sort(key=lambda r: (str(r["doc_id"]), r["lang"], r["text"]))
    return [r["text"].encode() for r in rows], [r["lang"] for r in rows]


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of `docs` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named, best = [], []
            for _, texts in text_pieces(batch, "text"):
                for i in range(0, len(texts), 256):
                    scores = shared.value.scores(texts[i:i + 256])
                    named += [shared.value.languages[k] for k in scores.argmax(1)]
                    best += scores.max(1).tolist()
            found = zip(named, best, batch.column("has_letter").to_pylist(), strict=True)
            named, best = zip(*((n, b) if ok else (UNDETERMINED, 0.0) for n, b, ok in found), strict=True)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(named, pa.string()),
                                              pa.array(best, pa.float64())], ["doc_id", "lang_pred", "score"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", has_letter).mapInArrow(
        score, f"doc_id {id_type}, lang_pred string, score double")


def identify_languages(docs: DataFrame, training: DataFrame, docs_per_language: int = 500) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of `docs` (doc_id, text; other columns are ignored).

    Learns from at most about `docs_per_language` texts of each language in
    `training` (doc_id, text, lang). A text that is NULL or has no letter is
    'und' with score 0, as is every text when there is nothing to learn from.
    Repeated rows and equal texts get equal results.
    """
    texts, languages = training_sample(training, docs_per_language)
    if not texts:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return predict(docs, fit(texts, languages))


def held_out(folds: int, fold: int):
    """Whether a document belongs to the part of the corpus that nothing is learned from."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from four fifths of the labelled documents."""
    docs = table(spark, folder, "documents")
    test = held_out(5, 0)
    return (identify_languages(docs, docs.where(~test)).withColumn("held_out", test)
            .select("doc_id", "held_out", "lang_pred", "score"))
